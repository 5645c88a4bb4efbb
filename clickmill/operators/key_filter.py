"""Split off rows that a join or deduplication cannot affect, without shuffling them.

The key set is broadcast as a Bloom filter of bounded size. It has no false negatives but can have
false positives, so matching rows still go through the exact operation. An oversized key set only
increases shuffling; memory stays bounded and results stay correct.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from clickmill.functions.conditions import null_as_false

# A filter has at most 2 ** WORD_INDEX_BITS 64-bit words. Words with no bits set are not stored.
WORD_INDEX_BITS = 20


class KeyFilter:
    """A Bloom filter over the values of ``keys`` in ``build_df``. Null keys compare equal."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._types = build_df.select(*keys).dtypes
        # The hash's high bits select the word, and its low bits select two positions in that word.
        key_hash = xxhash64(*keys)
        one = lit(1).cast("long")
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            call_function("shiftleft", one, pos) for pos in positions
        )
        self._word = shiftrightunsigned(key_hash, 64 - WORD_INDEX_BITS)
        self._mask = first_bit.bitwiseOR(second_bit)
        self._words = build_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter of the duplicate keys. Only the key columns are read and shuffled."""
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
        return cls(key_counts.filter(col("_rows") > 1), keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches.

        Both outputs read ``df``, so it should be a table scan. If its key types differ from the
        filter's, the hashes aren't comparable and every row is returned as a possible match.
        """
        if df.select(*self.keys).dtypes != self._types:
            return df, df.limit(0)
        probed_df = df.join(broadcast(self._words), self._word == col("_word"), "left")
        may_match = null_as_false(col("_bits").bitwiseAND(self._mask) == self._mask)
        return tuple(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (may_match, ~may_match)
        )
