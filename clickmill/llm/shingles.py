"""Build each document's shingle set, ordered by ascending document frequency.

Computing document frequencies is the largest shuffle in a similarity join, and nearly all shingles
turn out to be unique. Documents are therefore hash-partitioned into shards, and the hash range is
split across as many reducers. Each shard sends each reducer one packed row of its distinct
shingles, at four bytes each, and gets back only those that occur in multiple documents. A shingle
is sent to its reducer once per shard, however many documents contain it.

Reducers identify a shingle by a truncated hash, called its cell. Shingles that collide in a cell
are overcounted, which can change their order but never drops any of them.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from clickmill.llm.words import (
    ASCII_LOWER,
    distinct,
    look_up,
    pack_uint32,
    find_run_boundaries,
    split_words,
    texts_to_bytes,
    slice_text_batches,
)
from clickmill.operators.skew import lookup_join
from clickmill.workspace import materialize

# An odd multiplier for combining hashes: 2^64 divided by the golden ratio.
MIXER = np.uint64(0x9E3779B97F4A7C15)

# Estimated per-document overhead in a shard, excluding the text.
_ROW_BYTES = 64

_TALLIES_DDL = "receiver int, sender int, cells binary, counts binary"
_SETS_DDL = (
    "doc_id long, n_shingles long, digest binary, shared array<long>, class_sizes array<int>,"
    " centrality double, content long"
)


@dataclass(frozen=True)
class SimilarityRules:
    """Shingling parameters and the Jaccard similarity threshold.

    Shingles are classified by document frequency: up to the first of ``class_limits`` they are
    indexed individually, up to the second in pairs, and so on.
    """

    shingle_words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (64, 4096)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)


def build_ordered_sets(
    docs: DataFrame, rules: SimilarityRules, shard_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, plus set details if it could have a match.

    Rows with enough shared shingles get a set ``digest``, the ``shared`` shingle hashes from rare to
    common, their ``class_sizes``, and ``centrality``: the set's mean log document frequency.
    """
    # Shard by content hash alone, so both passes assign a row to the same shard.
    content_hash = xxhash64("doc_id", "text").alias("content")
    rows = docs.select(col("doc_id").cast("long"), "text", content_hash)
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    bytes_by_hash = rows.groupBy("content").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
    )
    sizes = bytes_by_hash.selectExpr(
        "sum(total)", "sum(one)", "max(total - one)"
    ).first()
    total_shards, distinct_shards, duplicate_shards = (
        ceil((size or 0) / shard_bytes) for size in sizes
    )
    if duplicate_shards <= 1:
        return _in_shards(rows, rules, total_shards).drop("content")

    # Duplicates of one row would overflow its shard, so deduplicate and join the sets back.
    sets = materialize(_in_shards(materialize(rows.distinct()), rules, distinct_shards))
    join_key = array("doc_id", "content").alias("key")
    joined = lookup_join(
        materialize(rows.select(join_key)), sets.select(join_key, "*"), ["key"], "inner"
    )
    return joined.drop("key", "content")


def _in_shards(rows: DataFrame, rules: SimilarityRules, least_shards: int) -> DataFrame:
    num_shards = max(least_shards, rows.sparkSession.sparkContext.defaultParallelism)
    sharded = rows.withColumn("shard", pmod("content", lit(num_shards)).cast("int"))

    def count_frequencies(shard_rows: pa.Table) -> pa.Table:
        return _count_shard_frequencies(shard_rows, rules, num_shards)

    def order_by_frequency(shard_rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _order_shingles(shard_rows, global_counts, rules, num_shards)

    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_frequencies, _TALLIES_DDL
    )
    global_counts = partial_counts.groupBy("receiver").applyInArrow(
        _merge_shard_frequencies, _TALLIES_DDL
    )
    cogrouped = sharded.groupBy("shard").cogroup(global_counts.groupBy("receiver"))
    return cogrouped.applyInArrow(order_by_frequency, _SETS_DDL)


def build_shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each ``text``, in ascending order."""
    sets = []
    for batch in slice_text_batches(rows.to_batches()):
        words = split_words(batch["text"], ASCII_LOWER)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that one shorter than a shingle still fills a single window.
        padded = np.insert(
            hashes[words.codes], np.repeat(words.starts[1:], width - 1), 0
        )
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            windows += padded[offset : offset + len(windows)]
            windows *= MIXER
        starts = words.starts[:-1] + (width - 1) * np.arange(len(batch))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        sets += [
            distinct(windows[start : start + n]) for start, n in zip(starts, counts)
        ]
    return sets


def _hash_to_cells(shingles: np.ndarray, num_shards: int) -> np.ndarray:
    """Scale hashes down so the upper 32 bits identify a reducer and the lower 32 a cell in it."""
    return shingles // np.uint64(2**32 // num_shards + 1)


def _count_shard_frequencies(
    rows: pa.Table, rules: SimilarityRules, num_shards: int
) -> pa.Table:
    """Count each cell's document frequency within a shard, packed as one message per reducer."""
    cells = np.sort(
        _hash_to_cells(
            np.concatenate(build_shingle_sets(rows, rules.shingle_words)), num_shards
        )
    )
    boundaries = find_run_boundaries(cells)
    cells = cells[boundaries[:-1]]
    counts = np.diff(boundaries)
    return _pack_messages(rows["shard"][0].as_py(), cells >> 32, cells, counts)


def _merge_shard_frequencies(tallies: pa.Table) -> pa.Table:
    """Sum a reducer's partial counts and return to each shard its cell totals greater than one."""
    shard_ids, cells, counts = _unpack_messages(tallies)
    _, cell_idx = np.unique(cells, return_inverse=True)
    totals = np.bincount(cell_idx, counts)[cell_idx]
    is_shared = totals > 1
    return _pack_messages(
        tallies["receiver"][0].as_py(),
        shard_ids[is_shared],
        cells[is_shared],
        totals[is_shared],
    )


def _order_shingles(
    rows: pa.Table, global_counts: pa.Table, rules: SimilarityRules, num_shards: int
) -> pa.Table:
    reducer_ids, cells, totals = _unpack_messages(global_counts.sort_by("sender"))
    shared_cells, totals = reducer_ids.astype(np.uint64) << 32 | cells, np.append(
        totals, 1
    )

    def build_record(shingles: np.ndarray) -> dict:
        counts = totals[look_up(shared_cells, _hash_to_cells(shingles, num_shards))]
        shared_idx = np.flatnonzero(counts > 1)
        if len(shared_idx) < max(1, rules.least_overlap(len(shingles))):
            return {"n_shingles": len(shingles)}
        shared_idx = shared_idx[np.argsort(counts[shared_idx], kind="stable")]
        classes = np.searchsorted(rules.class_limits, counts[shared_idx])
        return {
            "n_shingles": len(shingles),
            "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
            "shared": shingles[shared_idx].view(np.int64),
            "class_sizes": np.bincount(classes).tolist(),
            "centrality": np.log(counts).mean(),
        }

    schema = pa.schema(
        {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "shared": pa.list_(pa.int64()),
            "class_sizes": pa.list_(pa.int32()),
            "centrality": pa.float64(),
        }
    )
    records = [
        build_record(shingles)
        for shingles in build_shingle_sets(rows, rules.shingle_words)
    ]
    sets = pa.Table.from_pylist(records, schema)
    return sets.add_column(0, "doc_id", rows["doc_id"]).append_column(
        "content", rows["content"]
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack cells and counts into one message for each run of equal ``receivers``.

    This is vectorised because in a large corpus nearly every cell goes to a different receiver.
    """
    boundaries = find_run_boundaries(receivers)
    return pa.table(
        {
            "receiver": receivers[boundaries[:-1]].astype(np.int32),
            "sender": np.full(len(boundaries) - 1, sender, np.int32),
            "cells": pack_uint32(cells, boundaries),
            "counts": pack_uint32(np.minimum(counts, 2**32 - 1), boundaries),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders, cells and counts."""
    cells, offsets = texts_to_bytes(messages["cells"].combine_chunks())
    counts, _ = texts_to_bytes(messages["counts"].combine_chunks())
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(offsets) // 4)
    return senders, cells.view("<u4"), counts.view("<u4")
