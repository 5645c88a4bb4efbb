"""Detect hot keys and salt them to avoid skewed joins.

A crawler session, a trade account or a null key can account for a large share of all rows. Spark's
adaptive skew join optimization does not apply when a join directly precedes or follows an
aggregation on the same key, which is the usual case here, so keys are salted explicitly.
"""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Each split of a hot bucket is a quarter of the average partition size, so that a few splits
# hashing to the same partition do not cause skew.
PIECES_PER_PARTITION = 4

# Keys are counted in hash buckets. With this many, replicating the infrequent keys that collide
# with a hot key grows a lookup table by at most about 1/64.
BUCKETS_PER_PARTITION = 256

SALT = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is exact for a stored table and ignores filters."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    return _get_sql_conf(df).numShufflePartitions()


def _get_sql_conf(df: DataFrame) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which resolves units and fallback settings."""
    return df.sparkSession._jsparkSession.sessionState().conf()


class KeyDistribution:
    """The distribution of a table's rows over ``keys``, computed lazily and cached.

    If per-key row counts are already available, pass that table with its count column as
    ``weight``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str | None = None):
        self.keys = list(keys)
        self._rows, self._weight = df, weight
        self._partitions = get_shuffle_partitions(df)

    @cached_property
    def _loads(self) -> dict[int | None, int]:
        """Row counts of the largest hash buckets, with the grand total under the key None.

        This takes one pass over the key columns. The data shuffled per task and collected to the
        driver is bounded by the number of shuffle partitions, regardless of input size.
        """
        return dict(
            self._rows.withColumn("_bucket", self._bucket())
            .rollup("_bucket")
            .agg(F.sum(self._weight or lit(1)).alias("load"))
            .filter(col("load") > 0)
            .orderBy(desc("load"))
            .take(self._partitions * PIECES_PER_PARTITION + 1)
        )

    @property
    def pieces(self) -> dict[int, int]:
        """The number of splits (salt values) for each hot bucket."""
        rows_per_split = self._loads.get(None, 0) / (
            self._partitions * PIECES_PER_PARTITION
        )
        return {
            bucket: ceil(row_count / rows_per_split)
            for bucket, row_count in self._loads.items()
            if bucket is not None and row_count > rows_per_split
        }

    @property
    def hot_rows(self) -> int:
        """The number of rows in hot buckets."""
        return sum(self._loads[bucket] for bucket in self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate for whether the row's key falls in a hot bucket. Never null."""
        return self._bucket().isin(list(self.pieces))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        bound: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``df.join(lookup, keys, how)`` without sending all of a hot key's rows to one task.

        The lookup is broadcast if it is small enough. Spark cannot estimate the size of a lookup
        produced by a join, so ``bound`` can supply a stored table as an upper bound on its size.

        Otherwise, hot keys are salted and their lookup rows are replicated once per salt. The salt
        is derived from the partition id, so it separates even identical rows and is stable across
        task retries.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup join cannot be of type {how!r}")
        if df.select(*self.keys).dtypes != lookup.select(*self.keys).dtypes:
            raise TypeError(
                f"{self.keys} must have the same types on both sides to hash alike"
            )
        if fits_broadcast(lookup if bound is None else bound):
            return df.join(broadcast(lookup), self.keys, how)
        if not self.pieces:
            return df.join(lookup, self.keys, how)
        joined = self.salted(df).join(self.repeated(lookup), [*self.keys, SALT], how)
        return joined.drop(SALT)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that distributes each hot key's rows across its splits."""
        return df.withColumn(SALT, spark_partition_id() % self._piece_count())

    def repeated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup`` once per possible ``SALT`` value of its key."""
        return lookup.withColumn(
            SALT, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        if not self.pieces:
            return lit(1)
        entries = ", ".join(
            f"{bucket}, {count}" for bucket, count in self.pieces.items()
        )
        return when(self.is_hot(), expr(f"map({entries})")[self._bucket()]).otherwise(1)

    def _bucket(self) -> Column:
        num_buckets = self._partitions * BUCKETS_PER_PARTITION
        return pmod(xxhash64(*self.keys), lit(num_buckets)).cast("int")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``KeyDistribution.join`` using the key distribution of ``df``.

    ``df`` may be evaluated twice, so it should be a plain table scan.
    """
    return KeyDistribution(df, keys).join(df, lookup, how)
