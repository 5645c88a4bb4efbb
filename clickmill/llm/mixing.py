"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's repetition rate is its target output size divided by its input size. Each document's copy
count is sampled from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash
of its id. Sampling needs no coordination between documents and is deterministic across reruns and
task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    pi,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.columns import restore_columns, alias_columns_by_position
from clickmill.operators.skew import KeyDistribution, get_shuffle_partitions
from clickmill.workspace import materialize

# Maximum number of copies of a document generated in a single block.
COPIES_PER_BLOCK = 256


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    The PMF is summed over eight standard deviations on either side of the mean. Terms are computed
    in log space to avoid underflow for large means.
    """
    half_width = 8 * sqrt(mean) + 12
    low = when(mean - half_width > 20, floor(mean - half_width)).otherwise(0)
    stirling = low * log(low) - low + log(2 * pi() * low) / 2 + 1 / (12 * low)
    first_log_term = when(low > 0, low * log(mean) - stirling).otherwise(0.0) - mean

    def make_state(log_term: Column, cdf: Column, quantile: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("below"), quantile.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        increment = (cdf <= probability).cast("long")
        return make_state(
            acc["log_term"] + log(mean / (k + 1)), cdf, acc["count"] + increment
        )

    counts = sequence(low, ceil(mean + half_width))
    final_state = aggregate(
        counts, make_state(first_log_term, lit(0.0), low), update_state
    )
    return when(mean > 0, final_state["count"]).otherwise(0)


def compute_repetition_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute the ``documents`` count, ``target_weight`` and repetition ``rate`` per ``source``."""
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights not negative"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        weight_cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sources = materialize(
        docs.groupBy("source")
        .agg(count("*").alias("documents"), F.sum(greatest(size, lit(1))).alias("size"))
        .withColumn("weight", weight)
    )
    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * (float(epochs) * (total_size or 0)) / col("size")
    return sources.select(
        "source", "documents", share.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share and randomize the row order.

    Shares are fractions of the total ``size``, which defaults to the character length of ``text``.
    They are proportional to the ``weights`` of the sources present, with unlisted sources weighted
    zero. If ``weights`` is None, they are proportional to each source's size raised to the power
    1 / ``temperature``. The expected output size is ``epochs`` times the input size.

    Returns all input columns. If ``annotate`` is set, also adds ``target_weight``, ``rate``,
    ``copy`` (zero-based) and ``shuffle_key``, replacing any existing columns with those names. Rows
    are sorted by the shuffle key, both within and across partitions.

    A null source is treated as a separate source. Empty or null text has size 1. Rows with a null
    ``doc_id`` are sampled by a hash of their text. Duplicate rows get the same copy count and are
    adjacent in the output, unless there are enough of them to be salted by input partition. Empty
    input produces empty output.
    """
    size = length("text") if size is None else size
    rates = compute_repetition_rates(docs, size, weights, temperature, epochs)
    # Wrap the join key in an array to make it null-safe: arrays containing null compare equal.
    source_key = array("source").alias("source")
    doc_key = coalesce(col("doc_id").cast("string"), "text")
    doc_hash = xxhash64(lit(seed), doc_key).alias("draw")
    salted_docs = _add_skew_salt(
        docs.select(*alias_columns_by_position(docs), source_key, doc_hash)
    )
    keyed_rates = rates.withColumn("source", source_key)
    with_rates = KeyDistribution(keyed_rates, ["source"], "documents").join(
        salted_docs, keyed_rates, "inner"
    )

    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    sampled = with_rates.withColumn(
        "copies", explode(array(poisson_quantile(uniform, col("rate"))))
    )
    last_copy = col("copies") - 1
    blocks = sampled.filter(last_copy >= 0).withColumn(
        "block",
        explode(sequence(lit(0).cast("long"), last_copy, lit(COPIES_PER_BLOCK))),
    )
    n_partitions = get_shuffle_partitions(docs)
    if not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty():
        # Repartition so that a small, heavily weighted source is not replicated by a single task.
        blocks = blocks.repartition(n_partitions, "draw", "block", "lane")
    copy_indices = sequence(
        "block", least(col("block") + COPIES_PER_BLOCK - 1, last_copy)
    )
    replicated = blocks.withColumn("copy", explode(copy_indices)).withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("draw", "copy", "lane"), 1)
    )

    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    annotation_cols = (
        ["target_weight", "rate", "copy", "shuffle_key"] if annotate else []
    )
    partition_id = shiftright(shiftright("shuffle_key", 31) * n_partitions, 32).cast(
        "int"
    )
    shuffled = replicated.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    return shuffled.select(*restore_columns(docs, annotation_cols))


def _add_skew_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, that splits hot ``draw`` keys and is null for all other rows.

    The salt is the row's input partition id, which is stable across task retries.
    """
    hot_keys = materialize(
        df.groupBy("draw").count().filter(col("count") > COPIES_PER_BLOCK)
    )
    if hot_keys.isEmpty():
        return df.withColumn("lane", lit(None).cast("int"))
    salted = df.withColumn("lane", spark_partition_id())
    with_counts = KeyDistribution(hot_keys, ["draw"], "count").join(salted, hot_keys)
    return with_counts.withColumn("lane", when(isnotnull("count"), col("lane"))).drop(
        "count"
    )
