"""Tests that Poisson resampling meets target weights, is reproducible and shuffles its output."""

from collections import Counter
from itertools import accumulate
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from clickmill.llm.mixing import mix_sources, poisson_quantile
from tests.builders import make_df, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    add_conflicting_columns,
)


@pytest.fixture
def docs(spark):
    """Return documents from three sources of 90,000, 10,000 and 40 characters."""
    source = expr("CASE WHEN id < 9000 THEN 'large' WHEN id = 9500 THEN 'tiny' END")
    text = expr(
        "repeat('x', CASE WHEN id < 9000 THEN 10 WHEN id = 9500 THEN 40 ELSE 20 END)"
    )
    return spark.range(9501).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def test_poisson_quantile_matches_reference(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            exp(k * log(mean) - mean - lgamma(k + 1)) for k in range(int(2 * mean) + 50)
        )
        return sum(cdf <= probability for cdf in accumulate(pmf))

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.37, 0.9, 0.9999)
        for mean in (0.01, 1.0, 7.5, 140.0, 5e3)
    ]
    cases_df = make_df(spark, [(0.0, 0.0), *cases], "p double, mean double")
    result_df = cases_df.withColumn("k", poisson_quantile(col("p"), col("mean")))
    assert values(result_df, "p", "mean", "k") == [
        (0, 0, 0),
        *((*c, compute_quantile(*c)) for c in cases),
    ]


def test_output_matches_target_weights_and_is_globally_shuffled(docs, as_on_a_cluster):
    mixed_df = mix_sources(
        docs, {"large": 2, None: 5, "tiny": 3, "absent": 9}, epochs=4
    )
    rows = mixed_df.collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(row.text)
    assert sizes == pytest.approx(
        {"large": 80_000, None: 200_000, "tiny": 120_000}, rel=0.05
    )
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.03

    copy_counts = np.bincount([row.doc_id for row in rows])[:9000]
    assert copy_counts.var() == pytest.approx(copy_counts.mean(), rel=0.08)
    assert has_no_python_udfs(mixed_df)


def test_temperature_flattens_weights(docs):
    mixed_df = mix_sources(docs.filter("doc_id < 9500"), temperature=2)
    assert set(values(mixed_df, "source", "target_weight")) == {
        ("large", 0.75),
        (None, 0.25),
    }


def test_result_depends_on_seed_but_not_partitioning(docs):
    def collect_mixed(df, seed: int) -> list:
        return mix_sources(df, seed=seed, annotate=False).collect()

    assert (
        collect_mixed(docs, 1)
        == collect_mixed(docs.repartition(3), 1)
        != collect_mixed(docs, 2)
    )


def test_hot_key_is_spread_across_partitions_without_reordering_other_rows(
    spark, docs, as_on_a_cluster
):
    hot_key_df = spark.range(5000, numPartitions=40).selectExpr("-1L", "'x'", "'flood'")
    weights, size = {"large": 9, "flood": 5}, lit(1)
    mixed_df = mix_sources(docs.union(hot_key_df), weights, epochs=2, size=size)
    partition_counts = Counter(
        values(mixed_df.withColumn("task", spark_partition_id()), "source", "task")
    )
    hot_key_counts = [
        count for (source, _), count in partition_counts.items() if source == "flood"
    ]
    assert (
        sum(hot_key_counts) % 5000 == 0
        and len(hot_key_counts) == 8
        and max(hot_key_counts) < 5000
    )

    repartitioned_df = docs.repartition(3).union(hot_key_df.coalesce(7))
    remixed_df = mix_sources(repartitioned_df, weights, epochs=2, size=size)
    assert (
        remixed_df.filter("doc_id >= 0").collect()
        == mixed_df.filter("doc_id >= 0").collect()
    )


def test_mixes_edge_case_rows(spark):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = add_conflicting_columns(
        make_df(spark, rows * 2, DOCUMENT_SCHEMA),
        "draw",
        "copies",
        "lane",
        "a.b",
        "rate",
    )
    mixed_df = mix_sources(input_df, epochs=30)
    assert mixed_df.columns == [
        *input_df.columns[:-1],
        "target_weight",
        "rate",
        "copy",
        "shuffle_key",
    ]
    copy_counts = Counter(values(mixed_df, "doc_id", "text", "draw", "rate"))
    assert set(copy_counts) == {(*row[:2], "mine", 30) for row in rows}
    assert all(count % 2 == 0 for count in copy_counts.values())
    assert (
        mix_sources(input_df, {"unknown": 1}).isEmpty()
        and mix_sources(documents(spark, [])).isEmpty()
    )
