"""Integration tests for the corpus queries and pipeline on the sample tables."""

import re

import pytest
from pyspark.sql.functions import count

import corpus_pipeline
from clickmill.llm import queries, sql
from clickmill.llm.__main__ import main
from clickmill.sources.tables import read_table
from clickmill.workspace import materialize
from tests.builders import make_df, values
from tests.comparison import assert_matches_sql, collect_spark_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.llm.test_jaccard import RESULT_COLUMNS, cluster_brute_force
from tests.test_lost_executors import delete_half_of_shuffle_outputs


@pytest.fixture
def docs(spark, sample_tables):
    return read_table(spark, sample_tables, "documents")


@pytest.mark.parametrize(
    "query, statement, learned",
    [
        (queries.quality_verdicts, sql.BASE_STATISTICS, "kept distance"),
        (
            queries.url_verdicts,
            sql.FITTING_URL_RULES,
            "verdict log_ratio block_probability",
        ),
        (queries.licence_labels, sql.LICENCE_NAMES, "labels score"),
    ],
    ids=["quality", "urls", "licences"],
)
def test_exact_columns_match_reference_sql(
    spark, sample_tables, query, statement, learned
):
    assert_matches_sql(
        query(spark, sample_tables).drop(*learned.split()), sample_tables, statement
    )


def test_near_duplicates_match_brute_force(spark, sample_tables, docs):
    texts = [text for _, text in values(docs, "doc_id", "text")]
    result_df = queries.near_duplicate_documents(spark, sample_tables)
    assert values(result_df, *RESULT_COLUMNS) == cluster_brute_force(texts)


def test_toxicity_on_held_out_labels(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_query_runs_from_cli(spark, sample_tables, tmp_path):
    main(
        [
            "chat_examples",
            "--input",
            sample_tables,
            "--save",
            str(tmp_path / "examples"),
        ]
    )
    replies_df = read_table(spark, sample_tables, "conversations").filter(
        "role = 'assistant'"
    )
    examples_df = spark.read.parquet(str(tmp_path / "examples"))
    assert examples_df.filter("trainable").count() == replies_df.count()


def get_stage_results(spark, docs, data_dir: str = "") -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_produces_expected_output(spark, sample_tables, docs):
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = get_stage_results(
        spark, docs, sample_tables
    )

    labels_df = read_table(spark, sample_tables, "labels").join(
        filtered_df, "doc_id", "left"
    )
    retention_rates = dict(
        labels_df.groupBy("quality").agg(count("text") / count("*")).collect()
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.05

    ids, texts = zip(*values(filtered_df, "doc_id", "text"))
    assert values(deduped_df, "doc_id") == [
        ids[n] for n, _, component_id in cluster_brute_force(texts) if n == component_id
    ]

    unredacted = values(deduped_df, "doc_id", "text")
    expected = [
        (n, re.sub(r'(token = ")\w+', r"\1[REDACTED]", text)) for n, text in unredacted
    ]
    assert values(redacted_df, "doc_id", "text") == expected != unredacted
    assert redacted_df.filter("n_chars != length(text)").isEmpty()

    assert (
        mixed_df.subtract(redacted_df).isEmpty()
        and mixed_df.distinct().count() < mixed_df.count()
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(mixed_df, "doc_id")


def test_each_stage_handles_edge_case_rows(spark, docs):
    valid_rows = [tuple(row) for row in docs.orderBy("doc_id").take(40)]
    edge_cases = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*valid_rows * 2, *edge_cases, (None, *valid_rows[0][1:]), (None,) * 5]
    conflicting_columns = (
        "kept",
        "findings",
        "copy",
        "ids",
        "_salt",
        "_place",
        "_own0",
        "a.b",
    )
    input_df = add_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), *conflicting_columns
    )
    results = [
        materialize(stage(spark, input_df, "")) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])

    filtered_ids, deduped_ids, redacted_ids, mixed_ids = (
        values(result, "doc_id") for result in results[:-1]
    )
    assert (
        filtered_ids[::2] == filtered_ids[1::2]
        and len(filtered_ids) > 40
        and filtered_ids[0] >= 0
    )
    assert deduped_ids == sorted(set(deduped_ids)) and deduped_ids[
        : len(edge_cases)
    ] == list(range(-len(edge_cases), 0))
    assert (
        redacted_ids
        == values(input_df, "doc_id")
        == values(results[-1].filter("piece = 0"), "doc_id")
    )
    assert mixed_ids and results[3].subtract(input_df).isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).isEmpty()


@pytest.mark.parametrize("query", [queries.mixed_documents, queries.packed_pieces])
def test_results_are_unchanged_after_executor_loss(
    spark, sample_tables, query, as_on_a_cluster
):
    shuffled_df = query(spark, sample_tables).repartition("doc_id")
    expected = collect_spark_rows(shuffled_df)
    delete_half_of_shuffle_outputs(spark)
    assert collect_spark_rows(shuffled_df) == expected
