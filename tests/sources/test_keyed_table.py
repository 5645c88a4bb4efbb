"""Tests for KeyedTable upserts, versioning and interrupted writes."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from clickmill.sources.keyed_table import KeyedTable
from tests.builders import list_parquet_files, make_df, get_physical_plan, values

SCHEMA = "key long, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    table.upsert(make_df(spark, [(None, "old"), (1, "old"), (2, "old")], SCHEMA))
    return table


def content(df) -> dict:
    pairs = values(df, "key", "value")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_upsert_writes_only_changed_rows(spark, table, tmp_path, as_on_a_cluster):
    files_before = list_parquet_files(tmp_path)
    table.upsert(make_df(spark, [(None, "new"), (3, "new")], SCHEMA))
    assert content(table.read()) == {None: "new", 1: "old", 2: "old", 3: "new"}
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path) - files_before)
        ).count()
        == 2
    )


def test_read_returns_latest_upsert_before_and_after_compaction(spark, table, tmp_path):
    for version in range(1, 5):
        table.upsert(make_df(spark, [(1, f"v{version}")], SCHEMA))
        assert content(table.read()) == {None: "old", 1: f"v{version}", 2: "old"}
    superseded = [
        folder.removeprefix(f"{tmp_path}/") for folder in table.superseded_folders()
    ]
    assert superseded == [
        "snapshot/version=0",
        *(f"changes/version={n}" for n in (1, 2, 3)),
    ]
    assert content(table.read(before=3))[1] == "v2"


def test_replayed_version_overwrites_previous_attempt(spark, table):
    table.upsert(make_df(spark, [(3, "first try")], SCHEMA), version=1)
    table.upsert(make_df(spark, [(4, "replay")], SCHEMA), version=1)
    assert values(table.read(), "key") == [None, 1, 2, 4]


def test_interrupted_write_is_not_committed(spark, table):
    failing_df = spark.range(2).select(
        col("id").alias("key"), raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.upsert(failing_df)
    assert table.version() == 0
    table.upsert(make_df(spark, [(1, "new")], SCHEMA))
    assert content(table.read()) == {None: "old", 1: "new", 2: "old"}


def test_lookup_pushes_down_key_range_filter(spark, table):
    matched_df = table.matching(
        make_df(spark, [(2, "x"), (2, "y"), (7, "x"), (None, "x")], SCHEMA)
    )
    assert values(matched_df, "key") == [None, 2]
    assert "GreaterThanOrEqual(key,2)" in get_physical_plan(matched_df)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_lookup_skips_files_between_distant_keys(
    spark, tmp_path, as_on_a_cluster, kind
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    df = spark.range(1000, 2000).select(
        col("id").cast(kind).alias("key"), lit("old").alias("value")
    )
    table.replace(df)
    updates = df.filter("key IN (1001, 1998)").withColumn("value", lit("new"))
    matched_df = table.matching(updates)
    scanned_files = [file for file in matched_df.inputFiles() if "snapshot" in file]
    assert (matched_df.count(), len(scanned_files), len(table.read().inputFiles())) == (
        2,
        2,
        8,
    )
    table.upsert(updates)
    assert values(table.read().groupBy("value").count(), "value", "count") == [
        ("new", 2),
        ("old", 998),
    ]


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, [(key, "old") for key in range(100)], SCHEMA))
    snapshot_files = list_parquet_files(tmp_path / "snapshot")
    for version in range(1, 18):
        table.upsert(make_df(spark, [(version % 2, f"v{version}")], SCHEMA))
    assert content(table.read()) == dict.fromkeys(range(100), "old") | {
        0: "v16",
        1: "v17",
    }
    assert list_parquet_files(tmp_path / "snapshot") == snapshot_files
    assert table.superseded_folders() == [
        f"{tmp_path}/changes/version={n}" for n in range(1, 17)
    ]


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert KeyedTable(spark, str(tmp_path), ["key"], SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()
