"""Tests for data profiling, domain validation and heavy hitter detection."""

import pytest
from pyspark.sql.functions import col

from clickmill.operators.profiling import (
    WriteProfile,
    count_nulls,
    null_profile,
    compute_table_metrics,
)
from clickmill.operators.sketches import find_heavy_hitters
from clickmill.operators.validation import count_domain_violations
from clickmill.sources.tables import read_table
from tests.builders import make_df, get_physical_plan, values
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    data = [("", float("nan")), (None, None), (None, 1.0)]
    return make_df(spark, data, "`dotted.text` string, number double")


def test_nan_and_empty_strings_are_not_counted_as_null(rows):
    assert tuple(count_nulls(rows).first()) == (3, {"dotted.text": 2, "number": 1})


def test_null_profile_scans_table_once(spark, sample_tables):
    profile = null_profile(read_table(spark, sample_tables, "web_events"))
    assert get_physical_plan(profile).count("FileScan") == 1


@pytest.mark.parametrize("kept", ["true", "number < 0"])
def test_write_profile_matches_table_metrics(rows, tmp_path, kept):
    df = rows.repartition(2).filter(kept)
    profile = WriteProfile(df)
    profile.rows.write.parquet(str(tmp_path / "table"))
    assert_same_rows(profile.metrics(), compute_table_metrics(df))


def test_counts_custom_rule_violations_including_nulls(spark):
    orders = make_df(spark, [("F", 3), ("?", 3), (None, 9)], "gender string, items int")
    rules = {"gender": col("gender").isin("F", "M"), "items": col("items") > 5}
    assert values(
        count_domain_violations(orders, rules), "column_name", "value", "row_count"
    ) == [
        ("gender", None, 1),
        ("gender", "?", 1),
        ("items", "3", 2),
    ]


def test_heavy_hitter_threshold_is_inclusive(spark):
    texts = ["at"] * 10 + ["below"] * 9 + [None] * 30 + [f"rare{n}" for n in range(51)]
    heavy_hitters = find_heavy_hitters(
        make_df(spark, [(t,) for t in texts], "x string"), ["x"], one_in=10
    )
    assert values(heavy_hitters, "value", "row_count", "total_rows") == [
        ("at", 10, 100)
    ]
