"""Tests that KeyFilter preserves all rows and has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col

from clickmill.operators import key_filter
from clickmill.operators.dedupe import dedupe_by_key, resolve_duplicate_keys
from clickmill.operators.key_filter import KeyFilter
from tests.builders import make_df, values


def test_splits_rows_by_key_membership(spark):
    members = make_df(
        spark, [(1, "a"), (2, None), (None, None)], "id long, user string"
    )
    non_members = make_df(spark, [(1, None), (2, "a"), (None, "a")], members.schema)
    candidates, unmatched = KeyFilter(members, members.columns).split(
        members.union(non_members)
    )
    assert values(candidates, "id", "user") == values(members, "id", "user")
    assert values(unmatched, "id", "user") == values(non_members, "id", "user")


def test_all_rows_are_candidates_when_key_types_differ(spark):
    df = spark.range(5).select(col("id").cast("int"))
    candidates, unmatched = KeyFilter(spark.range(3), ["id"]).split(df)
    assert (candidates.count(), unmatched.count()) == (5, 0)


@pytest.mark.parametrize("index_bits", [1, key_filter.WORD_INDEX_BITS])
def test_deduplication_is_exact_even_with_saturated_filter(
    spark, monkeypatch, index_bits
):
    monkeypatch.setattr(key_filter, "WORD_INDEX_BITS", index_bits)
    pairs = [(n % 700, -n) for n in range(1000)] + [(None, 1), (None, None)]
    df = make_df(spark, pairs, "id long, value long")
    resolved = resolve_duplicate_keys(
        df, ["id"], lambda candidates: dedupe_by_key(candidates, ["id"])
    )
    assert values(resolved, "id", "value") == values(
        dedupe_by_key(df, ["id"]), "id", "value"
    )
