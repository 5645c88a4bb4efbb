"""Tests that deduplication is deterministic regardless of input partitioning."""

import pytest

from clickmill.operators.dedupe import dedupe_by_key
from tests.builders import make_df, get_physical_plan, values

ROWS = [
    (1, "b", 1),
    (1, "a", 9),
    (1, "a", 2),
    (2, "a", 1),
    (2, None, 5),
    (None, "z", 1),
] * 2
SCHEMA = "key int, text string, number int"


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_smallest_row_per_key_with_nulls_first(spark, partitions):
    deduped = dedupe_by_key(
        make_df(spark, ROWS, SCHEMA).repartition(partitions), ["key"]
    )
    assert values(deduped, "key", "text", "number") == [
        (None, "z", 1),
        (1, "a", 2),
        (2, None, 5),
    ]


def test_deduplicates_on_all_columns(spark):
    assert (
        dedupe_by_key(make_df(spark, ROWS, SCHEMA), ["key", "text", "number"]).count()
        == 6
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(dedupe_by_key(make_df(spark, ROWS, SCHEMA), ["key"]))
    before_shuffle = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle
