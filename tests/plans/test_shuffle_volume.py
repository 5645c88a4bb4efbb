"""Tests for the shuffle volume of warehouse loads with broadcast joins disabled."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from clickmill.plans.behaviour.sessions import summarise_sessions
from clickmill.plans.cleaning.clean import clean_batches
from clickmill.plans.warehouse import history, marts, staging
from clickmill.workspace import materialize
from tests.builders import BATCH_DATE, make_event, make_df, get_physical_plan, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NEXT_DAY = BATCH_DATE + timedelta(days=1)
EVENTS, URI_BYTES = 1000, 2000
TOTAL_URI_BYTES = EVENTS * URI_BYTES


@pytest.fixture
def wide_events() -> list[dict]:
    # The URIs are synthetic: random text that doesn't compress and dominates the row size.
    return [
        make_event(n, "7", f"s{n % 10}", uri=Random(n).randbytes(URI_BYTES // 2).hex())
        for n in range(EVENTS)
    ]


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[], int]:
    """Return a callable that sums the sizes of shuffle files written since fixture setup."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    # Java's File.length() returns 0 for a file that Spark has deleted since it was listed.
    return lambda: sum(
        disk_manager.getFile(file.name).length()
        for file in list_shuffle_files() - files_before
    )


def test_cleaning_shuffles_only_duplicated_events(spark, wide_events, shuffled_bytes):
    extra_events = [
        make_event(1, "7", "s1", uri="/"),
        make_event(2, None, "s2", uri="/"),
    ]
    cleaned_df = materialize(
        clean_batches(make_df(spark, wide_events + extra_events)).events
    )
    assert shuffled_bytes() < TOTAL_URI_BYTES / 5
    assert values(cleaned_df, "id") == sorted([2, *range(EVENTS)])
    assert values(cleaned_df.filter("uri = '/'"), "id") == [1, 2]


def test_staging_shuffles_only_duplicated_events(spark, wide_events, shuffled_bytes):
    extra_events = [make_event(n, "7", "s1", batch_date=NEXT_DAY) for n in (None, 1, 2)]
    staged_df = materialize(
        staging.stg_events(make_df(spark, wide_events + extra_events))
    )
    assert shuffled_bytes() < TOTAL_URI_BYTES / 5
    assert values(staged_df, "id", "batch_date") == [
        (n, BATCH_DATE) for n in range(EVENTS)
    ]


def test_fct_sessions_uses_one_shuffle(spark):
    event_types = ["product", "cart", "purchase", None, "product"]
    events = make_df(
        spark,
        [
            make_event(n, "7", f"s{n % 3}", event_type=event_types[n % 5])
            for n in range(200)
        ],
    )
    facts = marts.fct_sessions(materialize(staging.stg_events(events.union(events))))
    assert get_physical_plan(facts).count("Exchange") == 1
    summary = summarise_sessions(events)
    assert values(facts, *summary.columns) == values(summary, *summary.columns)


def test_initial_history_load_shuffles_each_event_once(
    spark, tmp_path, wide_events, shuffled_bytes
):
    table = history.get_event_history_table(spark, str(tmp_path))
    history.merge_deliveries(table, make_df(spark, wide_events + wide_events[:5]))
    assert shuffled_bytes() < 1.5 * TOTAL_URI_BYTES
    assert values(table.read(), "id") == list(range(EVENTS))


def test_merge_and_read_do_not_shuffle_unchanged_history(
    spark, tmp_path, wide_events, request
):
    table = history.get_event_history_table(spark, str(tmp_path))
    history.merge_deliveries(table, make_df(spark, wide_events))
    shuffled_bytes = request.getfixturevalue("shuffled_bytes")
    redelivered_events = [row | {"batch_date": NEXT_DAY} for row in wide_events[::50]]
    history.merge_deliveries(table, make_df(spark, redelivered_events))
    merged_df = materialize(table.read())
    assert shuffled_bytes() < TOTAL_URI_BYTES / 4
    assert values(merged_df, "id", "first_batch_date", "last_batch_date") == [
        (n, BATCH_DATE, BATCH_DATE if n % 50 else NEXT_DAY) for n in range(EVENTS)
    ]
