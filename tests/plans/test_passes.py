"""Tests for the number of event scans, joins and shuffles with broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrame

from clickmill.plans.behaviour.journeys import count_event_type_transitions
from clickmill.plans.cleaning.clean import CleaningRules, clean_batches
from clickmill.sources.tables import read_table
from tests.builders import make_event, make_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def events(spark, awkward_tables) -> DataFrame:
    return read_table(spark, awkward_tables, "web_events")


def test_guarded_cleaning_uses_one_anti_join(events):
    cleaned_df = clean_batches(events, CleaningRules(mixed="drop_session")).events
    assert get_final_plan(cleaned_df).count("LeftAnti") == 1


def test_event_type_transitions_scan_events_once(events):
    assert get_final_plan(count_event_type_transitions(events)).count("FileScan") == 1


def test_backfill_deduplicates_and_repartitions_by_day_in_one_shuffle(spark):
    events = make_df(spark, [make_event(n, None, f"s{n % 100}") for n in range(2000)])
    plan = get_final_plan(clean_batches(events, by_day=True).events)
    event_shuffles = re.findall(
        r"Exchange hashpartitioning\((?:id#|batch_date#\d+, _piece)", plan
    )
    assert len(event_shuffles) == 1 and "_piece" in event_shuffles[0]
