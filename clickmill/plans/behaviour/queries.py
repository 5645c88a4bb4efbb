"""Behaviour reports that run on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.behaviour import audience, journeys, sessions
from clickmill.plans.period import FIRST_EVENT_DAY, LAST_DAY
from clickmill.sources.tables import read_table
from clickmill.workspace import new_scratch_path


def session_timeline(
    spark: SparkSession, data_dir: str, session_id: str | None = None
) -> DataFrame:
    """Return events with their positions and time gaps, for all sessions or just ``session_id``."""
    events = read_table(spark, data_dir, "web_events")
    if session_id is None:
        return sessions.timelines(events)
    return sessions.get_session_timeline(events, session_id)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, source, landing page, start and end times, and event counts."""
    return sessions.summarise_sessions(read_table(spark, data_dir, "web_events"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event count and duration percentiles for anonymous and identified sessions."""
    return sessions.estimate_session_quantiles(
        read_table(spark, data_dir, "web_events")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product view, cart and purchase funnel by traffic source and visitor type."""
    return journeys.compute_funnel(read_table(spark, data_dir, "web_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between page types, including exits."""
    return journeys.count_event_type_transitions(
        read_table(spark, data_dir, "web_events")
    )


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's probability of leading to a purchase, based on observed transitions."""
    return journeys.compute_reach_probability(read_table(spark, data_dir, "web_events"))


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_EVENT_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the identified users active on each day and in the trailing 7 and 28 days."""
    return audience.active_users(
        read_table(spark, data_dir, "web_events"), first_day, last_day
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of identified users."""
    return audience.compute_cohort_retention(read_table(spark, data_dir, "web_events"))


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write daily audience sketches and roll them up into daily, weekly and monthly estimates."""
    table_path = f"{output_root or new_scratch_path(spark, 'audience')}/daily_audience"
    audience.store_daily_summaries(
        read_table(spark, data_dir, "web_events"), table_path
    )
    return audience.roll_up_summaries(spark, table_path)
