"""Session-level timelines, summaries and size percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.id_masks import id_block, id_bitmask, count_bitmask_ids
from clickmill.functions.times import seconds_between
from clickmill.functions.values import first_non_null_by, is_event
from clickmill.operators.frames import explode_records
from clickmill.operators.ordering import max_before, scan_groups, sum_before
from clickmill.operators.sketches import QUANTILE_SKETCH_SIZE, merge_group_key
from clickmill.workspace import materialize

TIMELINE_ORDER = ("sequence_number", "id", "created_at", "user_id", "event_type", "uri")

# Maps each count column in the session summary to the event type it counts.
COUNTED_TYPES = {"product_views": "product", "carts": "cart", "purchases": "purchase"}


def timelines(events: DataFrame) -> DataFrame:
    """Return each event with its session ``position`` and the seconds since the previous event."""
    ranked = scan_groups(
        events.filter(all_not_null("session_id")).select("session_id", *TIMELINE_ORDER),
        ["session_id"],
        TIMELINE_ORDER,
        earlier=sum_before(lit(1)),
        # These are the leading sort keys, so their max over preceding rows is equivalent to lag().
        previous=max_before(struct(*TIMELINE_ORDER[:3])),
    )
    return ranked.select(
        "session_id",
        (col("earlier") + 1).alias("position"),
        *TIMELINE_ORDER,
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )


def get_session_timeline(events: DataFrame, session_id: str) -> DataFrame:
    """Return the ordered timeline of one session, scanning the table only once."""
    session_events = events.filter(col("session_id") == session_id).select(
        "session_id", *TIMELINE_ORDER
    )
    return timelines(materialize(session_events)).orderBy("position")


def summarise_sessions(events: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Return one row per session with its attributes, time range and distinct event counts.

    The user, source and landing page are each the first non-null value by sequence number.
    Set ``unique_ids`` only if event ids are known to be unique; a single shuffle then suffices.
    """
    session_events = events.filter(all_not_null("session_id"))
    nulls_last_order = (all_null("sequence_number"), "sequence_number")
    by_session = session_events.groupBy("session_id")
    attribute_aggs = (
        first_non_null_by("user_id", *nulls_last_order).alias("user_id"),
        first_non_null_by("traffic_source", *nulls_last_order).alias("traffic_source"),
        first_non_null_by("uri", *nulls_last_order).alias("landing_uri"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
    )
    conditions = {"events": lit(True)} | {
        name: is_event(event_type) for name, event_type in COUNTED_TYPES.items()
    }
    if unique_ids:
        count_aggs = (
            count_if(all_not_null("id") & cond).alias(name)
            for name, cond in conditions.items()
        )
        return by_session.agg(*attribute_aggs, *count_aggs)
    # Distinct counts can shuffle one row per event, so aggregate the wide string columns separately.
    counts = (
        session_events.groupBy("session_id", id_block("id"))
        .agg(*(id_bitmask("id", cond).alias(name) for name, cond in conditions.items()))
        .groupBy("session_id")
        .agg(*(count_bitmask_ids(name).alias(name) for name in conditions))
    )
    return by_session.agg(*attribute_aggs).join(counts, "session_id")


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of events and seconds per session, for anonymous and identified sessions.

    Each result is an observed value, with a rank error of at most about 0.1%.
    """
    session_sizes = (
        events.filter(all_not_null("session_id", "created_at"))
        .groupBy("session_id", id_block("id"))
        .agg(
            bool_or(all_not_null("user_id")).alias("identified"),
            id_bitmask("id").alias("ids"),
            F.min("created_at").alias("start"),
            F.max("created_at").alias("end"),
        )
        .groupBy("session_id")
        .agg(
            bool_or("identified").alias("identified"),
            count_bitmask_ids("ids").cast("double").alias("events"),
            seconds_between(F.min("start"), F.max("end")).alias("seconds"),
        )
    )
    percentile_records = explode_records(
        {
            "percentile": percentile,
            "sessions": kll_sketch_get_n_double("sketch"),
            "value": kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        }
        for percentile in percentiles
    )
    return (
        session_sizes.unpivot("identified", ["events", "seconds"], "measure", "value")
        .groupBy("identified", "measure", merge_group_key())
        .agg(kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("identified", "measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("identified", "measure", percentile_records)
    )
