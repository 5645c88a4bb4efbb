"""Session path analysis: funnels, page transitions and conversion probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from clickmill.functions.conditions import all_not_null
from clickmill.functions.values import first_non_null_by, is_event, strip_query_string
from clickmill.operators.ordering import with_lead
from clickmill.operators.skew import SALT, KeyDistribution, lookup_join
from clickmill.schemas import EVENT_TYPES, TRAFFIC_SOURCES
from clickmill.workspace import materialize, scratch_scope

PURCHASE_PAGE = "/purchase"


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each funnel step (product, cart, purchase) by source and visitor type.

    Steps must have strictly increasing sequence numbers but need not be consecutive. Only events
    with an allowed traffic source are included. A session is attributed to the source of its first
    such event, and is identified if any of them has a user id.
    """
    seq_num = col("sequence_number")
    valid_events = events.filter(
        all_not_null("session_id", "sequence_number")
        & col("traffic_source").isin(*TRAFFIC_SOURCES)
    )
    sessions = materialize(
        valid_events.groupBy("session_id").agg(
            first_non_null_by("traffic_source", seq_num).alias("traffic_source"),
            bool_or(all_not_null("user_id")).alias("identified"),
            F.min(when(is_event("product"), seq_num)).alias("first_view"),
            F.max(when(is_event("cart"), seq_num)).alias("last_cart"),
            F.max(when(is_event("purchase"), seq_num)).alias("last_purchase"),
            count_if(is_event("cart")).alias("carts"),
        )
    )
    segment_cols = ["traffic_source", "identified"]
    step_counts = sessions.groupBy(*segment_cols).agg(
        count("*").alias("sessions"),
        count("first_view").alias("viewed"),
        count_if(col("last_cart") > col("first_view")).alias("carted"),
    )

    # A session converts if it has a cart event between its first view and last purchase.
    cart_events = valid_events.filter(is_event("cart")).select("session_id", seq_num)
    purchase_sessions = sessions.filter(col("first_view") < col("last_purchase"))
    conversions = (
        KeyDistribution(sessions, ["session_id"], "carts")
        .join(cart_events, purchase_sessions, "inner")
        .filter((col("first_view") < seq_num) & (seq_num < col("last_purchase")))
        .groupBy(*segment_cols)
        .agg(count_distinct("session_id").alias("purchased"))
    )
    return (
        step_counts.join(conversions, segment_cols, "left")
        .fillna(0, ["purchased"])
        .withColumn("conversion", col("purchased") / col("sessions"))
    )


def count_transitions(events: DataFrame, state: Column) -> DataFrame:
    """Count transitions (``moves``) per ``origin`` and ``target``; a null target means an exit.

    Each sequence number in a session is one step. If its rows disagree on ``state``, the minimum
    is used. A step transitions to the session's next higher sequence number, even across a gap.
    """
    steps = (
        events.filter(all_not_null("session_id", "sequence_number") & state.isNotNull())
        .groupBy("session_id", "sequence_number")
        .agg(F.min(state).alias("origin"))
    )
    transitions = with_lead(steps, "session_id", "sequence_number", "origin", "target")
    return transitions.groupBy("origin", "target").agg(count("*").alias("moves"))


def count_event_type_transitions(events: DataFrame) -> DataFrame:
    """Return the count and share of transitions between event types, including exits."""
    transitions = count_transitions(
        events.filter(col("event_type").isin(*EVENT_TYPES)), col("event_type")
    )
    return transitions.select(
        col("origin").alias("from_type"),
        coalesce("target", lit("exit")).alias("to_type"),
        col("moves").alias("transitions"),
        (col("moves") / F.sum("moves").over(Window.partitionBy("origin"))).alias(
            "share"
        ),
    )


def compute_reach_probability(
    events: DataFrame, goal: str = PURCHASE_PAGE, max_moves: int = 10
) -> DataFrame:
    """Compute each page's exact probability of reaching ``goal`` within ``max_moves`` transitions.

    Probabilities propagate backwards from the goal through a Markov chain of observed transitions,
    one step per join. The page count grows with the catalogue, so the transition matrix stays
    distributed. It is shuffled once, with hot target pages salted; after that only the
    probabilities are shuffled, and each iteration's result is materialized.
    """
    with scratch_scope(events.sparkSession) as keep_result:
        transitions = materialize(count_transitions(events, strip_query_string("uri")))
        pages = materialize(
            transitions.groupBy("origin").agg(F.sum("moves").alias("visits"))
        )
        edges = transitions.filter(all_not_null("target") & (col("origin") != goal))
        key_dist = KeyDistribution(edges, ["target"])
        join_keys = ["target", SALT]
        edge_probs = lookup_join(edges, pages, ["origin"]).select(
            "origin", "target", (col("moves") / col("visits")).alias("chance")
        )
        matrix = (
            key_dist.salted(edge_probs)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

        goal_page = pages.filter(col("origin") == goal)
        reach_probs = goal_prob = goal_page.select(
            "origin", lit(1.0).alias("probability")
        )
        try:
            for _ in range(max_moves):
                reach_probs = materialize(
                    matrix.join(
                        key_dist.repeated(
                            reach_probs.withColumnRenamed("origin", "target")
                        ),
                        join_keys,
                    )
                    .groupBy("origin")
                    .agg(F.sum(col("chance") * col("probability")).alias("probability"))
                    .unionByName(goal_prob)
                )
        finally:
            matrix.unpersist()
        page_probs = pages.join(reach_probs, "origin", "left").fillna(0.0)
        return keep_result(page_probs.withColumnRenamed("origin", "page"))
