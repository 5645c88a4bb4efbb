"""Tests for model accuracy on held-out data and for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, crc32, when

from clickmill.functions.times import utc_time
from clickmill.models import churn, matching, purchase, queries, segments
from clickmill.plans.identity.places import LOCATION_KEY
from clickmill.sources.tables import read_table, read_tables
from tests.builders import at, make_event, make_df, values
from tests.comparison import assert_matches_sql, assert_same_rows

CHURN_LABELS_SQL = """
SELECT user_id, max(created_at) < '2024-02-12' AS churned FROM web_events
WHERE user_id IS NOT NULL AND created_at >= '2024-01-29' AND created_at < '2024-02-26'
GROUP BY user_id HAVING min(created_at) < '2024-02-12'
"""

PURCHASE_LABELS_SQL = """
SELECT session_id, count(*) FILTER (event_type = 'purchase') > 0 AS purchased FROM web_events
WHERE session_id IS NOT NULL AND sequence_number IS NOT NULL AND created_at IS NOT NULL
GROUP BY session_id
HAVING bool_or(sequence_number = 3)
    AND count(*) FILTER (sequence_number <= 3 AND event_type = 'purchase') = 0
    AND min(created_at) FILTER (sequence_number <= 3) >= '2024-02-12'
"""

BUYER_METRICS_SQL = """
SELECT user_id, (DATE '2024-02-26' - max(created_at)::DATE)::INT AS recency_days,
    count(DISTINCT order_id) AS orders, sum(sale_price::DOUBLE) AS spend
FROM store_order_items
WHERE user_id IS NOT NULL AND created_at < '2024-02-26' AND isfinite(sale_price) AND sale_price > 0
GROUP BY user_id
"""


def compute_roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.mark.parametrize(
    ("query", "exact_part", "learned", "highest"),
    [
        (queries.churn_model, CHURN_LABELS_SQL, "churn_probability", 1),
        (
            queries.session_purchase_model,
            PURCHASE_LABELS_SQL,
            "purchase_probability",
            1,
        ),
        (queries.customer_segments, BUYER_METRICS_SQL, "segment", 4),
    ],
    ids=["churn", "purchase", "segments"],
)
def test_all_examples_are_scored_within_range(
    spark, tables, query, exact_part, learned, highest
):
    scored = spark.createDataFrame(query(spark, tables).toArrow())
    assert_matches_sql(scored.drop(learned), tables, exact_part)
    assert all(0 <= value <= highest for value in values(scored, learned))


@pytest.mark.parametrize(
    ("query", "least_area", "calibration"),
    [(queries.churn_model, 0.67, 0.08), (queries.session_purchase_model, 0.70, 0.05)],
)
def test_out_of_time_auc_and_calibration(
    spark, large_tables, query, least_area, calibration
):
    scored = query(spark, large_tables).toPandas()
    labels = scored.iloc[:, 1]
    probabilities = scored.iloc[:, 2]
    assert compute_roc_auc(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=calibration)


def test_churn_features_use_only_data_before_cutoff(spark, sample_tables):
    cutoff = queries.SCORING_CUTOFF
    tables = read_tables(
        spark, sample_tables, "web_events", "store_users", "store_orders"
    )
    events, users, orders = (
        df.where(col("created_at") < utc_time(cutoff)) for df in tables
    )
    masked_timestamps = {
        name: when(col(name) < utc_time(cutoff), col(name))
        for name in ("shipped_at", "delivered_at", "returned_at")
    }
    tables_at_cutoff = (
        events,
        users,
        orders.withColumns(masked_timestamps).drop("status"),
    )
    assert_same_rows(
        churn.build_churn_examples(*tables, cutoff).select("user_id", "features.*"),
        churn.build_churn_examples(*tables_at_cutoff, cutoff).select(
            "user_id", "features.*"
        ),
    )


def test_purchase_features_use_only_first_three_steps(spark, sample_tables):
    events = read_table(spark, sample_tables, "web_events")
    initial_events = events.where("sequence_number <= 3")
    assert_same_rows(
        purchase.build_session_examples(events).select("session_id", "features.*"),
        purchase.build_session_examples(initial_events).select(
            "session_id", "features.*"
        ),
    )


def test_examples_include_only_sessions_reaching_step_three_without_purchase(spark):
    sessions = {
        "buys later": {1: "home", 3: "cart", 9: "purchase"},
        "never buys": {3: None, 4: "Purchase", None: "purchase"},
        "buys early": {-1: "purchase", 3: "home", 4: "purchase"},
        "skips third": {1: "home", 2: "cart", 4: "purchase"},
    }
    rows = [
        make_event(
            1,
            None,
            session_id,
            sequence_number=n,
            event_type=event_type,
            created_at=at("2024-02-20 10:00"),
        )
        for session_id, steps in sessions.items()
        for n, event_type in steps.items()
    ]
    examples = purchase.build_session_examples(make_df(spark, rows))
    assert values(examples, "session_id", "purchased") == [
        ("buys later", True),
        ("never buys", False),
    ]


def test_single_class_training_data_yields_valid_probability(spark):
    times = {"trained": at("2024-02-01 10:00"), "scored": at("2024-02-20 10:00")}
    rows = [
        make_event(1, None, s, sequence_number=3, created_at=time)
        for s, time in times.items()
    ]
    scored = purchase.predict_purchases(make_df(spark, rows), queries.SCORING_CUTOFF)
    (probability,) = values(scored, "purchase_probability")
    assert 0 < probability < 0.1


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_tables):
    buyers = queries.customer_segments(spark, sample_tables).toPandas()
    features = np.log1p(buyers[list(segments.RFM_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers["segment"]).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == buyers["segment"]).mean() >= 0.95
    assert (
        distances[buyers.index, buyers["segment"]].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )


def test_identical_buyers_share_a_segment(spark):
    schema = "user_id long, recency_days int, orders long, spend double"
    identical_buyers = make_df(spark, [(n, 3, 1, 9.5) for n in range(3)], schema)
    assert len(set(values(segments.segment_buyers(identical_buyers), "segment"))) == 1


def test_matching_recovers_masked_user_ids(spark, sample_tables):
    events, users = read_tables(spark, sample_tables, "web_events", "store_users")
    is_masked = crc32("session_id") % 5 == 0
    labels = dict(
        events.where(is_masked)
        .dropna(subset="user_id")["session_id", "user_id"]
        .collect()
    )
    masked_events = events.withColumn("user_id", when(~is_masked, col("user_id")))

    matches = matching.match_sessions(masked_events, users).collect()

    outcomes = {
        m: str(m.user_id) == labels[m.session_id]
        for m in matches
        if m.session_id in labels
    }
    high_confidence = [
        is_correct for match, is_correct in outcomes.items() if match.probability > 0.8
    ]
    assert len(outcomes) == len(labels)
    assert np.mean(list(outcomes.values())) > 0.85
    assert len(high_confidence) > len(labels) / 2 and np.mean(high_confidence) > 0.95


def test_matching_returns_one_row_per_anonymous_session(spark, tables):
    matches = spark.createDataFrame(
        queries.match_anonymous_sessions(spark, tables).toArrow()
    )
    anonymous_sessions_sql = """SELECT session_id FROM web_events WHERE session_id IS NOT NULL
        GROUP BY session_id HAVING count(user_id) = 0"""
    assert_matches_sql(matches.select("session_id"), tables, anonymous_sessions_sql)
    registered_ids = values(read_table(spark, tables, "store_users"), "id")
    for user_id, probability in values(matches, "user_id", "probability"):
        assert probability == 0 if user_id is None else user_id in registered_ids
        assert 0 <= probability <= 1


def test_session_attributes_use_observed_location_and_reject_noncanonical_user_id(
    spark,
):
    locations = [("A", "Z", "2"), ("B", "Y", "1"), (None, "A", "0")]
    rows = [
        make_event(1, "07", "s", **dict(zip(LOCATION_KEY, location)))
        for location in locations
    ]
    attributes = matching.extract_session_attributes(make_df(spark, rows))
    assert values(attributes, "user_id", *LOCATION_KEY) == [(None, "A", "Z", "2")]
