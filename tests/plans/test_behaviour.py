"""Tests for session, journey and audience analytics against hand-computed results."""

from datetime import date

from clickmill.plans.behaviour import audience, journeys, sessions
from clickmill.plans.identity.clusters import cluster_sessions
from tests.builders import at, make_event, make_df, values


def make_session_events(session_id: str, column: str, steps: str) -> list[dict]:
    return [
        make_event(
            position, None, session_id, sequence_number=position, **{column: step}
        )
        for position, step in enumerate(steps.split(), start=1)
    ]


def test_session_timeline_orders_events_and_computes_time_gaps(spark):
    rows = [
        make_event(
            3, "u", "s", sequence_number=3, created_at=at("2024-01-30 10:00:05")
        ),
        make_event(9, "u", "other", sequence_number=1),
        make_event(
            1, "u", "s", sequence_number=1, created_at=at("2024-01-30 10:00:00")
        ),
        make_event(
            2, "u", "s", sequence_number=2, created_at=at("2024-01-30 10:00:07.500")
        ),
    ]
    timeline = sessions.get_session_timeline(make_df(spark, rows), "s").collect()
    steps = [(row.position, row.id, row.gap_seconds) for row in timeline]
    assert steps == [(1, 1, None), (2, 2, 7.5), (3, 3, -2.5)]


def test_funnel_requires_cart_between_view_and_purchase(spark):
    rows = make_session_events("a", "event_type", "cart product purchase cart")
    rows += make_session_events("b", "event_type", "cart product cart purchase cart")
    rows += make_session_events("c", "event_type", "cart product")
    counts = values(
        journeys.compute_funnel(make_df(spark, rows)), "viewed", "carted", "purchased"
    )
    assert counts == [(3, 2, 1)]


def test_reach_probability_respects_max_moves(spark):
    rows = make_session_events(
        "a", "uri", "/far /near /cart /purchase /after"
    ) + make_session_events("b", "uri", "/cart?x")
    probabilities = journeys.compute_reach_probability(
        make_df(spark, rows), max_moves=2
    )
    assert dict(values(probabilities, "page", "probability")) == {
        "/far": 0.0,
        "/near": 0.5,
        "/cart": 0.5,
        "/purchase": 1.0,
        "/after": 0.0,
    }


def test_ip_addresses_link_sessions_only_within_max_users(spark):
    visits = [
        ("a", "1", "home"),
        ("b", None, "home"),
        ("b", None, "phone"),
        ("c", None, "phone"),
    ]
    visits += [("d", "1", "gateway"), ("e", "2", "gateway"), ("f", None, "gateway")]
    rows = [
        make_event(1, user, session, ip_address=address)
        for session, user, address in visits
    ]
    clusters = cluster_sessions(make_df(spark, rows), max_users=1)
    assert values(clusters, "session_id", "cluster_id", "resolved_user_id") == [
        *[(session, "a", "1") for session in "abcd"],
        ("e", "e", "2"),
        ("f", "f", None),
    ]


def test_weekly_rollup_merges_incremental_daily_summaries(spark, tmp_path):
    monday = date(2024, 1, 29)
    tuesday = date(2024, 1, 30)
    for day, users in [(monday, "ab"), (tuesday, "bc"), (tuesday, "bc")]:
        rows = [make_event(1, user, "s", batch_date=day) for user in users]
        audience.store_daily_summaries(make_df(spark, rows), str(tmp_path))
    weekly_rollup = audience.roll_up_summaries(spark, str(tmp_path)).filter(
        "grain = 'week'"
    )
    assert values(weekly_rollup, "period_start", "row_count", "approx_users") == [
        (monday, 4, 3)
    ]
