"""Tests that approximate results stay within their error bounds of the exact results."""

from clickmill.plans.behaviour.queries import (
    approx_audience_rollup,
    approx_session_quantiles,
)
from clickmill.plans.quality.queries import PROFILED_TABLES, approx_column_profile
from clickmill.plans.quality.sql import NULL_PROFILE
from tests.comparison import collect_spark_rows, collect_sql_rows


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_column_profile(spark, tables):
    profile = collect_spark_rows(approx_column_profile(spark, tables))
    counts = [
        (table, column, null_count, row_count)
        for table, column, row_count, null_count, _ in profile
    ]
    assert counts == collect_sql_rows(tables, NULL_PROFILE)
    exact = {
        table: dict(
            collect_sql_rows(
                tables, f"UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM {table}) ON *"
            )
        )
        for table in PROFILED_TABLES
    }
    assert all(
        is_near(distinct, exact[table][column])
        for table, column, *_, distinct in profile
    )


def test_audience_rollup(spark, tables):
    exact = collect_sql_rows(
        tables,
        """
        SELECT grain, date_trunc(grain, batch_date)::DATE, count(*), count(DISTINCT user_id),
            count(DISTINCT session_id) FILTER (user_id IS NULL)
        FROM web_events, unnest(['day', 'week', 'month']) AS grains(grain) GROUP BY 1, 2
        """,
    )
    estimated = collect_spark_rows(approx_audience_rollup(spark, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(map(is_near, estimated_row[3:], exact_row[3:]))


def test_session_quantiles(spark, tables):
    sessions = collect_sql_rows(
        tables,
        """
        SELECT count(user_id) > 0, count(DISTINCT id),
            (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6
        FROM web_events WHERE session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY session_id
        """,
    )
    quantiles = collect_spark_rows(approx_session_quantiles(spark, tables))
    assert len(quantiles) == 6 * len({identified for identified, *_ in sessions})
    for identified, measure, percentile, count, value in quantiles:
        column_index = {"events": 1, "seconds": 2}[measure]
        observations = [
            session[column_index] for session in sessions if session[0] == identified
        ]
        assert count == len(observations) and value in observations
        assert 100 * sum(x < value for x in observations) / count <= percentile + 0.5
        assert 100 * sum(x <= value for x in observations) / count >= percentile - 0.5
