"""Edge case tests for report queries, using small synthetic tables and hand-computed results."""

from collections.abc import Callable
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clickmill.cli import discover_queries
from tests.builders import BATCH_DATE, at, make_event, values

NOON = at("2024-01-30 12:00")
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
DAYS = timedelta(days=1)
WEEK = timedelta(weeks=1)
NAN = float("nan")


@pytest.fixture
def run(spark, awkward_tables, tmp_path) -> Callable[..., DataFrame]:
    """Return a runner for named queries. Tables are lists of dicts; missing fields are null."""

    def run_query(query_name: str, **tables: list[dict]) -> DataFrame:
        for table_name, rows in tables.items():
            schema = pq.read_schema(
                f"{awkward_tables}/{table_name}.parquet/part-0.parquet"
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def table(names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(names.split(), row)) for row in rows]


def path(session_id: str, *steps: tuple, user: str | None = None) -> list[dict]:
    """Build a session's events at NOON from (sequence_number[, event_type[, uri]]) tuples."""
    rows = table("sequence_number event_type uri", *steps)
    return [
        make_event(n, user, session_id, created_at=NOON, **row)
        for n, row in enumerate(rows)
    ]


def collect_columns(df: DataFrame, names: str) -> list:
    return values(df, *names.split())


def test_product_performance(run):
    uris = ["/product/1", "/product/1?a", "/product/01", "/product/1/"]
    result = run(
        "product_performance",
        web_events=path(
            "s", *((1, "product", uri) for uri in uris), (2, "cart", uris[0])
        )
        * 2,
        store_products=table("id brand", (1, None), (2, "")),
        store_order_items=table(
            "product_id status sale_price returned_at",
            (1, None, 5.0),
            (1, "Cancelled", 9.0),
            (1, "x", NAN),
            (1, "x", -1.0),
            (1, "x", 7.0, NOON),
        ),
    )
    assert values(result, *result.columns) == [
        (1, "Suli", 2, 1, 4, 1, 4.0),
        (2, "", 0, 0, 0, 0, 0.0),
    ]


def test_monthly_category_sales(run):
    february = at("2024-02-01 00:00")
    result = run(
        "monthly_category_sales",
        store_users=table("id country", (1, "A")),
        store_products=table("id category cost", (1, "Hats", 2.0)),
        store_order_items=table(
            "user_id product_id created_at sale_price returned_at",
            (1, 1, february - TICK, 5.0),
            (1, 1, NOON, 5.0, NOON),
            (9, 9, february, 3.0),
            (1, 1, None, 5.0),
        ),
    )
    assert collect_columns(
        result, "month country category items buyers items_returned revenue cost"
    ) == [
        (date(2024, 1, 1), "A", "Hats", 2, 1, 1, 5.0, 2.0),
        (date(2024, 2, 1), None, None, 1, 1, 0, 3.0, 0.0),
    ]


def test_order_attribution(run):
    visits = [
        ("7", "b", NOON),
        ("7", "a", NOON),
        ("07", "c", NOON + HOUR),
        ("7", None, NOON + HOUR),
    ]
    order_times = [NOON - TICK, NOON, NOON + WEEK, NOON + WEEK + TICK]
    result = run(
        "order_attribution",
        web_events=[
            make_event(1, user, session, created_at=time)
            for user, session, time in visits
        ],
        store_orders=table(
            "order_id created_at user_id",
            *((*pair, 7) for pair in enumerate(order_times)),
        ),
    )
    assert collect_columns(result, "order_id session_id") == [
        (0, None),
        (1, "a"),
        (2, "a"),
        (3, None),
    ]


def test_order_backlog_by_day(run):
    orders = table(
        "created_at shipped_at delivered_at status",
        (NOON, NOON + DAYS, NOON + 3 * DAYS),
        (NOON, NOON - DAYS, NOON + DAYS),
        (NOON, None, NOON + 2 * DAYS),
        (NOON, None, None, "Cancelled"),
    )
    backlog = run("order_backlog_by_day", store_orders=orders).filter(
        "awaiting_shipment + in_transit > 0"
    )
    expected = [
        (BATCH_DATE, 2, 1),
        (BATCH_DATE + DAYS, 1, 1),
        (BATCH_DATE + 2 * DAYS, 0, 1),
    ]
    assert collect_columns(backlog, "day awaiting_shipment in_transit") == expected


def test_fulfilment_times(run):
    shipped_items = [(1, NOON, NOON + hours * HOUR) for hours in (-1, 0, 2, 22)]
    result = run(
        "fulfilment_times",
        store_products=table("id distribution_center_id", (1, 3)),
        store_order_items=table("product_id created_at shipped_at", *shipped_items),
    )
    (actual,) = collect_columns(
        result, "distribution_center_id leg items mean_hours median_hours p95_hours"
    )
    assert actual == (3, "ship", 3, 8.0, 2.0, pytest.approx(20.0))


def test_abandoned_carts(run):
    view = (1, "product", "/product/1?a")
    events = [
        *path("bought", view, (2, "cart"), (3, "purchase")),
        *path(
            "in time",
            view,
            (2, "product", "/product/9"),
            (3, "cart"),
            (3, "purchase"),
            user="7",
        ),
        *path("late", view, (2, "cart"), (2, "product", "/product/2"), user="8"),
        *path("no view", (1, "cart"), user="7"),
    ]
    items = [
        (7, 1, NOON + WEEK),
        (8, 1, NOON + WEEK + TICK),
        (8, 1, NOON - TICK),
        (8, 2, NOON),
    ]
    result = run(
        "abandoned_carts",
        web_events=events * 2,
        store_products=table("id retail_price", (1, 5.0), (2, 6.0)),
        store_order_items=table("user_id product_id created_at", *items),
    )
    assert collect_columns(result, "session_id product_id retail_price recovered") == [
        ("in time", 1, 5.0, True),
        ("late", 1, 5.0, False),
        ("no view", None, None, False),
    ]


def test_products_bought_together(run):
    baskets = {1: [1, 2, 2], 2: range(1, 50), 3: [1], 4: [1, 60]}
    items = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    rows = table("order_id product_id status", *items, (3, 3, "Cancelled"))
    result = run("products_bought_together", store_order_items=rows)
    assert values(result, *result.columns) == [(1, 2, 2, 0.5, 1.0), (2, 1, 2, 1.0, 1.0)]


def test_order_state_history(run):
    changes = [(1, 0, "A"), (3, 2, "A"), (4, 1, "C"), (5, 1, "B"), (7, 3, "A")]
    result = run(
        "order_state_history",
        store_orders=table("order_id status", (1, "A"), (2, None)),
        order_updates=table(
            "order_id change_id changed_at status",
            *(
                (1, change_id, NOON + hours * HOUR, status)
                for change_id, hours, status in changes
            ),
        ),
    )
    history = result.selectExpr(
        "*", "hour(valid_from) AS opened", "hour(valid_to) AS closed"
    )
    assert collect_columns(history, "order_id version status opened closed") == [
        (1, 1, "A", None, 13),
        (1, 2, "B", 13, 14),
        (1, 3, "A", 14, None),
        (2, 1, None, None, None),
    ]


def test_null_rate_drift(run):
    null_counts = {0: 10, 1: 1, 8: 2, 15: 5}
    events = [
        make_event(
            n,
            "u",
            "s",
            batch_date=BATCH_DATE + day * DAYS,
            city=None if n < count else "",
        )
        for day, count in null_counts.items()
        for n in range(10)
    ]
    city_drift = run("null_rate_drift", web_events=events).filter(
        "column_name = 'city'"
    )
    expected = [
        (0.1, 1.0, False),
        (0.2, 0.1, False),
        (0.5, 0.2, True),
        (1.0, None, False),
    ]
    assert collect_columns(city_drift, "null_rate baseline_rate drifted") == expected


def test_duplicate_event_ids(run):
    events = [make_event(1, "u", "s"), make_event(None, "u", "s")] * 2 + [
        make_event(1, None, "s"),
        make_event(2, "u", "s"),
    ]
    result = run(
        "duplicate_event_ids",
        web_events=[*events, make_event(1, "u", "s", batch_date=BATCH_DATE + DAYS)],
    )
    assert collect_columns(
        result, "id copies variants user_variants batches survivors"
    ) == [(1, 4, 2, 2, 2, 3)]


def test_session_sequence_audit(run):
    steps = [
        (1, 0, NOON),
        (2, 1, NOON),
        (3, 1, None),
        (4, 3, NOON - TICK),
        (5, 4, None),
    ]
    events = table("id sequence_number created_at", *steps, (6, 70_000, NOON - HOUR))
    events = [make_event(None, None, "odd") | row for row in events] + path(
        "sound", (1,), (2,)
    ) * 2
    result = run("session_sequence_audit", web_events=events)
    names = "session_id numbers missing_numbers reused_numbers time_reversals"
    assert collect_columns(result, names) == [("odd", 4, 69_996, 1, 1)]


def test_late_event_report(run):
    lags = [(1, 0), (1, 3), (2, -1), (3, 2), (4, 2), (None, 5)]
    events = [
        make_event(n, "u", "s", created_at=NOON, batch_date=BATCH_DATE + lag * DAYS)
        for n, lag in lags
    ]
    result = run("late_event_report", web_events=events)
    assert collect_columns(result, "lag_days events arrived_share") == [
        (-1, 1, 0.25),
        (0, 1, 0.5),
        (2, 2, 1),
    ]


def test_order_lifecycle(run):
    orders = table(
        "order_id created_at shipped_at delivered_at returned_at",
        (1, NOON, NOON, NOON, NOON),
        (2, NOON, None, NOON, NOON - TICK),
        (3, NOON, NOON - TICK, None, NOON),
        (4, NOON, None, NOON),
    )
    assert collect_columns(
        run("order_lifecycle_violations", store_orders=orders), "order_id rule"
    ) == [
        (2, "delivered_not_shipped"),
        (2, "returned_before_delivered"),
        (3, "returned_not_delivered"),
        (3, "shipped_before_created"),
        (4, "delivered_not_shipped"),
    ]
    funnel = collect_columns(run("order_lifecycle_funnel"), "position reached rate")
    assert funnel == [(1, 4, None), (2, 2, 0.5), (3, 3, 1.5), (4, 3, 1.0)]


def test_order_domain_violations(run):
    orders = [
        ("Placed", "F", 1),
        ("placed", "M", 1000),
        ("Placed", None, 1001),
        ("placed", "F", 0),
    ]
    result = run(
        "order_domain_violations",
        store_orders=table("status gender num_of_item", *orders),
    )
    assert collect_columns(result, "column_name value row_count") == [
        ("gender", None, 1),
        ("num_of_item", "0", 1),
        ("num_of_item", "1001", 1),
        ("status", "placed", 2),
    ]


def test_order_item_reconciliation(run):
    orders = [(1, 7, 1), (2, 7, 1), (3, 7, None), (4, 7, 1)]
    result = run(
        "order_item_reconciliation",
        store_orders=table("order_id user_id num_of_item", *orders),
        store_order_items=table(
            "order_id user_id", (1, None), (3, 8), (4, 8), (5, 8), (None, 8)
        ),
    )
    assert collect_columns(result, "order_id problem found_items other_user_items") == [
        (2, "no_items", 0, 0),
        (3, "count_differs", 1, 1),
        (4, "user_differs", 1, 1),
        (5, "no_order", 1, 0),
    ]


def test_user_record_audit(run):
    users = table(
        "id age gender latitude longitude user_geom email",
        (1, 120, "F", 90.0, -180.0, "POINT(-180 89.9995)", " "),
        (2, 121, "f", 1.0, 2.0, "POINT(1 2)", " Ä@a.test"),
        (3, 1, "M", NAN, 2.0, None, "ä@a.test"),
        (4, 1, "M", 1.0, 2.0, "POINT(2 1)", " "),
    )
    assert collect_columns(
        run("user_record_audit", store_users=users), "id problem"
    ) == [
        *((2, problem) for problem in ("age", "gender", "geom", "shared_email")),
        *((3, problem) for problem in ("coordinates", "shared_email")),
    ]


def test_orphan_references_and_dimension_audit(run):
    result = run(
        "orphan_references",
        web_events=[
            make_event(1, user, "s") for user in ("7", "07", "07", "guest", None)
        ],
        store_users=table("id", (7,)),
        store_products=table("id", (1,)),
        store_orders=table("order_id user_id delivered_at", (1, 8, NOON)),
        store_order_items=table("order_id user_id product_id", (1, 7, None), (2, 7, 1)),
    )
    assert collect_columns(
        result, "relation child_rows null_rows orphan_rows orphan_keys"
    ) == [
        ("events_user", 5, 1, 3, 2),
        ("items_order", 2, 0, 1, 1),
        ("items_product", 2, 1, 0, 0),
        ("items_user", 2, 0, 0, 0),
        ("orders_user", 1, 0, 1, 1),
    ]
    audit = run("audit_dimension_tables").filter(
        "nvl(column_name, 'cost') IN ('cost', 'brand')"
    )
    assert collect_columns(audit, "table_name stage metric column_name value") == [
        ("orders", "raw", "delivered_not_shipped", None, 1),
        ("orders", "raw", "returned_not_delivered", None, 0),
        ("orders", "raw", "row_count", None, 1),
        ("products", "filled", "null_count", "brand", 0),
        ("products", "filled", "null_count", "cost", 1),
        ("products", "raw", "null_count", "brand", 1),
        ("products", "raw", "null_count", "cost", 1),
        ("products", "raw", "row_count", None, 1),
        ("users", "raw", "row_count", None, 1),
    ]


def test_session_summary(run):
    events = path(
        "s",
        (None, "cart", "/a"),
        (2, "product", "/c"),
        (2, "product", "/b"),
        (1, "home"),
    )
    result = run(
        "session_summary",
        web_events=[*events * 2, make_event(None, "7", "s"), make_event(9, "8", None)],
    )
    names = "session_id user_id landing_uri events product_views carts purchases"
    assert collect_columns(result, names) == [("s", "7", "/b", 4, 2, 1, 0)]


def test_page_transitions(run):
    sparse_events = path(
        "a", (-1, "home"), (2, "product"), (2, "cart"), (3, "Home"), (200_000, "home")
    )
    result = run("page_transitions", web_events=sparse_events * 2)
    assert collect_columns(result, "from_type to_type transitions share") == [
        ("cart", "home", 1, 1.0),
        ("home", "cart", 1, 0.5),
        ("home", "exit", 1, 0.5),
    ]


def test_rolling_active_users(run):
    visits = [
        ("1", at("2024-01-03 00:00")),
        ("2", at("2024-01-24 23:59:59")),
        ("02", NOON),
    ]
    result = run(
        "rolling_active_users",
        web_events=[make_event(1, u, "s", created_at=t) for u, t in visits],
    )
    actual = collect_columns(
        result.filter(result.day.between(BATCH_DATE, BATCH_DATE + DAYS)),
        "day users_1d users_7d users_28d",
    )
    assert actual == [(BATCH_DATE, 1, 2, 3), (BATCH_DATE + DAYS, 0, 1, 2)]


def test_weekly_retention(run):
    monday = at("2024-01-29 00:00")
    visits = [
        ("1", monday - TICK),
        ("1", monday),
        ("2", monday - WEEK),
        ("2", monday + WEEK),
    ]
    result = run(
        "weekly_retention",
        web_events=[make_event(1, u, "s", created_at=t) for u, t in visits],
    )
    assert set(values(result, "cohort_week")) == {date(2024, 1, 22)}
    assert collect_columns(result, "week_offset active_users retention") == [
        (0, 2, 1),
        (1, 1, 0.5),
        (2, 1, 0.5),
    ]


def test_impute_with_historic_average(run):
    next_day_sessions = [("2", session) for session in "klmn"] + [
        (None, session) for session in "abc"
    ]
    events = [
        make_event(1, user, session, batch_date=BATCH_DATE + DAYS)
        for user, session in next_day_sessions
    ]
    result = run(
        "impute_with_historic_average", web_events=[make_event(1, "1", "j"), *events]
    )
    synthetic_id = "fake_id_1_2024-02-01"
    expected = [("a", 2, synthetic_id), ("b", 2, synthetic_id), ("c", 2, None)]
    assert collect_columns(result, "session_id group_size fake_id") == expected


def test_synthetic_user_comparison(run):
    events = [make_event(1, "7", "k", event_type="purchase"), make_event(1, "7", "l")]
    events += [
        make_event(n, None, session, city=session) for n, session in enumerate("abc")
    ]
    result = run("synthetic_user_comparison", web_events=events)
    assert collect_columns(
        result, "kind users mean_sessions mean_events mean_cities buyer_share"
    ) == [
        ("known", 1, 2, 1, 0, 1),
        ("synthetic", 1, 2, 2, 2, 0),
    ]


def test_mixed_policy_comparison(run):
    events = [
        make_event(1, "7", "mixed"),
        make_event(2, None, "mixed"),
        make_event(1, None, "a"),
        make_event(3, "8", "b"),
    ]
    result = run("mixed_policy_comparison", web_events=events)
    assert collect_columns(
        result, "policy row_count anonymous_rows known_users anonymous_sessions"
    ) == [
        ("backfill", 4, 1, 2, 1),
        ("drop_identified", 2, 1, 1, 1),
        ("drop_session", 2, 1, 1, 1),
        ("keep", 4, 2, 2, 2),
    ]


def test_location_match_candidates(run):
    visits = [
        (None, "a", "01"),
        (None, "b", "01"),
        (None, None, "1"),
        ("7", "c", "2"),
        (None, "d", None),
    ]
    result = run(
        "location_match_candidates",
        web_events=[
            make_event(1, u, s, state="S", city="C", postal_code=code)
            for u, s, code in visits
        ],
        store_users=table(
            "id state city postal_code", (5, "S", "C", "01"), (6, "S", "C", None)
        ),
    )
    names = "postal_code anonymous_sessions place_users city_users only_user_id"
    assert collect_columns(result, names) == [("01", 2, 1, 2, 5), ("1", 0, 0, 2, None)]


def test_churn_features(run):
    events = path("a", (1, "cart"), (2, "purchase"), (3, "Cancel")) * 2 + [
        make_event(9, "7", None)
    ]
    result = run("churn_features", web_events=events)
    names = "user_id synthetic events carts purchases cancels sessions active_days days_since_last"
    assert collect_columns(result, names) == [
        ("7", False, 1, 0, 0, 0, 0, 0, None),
        ("fake_id_1_2024-01-31", True, 2, 1, 1, 0, 1, 1, 27),
    ]
