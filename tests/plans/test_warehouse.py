"""Tests that merges are idempotent and order-independent, and marts reconcile with sources."""

import pytest
from pyspark.sql import functions as F

from clickmill.plans.cleaning.sql import CLEAN_EVENTS_BY_DAY
from clickmill.plans.warehouse import history, order_history, orders
from clickmill.plans.warehouse.build import MODEL_KEYS
from clickmill.plans.warehouse.queries import warehouse_marts
from clickmill.plans.warehouse.sql import (
    MERGE_EVENT_HISTORY,
    MERGE_ORDER_UPDATES,
    ORDER_STATE_HISTORY,
)
from clickmill.sources.tables import read_table
from tests.comparison import assert_matches_sql, collect_sql_rows


def test_event_history_merge_is_idempotent_and_commutative(
    spark, awkward_tables, tmp_path
):
    table = history.get_event_history_table(spark, str(tmp_path))
    events = read_table(spark, awkward_tables, "web_events")
    for month in (2, 1, 2):
        history.merge_deliveries(table, events.filter(F.month("batch_date") == month))
    assert_matches_sql(table.read(), awkward_tables, MERGE_EVENT_HISTORY)


def test_order_upsert_is_idempotent_and_commutative(spark, awkward_tables, tmp_path):
    table = orders.get_orders_table(spark, str(tmp_path))
    changes = read_table(spark, awkward_tables, "order_updates")
    for predicate in ("change_id >= 70", "change_id < 70", "change_id < 70"):
        orders.initialize_orders(
            table, read_table(spark, awkward_tables, "store_orders")
        )
        orders.upsert_order_changes(table, changes.filter(predicate))
    assert_matches_sql(table.read(), awkward_tables, MERGE_ORDER_UPDATES)


def test_order_history_merge_is_idempotent_and_commutative(
    spark, awkward_tables, tmp_path
):
    table = order_history.get_order_history_table(spark, str(tmp_path))
    changes = read_table(spark, awkward_tables, "order_updates")
    for predicate in ("change_id >= 70", "change_id < 70", "change_id < 70"):
        order_history.initialize_history(
            table, read_table(spark, awkward_tables, "store_orders")
        )
        order_history.merge_into_history(table, changes.filter(predicate))
    assert_matches_sql(
        order_history.read_order_versions(table), awkward_tables, ORDER_STATE_HISTORY
    )


def test_marts_have_unique_non_null_keys_and_reconcile_with_sources(
    spark, tables, tmp_path
):
    report = warehouse_marts(spark, tables, str(tmp_path)).collect()
    assert {row.model for row in report} == set(MODEL_KEYS)
    assert not [row for row in report if row.null_keys or row.repeated_keys]

    revenue_sql = """sum(sale_price::DOUBLE) FROM store_order_items WHERE isfinite(sale_price)
        AND status IS DISTINCT FROM 'Cancelled' AND returned_at IS NULL"""
    order_count_sql = (
        "count(*) FROM store_orders WHERE status IS DISTINCT FROM 'Cancelled'"
    )
    reconciliations = {
        "count(*) FROM stg_events": f"count(DISTINCT id) FROM ({CLEAN_EVENTS_BY_DAY})",
        "sum(cleaned) FROM stg_event_balance": f"count(*) FROM ({CLEAN_EVENTS_BY_DAY})",
        "sum(staged + repeated) FROM stg_event_balance": f"count(id) FROM ({CLEAN_EVENTS_BY_DAY})",
        "sum(revenue) FROM fct_sales": revenue_sql,
        "sum(revenue) FROM dim_products": (
            f"{revenue_sql} AND product_id IN (SELECT id FROM store_products)"
        ),
        "sum(revenue) FROM fct_orders": (
            f"{revenue_sql} AND order_id IN (SELECT order_id FROM store_orders)"
        ),
        "sum(orders) FROM dim_customers": (
            f"{order_count_sql} AND user_id IN (SELECT id FROM store_users)"
        ),
        "sum(orders) FROM daily_channels": f"{order_count_sql} AND created_at IS NOT NULL",
    }

    def get_total(path: str, sql_fragment: str) -> float:
        return float(collect_sql_rows(path, f"SELECT {sql_fragment}")[0][0] or 0)

    for warehouse_sql, source_sql in reconciliations.items():
        assert get_total(str(tmp_path), warehouse_sql) == pytest.approx(
            get_total(tables, source_sql)
        )
    session_event_count = get_total(str(tmp_path), "sum(events) FROM fct_sessions")
    assert session_event_count == get_total(
        str(tmp_path), "count(session_id) FROM stg_events"
    )
