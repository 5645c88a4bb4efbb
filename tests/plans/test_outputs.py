"""Tests for persisted query outputs, column pruning and predicate pushdown."""

import re

import pytest

from clickmill.models.queries import churn_features
from clickmill.plans.behaviour import sessions
from clickmill.plans.behaviour.queries import session_timeline, weekly_retention
from clickmill.plans.cleaning.queries import clean_events, clean_events_guarded
from clickmill.plans.identity.queries import (
    impute_all_anonymous_users,
    sessions_per_user,
)
from clickmill.plans.ingestion.queries import quarantine_malformed_lines
from clickmill.plans.quality import queries as quality
from clickmill.sources.metrics import read_daily_metrics
from clickmill.sources.tables import read_table
from clickmill.workspace import materialize
from tests.builders import get_physical_plan, values
from tests.comparison import assert_same_rows


def test_cleaning_rerun_overwrites_output_and_metrics(spark, awkward_tables, tmp_path):
    unguarded_count = clean_events(
        spark, awkward_tables, output_root=str(tmp_path)
    ).count()
    guarded_count = clean_events_guarded(
        spark, awkward_tables, output_root=str(tmp_path)
    ).count()

    stored_df = spark.read.parquet(
        f"{tmp_path}/cleaned_data/cleaned_events_batch_2024-02-26"
    )
    assert stored_df.count() == guarded_count < unguarded_count
    row_counts = read_daily_metrics(spark, f"{tmp_path}/cleaned_data").filter(
        "metric = 'row_count'"
    )
    raw_count = read_table(spark, awkward_tables, "web_events").count()
    assert values(row_counts, "stage", "value") == [
        ("cleaned", guarded_count),
        ("raw", raw_count),
    ]


@pytest.mark.parametrize(
    ("query", "source", "table", "column"),
    [
        (impute_all_anonymous_users, "web_events", "imputed_events", "user_id"),
        (quality.fill_product_nulls, "store_products", "filled_products", "brand"),
    ],
)
def test_imputation_records_null_counts(
    spark, awkward_tables, tmp_path, query, source, table, column
):
    stages = {
        "before": read_table(spark, awkward_tables, source),
        "after": query(spark, awkward_tables, output_root=str(tmp_path)),
    }
    metrics = spark.read.parquet(f"{tmp_path}/{table}_metrics").filter(
        f"column_name = '{column}'"
    )
    null_counts = {
        stage: df.filter(f"{column} IS NULL").count() for stage, df in stages.items()
    }
    assert dict(values(metrics, "stage", "value")) == null_counts
    assert null_counts["after"] < null_counts["before"]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (quality.audit_dimension_tables, "audit_report"),
        (quarantine_malformed_lines, "quarantine"),
        (churn_features, "churn_features"),
    ],
)
def test_reports_are_stored(spark, awkward_tables, tmp_path, query, table):
    result_df = query(spark, awkward_tables, output_root=str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}"), result_df)


def test_audit_writes_products_missing_brand_unmodified(
    spark, awkward_tables, tmp_path
):
    quality.audit_dimension_tables(spark, awkward_tables, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/products_missing_brand")
    assert_same_rows(stored_df, quality.products_missing_brand(spark, awkward_tables))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (sessions_per_user, "user_id:string,session_id:string"),
        (weekly_retention, "user_id:string,created_at:timestamp"),
        (quality.late_event_report, "id:bigint,created_at:timestamp,batch_date:date"),
    ],
)
def test_reports_prune_columns_and_scan_once(spark, sample_tables, query, columns):
    plan = get_physical_plan(query(spark, sample_tables))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]


def test_session_id_filter_is_pushed_down(spark, awkward_tables, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(sessions, "materialize", materialize_spy)
    assert set(
        values(session_timeline(spark, awkward_tables, "s01"), "session_id")
    ) == {"s01"}
    (plan,) = plans
    assert "EqualTo(session_id,s01)" in plan
