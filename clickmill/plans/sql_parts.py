"""SQL fragments shared by the reference queries. All assume a DuckDB session in UTC."""

from clickmill.schemas import EVENT_COLUMNS, EVENT_TYPES, TRAFFIC_SOURCES

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
VALID_SOURCE_PREDICATE = f"coalesce(traffic_source IN {TRAFFIC_SOURCES}, false)"
VALID_TYPE_PREDICATE = f"coalesce(event_type IN {EVENT_TYPES}, false)"


def ascending(*columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first, the default in Spark but not in DuckDB."""
    return ", ".join(f"{name} NULLS FIRST" for name in columns)


def days(start_date: str, end_date: str) -> str:
    """Build a date spine subquery with one row per ``day`` in the inclusive range."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({series})::DATE AS day)"


def null_counts_sql(table: str, group_by: str = "") -> str:
    """Build a subquery returning ``null_count`` and ``row_count`` for each ``column_name``."""
    keys = f"{group_by}, " if group_by else ""
    profiled_columns = f"* EXCLUDE ({group_by})" if group_by else "*"
    return f"""(
        SELECT {keys} column_name, null_count, row_count FROM (
            UNPIVOT (
                SELECT {keys} count(*) AS row_count, count(*) - count(COLUMNS({profiled_columns}))
                FROM {table} GROUP BY ALL
            ) ON COLUMNS(* EXCLUDE ({keys} row_count)) INTO NAME column_name VALUE null_count
        )
    )"""
