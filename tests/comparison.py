"""Compare Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return sorted rows, with timestamps as epoch microseconds."""
    return _rows(_run_duckdb_query(data_dir, query))


def collect_spark_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows in the same format and order as ``collect_sql_rows``."""
    return _rows(df.toArrow())


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    _assert_tables_equal(actual_df.toArrow(), _run_duckdb_query(data_dir, query))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that both DataFrames have the same column names, types and rows."""
    _assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def _run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(query))


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last, since rounding in sums differs between engines.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
