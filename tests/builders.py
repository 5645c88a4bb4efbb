"""Test helpers for building events, event files and directories. All data is synthetic."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.schemas import DELIVERED_EVENT_SCHEMA, EVENT_COLUMNS

BATCH_DATE = date(2024, 1, 30)
RUN_DATE = date(2024, 1, 31)
HEADER = ",".join(EVENT_COLUMNS)


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_event(
    event_id: int | None, user: str | None, session: str | None, **overrides
) -> dict:
    """Build a valid event for ``BATCH_DATE``, then apply any field ``overrides``."""
    defaults = {
        "traffic_source": "Email",
        "event_type": "home",
        "batch_date": BATCH_DATE,
    }
    return {
        "id": event_id,
        "user_id": user,
        "session_id": session,
        **defaults,
        **overrides,
    }


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = DELIVERED_EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect values for one column, or tuples for several, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def deliver(
    root: Path, relative_path: str, rows: list[dict | str], landed: str | None = None
) -> None:
    """Write ``events_input/<name>`` with a header, from events or from ready lines."""

    def to_csv_line(row: dict | str) -> str:
        if isinstance(row, str):
            return row
        return ",".join(
            "" if row.get(name) is None else str(row[name]) for name in EVENT_COLUMNS
        )

    path = root / "events_input" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{to_csv_line(row)}\n" for row in [HEADER, *rows]), encoding="utf-8"
    )
    if landed:
        os.utime(path, (at(landed).timestamp(),) * 2)


def list_parquet_files(directory: Path | str) -> set[Path]:
    """List Parquet part files recursively. Each write produces new file names."""
    return set(Path(directory).rglob("part-*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
