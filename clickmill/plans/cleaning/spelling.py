"""Normalize inconsistently formatted values that would otherwise be dropped or double-counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    trim,
    when,
)

from clickmill.functions.conditions import concat_matching_names
from clickmill.schemas import ALLOWED_EVENT_VALUES

_PADDED_OR_DECIMAL_ID = r"\A *(\d+)(?:\.0+)? *\z"
_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def normalize_event_values(events: DataFrame) -> DataFrame:
    """Convert user ids, session ids and categories to canonical form, leaving the rest unchanged.

    Numeric user ids are trimmed and stripped of a trailing ``.0``, session UUIDs are lowercased,
    and categories are mapped to allowed values, ignoring case and surrounding spaces. A new
    ``repaired`` column lists the columns that changed.
    """
    session_id = col("session_id")
    normalized = {
        "user_id": regexp_replace("user_id", _PADDED_OR_DECIMAL_ID, "$1"),
        "session_id": when(session_id.rlike(_UUID), lower(session_id)).otherwise(
            session_id
        ),
        **{
            name: _normalize_category(name, values)
            for name, values in ALLOWED_EVENT_VALUES.items()
        },
    }
    changed_columns = concat_matching_names(
        {name: value != col(name) for name, value in normalized.items()}
    )
    return events.withColumns({**normalized, "repaired": changed_columns})


def _normalize_category(col_name: str, allowed_values: Sequence[str]) -> Column:
    canonical_map = map_from_arrays(
        lit([v.lower() for v in allowed_values]), lit(list(allowed_values))
    )
    return coalesce(canonical_map[lower(trim(col_name))], col(col_name))
