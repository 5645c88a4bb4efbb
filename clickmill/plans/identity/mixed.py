"""Detect mixed sessions (both anonymous and identified rows) and apply one of four policies.

``within`` adds grouping columns to the session key. The cleaning step passes ``batch_date``
so that each day is processed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.values import first_non_null_by, total
from clickmill.operators.frames import union_labelled
from clickmill.operators.skew import KeyDistribution, lookup_join
from clickmill.plans.identity.imputation import (
    SESSION_BATCH_KEY,
    Imputation,
    aggregate_audience_metrics,
    fill_missing_user_ids,
    is_imputable,
    visits,
)
from clickmill.workspace import materialize


def find_mixed_sessions(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each mixed session with its ``anonymous_rows``, ``identified_rows`` and ``users``."""
    return _aggregate_mixed_sessions(visits(events, *within), within)


@dataclass(frozen=True)
class Unmixing:
    """Per-batch ``drop_mixed_sessions`` combined with user imputation.

    Mixed sessions are detected from the materialized ``visits``. The imputation join already
    filters out their anonymous rows, so only the identified rows need a separate anti join.
    """

    load: KeyDistribution
    mixed: DataFrame
    imputation: Imputation

    @classmethod
    def from_visits(cls, user_sessions: DataFrame) -> "Unmixing":
        """Build the imputation for non-mixed sessions without rescanning the events."""
        mixed = materialize(
            _aggregate_mixed_sessions(user_sessions, ["batch_date"]).select(
                *SESSION_BATCH_KEY
            )
        )
        unmixed = materialize(
            lookup_join(user_sessions, mixed, SESSION_BATCH_KEY, "left_anti")
        )
        key_distribution = KeyDistribution(
            user_sessions.filter(~is_imputable()), SESSION_BATCH_KEY, weight="row_count"
        )
        return cls(key_distribution, mixed, Imputation.from_visits(unmixed))

    def apply(self, events: DataFrame, assign_leftovers: bool = False) -> DataFrame:
        """Impute users as ``Imputation.apply`` does, dropping all rows of mixed sessions."""
        join_synthetic_ids = partial(
            self.imputation.look_up, assign_leftovers=assign_leftovers, how="inner"
        )
        exclude_mixed = partial(self.load.join, lookup=self.mixed, how="left_anti")
        return fill_missing_user_ids(
            events, join_synthetic_ids, "imputed", exclude_mixed
        )


def keep_mixed_sessions(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return events unchanged. Anonymous rows of mixed sessions get a synthetic user downstream."""
    return events


def drop_mixed_sessions(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop all rows that belong to a mixed session."""
    return _anti_join(
        events, _find_mixed_session_keys(events, within), ["session_id", *within]
    )


def drop_identified_rows(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop all rows that share an event ID with an identified row of a mixed session."""
    return _exclude_identified_events(
        events, materialize(_find_mixed_session_keys(events, within)), within
    )


def backfill_users(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Fill null user IDs with the session's first known user and flag them as ``backfilled``."""
    join_keys = ["session_id", *within]
    first_users = materialize(
        events.filter(all_not_null("user_id", "session_id"))
        .groupBy(*join_keys)
        .agg(
            first_non_null_by("user_id", "sequence_number", "id").alias(
                "session_user_id"
            )
        )
    )
    return fill_missing_user_ids(
        events, lambda df: lookup_join(df, first_users, join_keys), "backfilled"
    )


MIXED_POLICIES = {
    "keep": keep_mixed_sessions,
    "drop_session": drop_mixed_sessions,
    "drop_identified": drop_identified_rows,
    "backfill": backfill_users,
}


def compare_policies(events: DataFrame) -> DataFrame:
    """Compute known and anonymous traffic metrics under each ``policy``.

    Only ``drop_identified`` needs event-level data. The other policies keep, drop or reassign
    whole user-session pairs, so their metrics are computed from that much smaller table.
    """
    user_sessions = materialize(visits(events))
    mixed = materialize(_aggregate_mixed_sessions(user_sessions))
    baseline_metrics = aggregate_audience_metrics(user_sessions)

    def subtract_mixed(col_name: str, agg_expr: Column) -> Column:
        return col(col_name) - mixed.agg(agg_expr).scalar()

    metrics_by_policy = {
        "keep": baseline_metrics,
        "drop_session": aggregate_audience_metrics(
            lookup_join(user_sessions, mixed, ["session_id"], "left_anti")
        ),
        "drop_identified": aggregate_audience_metrics(
            visits(_exclude_identified_events(events, mixed))
        ),
        # The backfilled user already has this session, so only the anonymous metrics change.
        "backfill": baseline_metrics.withColumns(
            {
                "anonymous_rows": subtract_mixed(
                    "anonymous_rows", total("anonymous_rows")
                ),
                "anonymous_sessions": subtract_mixed("anonymous_sessions", count("*")),
            }
        ),
    }
    return union_labelled("policy", metrics_by_policy).drop("known_sessions")


def _find_mixed_session_keys(events: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the keys of mixed sessions, skipping the distinct user count to save a shuffle."""
    sessions = events.filter(all_not_null("session_id")).groupBy("session_id", *within)
    is_mixed = count("user_id").between(1, count("*") - 1)
    return sessions.agg(is_mixed.alias("mixed")).filter("mixed")


def _aggregate_mixed_sessions(
    user_sessions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return (
        user_sessions.filter(all_not_null("session_id"))
        .groupBy("session_id", *within)
        .agg(
            total(when(all_null("user_id"), col("row_count"))).alias("anonymous_rows"),
            total(when(all_not_null("user_id"), col("row_count"))).alias(
                "identified_rows"
            ),
            count("user_id").alias("users"),
        )
        .filter((col("anonymous_rows") > 0) & (col("users") > 0))
    )


def _exclude_identified_events(
    events: DataFrame, mixed: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    identified = events.filter(all_not_null("id", "user_id", "session_id"))
    identified_in_mixed = lookup_join(
        identified, mixed, ["session_id", *within], "left_semi"
    )
    return _anti_join(events, identified_in_mixed, ["id", *within])


def _anti_join(
    events: DataFrame, excluded_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join on materialized keys, so their size is known and the result can be reread."""
    excluded_keys = materialize(excluded_df.select(*join_keys).distinct())
    return lookup_join(events, excluded_keys, join_keys, "left_anti").select(
        *events.columns
    )
