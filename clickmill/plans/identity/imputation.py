"""Assign anonymous sessions to synthetic users, each with as many sessions as an average real user.

Each ``batch_date`` is processed independently. Its anonymous sessions are sorted by id and split
into groups, and the n-th group is assigned the user id ``fake_id_<n>_<day after the batch>``. A
null session id occupies a rank, but its rows stay anonymous because they are not a single session.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.functions.synthetic_ids import (
    count_full_groups,
    group_size,
    synthetic_id,
)
from clickmill.functions.times import run_date_for_batch
from clickmill.functions.values import is_event, total
from clickmill.operators.ordering import with_row_number
from clickmill.operators.skew import KeyDistribution, fits_broadcast
from clickmill.parallel import run_in_parallel
from clickmill.workspace import materialize

SESSION_BATCH_KEY = ("session_id", "batch_date")


def get_batch_date(run_date: date) -> date:
    """Return the batch date that a nightly run processes: the day before ``run_date``."""
    return run_date - timedelta(days=1)


def assign_single_batch(events: DataFrame, run_date: date) -> DataFrame:
    """Assign all ``events`` to the batch processed on ``run_date``."""
    return events.withColumn("batch_date", lit(get_batch_date(run_date)))


def visits(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per session, user and ``group_cols``, including null session and user ids."""
    return events.groupBy("session_id", "user_id", *group_cols).agg(
        count("*").alias("row_count")
    )


def aggregate_audience_metrics(visit_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of ``visits`` into known and anonymous traffic counts per group."""
    per_user = visit_counts.groupBy("user_id", *group_cols).agg(
        count("session_id").alias("sessions"),
        count("*").alias("sessions_or_null"),
        F.sum("row_count").alias("user_rows"),
    )
    is_known = all_not_null("user_id")
    return per_user.groupBy(*group_cols).agg(
        total("user_rows").alias("row_count"),
        total(when(~is_known, col("user_rows"))).alias("anonymous_rows"),
        count("user_id").alias("known_users"),
        total(when(is_known, col("sessions"))).alias("known_sessions"),
        total(when(~is_known, col("sessions_or_null"))).alias("anonymous_sessions"),
        avg(when(is_known, col("sessions"))).alias("avg_sessions_per_user"),
    )


def compute_batch_stats(visit_counts: DataFrame, historic: bool = False) -> DataFrame:
    """Compute one row of imputation statistics per batch from the per-batch ``visits``.

    With ``historic``, the average sessions per user is cumulative over all batches to date.
    """
    stats = aggregate_audience_metrics(visit_counts, "batch_date")
    if historic:
        # An unpartitioned window is safe here because there is only one row per day.
        cumulative_window = Window.orderBy("batch_date")
        sessions, users = (
            F.sum(c).over(cumulative_window) for c in ("known_sessions", "known_users")
        )
        stats = stats.withColumn("avg_sessions_per_user", try_divide(sessions, users))
    sessions_per_group = group_size("avg_sessions_per_user")
    return stats.select(
        "batch_date",
        "known_users",
        "avg_sessions_per_user",
        sessions_per_group.alias("group_size"),
        "anonymous_sessions",
        count_full_groups("anonymous_sessions", sessions_per_group).alias(
            "synthetic_ids"
        ),
        (col("anonymous_sessions") % sessions_per_group).alias("leftover_sessions"),
    )


def rank_anonymous_sessions(visit_counts: DataFrame) -> DataFrame:
    """Rank the sessions that have anonymous rows, given the per-batch ``visits``.

    ``session_rank`` starts at 1 in each batch and is ordered by session id, nulls first.
    """
    anonymous_visits = visit_counts.filter(all_null("user_id"))
    sessions = anonymous_visits.select(
        *SESSION_BATCH_KEY, col("row_count").alias("anonymous_rows")
    )
    return with_row_number(sessions, ["batch_date"], ["session_id"], "session_rank")


def is_imputable() -> Column:
    """Return a predicate for anonymous rows that have a session id to impute a user from."""
    return all_null("user_id") & all_not_null("session_id")


def fill_missing_user_ids(
    events: DataFrame,
    join_session_users: Callable[[DataFrame], DataFrame],
    flag_col: str,
    filter_non_imputable: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Fill null user ids from the ``session_user_id`` column added by ``join_session_users``.

    Only imputable rows are joined; the rest skip the shuffle and go through
    ``filter_non_imputable``. ``flag_col`` names a new column that is true for the filled rows.
    """
    filled = join_session_users(events.filter(is_imputable())).withColumns(
        {"user_id": col("session_user_id"), flag_col: all_not_null("session_user_id")}
    )
    non_imputable = filter_non_imputable(events.filter(~is_imputable())).withColumn(
        flag_col, lit(False)
    )
    return non_imputable.unionByName(filled.drop("session_user_id"))


@dataclass(frozen=True)
class Imputation:
    """Precomputed state for assigning synthetic user ids to a set of batches.

    Attributes:
        pairs: The materialized per-batch ``visits``.
        figures: The result of ``compute_batch_stats``, collected to the driver (one row per day).
        sessions: The result of ``rank_anonymous_sessions``.
    """

    pairs: DataFrame
    figures: DataFrame
    sessions: DataFrame

    @classmethod
    def prepare(cls, events: DataFrame, historic: bool = False) -> "Imputation":
        """Build the imputation state in one scan of the user and session columns of ``events``."""
        return cls.from_visits(materialize(visits(events, "batch_date")), historic)

    @classmethod
    def from_visits(
        cls, visit_counts: DataFrame, historic: bool = False
    ) -> "Imputation":
        """Build the imputation state from already materialized per-batch ``visits``."""
        spark = visit_counts.sparkSession
        stats, sessions = run_in_parallel(
            spark,
            lambda: spark.createDataFrame(
                compute_batch_stats(visit_counts, historic).toArrow()
            ),
            lambda: rank_anonymous_sessions(visit_counts),
        )
        return cls(visit_counts, stats, sessions)

    def mapping(self, assign_leftovers: bool = False) -> DataFrame:
        """Return each anonymous session with its ``group_size``, ``fake_index`` and ``fake_id``.

        Sessions after the last full group get an id only if ``assign_leftovers`` is set.
        """
        group_index = count_full_groups(col("session_rank") - 1, "group_size")
        has_id = lit(assign_leftovers) | (group_index < col("synthetic_ids"))
        return self.sessions.join(broadcast(self.figures), "batch_date").select(
            *self.sessions.columns,
            "group_size",
            group_index.alias("fake_index"),
            when(
                has_id, synthetic_id(group_index, run_date_for_batch("batch_date"))
            ).alias("fake_id"),
        )

    def look_up(
        self, events: DataFrame, assign_leftovers: bool, how: str = "left"
    ) -> DataFrame:
        """Join ``events`` to their session's synthetic id, added as ``session_user_id``."""
        session_users = self.mapping(assign_leftovers).select(
            *SESSION_BATCH_KEY, col("fake_id").alias("session_user_id")
        )
        session_dist = KeyDistribution(
            self.pairs.filter(all_null("user_id")),
            SESSION_BATCH_KEY,
            weight="row_count",
        )
        return session_dist.join(events, session_users, how, bound=self.pairs)

    def apply(self, events: DataFrame, assign_leftovers: bool = False) -> DataFrame:
        """Fill in synthetic user ids and add an ``imputed`` flag, preserving the row count."""
        if not fits_broadcast(self.pairs):
            return fill_missing_user_ids(
                events, lambda df: self.look_up(df, assign_leftovers), "imputed"
            )
        # A broadcast join does not shuffle the identified rows, so join all rows in one scan.
        is_imputed = all_null("user_id") & all_not_null("session_user_id")
        updated_columns = {
            "user_id": coalesce("user_id", "session_user_id"),
            "imputed": is_imputed,
        }
        joined = self.look_up(events, assign_leftovers).withColumns(updated_columns)
        return joined.select(*events.columns, "imputed")


def impute_users(events: DataFrame, assign_leftovers: bool = False) -> DataFrame:
    """Impute synthetic user ids for each batch, leaving existing user ids unchanged."""
    return Imputation.prepare(events).apply(events, assign_leftovers)


def compare_known_and_synthetic_users(imputed_events: DataFrame) -> DataFrame:
    """Compare the mean activity of known and synthetic users in the output of ``impute_users``."""
    user_type = when(col("imputed"), "synthetic").otherwise("known").alias("kind")
    per_user = (
        imputed_events.filter(all_not_null("user_id"))
        .groupBy(user_type, "user_id")
        .agg(
            count_distinct("session_id").alias("sessions"),
            count_distinct("id").alias("events"),
            count_distinct("city").alias("cities"),
            bool_or(is_event("purchase")).cast("int").alias("buyer"),
        )
    )
    return per_user.groupBy("kind").agg(
        count("*").alias("users"),
        *(avg(name).alias(f"mean_{name}") for name in ("sessions", "events", "cities")),
        avg("buyer").alias("buyer_share"),
    )
