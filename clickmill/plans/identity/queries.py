"""Identity resolution reports over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickmill.functions.conditions import all_not_null
from clickmill.plans.identity import imputation, mixed
from clickmill.plans.identity.clusters import cluster_sessions
from clickmill.plans.identity.imputation import Imputation, assign_single_batch
from clickmill.plans.identity.places import count_location_candidates
from clickmill.plans.period import RUN_DATE
from clickmill.sources.metrics import save_with_metrics
from clickmill.sources.tables import read_table, read_tables, run_sql
from clickmill.workspace import new_scratch_path

_SESSION_COUNTS = """
    SELECT user_id, count(DISTINCT session_id) AS number_of_sessions
    FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per known user with Spark SQL."""
    return run_sql(
        spark, _SESSION_COUNTS, web_events=read_table(spark, data_dir, "web_events")
    )


def avg_sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ``sessions_per_user`` to size synthetic users; null if there are no known users."""
    query = f"SELECT avg(number_of_sessions) AS avg_sessions_per_user FROM ({_SESSION_COUNTS})"
    return run_sql(spark, query, web_events=read_table(spark, data_dir, "web_events"))


def batch_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean sessions per user, group size, synthetic ID and leftover session counts."""
    user_sessions = imputation.visits(
        read_table(spark, data_dir, "web_events"), "batch_date"
    )
    return imputation.compute_batch_stats(user_sessions)


def anonymous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's anonymous sessions with their row count and rank within the day."""
    user_sessions = imputation.visits(
        read_table(spark, data_dir, "web_events"), "batch_date"
    )
    return imputation.rank_anonymous_sessions(user_sessions)


def anonymous_session_mapping(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Map each anonymous session to its rank, group and synthetic ID."""
    events = assign_single_batch(read_table(spark, data_dir, "web_events"), run_date)
    mapping = Imputation.prepare(events).mapping()
    return mapping.select("session_rank", "session_id", "fake_index", "fake_id")


def synthetic_id_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the synthetic IDs generated by nightly runs, with their session counts and ranges."""
    mapping = Imputation.prepare(read_table(spark, data_dir, "web_events")).mapping()
    return (
        mapping.filter(all_not_null("fake_id"))
        .groupBy("batch_date", "fake_index", "fake_id")
        .agg(
            count("session_id").alias("sessions"),
            F.min("session_id").alias("first_session_id"),
            F.max("session_id").alias("last_session_id"),
        )
    )


def impute_anonymous_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw event with the user ID its nightly run assigns, before any filtering."""
    return imputation.impute_users(read_table(spark, data_dir, "web_events"))


def impute_all_anonymous_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Impute all anonymous sessions, including the final partial group, and save the result."""

    def impute(events: DataFrame) -> DataFrame:
        batch = assign_single_batch(
            events.withColumnRenamed("batch_date", "delivered_on"), run_date
        )
        imputed = imputation.impute_users(batch, assign_leftovers=True)
        return imputed.drop("batch_date").withColumnRenamed(
            "delivered_on", "batch_date"
        )

    output_path = (
        f"{output_root or new_scratch_path(spark, 'imputation')}/imputed_events"
    )
    return save_with_metrics(
        read_table(spark, data_dir, "web_events"), impute, output_path
    )


def impute_with_historic_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily synthetic IDs using the cumulative average, which smooths low-volume days."""
    events = read_table(spark, data_dir, "web_events")
    synthetic_id = when(all_not_null("session_id"), col("fake_id")).alias("fake_id")
    mapping = Imputation.prepare(events, historic=True).mapping()
    return mapping.select("batch_date", "session_id", "group_size", synthetic_id)


def synthetic_user_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and known users. Review this before training a model on imputed data."""
    events = assign_single_batch(read_table(spark, data_dir, "web_events"), RUN_DATE)
    return imputation.compare_known_and_synthetic_users(imputation.impute_users(events))


def mixed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that contain both anonymous and identified events."""
    return mixed.find_mixed_sessions(read_table(spark, data_dir, "web_events"))


def drop_mixed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with mixed sessions removed."""
    return mixed.drop_mixed_sessions(read_table(spark, data_dir, "web_events"))


def drop_mixed_identified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the identified events of mixed sessions removed."""
    return mixed.drop_identified_rows(read_table(spark, data_dir, "web_events"))


def backfill_session_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session's user ID on events before sign-in and after sign-out."""
    return mixed.backfill_users(read_table(spark, data_dir, "web_events"))


def mixed_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each mixed-session policy affects row counts and imputation."""
    return mixed.compare_policies(read_table(spark, data_dir, "web_events"))


def location_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered users at each location with anonymous traffic."""
    return count_location_candidates(
        *read_tables(spark, data_dir, "web_events", "store_users")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into visitors by shared user IDs and IP addresses with few users."""
    return cluster_sessions(read_table(spark, data_dir, "web_events"))
