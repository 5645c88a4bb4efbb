"""Test that results are unchanged when some shuffle output is lost and recomputed."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from clickmill.plans.behaviour.sessions import timelines
from clickmill.plans.cleaning.clean import CleaningRules, clean_batch
from clickmill.plans.identity.mixed import backfill_users
from clickmill.sources.tables import read_table
from tests.builders import RUN_DATE
from tests.comparison import collect_spark_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def delete_half_of_shuffle_outputs(spark: SparkSession) -> None:
    """Simulate losing one of two executors by unregistering half of each shuffle's map outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        shuffle_status = shuffle_statuses.next()
        for map_index in range(0, len(shuffle_status.mapStatuses()), 2):
            shuffle_status.removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()


def recovers_from_shuffle_loss(df: DataFrame) -> bool:
    # An extra shuffle retains some output from the first attempt to mix with recomputed output.
    shuffled_df = df.repartition("id")
    expected_rows = collect_spark_rows(shuffled_df)
    delete_half_of_shuffle_outputs(df.sparkSession)
    return collect_spark_rows(shuffled_df) == expected_rows


def guarded_cleaning(events: DataFrame) -> DataFrame:
    return clean_batch(events, RUN_DATE, CleaningRules(mixed="drop_session"))


@pytest.mark.parametrize("job", [guarded_cleaning, backfill_users, timelines])
def test_salted_and_sliced_jobs_recover_from_shuffle_loss(spark, awkward_tables, job):
    assert recovers_from_shuffle_loss(
        job(read_table(spark, awkward_tables, "web_events"))
    )


def test_nondeterministic_salt_changes_results_after_shuffle_loss(spark):
    salt_udf = udf(lambda: uuid4().hex).asNondeterministic()
    salted_df = (
        spark.range(1000, numPartitions=4)
        .withColumn("salt", salt_udf())
        .repartition("salt")
    )
    assert not recovers_from_shuffle_loss(salted_df.select("id"))
