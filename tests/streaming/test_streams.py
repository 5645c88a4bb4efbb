"""Tests for streaming jobs with incremental input, checkpoint restarts and micro-batch replay."""

import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from clickmill.schemas import DELIVERED_EVENT_SCHEMA, ORDER, ORDER_CHANGE_SCHEMA
from clickmill.sources.batches import get_batch_path, read_batches
from clickmill.streaming.hourly_quality import (
    get_hourly_quality_table,
    start_hourly_quality,
)
from clickmill.streaming.ingest import start_ingest
from clickmill.streaming.order_status import get_order_status_table, start_order_status
from clickmill.streaming.purchase_match import (
    read_purchase_matches,
    start_purchase_match,
)
from clickmill.streaming.runner import RunOptions, read_arrivals, deduplicate_map_side
from clickmill.streaming.session_identity import (
    get_session_identity_table,
    start_session_identity,
)
from clickmill.streaming.valid_events import read_valid_events, start_valid_events
from tests.builders import (
    at,
    list_parquet_files,
    deliver,
    make_event,
    make_df,
    get_physical_plan,
    values,
)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, folder: Path, schema=DELIVERED_EVENT_SCHEMA):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = read_arrivals(spark, self._folder, schema)

    def receive(self, *rows: dict) -> None:
        df = make_df(self._spark, list(rows), self._schema)
        df.write.parquet(self._folder, mode="append")


@pytest.fixture
def root(tmp_path, configure) -> str:
    configure({"spark.sql.shuffle.partitions": "2"})
    return str(tmp_path / "job")


@pytest.fixture
def events(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "events")


def run_with_batch_replay(start_query: Callable, root: str) -> None:
    """Run the query, then replay its last batch to simulate a crash between write and commit."""
    start_query().awaitTermination()
    (commits_dir,) = Path(root).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    start_query().awaitTermination()


def test_valid_events_are_deduplicated_across_batches(spark, events, root):
    events.receive(
        make_event(1, None, "s"),
        make_event(1, None, "s"),
        make_event(2, "u", "s", event_type="x"),
    )
    start_valid_events(events.stream, root).awaitTermination()
    events.receive(
        make_event(1, None, "t"),
        make_event(1, "u", "s"),
        make_event(2, "u", "s", event_type="cart"),
    )
    events.receive(make_event(None, None, None), make_event(None, None, None))
    run_with_batch_replay(lambda: start_valid_events(events.stream, root), root)

    assert values(
        read_valid_events(spark, root), "id", "user_id", "session_id", "event_type"
    ) == [
        (None, None, None, "home"),
        (1, None, "s", "home"),
        (1, "u", "s", "home"),
        (2, "u", "s", "cart"),
    ]
    assert Path(root, "valid_events", "event_type=cart").is_dir()


def test_map_side_deduplication_keeps_each_key_once_per_partition(spark):
    df = spark.range(6000, numPartitions=3).withColumn(
        "key", when(col("id") % 2 == 0, col("id"))
    )
    assert values(deduplicate_map_side(df, ["key"]), "key") == [None] * 3 + list(
        range(0, 6000, 2)
    )


def test_map_side_deduplication_passes_only_key_columns_to_udf(spark):
    df = spark.range(1).selectExpr(
        "inline(array((0, 0), (1, 1), (0, 2), (1, 3))) AS (key, id)"
    )
    deduplicated_df = deduplicate_map_side(df, ["key"])
    assert values(deduplicated_df, "key", "id") == [(0, 0), (1, 1)]
    assert re.search(r"is_first\(key#\w+\)", get_physical_plan(deduplicated_df))


def test_query_uses_rocksdb_state_store_and_preserves_session_conf(spark, events, root):
    original_conf = spark.conf.getAll
    query = start_hourly_quality(
        events.stream, root, RunOptions("1 second", state_partitions=3)
    )
    try:
        events.receive(make_event(1, None, "s", created_at=at("2024-01-30 10:00")))
        query.processAllAvailable()
        (state_operator,) = next(
            p for p in query.recentProgress if p.numInputRows
        ).stateOperators
    finally:
        query.stop()
    assert state_operator.numShufflePartitions == 3
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_late_event_is_counted_in_its_event_time_window(spark, events, root):
    old_time = at("2020-01-01 10:59:59")
    new_time = at("2024-01-30 10:00")
    events.receive(
        make_event(1, None, "s", created_at=old_time),
        make_event(2, "u", "s", created_at=new_time),
    )
    start_hourly_quality(events.stream, root).awaitTermination()
    events.receive(
        make_event(3, "u", None, created_at=old_time, event_type=None),
        make_event(4, "u", "s"),
    )
    run_with_batch_replay(lambda: start_hourly_quality(events.stream, root), root)

    hourly_metrics = get_hourly_quality_table(spark, root).read().drop("hour_start")
    assert values(hourly_metrics, *hourly_metrics.columns) == [
        (1, 0, 0, 1),
        (2, 1, 1, 1),
    ]


def test_session_identity_updates_incrementally(spark, events, root):
    def read_state() -> list:
        sessions = get_session_identity_table(spark, root).read()
        return values(sessions, "identity", "user_id", "row_count")

    assert read_state() == []
    events.receive(make_event(1, None, "s"))
    run_with_batch_replay(lambda: start_session_identity(events.stream, root), root)
    assert read_state() == [("anonymous", None, 1)]
    events.receive(
        make_event(3, "a", "s", sequence_number=3),
        make_event(2, "b", "s", sequence_number=2),
    )
    run_with_batch_replay(lambda: start_session_identity(events.stream, root), root)
    assert read_state() == [("mixed", "b", 3)]


def test_order_counts_apply_latest_change_and_retract_previous_state(
    spark, tmp_path, root
):
    earlier = at("2024-01-01 12:00")
    later = at("2024-01-02 12:00")
    initial_orders = make_df(
        spark, [{"order_id": 1, "created_at": earlier, "shipped_at": earlier}], ORDER
    )
    changes = FileStreamSource(spark, tmp_path / "changes", ORDER_CHANGE_SCHEMA)
    date_update = {
        "change_id": 2,
        "changed_at": later,
        "order_id": 1,
        "created_at": later,
    }
    stale_update = {
        "change_id": 3,
        "changed_at": earlier,
        "order_id": 1,
        "status": "Cancelled",
    }
    new_order = {
        "change_id": 4,
        "changed_at": earlier,
        "order_id": 2,
        "status": "Cancelled",
    }

    def apply_and_get_counts(*rows: dict) -> list:
        changes.receive(*rows)
        run_with_batch_replay(
            lambda: start_order_status(initial_orders, changes.stream, root), root
        )
        counts = get_order_status_table(spark, root).read()
        return values(counts, "order_date", "orders", "shipped", "cancelled")

    assert apply_and_get_counts(date_update) == [(later.date(), 1, 0, 0)]
    assert apply_and_get_counts(stale_update, date_update, new_order, new_order) == [
        (None, 1, 0, 1),
        (later.date(), 1, 0, 0),
    ]


def test_purchases_join_orders_regardless_of_arrival_order(
    spark, tmp_path, events, root
):
    orders = FileStreamSource(spark, tmp_path / "orders", ORDER)

    def make_purchase(event_id: int, user_id: str) -> dict:
        event_time = at("2024-01-30 10:00:30")
        return make_event(
            event_id, user_id, "s", event_type="purchase", created_at=event_time
        )

    def make_order(order_id: int, user_id: int, time: str) -> dict:
        return {
            "order_id": order_id,
            "user_id": user_id,
            "created_at": at(f"2024-01-30 {time}"),
        }

    events.receive(make_purchase(1, "7"), make_purchase(2, "07"))
    orders.receive(make_order(10, 7, "10:00:30"), make_order(11, 8, "10:01:00"))
    start_purchase_match(events.stream, orders.stream, root).awaitTermination()
    events.receive(make_purchase(1, "7"), make_purchase(3, "8"))
    orders.receive(
        make_order(12, 7, "10:01:30"),
        make_order(13, 7, "10:01:31"),
        make_order(14, 7, "10:00:29"),
    )
    run_with_batch_replay(
        lambda: start_purchase_match(events.stream, orders.stream, root), root
    )

    matches = values(read_purchase_matches(spark, root), "event_id", "order_id")
    assert matches == [(1, 10), (1, 12), (3, 11)]


def test_skewed_purchases_are_balanced_across_state_partitions(
    spark, tmp_path, events, root
):
    orders = FileStreamSource(spark, tmp_path / "orders", ORDER)
    event_time = at("2024-01-30 10:00:30")
    skewed_purchases = [
        make_event(n, "7", "s", event_type="purchase", created_at=event_time)
        for n in range(3000)
    ]
    events.receive(*skewed_purchases)
    orders.receive({"order_id": 1, "user_id": 7, "created_at": event_time})
    start_purchase_match(events.stream, orders.stream, root).awaitTermination()
    assert values(read_purchase_matches(spark, root), "event_id") == list(range(3000))

    reader = spark.read.format("statestore").options(operatorId=1, joinSide="right")
    join_state = reader.load(f"{root}/progress/purchase_matches").filter(
        "value.event_id >= 0"
    )
    rows_per_partition = values(join_state.groupBy("partition_id").count(), "count")
    assert rows_per_partition == pytest.approx([1500, 1500], rel=0.2)


def test_late_file_fully_reprocesses_only_its_batch_date(spark, tmp_path, root):
    deliver(tmp_path, "2024-02-29/events_a.csv", [make_event(1, None, "b")])
    deliver(tmp_path, "2024-03-01/events_a.csv", [make_event(2, "7", "s")])
    start_ingest(spark, str(tmp_path), root).awaitTermination()
    other_batch_files = list_parquet_files(get_batch_path(root, date(2024, 3, 1)))

    deliver(
        tmp_path,
        "2024-02-29/events_b.csv",
        [make_event(3, None, "a")],
        landed="2024-03-01 09:00",
    )
    run_with_batch_replay(lambda: start_ingest(spark, str(tmp_path), root), root)
    assert values(read_batches(spark, root), "id", "user_id") == [
        (1, "fake_id_2_2024-03-01"),
        (2, "7"),
        (3, "fake_id_1_2024-03-01"),
    ]
    assert (
        list_parquet_files(get_batch_path(root, date(2024, 3, 1))) == other_batch_files
    )

    all_files = list_parquet_files(root)
    start_ingest(spark, str(tmp_path), root).awaitTermination()
    assert list_parquet_files(root) == all_files
