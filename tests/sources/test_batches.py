"""Tests for writing, overwriting and reading back batches and daily partitions."""

from datetime import date

from pyspark.sql.functions import col, date_add, lit

from clickmill.sources import batches
from tests.builders import list_parquet_files, make_event, make_df, values
from tests.comparison import assert_same_rows

DAYS = [date(2024, 1, n) for n in (1, 2, 3, 4)]


def test_any_event_type_round_trips_as_partition_value(spark, tmp_path):
    event_types = [
        None,
        "",
        "007",
        "cart ",
        "a/b=c",
        "%41",
        "é" * 200,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    event_types += ["x" * 245, "/" * 82, "a\0b"]
    events = make_df(
        spark, [make_event(1, "u", "s", event_type=t) for t in event_types]
    )
    batches.write_batch(events.drop("batch_date"), str(tmp_path))
    assert_same_rows(
        batches.read_batch(spark, str(tmp_path)), events.drop("batch_date")
    )


def test_path_safe_event_types_round_trip_with_plain_parquet_reader(spark, tmp_path):
    event_types = [None, "x" * 81, "x" * 244, "/" * 81]
    events = make_df(
        spark, [make_event(1, "u", "s", event_type=t) for t in event_types]
    ).drop("batch_date")
    batches.write_batch(events, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), events)


def test_write_batch_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for event_type in ("cart", "home"):
        events = make_df(spark, [make_event(1, "u", "s", event_type=event_type)]).drop(
            "batch_date"
        )
        batches.write_batch(events, str(tmp_path), types_fit=True)
    assert [path.name for path in tmp_path.glob("event_type=*")] == ["event_type=home"]
    assert sorted(spark.read.parquet(str(tmp_path)).columns) == sorted(events.columns)


def test_overwrite_removes_stale_partitions_and_preserves_other_days(spark, tmp_path):
    table_path = str(tmp_path / "events")
    untouched_day, same_types_day, fewer_types_day, empty_day = DAYS

    def make_rows(event_id: int, day: date, *event_types: str) -> list[dict]:
        return [
            make_event(event_id, "u", "s", batch_date=day, event_type=t)
            for t in event_types
        ]

    initial_rows = [row for day in DAYS for row in make_rows(1, day, "cart", "home")]
    initial_rows += make_rows(1, fewer_types_day, None)
    batches.overwrite_daily_partitions(make_df(spark, initial_rows), table_path, DAYS)
    untouched_files = list_parquet_files(f"{table_path}/batch_date={untouched_day}")

    new_rows = make_rows(2, same_types_day, "cart", "home") + make_rows(
        2, fewer_types_day, "home"
    )
    batches.overwrite_daily_partitions(
        make_df(spark, new_rows),
        table_path,
        [same_types_day, fewer_types_day, empty_day],
    )

    stored_df = batches.read_daily_partitions(spark, table_path)
    assert_same_rows(
        stored_df,
        make_df(spark, make_rows(1, untouched_day, "cart", "home") + new_rows),
    )
    assert (
        list_parquet_files(f"{table_path}/batch_date={untouched_day}")
        == untouched_files
    )

    batches.overwrite_daily_partitions(make_df(spark, []), table_path, DAYS)
    assert batches.read_daily_partitions(spark, table_path).isEmpty()


def test_input_ordered_by_batch_date_needs_no_rebalancing(spark, tmp_path):
    def make_events_df(day_offset):
        df = spark.range(3000, numPartitions=spark.sparkContext.defaultParallelism + 10)
        batch_date = date_add(lit(DAYS[0]), day_offset.cast("int"))
        return df.withColumns({"event_type": lit("home"), "batch_date": batch_date})

    ordered_df = make_events_df(col("id") / 750)
    assert batches.needs_rebalancing(make_events_df(col("id") % 4))
    assert not batches.needs_rebalancing(ordered_df)
    batches.overwrite_daily_partitions(ordered_df, str(tmp_path), DAYS, rebalance=False)
    assert_same_rows(
        batches.read_daily_partitions(spark, str(tmp_path)).select(*ordered_df.columns),
        ordered_df,
    )


def test_read_batches_combines_daily_batches(spark, tmp_path):
    assert batches.read_batches(spark, str(tmp_path)).isEmpty()
    for day, rows in zip(
        DAYS, [[make_event(1, "u", "s")], [], [make_event(3, "u", "s")]]
    ):
        events = make_df(spark, rows).drop("batch_date")
        batches.write_batch(events, batches.get_batch_path(str(tmp_path), day))
    stored_rows = values(
        batches.read_batches(spark, str(tmp_path)), "id", "event_type", "batch_date"
    )
    assert stored_rows == [(1, "home", DAYS[0]), (3, "home", DAYS[2])]
