"""End-to-end tests for the nightly ingestion job and its scheduler."""

from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from clickmill.plans.ingestion import extracts, schedule
from clickmill.plans.ingestion.by_header import load_by_header
from clickmill.plans.ingestion.nightly import ingest_day
from clickmill.sources.batches import get_batch_path, read_batches
from clickmill.sources.drop_folder import NoEventFilesError
from clickmill.sources.filesystem import s3a_settings
from clickmill.sources.metrics import read_daily_metrics
from tests.builders import at, list_parquet_files, deliver, make_event, make_df, values

LEAP_DAY, MARCH_1, MARCH_2, MARCH_3 = (
    date(2024, 2, 29) + timedelta(days=n) for n in range(4)
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_ingest_publishes_previous_day_and_records_metrics(spark, tmp_path, out):
    deliver(
        tmp_path,
        "2024-02-29/events_a.csv",
        [make_event(1, None, "s"), make_event(2, "7", "t")],
    )
    deliver(tmp_path, "2024-02-29/events_b.csv", [make_event(1, None, "s")])

    result = ingest_day(spark, MARCH_1, tmp_path.as_uri(), out)

    assert (result.batch_date, result.rows_in, result.rows_out) == (LEAP_DAY, 3, 2)
    partition_path = (
        f"{out}/events_output/cleaned_events_batch_2024-02-29/event_type=home"
    )
    assert values(spark.read.parquet(partition_path), "user_id") == [
        "7",
        "fake_id_1_2024-03-01",
    ]
    null_counts = read_daily_metrics(spark, out).filter("column_name = 'user_id'")
    assert values(null_counts, "batch_date", "stage", "value") == [
        (LEAP_DAY, "cleaned", 0),
        (LEAP_DAY, "raw", 2),
    ]


def test_rerun_overwrites_only_its_own_batch(spark, tmp_path, out):
    deliver(
        tmp_path,
        "2024-02-29/events_a.csv",
        [make_event(1, "7", "s", event_type="cart")],
    )
    deliver(tmp_path, "2024-03-01/events_a.csv", [make_event(2, "7", "s")])
    ingest_day(spark, MARCH_1, str(tmp_path), out)
    other_batch_files = list_parquet_files(
        ingest_day(spark, MARCH_2, str(tmp_path), out).folder
    )

    deliver(tmp_path, "2024-02-29/events_a.csv", [make_event(3, "7", "s")])
    ingest_day(spark, MARCH_1, str(tmp_path), out)

    assert values(read_batches(spark, out), "id") == [2, 3]
    assert list_parquet_files(get_batch_path(out, MARCH_1)) == other_batch_files
    assert read_daily_metrics(spark, out).filter("metric = 'row_count'").count() == 4


def test_ingest_without_event_files_raises_and_writes_nothing(spark, tmp_path, out):
    deliver(tmp_path, "2024-02-29/other_a.csv", [make_event(1, "7", "s")])
    with pytest.raises(NoEventFilesError):
        ingest_day(spark, MARCH_1, str(tmp_path), out)
    assert not (tmp_path / "out").exists()


def test_directory_or_late_file_does_not_overwrite_published_batch(
    spark, tmp_path, out
):
    deliver(
        tmp_path,
        "2024-02-29/events_a.csv",
        [make_event(1, "7", "s")],
        landed="2024-03-01 05:00",
    )
    deliver(
        tmp_path / "other",
        "2024-02-29/events_a.csv/events_a.csv",
        [make_event(2, "7", "s")],
    )
    ingest_day(spark, MARCH_1, str(tmp_path), out)
    published_files = list_parquet_files(out)
    with pytest.raises(NoEventFilesError):
        ingest_day(spark, MARCH_1, str(tmp_path / "other"), out)
    with pytest.raises(NoEventFilesError):
        ingest_day(spark, MARCH_1, str(tmp_path), out, landed_by=at("2024-03-01 00:13"))
    assert list_parquet_files(out) == published_files


def test_extracts_are_typed_and_profiled(spark, tmp_path, out):
    items_csv = "h\n3000000000,x,7,,1, Sent,2024-02-30 10:00:00 UTC,2024-02-29T10:00:00Z,,,-2.5,more\n"
    for name, text in {
        "order_items": items_csv,
        "users": "id,city\n007,\n8,9a\n",
    }.items():
        (tmp_path / "tables" / name).mkdir(parents=True)
        (tmp_path / "tables" / name / "0.csv").write_text(text)
    (item,) = extracts.read_order_items(spark, str(tmp_path)).toArrow().to_pylist()
    assert {name: value for name, value in item.items() if value is not None} == {
        "id": 3_000_000_000,
        "user_id": 7,
        "inventory_item_id": 1,
        "status": " Sent",
        "shipped_at": at("2024-02-29 10:00"),
        "sale_price": -2.5,
    }
    profile = extracts.describe_extracts(
        extracts.load_extracts(spark, str(tmp_path), out, ["users"])
    )
    assert values(profile, *profile.columns) == [
        ("users", 1, "id", "integer", 2, 0),
        ("users", 2, "city", "string", 2, 1),
    ]


def test_load_by_header_maps_columns_by_name(spark):
    csv_lines = [
        "State,city,consent,userId,ID",
        'North,"A, ""B""",yes,7,1',
        "",
        'South,""',
    ]
    rows = [
        ("events_input/2024-02-29/events_a.csv", n, line)
        for n, line in enumerate(csv_lines, 1)
    ]
    events = load_by_header(
        make_df(spark, rows, "path string, line_no long, line string")
    )
    assert values(events, "id", "user_id", "city", "state", "browser") == [
        (None, None, None, "South", None),
        (1, "7", 'A, "B"', "North", None),
    ]


def test_storage_settings_are_passed_to_filesystem(spark, tmp_path, out):
    deliver(tmp_path, "2024-02-29/events_a.csv", [make_event(1, None, "s")])
    # Simulate an object store with a ViewFs mount table, whose URIs only resolve when configured.
    root = "viewfs://store/bucket"
    with pytest.raises(Py4JJavaError):
        ingest_day(spark, MARCH_1, root, f"{root}/out")
    storage = {"fs.viewfs.mounttable.store.link./bucket": tmp_path.as_uri()}
    ingest_day(spark, MARCH_1, root, f"{root}/out", storage=storage)
    assert values(read_batches(spark, out), "id") == [1]


def test_s3a_settings_enable_tls_and_omit_credentials():
    settings = s3a_settings("store.example")
    assert settings["fs.s3a.endpoint"] == "store.example"
    assert settings["fs.s3a.connection.ssl.enabled"] == "true"
    assert not [name for name in settings if name.endswith(".key")]


@pytest.fixture
def run_three_nights(spark, tmp_path, out, monkeypatch):
    """Return a schedule runner that fails day one `failures` times and returns (report, attempts)."""
    deliver(
        tmp_path,
        "2024-02-29/events_a.csv",
        [make_event(1, "7", "s")],
        "2024-03-01 00:13:00",
    )
    deliver(
        tmp_path,
        "2024-02-29/events_b.csv",
        [make_event(2, "7", "s")],
        "2024-03-01 00:13:01",
    )
    deliver(
        tmp_path,
        "2024-03-01/events_a.csv",
        [make_event(3, "7", "s")],
        "2024-03-02 09:00:00",
    )
    deliver(
        tmp_path,
        "2024-03-02/events_a.csv",
        [make_event(4, "7", "s")],
        "2024-03-02 23:00:00",
    )

    def run_schedule(failures: int):
        attempts = []

        def flaky_ingest_day(spark, run_date, *args, **kwargs):
            attempts.append(run_date)
            if run_date == MARCH_1 and attempts.count(MARCH_1) <= failures:
                raise OSError("storage is unreachable")
            return ingest_day(spark, run_date, *args, **kwargs)

        monkeypatch.setattr(schedule, "ingest_day", flaky_ingest_day)
        report = schedule.run_days(
            spark, MARCH_1, MARCH_3, str(tmp_path), out, retry_delay=timedelta(0)
        )
        return values(report, "run_date", "status", "files", "rows_out"), attempts

    return run_schedule


EXPECTED_REPORT = [
    (MARCH_1, "written", 1, 1),
    (MARCH_2, "no_input", 0, 0),
    (MARCH_3, "written", 1, 1),
]


def test_failed_run_is_retried_three_times(spark, out, run_three_nights):
    report, attempts = run_three_nights(failures=3)
    assert report == EXPECTED_REPORT
    assert attempts.count(MARCH_1) == 4
    assert values(read_batches(spark, out), "id") == [1, 4]


def test_restart_skips_completed_runs(spark, out, run_three_nights):
    with pytest.raises(OSError, match="unreachable"):
        run_three_nights(failures=4)
    assert values(read_batches(spark, out), "id") == [4]
    assert run_three_nights(failures=0) == (EXPECTED_REPORT, [MARCH_1])
    assert values(read_batches(spark, out), "id") == [1, 4]
