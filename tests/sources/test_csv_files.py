"""Tests for reading CSV files and the drop folder. The malformed lines are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.types import StructType

from clickmill.plans.ingestion.deliveries import (
    check_headers,
    list_event_files_from_lines,
)
from clickmill.sources import drop_folder
from clickmill.sources.csv_files import read_declared, read_inferred
from tests.builders import HEADER, at, deliver, make_event, values
from tests.comparison import assert_same_rows


def test_malformed_field_does_not_drop_row_or_affect_other_fields(spark, tmp_path):
    lines = [
        "other,names",
        '1,"a, b",2',
        "x, c ,3",
        "2",
        '3,"",4,surplus',
        "",
        '4,"a ""b""",y',
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    df = read_declared(
        spark, str(tmp_path), StructType.fromDDL("id long, text string, n int")
    )
    assert values(df, "id", "text", "n") == [
        (None, " c ", 3),
        (1, "a, b", 2),
        (2, None, None),
        (3, None, 4),
        (4, 'a "b"', None),
    ]


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("i,d,t,s,none\n007,1,2024-02-29T10:15:00Z,12,\n")
    (tmp_path / "b.csv").write_text("i,d,t,s,none\n,1.5,2024-02-29 10:15:00 UTC,12d,\n")
    df = read_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "timestamp",
        *["string"] * 2,
    ]
    assert values(df, "i", "d", "s") == [(None, 1.5, "12d"), (7, 1.0, "12")]


def test_reads_only_files_matching_event_path_pattern(spark, tmp_path):
    names = [
        "events_a.csv",
        "events_b c.csv",
        "Events_a.csv",
        "events-a.csv",
        "events_a.csv.tmp",
    ]
    folders = [
        "old",
        "../2024-03-01",
        "copy=1",
        "2024-02-28",
        "events_c.csv",
        "../2024-02-30",
    ]
    for event_id, name in enumerate(
        [*names, *(f"{folder}/events_a.csv" for folder in folders)]
    ):
        deliver(tmp_path, f"2024-02-29/{name}", [make_event(event_id, None, None)])
    daily_events = drop_folder.read_event_files(spark, str(tmp_path), date(2024, 2, 29))
    assert values(daily_events, "id", "file_name") == [
        (0, "events_a.csv"),
        (1, "events_b c.csv"),
    ]
    assert values(drop_folder.read_event_files(spark, str(tmp_path)), "id") == [0, 1, 6]
    assert drop_folder.list_event_files(spark, str(tmp_path)).count() == 3


def test_landed_by_cutoff_excludes_late_files(spark, tmp_path):
    deliver(
        tmp_path,
        "2024-02-29/events_a.csv",
        [make_event(1, None, None)],
        "2024-03-01 00:13:00",
    )
    deliver(
        tmp_path,
        "2024-02-29/events_b.csv",
        [make_event(2, None, None)],
        "2024-03-01 00:13:01",
    )
    on_time_df = drop_folder.read_event_files(
        spark, str(tmp_path), landed_by=at("2024-03-01 00:13")
    )
    assert values(on_time_df, "id") == [1]


def test_empty_drop_folder_returns_no_rows_but_missing_day_raises(spark, tmp_path):
    assert drop_folder.read_event_files(spark, str(tmp_path)).isEmpty()
    assert drop_folder.read_event_lines(spark, str(tmp_path)).isEmpty()
    assert drop_folder.list_event_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(drop_folder.NoEventFilesError):
        drop_folder.read_event_files(spark, str(tmp_path), date(2024, 2, 29))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"é{n}" if n % 7 else "" for n in range(400)]
    for name in ("events_a.csv", "events_b c.csv"):
        deliver(tmp_path, f"2024-02-29/{name}", lines)
    lines_df = drop_folder.read_event_lines(spark, str(tmp_path))
    assert values(lines_df, "line_no", "line") == sorted(
        [*enumerate([HEADER, *lines], 1)] * 2
    )
    assert_same_rows(
        list_event_files_from_lines(lines_df),
        drop_folder.list_event_files(spark, str(tmp_path)),
    )


@pytest.mark.parametrize("split_bytes", ["128m", "20"])
def test_whitespace_lines_are_kept_and_first_line_is_header(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    (tmp_path / "a.csv").write_text("name,n\n" + "a,1\n  \n\n" * 9 + "name,n\n")
    (tmp_path / "_b.csv").write_text("\nb,2\nc,3\n")
    (tmp_path / "c.csv").write_text(" \n\t\nd,4")
    (tmp_path / "_SUCCESS").write_text("not\ndata\n")
    read_csv = partial(
        read_declared, spark, str(tmp_path), StructType.fromDDL("name string, n int")
    )
    skip_blank_rows = [*[("a", 1)] * 9, ("c", 3), ("name", None)]
    extra_rows = [("\t", None), *[("  ", None)] * 9, ("b", 2), ("d", 4)]
    assert values(read_csv(skip_blank=True), "name", "n") == skip_blank_rows
    assert values(read_csv(), "name", "n") == sorted(skip_blank_rows + extra_rows)


def test_whitespace_line_causes_column_to_be_inferred_as_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n\n1,2\n \n")
    assert values(read_inferred(spark, str(tmp_path)), "id", "n") == [
        (" ", None),
        ("1", 2),
    ]
    assert values(read_inferred(spark, str(tmp_path), skip_blank=True), "id", "n") == [
        (1, 2)
    ]


def test_row_count_per_file_matches_header_check(spark, tmp_path):
    deliver(tmp_path, "2024-02-29/events_a.csv", ["1", " ", "", HEADER])
    (tmp_path / "events_input/2024-02-29/events_b.csv").write_text("\n1\n")
    row_counts = (
        drop_folder.read_event_files(spark, str(tmp_path)).groupBy("file_name").count()
    )
    header_report = check_headers(drop_folder.read_event_lines(spark, str(tmp_path)))
    assert values(row_counts, "count") == values(header_report, "data_rows") == [1, 3]
