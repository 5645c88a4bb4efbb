"""End-to-end CLI tests, from input files to reports, using synthetic extracts."""

import pytest

from clickmill.cli import main
from clickmill.sources.batches import read_batches, read_daily_partitions
from clickmill.streaming.order_status import get_order_status_table
from clickmill.streaming.purchase_match import read_purchase_matches
from tests.builders import deliver, make_event, make_df, values


@pytest.fixture
def roots(spark, tmp_path) -> list[str]:
    rows = [
        make_event(1, "7", "mixed"),
        make_event(2, None, "mixed"),
        make_event(3, None, "a"),
        "x,short",
    ]
    deliver(tmp_path, "2024-02-29/events_0.csv", rows, landed="2024-02-29 23:00")
    return ["--input", str(tmp_path), "--output", str(tmp_path / "out")]


@pytest.mark.parametrize(
    "command",
    [
        "ingest --run-date 2024-03-01",
        "schedule --first 2024-03-01 --last 2024-03-02",
        "watch",
    ],
)
def test_ingestion_commands_apply_cleaning_rules(spark, roots, command):
    main([*command.split(), *roots, "--mixed", "backfill"])
    published = values(read_batches(spark, roots[-1]), "id", "user_id")
    assert published == [(1, "7"), (2, "7"), (3, "fake_id_1_2024-03-01")]


@pytest.mark.parametrize("name", ["all [1].csv", "_dump.txt"])
def test_export_cleans_file_and_records_counts(spark, roots, tmp_path, capsys, name):
    deliver(
        tmp_path, name, [make_event(1, "7", "s"), " ", make_event(1, "7", "s"), "2,7"]
    )
    output_dir = roots[-1]
    run_date_args = ["--run-date", "2024-03-01"]
    with pytest.raises(SystemExit, match="Nothing is at"):
        main(
            [
                "export",
                "--input",
                f"{tmp_path}/{name}",
                "--output",
                output_dir,
                *run_date_args,
            ]
        )
    assert not (tmp_path / "out").exists()

    main(
        [
            "export",
            "--input",
            f"{tmp_path}/events_input/{name}",
            "--output",
            output_dir,
            *run_date_args,
        ]
    )
    assert values(
        spark.read.parquet(
            f"{output_dir}/cleaned_data/cleaned_events_batch_2024-03-01"
        ),
        "id",
    ) == [1]
    main(["ingest", *roots, *run_date_args])
    main(["counts", "--input", output_dir, *run_date_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|export|row_count|NULL|3|1|" in stdout
        and "|nightly|null_count|user_id|2|0|" in stdout
    )


def test_audit_checks_all_extracts(spark, tmp_path, capsys):
    extracts = {
        "users": "id\n1\n",
        "orders": "shipped_at,delivered_at,returned_at\n,2024-02-29T10:15:00Z,\n",
        "products": "\nid,brand,cost\n1,,\n2,Acme,2.5\n",
    }
    for name, text in extracts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    path_args = [f"--{name}={tmp_path}/{name}.csv" for name in extracts]
    main(["audit", "--input", str(tmp_path), "--output", str(tmp_path), *path_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    for line in (
        "delivered_not_shipped|NULL|1",
        "filled|null_count|brand|0",
        "filled|null_count|cost|1",
    ):
        assert line in stdout
    assert values(spark.read.parquet(f"{tmp_path}/products_missing_brand"), "id") == [1]


def test_ingest_exits_with_error_when_date_has_no_files(roots):
    with pytest.raises(SystemExit, match="events_input/2024-03-04"):
        main(["ingest", "--run-date", "2024-03-05", *roots])


def test_arrivals_and_check_validate_files_before_ingestion(spark, roots, capsys):
    main(["arrivals", "--first", "2024-02-29", "--last", "2024-03-01", *roots[:2]])
    stdout = capsys.readouterr().out
    assert stdout.index("true") < stdout.index("false")
    main(["check", *roots])
    assert values(spark.read.parquet(f"{roots[-1]}/quarantine"), "line_no") == [5]


def test_backfill_deduplicates_table(spark, tmp_path):
    make_df(spark, [make_event(1, None, "a")] * 2).write.parquet(str(tmp_path / "raw"))
    main(
        [
            "backfill",
            "--input",
            str(tmp_path / "raw"),
            "--output",
            str(tmp_path / "clean"),
        ]
    )
    assert read_daily_partitions(spark, str(tmp_path / "clean")).count() == 1


def test_loaded_extracts_can_be_queried(spark, tmp_path):
    for name in ("users", "orders", "products", "order_items"):
        (tmp_path / "tables" / name).mkdir(parents=True)
        (tmp_path / "tables" / name / "0.csv").write_text("id,brand\n1,Acme\n2,\n")
    data_dir = str(tmp_path / "data")
    main(["extracts", "--input", str(tmp_path), "--output", data_dir])
    main(
        [
            "query",
            "fill_product_nulls",
            "--input",
            data_dir,
            "--output",
            data_dir,
            "--save",
            f"{data_dir}/x",
        ]
    )
    for table in ("filled_products", "x"):
        assert values(spark.read.parquet(f"{data_dir}/{table}"), "brand") == [
            "Acme",
            "Suli",
        ]


def test_query_accepts_only_declared_parameters(spark, awkward_tables, tmp_path):
    command = ["query", "rolling_active_users", "--input", awkward_tables]
    main([*command, "--set", "first=2024-02-24", "--save", str(tmp_path / "days")])
    assert spark.read.parquet(str(tmp_path / "days")).count() == 2
    with pytest.raises(SystemExit, match="first"):
        main([*command, "--set", "since=2024-02-24"])


def test_streaming_jobs_read_from_table_directory(spark, awkward_tables, tmp_path):
    options = [
        "--input",
        awkward_tables,
        "--output",
        str(tmp_path),
        "--state-partitions",
        "2",
    ]
    for name in ("order_status", "purchase_match"):
        main(["stream", name, *options])
    assert not get_order_status_table(spark, str(tmp_path)).read().isEmpty()
    assert not read_purchase_matches(spark, str(tmp_path)).isEmpty()
