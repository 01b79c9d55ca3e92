"""End-to-end CLI tests that chain jobs as an operator would."""

import json

import pytest

from ridetime.cli import main
from ridetime.cli.commands import COMMANDS
from ridetime.jobs.bronze import SNAPSHOTS
from ridetime.jobs.daily import Storage
from ridetime.jobs.gold import TRIPS
from ridetime.jobs.reports import REPORTS, ZONE_REPORTS, run_report
from ridetime.jobs.silver import POSITIONS
from ridetime.jobs.summaries import FLEET_SUMMARIES, RIDE_SUMMARIES
from tests.builders import (
    HOME,
    ZONES,
    at,
    document,
    gzip_json_lines,
    poll,
    raw_snapshots,
    read_tree,
    collect_sorted_rows,
    report,
    make_position_snapshot,
    write_tree,
)


@pytest.fixture
def run(spark, database, tmp_path, data_root, capsys):
    """Return a CLI runner that substitutes ``{db}``, ``{tmp}`` and ``{data}`` and returns stdout."""

    def run_command(command: str) -> str:
        placeholders = {"db": database, "tmp": tmp_path, "data": data_root / "sf0.001"}
        main([arg.format(**placeholders) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def one_ride(tmp_path) -> None:
    """Create a bucket with one 20-minute ride and a zones file defining the home zone."""
    ride = gzip_json_lines(
        make_position_snapshot(0, "H"),
        make_position_snapshot(600, "O"),
        make_position_snapshot(1200, "P"),
        make_position_snapshot(0, "H", py=0.0),
    )
    write_tree(tmp_path / "bucket/raw/positions", {"c1/ride.json.gz": ride})
    home_zone = {
        "zone": "home",
        "lat": HOME.lat,
        "lon": HOME.lon,
        "radius_m": HOME.radius_m,
    }
    (tmp_path / "zones.json").write_text(json.dumps(home_zone))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: ridetime {name}" in capsys.readouterr().out


def test_how_long_returns_ride_duration_from_daily_job_stats(run, one_ride):
    run(
        "daily --bucket {tmp}/bucket --root {tmp}/r --database {db}_a --zones {tmp}/zones.json"
    )
    command = "how-long home_to_park --stats {db}_b.gold_ride_time_stats --at 2030-01-01T10:30"
    assert "weekday|10|1|20.0|20.0" in run(
        "--attach {db}_b {tmp}/r/tables " + command
    ).replace(" ", "")


def test_reports_run_on_daily_job_tables(spark, database, run, one_ride):
    run(
        "daily --bucket {tmp}/bucket --root {tmp}/r --database {db} --zones {tmp}/zones.json"
    )
    assert "|20.0" in run("report slowest-rides --over {db}.gold_trips")
    assert "|c1 " in run("report collection-gaps --over {db}.bronze_snapshots")
    assert "|park|" in run(
        "report visits --over {db}.silver_positions --zones {tmp}/zones.json"
    )
    run("ride-summaries --trips {db}.gold_trips --table {db}.rides")
    run("fleet-summaries --silver {db}.silver_positions --table {db}.fleet")

    storage = Storage("unused", database)
    tables = {
        SNAPSHOTS: storage.bronze,
        POSITIONS: storage.silver,
        TRIPS: storage.trips,
    }
    tables |= {
        RIDE_SUMMARIES: f"{database}.rides",
        FLEET_SUMMARIES: f"{database}.fleet",
    }
    for name, (spec, _) in REPORTS.items():
        assert run_report(spark, name, tables[spec]).columns
    for name in ZONE_REPORTS:
        assert run_report(spark, name, storage.silver, ZONES).columns


def test_layers_can_be_built_individually(spark, database, run, one_ride, tmp_path):
    run("sync --bucket {tmp}/bucket --landing {tmp}/landing")
    run("bronze --landing {tmp}/landing --checkpoint {tmp}/loaded --table {db}.bronze")
    run("silver --bronze {db}.bronze --table {db}.silver --max-age-minutes 0.1")
    assert spark.table(f"{database}.silver").isEmpty()
    run(
        "backfill --bronze {db}.bronze --table {db}.silver --first 2019-02-05 --last 2019-02-05"
    )
    run(
        "gold --silver {db}.silver --trips {db}.trips --stats {db}.stats "
        "--zones {tmp}/zones.json --park-radius-m 4000 --time-zone UTC"
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.stats"), "hour_local", "p50_minutes"
    ) == [(12, 10.0)]

    assert "outside_box" in run(
        "quarantine-reports --bronze {db}.bronze --table {db}.rejected"
    )
    for table, job_command in {
        "denoised": "denoise --silver {db}.silver --spikes {db}.spikes",
        "rides": "ride-summaries --trips {db}.trips",
        "fleet": "fleet-summaries --silver {db}.silver",
        "duration": "train-ride-time --trips {db}.trips",
        "remaining": "train-remaining-time --silver {db}.silver --zones {tmp}/zones.json",
    }.items():
        run(f"{job_command} --table {{db}}.{table}")
        assert not spark.table(f"{database}.{table}").isEmpty()

    predict_command = (
        "predict-ride-time home_to_park --model {db}.duration --trips {db}.trips"
    )
    assert "10.0|" in run(f"{predict_command} --line L1-10 --at 2019-02-05T12:30Z")
    predict_command = (
        "arrivals --model {db}.remaining --silver {db}.silver --zones {tmp}/zones.json"
    )
    run(predict_command + " --at 2019-02-05T12:11Z --output {tmp}/arrivals")
    arrivals_df = spark.read.parquet(str(tmp_path / "arrivals"))
    assert collect_sorted_rows(arrivals_df, "trip", "expected_at") == [
        ("home_to_park", at(1200))
    ]
    assert "home_to_park" not in run(predict_command + " --at 2019-02-05T12:21Z")


def test_backfills_resolve_audit_failures(spark, database, run, one_ride, tmp_path):
    # The ride spans midnight, and its first position in the park was reported six minutes late.
    late_snapshot = document(at(43_260 + 360), poll(report(at(43_260), "P")))
    overnight_ride = gzip_json_lines(
        make_position_snapshot(42_600, "H"),
        late_snapshot,
        make_position_snapshot(43_800, "P"),
    )
    write_tree(tmp_path / "bucket/raw/positions", {"c1/night.json.gz": overnight_ride})
    storage_args = "--root {tmp}/r --database {db} --zones {tmp}/zones.json"
    run(f"daily --bucket {{tmp}}/bucket {storage_args}")
    audit_command = f"audit {storage_args} --first 2019-02-05 --last 2019-02-06"
    run(audit_command)

    max_age_args = "--max-age-minutes 10"
    date_args = "--first 2019-02-06 --last 2019-02-06"
    with pytest.raises(
        SystemExit, match=r"^\w+\.silver_positions is wrong for 2019-02-06.$"
    ):
        run(f"{audit_command} {max_age_args}")
    table_args = "--bronze {db}.bronze_snapshots --table {db}.silver_positions"
    run(f"backfill {table_args} {date_args} {max_age_args}")
    with pytest.raises(SystemExit, match=r"^\w+\.gold_trips is wrong for 2019-02-05.$"):
        run(f"{audit_command} {max_age_args}")
    table_args = "--silver {db}.silver_positions --trips {db}.gold_trips --zones {tmp}/zones.json"
    run(f"backfill-gold {table_args} --stats {{db}}.gold_ride_time_stats {date_args}")
    run(f"{audit_command} {max_age_args}")
    assert collect_sorted_rows(
        spark.table(f"{database}.gold_trips"), "ride_minutes"
    ) == [11.0, 20.0]


def test_live_table_streams_from_bronze(spark, database, run, one_ride, tmp_path):
    def ingest_and_get_ride_minutes(files: dict[str, bytes]) -> list[float]:
        write_tree(tmp_path / "bucket", files)
        run(
            "bronze --landing {tmp}/bucket --checkpoint {tmp}/loaded --table {db}.bronze"
        )
        run(
            "follow trips --snapshots {db}.bronze --checkpoint {tmp}/followed "
            "--table {db}.live --zones {tmp}/zones.json"
        )
        spark.catalog.refreshTable(f"{database}.live")
        return collect_sorted_rows(spark.table(f"{database}.live"), "ride_minutes")

    assert ingest_and_get_ride_minutes({}) == [20.0]
    assert ingest_and_get_ride_minutes(
        {"c1/late.json.gz": gzip_json_lines(make_position_snapshot(900, "P"))}
    ) == [15.0]


def test_live_table_streams_from_directory(spark, database, run, tmp_path):
    raw_snapshots(spark, make_position_snapshot(0, "H")).write.parquet(
        str(tmp_path / "inbox")
    )
    run(
        "follow feed-health --snapshots {tmp}/inbox --checkpoint {tmp}/followed --table {db}.live"
    )
    assert collect_sorted_rows(spark.table(f"{database}.live"), "vehicles") == [1]


def test_jobs_run_on_input_tables(spark, database, run, tmp_path):
    assert "all_failed" in run("collect --inputs {data} --bucket {tmp}/bucket")
    run("export --inputs {data} --archive {tmp}/archive")
    assert read_tree(tmp_path / "bucket") and read_tree(tmp_path / "archive")
    assert " ok|" in run("quarantine-files --inputs {data} --table {db}.broken")
    run("code-history --inputs {data} --table {db}.codes")
    assert not spark.table(f"{database}.codes").isEmpty()


def test_query_result_is_printed_or_written_to_parquet(spark, run, tmp_path):
    assert "home_to_park" in run("query trip_summary --inputs {data}")
    run("query cleaning_yield --inputs {data} --output {tmp}/yield")
    assert spark.read.parquet(str(tmp_path / "yield")).count() == 1
