"""Batch job integration tests on real directories: reruns, failures and late-arriving files."""

import gzip
import json
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ridetime.config import CleaningRules
from ridetime.jobs import (
    bronze,
    daily,
    export,
    gold,
    quarantine,
    silver,
    summaries,
    sync,
)
from ridetime.jobs.reprocessing import LAYERS, preview_reprocessing
from ridetime.operators import raw_files
from ridetime.operators.cleaning import clean_positions
from ridetime.operators.drift import schema_drift
from ridetime.sources.lease import AlreadyRunningError, exclusive_run
from ridetime.sources.tables import Table
from tests.builders import (
    NOON,
    ZONES,
    at,
    document,
    make_dataframe,
    gzip_json_lines,
    make_input_table,
    poll,
    raw_snapshots,
    read_tree,
    collect_sorted_rows,
    report,
    make_trips,
    make_position_snapshot,
    snapshots,
    write_tree,
)
from tests.faults import InjectedFailure, fail_on_call

MIDNIGHT = at(12 * 3600)
# Synthetic test files, intentionally corrupt.
CORRUPT_FILES = {
    "cut.json.gz": gzip_json_lines(make_position_snapshot(0, "H"))[:-9],
    "empty.json.gz": b"",
    "half.json.gz": gzip_json_lines('{"run_at": "2019'),
}


def _read_table_rows(spark, name: str, spec, *columns: str) -> list:
    return collect_sorted_rows(Table.existing(spark, name, spec).read(), *columns)


def test_sync_copies_only_missing_files(spark, tmp_path):
    objects = {"a/1.json.gz": b"one", "a/2.json.gz": b"two", "_done": b""}
    write_tree(tmp_path / "bucket/raw", objects)
    write_tree(tmp_path / "bucket/raw_old", {"3.json.gz": b"three"})
    existing_files = {"a/1.json.gz": b"changed", "a/2.json.gz.tmp": b"t"}
    landing = write_tree(tmp_path / "landing", existing_files)
    bucket = str(tmp_path / "bucket")

    assert sync.sync_bucket(spark, bucket, landing, "raw") == sync.SyncReport(3, 2, 2)
    assert read_tree(tmp_path / "landing") == objects | existing_files
    assert sync.sync_bucket(spark, bucket, landing, "raw/") == sync.SyncReport(3, 4, 0)


def test_bronze_loads_each_file_exactly_once(spark, database, tmp_path):
    landing = tmp_path / "landing"
    table = f"{database}.bronze"

    def ingest(files: dict[str, bytes]) -> int:
        return bronze.ingest(
            spark, write_tree(landing, files), str(tmp_path / "progress"), table
        )

    content = gzip_json_lines(make_position_snapshot(0, "H"))
    assert ingest({}) == 0
    assert (
        ingest(
            {"c/dt=1/b.json.gz": content, "c/x.json.gz.tmp": content} | CORRUPT_FILES
        )
        == 2
    )
    assert ingest({}) == 2
    with pytest.raises(InjectedFailure), fail_on_call(bronze, "stream_snapshots"):
        ingest(
            {
                "c/dt=0/a.json.gz": gzip_json_lines(
                    make_position_snapshot(0, "H"), "", make_position_snapshot(0, "H")
                )
            }
        )
    assert ingest({}) == 4
    assert _read_table_rows(
        spark, table, bronze.SNAPSHOTS, "source_file", "run_at"
    ) == [
        ("c/dt=0/a.json.gz", at(10)),
        ("c/dt=0/a.json.gz", at(10)),
        ("c/dt=1/b.json.gz", at(10)),
        ("half.json.gz", None),
    ]
    assert None not in _read_table_rows(spark, table, bronze.SNAPSHOTS, "ingested_at")


def test_bronze_commits_backlog_in_batches_and_resumes_from_checkpoint(
    spark, database, tmp_path
):
    files = {
        f"{n}.json.gz": gzip_json_lines(make_position_snapshot(n, "H"))
        for n in range(6)
    }
    landing = write_tree(tmp_path / "landing", files)
    checkpoint = tmp_path / "progress"
    first_commit = checkpoint / "stream/commits/0"

    def ingest() -> int:
        return bronze.ingest(
            spark, landing, str(checkpoint), f"{database}.bronze", files_per_batch=2
        )

    def crash_after_one_batch(*args):
        if first_commit.exists():
            raise RuntimeError("made-up crash")
        return raw_files.unpack_rows(*args)

    with mock.patch.object(bronze, "unpack_rows", crash_after_one_batch):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            ingest()
    assert (
        len(
            _read_table_rows(
                spark, f"{database}.bronze", bronze.SNAPSHOTS, "source_file"
            )
        )
        == 2
    )
    assert ingest() == 6
    assert _read_table_rows(
        spark, f"{database}.bronze", bronze.SNAPSHOTS, "source_file"
    ) == list(files)


@pytest.mark.parametrize(("blocks_in_memory", "times"), [(99, 1), (2, 2)])
def test_only_files_over_memory_limit_are_decompressed_twice(
    monkeypatch, blocks_in_memory, times
):
    monkeypatch.setattr(raw_files, "_BLOCK_CHARS", 4)
    monkeypatch.setattr(raw_files, "_BLOCKS_IN_MEMORY", blocks_in_memory)
    content = gzip_json_lines("first", "2", "3", "4", "fifth")
    with mock.patch.object(gzip, "open", wraps=gzip.open) as mock_gzip_open:
        assert list(raw_files.decompress_gzip(content)) == [
            "first\n",
            "2\n3\n4\n",
            "fifth",
        ]
    assert mock_gzip_open.call_count == times
    assert raw_files.decompress_gzip(content[:-3]) is None


@pytest.mark.parametrize("as_table", [False, True], ids=["folder", "table"])
def test_partitions_skipped_by_since_can_be_loaded_later(
    spark, database, tmp_path, as_table
):
    folders = [
        "c/dt=2019-02-04",
        "backup/c/dt=2019-02-04",
        "dt=2019-02-05/hour=00",
        "undated",
    ]
    files = {
        f"raw/positions/{folder}/a.json.gz": gzip_json_lines(
            make_position_snapshot(0, "H")
        )
        for folder in folders
    }
    objects_df = make_input_table(
        spark, "bucket_objects", [(key, NOON, gz) for key, gz in files.items()]
    )
    bucket = objects_df if as_table else write_tree(tmp_path / "dt=2000-01-01", files)
    storage = daily.Storage(str(tmp_path / "storage"), f"{database}_daily")

    def load(since: date | None) -> tuple:
        reports = daily.refresh(
            spark, bucket, storage, ZONES, last_task="bronze", since=since
        )
        return tuple(reports.values())

    assert load(NOON.date()) == (sync.SyncReport(seen=2, existing=0, copied=2), 2)
    assert load(None) == (sync.SyncReport(seen=4, existing=2, copied=2), 4)
    assert load(NOON.date()) == (sync.SyncReport(seen=2, existing=2, copied=0), 4)


def test_collector_is_parent_directory_of_date_partition(spark):
    expected = {"c1/dt=1/a": "c1", "backup/c1/dt=1/a": "c1", "dt=1/a": "", "c2/a": "c2"}
    files_df = make_dataframe(
        spark, [(path,) for path in expected], "source_file string"
    )
    assert dict(collect_sorted_rows(bronze.with_collector(files_df))) == expected


def test_silver_rebuild_overwrites_entire_table(spark, database):
    table = f"{database}.silver"
    silver.rebuild(snapshots(spark, make_position_snapshot(-86_400, "H")), table)
    snapshots_df = snapshots(
        spark,
        make_position_snapshot(0, "H"),
        make_position_snapshot(0, "H"),
        make_position_snapshot(60, "H", py=0.0),
    )
    assert silver.rebuild(snapshots_df, table) == silver.SilverReport(
        raw_positions=3, silver_positions=1
    )
    assert _read_table_rows(spark, table, silver.POSITIONS, "position_at") == [NOON]


def test_backfill_overwrites_only_requested_dates(spark, database):
    def make_snapshot(vehicle: str, second: float, age: float) -> dict:
        return document(
            at(second + age, MIDNIGHT), poll(report(at(second, MIDNIGHT), p=vehicle))
        )

    snapshots_df = snapshots(
        spark,
        make_snapshot("stale, but before the range", -1, 900),
        make_snapshot("reported on the day before", 0, -30),
        make_snapshot("stale, and alone on its date", 86_400, 900),
        make_snapshot("reported on the day after", 3 * 86_400 - 1, 200),
        make_snapshot("stale, but after the range", 3 * 86_400, 900),
    )
    table = f"{database}.silver"
    silver.rebuild(
        snapshots_df,
        table,
        CleaningRules(max_age=timedelta(hours=1), max_lead=timedelta()),
    )
    for _ in range(2):
        assert (
            silver.backfill(snapshots_df, table, date(2019, 2, 6), date(2019, 2, 8))
            == 2
        )
        assert _read_table_rows(spark, table, silver.POSITIONS, "vehicle") == [
            "reported on the day after",
            "reported on the day before",
            "stale, but after the range",
            "stale, but before the range",
        ]
    with pytest.raises(ValueError, match="empty"):
        silver.backfill(snapshots_df, table, date(2019, 2, 8), date(2019, 2, 6))


def test_reprocessing_preview_writes_diff_without_modifying_tables(
    spark, database, tmp_path
):
    stale_snapshot = document(at(1500), poll(report(at(600), "P")))
    early_snapshot = document(at(1170), poll(report(at(1200), "P")))
    snapshots_df = snapshots(
        spark,
        make_position_snapshot(0, "H"),
        stale_snapshot,
        early_snapshot,
        make_position_snapshot(1200, "P"),
    )
    tables = {layer: f"{database}.{layer}" for layer in LAYERS}
    old_rules = CleaningRules(max_age=timedelta(hours=1), max_lead=timedelta())
    silver.rebuild(snapshots_df, tables["silver"], old_rules)
    gold.rebuild_trips(spark, tables["silver"], tables["trips"], ZONES)
    gold.rebuild_stats(spark, tables["trips"], tables["stats"])
    files_before = read_tree(tmp_path / "tables")

    assert collect_sorted_rows(
        preview_reprocessing(snapshots_df, tables, f"{database}.diff", ZONES)
    ) == [
        ("silver", 0, 1, 1, 1),
        ("stats", 0, 0, 1, 0),
        ("trips", 0, 0, 1, 0),
    ]
    (trip_diff,) = spark.table(f"{database}.diff_trips").collect()
    assert (trip_diff.old.ride_minutes, trip_diff.new.ride_minutes) == (10.0, 20.0)
    assert read_tree(tmp_path / "tables").items() > files_before.items()


def test_denoising_removes_only_spikes(spark, database):
    documents = [
        make_position_snapshot(60 * n, place, p=vehicle)
        for n, place in enumerate("HPH")
        for vehicle in ("b", None)
    ]
    table = f"{database}.denoised"
    spikes_df = silver.remove_spikes(
        clean_positions(snapshots(spark, *documents)), table, f"{table}_out"
    )
    assert collect_sorted_rows(spikes_df, "vehicle", "position_at") == [("b", at(60))]
    assert _read_table_rows(spark, table, silver.DENOISED, "vehicle") == [
        None,
        None,
        None,
        "b",
        "b",
    ]


def test_daily_refresh_recovers_from_failure_and_processes_late_files(
    spark, database, tmp_path
):
    storage = daily.Storage(str(tmp_path / "storage"), f"{database}_daily")

    def refresh(files: dict[str, bytes]) -> dict:
        write_tree(tmp_path / "bucket/raw/positions", files)
        return daily.refresh(spark, str(tmp_path / "bucket"), storage, ZONES)

    def read_stats() -> list:
        return _read_table_rows(
            spark, storage.stats, gold.STATS, "trips", "p50_minutes"
        )

    ride = gzip_json_lines(
        make_position_snapshot(0, "H"), make_position_snapshot(1200, "P")
    )
    reports = refresh(
        {"c/ride.json.gz": ride, "backup/ride.json.gz": ride} | CORRUPT_FILES
    )
    assert [tuple(row) for row in reports["gold"]] == [("home_to_park", 1, 20.0)]
    assert read_stats() == [(1, 20.0)]

    with pytest.raises(InjectedFailure), fail_on_call(silver, "rebuild"):
        refresh({"c/late.json.gz": gzip_json_lines(make_position_snapshot(300, "H"))})
    assert read_stats() == [(1, 20.0)]

    reports = refresh({})
    assert (reports["sync"].copied, reports["bronze"]) == (0, 6)
    assert read_stats() == [(1, 15.0)]
    for table in (storage.trips, storage.stats):
        assert spark.catalog.getTable(table).description
        assert not {"lat", "lon"} & set(spark.table(table).columns)

    with exclusive_run(spark, storage.claims), pytest.raises(AlreadyRunningError):
        refresh({})


def test_incremental_refresh_matches_full_rebuild(spark, database, tmp_path):
    incremental_storage, rebuild_storage = (
        daily.Storage(str(tmp_path / n), f"{database}_{n}") for n in ("a", "b")
    )
    bucket = str(tmp_path / "bucket")
    earlier_duplicate = document(at(1200), poll(report(at(1200), "O")))
    batches = [
        gzip_json_lines(
            make_position_snapshot(0, "H"),
            make_position_snapshot(1200, "P"),
            make_position_snapshot(1500, "P"),
        ),
        gzip_json_lines(
            make_position_snapshot(86_400, "P"), make_position_snapshot(87_000, "H")
        ),
        gzip_json_lines(make_position_snapshot(300, "H"), earlier_duplicate),
    ]
    for day, content in enumerate(batches):
        write_tree(
            tmp_path / "bucket/raw/positions",
            {f"c/{day}.json.gz": content} | CORRUPT_FILES,
        )
        reports = daily.refresh(
            spark, bucket, incremental_storage, ZONES, incremental=day > 0
        )
    daily.refresh(spark, bucket, rebuild_storage, ZONES)

    assert (reports["silver"], reports["gold"]) == (6, 2)
    specs = {"silver": silver.POSITIONS, "trips": gold.TRIPS, "stats": gold.STATS}
    for name, spec in specs.items():
        expected = _read_table_rows(spark, getattr(rebuild_storage, name), spec)
        assert (
            _read_table_rows(spark, getattr(incremental_storage, name), spec)
            == expected
        )


def test_corrupt_files_are_quarantined_with_raw_content(spark, database):
    files = CORRUPT_FILES | {
        "good.json.gz": gzip_json_lines(make_position_snapshot(0, "H")),
        "notes.txt": b"",
    }
    objects = [
        (f"raw/positions/{path}", NOON, content) for path, content in files.items()
    ]
    table = f"{database}.broken"
    statuses_df = quarantine.quarantine_files(
        make_input_table(spark, "bucket_objects", objects), table
    )
    assert collect_sorted_rows(statuses_df, "status") == [
        "bad_gzip",
        "bad_json",
        "empty",
        "ignored",
        "ok",
    ]
    quarantined = _read_table_rows(
        spark, table, quarantine.BROKEN_FILES, "relative_path", "content"
    )
    assert dict(quarantined) == CORRUPT_FILES


def test_schema_drift_handles_invalid_unicode_in_field_name(spark):
    # Synthetic test data, intentionally malformed.
    files = [("a.json.gz", NOON, gzip_json_lines(r'{"\ud800": 1, "source": 2}'))]
    schema = "relative_path string, modified_at timestamp, content binary"
    drift_df = schema_drift(make_dataframe(spark, files, schema))
    assert collect_sorted_rows(drift_df, "field", "status") == [
        (r"\ud800", "undeclared"),
        ("source", "retyped"),
    ]


def test_schema_drift_handles_duplicate_keys_and_json_like_strings(spark):
    # Synthetic test data, intentionally malformed.
    duplicate_keys_json = r'{"lines": [{"code": 1, "code": "1", "code": 1e999}, "{}", [{}]], "lines": "[\"\\"}'
    files = [
        (
            "a.json.gz",
            NOON,
            gzip_json_lines(duplicate_keys_json, '{"source": true} trailing text'),
        )
    ]
    schema = "relative_path string, modified_at timestamp, content binary"
    drift_df = schema_drift(make_dataframe(spark, files, schema))
    assert collect_sorted_rows(
        drift_df, "level", "field", "json_type", "occurrences"
    ) == [
        ("poll", "code", "number", 2),
        ("poll", "code", "string", 1),
        ("snapshot", "lines", "array", 1),
        ("snapshot", "lines", "string", 1),
    ]


def test_archive_preserves_values_and_verification_detects_mismatch(spark, tmp_path):
    snapshot = document(
        "2019-02-05T01:00:00-03:00", poll(sign_main="Sé", response=None)
    )
    null_snapshot = document(None, source=None, lines=None)
    archive = str(tmp_path / "archive")
    export.export_snapshots(
        raw_snapshots(spark, snapshot, snapshot, null_snapshot), archive
    )

    lines_by_partition = {
        path.rpartition("/")[0]: gzip.decompress(content).decode().splitlines()
        for path, content in read_tree(tmp_path / "archive").items()
        if path.endswith(".json.gz")
    }
    assert [
        json.loads(line) for line in lines_by_partition["dt=2019-02-05/hour=12"]
    ] == [null_snapshot]
    first, second = lines_by_partition["dt=2019-02-05/hour=04"]
    assert first == second
    assert all(
        part in first for part in (snapshot["run_at"], '"Sé"', '"response":null')
    )

    for mismatched in (
        [snapshot, null_snapshot],
        [snapshot, snapshot, null_snapshot | {"lines": []}],
    ):
        with pytest.raises(export.ArchiveMismatchError):
            export.verify_archive(raw_snapshots(spark, *mismatched), archive)


def test_daily_summaries_can_be_overwritten_and_rolled_up_by_week(spark, database):
    table = f"{database}.summaries"
    next_day = at(86_400)
    summaries.store_ride_summaries(make_trips(spark, (NOON, 10), (NOON, 20)), table)
    summaries.store_ride_summaries(make_trips(spark, (next_day, 99)), table)
    summaries.store_ride_summaries(
        make_trips(spark, (next_day, 30), (next_day, 40)), table
    )
    summary_table = Table.existing(spark, table, summaries.RIDE_SUMMARIES)
    weekly_df = summaries.weekly_ride_quantiles(summary_table.read())
    assert collect_sorted_rows(weekly_df) == [
        ("home_to_park", date(2019, 2, 4), 4, 20.0, 40.0, 40.0)
    ]
