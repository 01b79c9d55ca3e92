"""Tests for file I/O, tables, settings and scratch storage."""

import json
import os
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridetime.config import PARK
from ridetime.sources import scratch
from ridetime.sources.changes import apply_changes
from ridetime.sources.files import list_files, read_files, write_files
from ridetime.sources.lease import AlreadyRunningError, exclusive_run
from ridetime.sources.paths import HadoopPath
from ridetime.sources.settings import read_watch_list, read_zones, ride_zones
from ridetime.sources.tables import (
    NULL_DATE_PARTITION,
    TableSpec,
    Table,
    ensure_database,
)
from tests.builders import (
    HOME,
    NOON,
    at,
    make_dataframe,
    read_tree,
    collect_sorted_rows,
    write_tree,
)
from tests.faults import InjectedFailure, fail_on_call

EVENTS_LAYOUT = TableSpec(
    "Things that happened.", "name string, at timestamp", timed_by="at"
)
TODAY = ("today", NOON)
TOMORROW = ("tomorrow", at(86_400))
HOME_ZONE_ROW = {
    "zone": "home",
    "lat": HOME.lat,
    "lon": HOME.lon,
    "radius_m": 1000,
    "priority": 1,
}


@pytest.fixture
def table(spark, database) -> Table:
    events_table = Table.open(spark, f"{database}.events", EVENTS_LAYOUT)
    events_table.append(make_dataframe(spark, [TODAY, TOMORROW], EVENTS_LAYOUT.columns))
    return events_table


def test_list_files_includes_hidden_and_nested_files(spark, tmp_path):
    files = {
        "top": b"1",
        "_marker": b"",
        "a/.hidden": b"22",
        "a/b/c/d/e/deep é.gz": b"333",
    }
    listing_df = list_files(spark, write_tree(tmp_path / "with space", files))
    assert collect_sorted_rows(listing_df) == sorted(
        (path, len(content)) for path, content in files.items()
    )
    assert list_files(spark, str(tmp_path / "absent")).isEmpty()


def test_list_files_distributes_deeply_nested_directories_across_tasks(spark, tmp_path):
    files = {f"lake/raw/positions/c/dt={n % 20}/hour={n}/file": b"" for n in range(60)}
    listing_df = list_files(spark, write_tree(tmp_path, files | {"other/note": b""}))
    partition_sizes = collect_sorted_rows(
        listing_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 61
    assert max(partition_sizes) < 40


def test_object_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = [
        "../escape",
        "a/../../b",
        "/absolute",
        "a//b",
        "a/./b",
        "%../x",
        "folder/",
        "x.gz",
    ]
    files = make_dataframe(
        spark, [(k, k.encode()) for k in keys], "relative_path string, content binary"
    )
    root = str(tmp_path / "outer" / "root")

    assert write_files(files, root) == len(keys)
    assert all(path.startswith("outer/root/") for path in read_tree(tmp_path))
    assert collect_sorted_rows(
        read_files(list_files(spark, root), root)
    ) == collect_sorted_rows(files)


def test_table_has_comment_and_is_partitioned_by_utc_date(spark, table):
    table.append(make_dataframe(spark, [("open", None)], EVENTS_LAYOUT.columns))
    assert spark.catalog.getTable(table.name).description == EVENTS_LAYOUT.comment
    assert table.partitions() == ["2019-02-05", "2019-02-06", NULL_DATE_PARTITION]
    assert collect_sorted_rows(table.read(["2019-02-06"])) == [TOMORROW]
    assert collect_sorted_rows(table.read_hours([int(NOON.timestamp()) // 3600])) == [
        TODAY
    ]


def test_replace_clears_partitions_with_no_new_rows(spark, table):
    table.replace(make_dataframe(spark, [], EVENTS_LAYOUT.columns), ["2019-02-05"])
    assert collect_sorted_rows(table.read()) == [TOMORROW]
    assert table.replace(make_dataframe(spark, [TODAY], EVENTS_LAYOUT.columns)) == 1
    assert collect_sorted_rows(table.read()) == [TODAY]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_expr = F.when(F.col("id") < 3, "new").otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(4).select(failing_expr.alias("name"), F.lit(NOON).alias("at"))
        )
    assert collect_sorted_rows(table.read()) == [TODAY, TOMORROW]


def test_next_writer_recovers_interrupted_rewrite_exactly_once(spark, table):
    uppercased_df = table.read(["2019-02-05"]).withColumn("name", F.upper("name"))
    with pytest.raises(InjectedFailure), fail_on_call(Table, "replace"):
        table.rewrite(uppercased_df, ["2019-02-05"])
    # Simulate a worst-case crash: the old partition is deleted but the new one isn't committed.
    table.replace(make_dataframe(spark, [], EVENTS_LAYOUT.columns), ["2019-02-05"])

    Table.open(spark, table.name, EVENTS_LAYOUT).append(
        make_dataframe(spark, [("later", NOON)], EVENTS_LAYOUT.columns)
    )
    reopened = Table.open(spark, table.name, EVENTS_LAYOUT)
    assert collect_sorted_rows(reopened.read(), "name") == [
        "TODAY",
        "later",
        "tomorrow",
    ]


def test_compact_rewrites_only_partitions_with_too_many_small_files(spark, table):
    table.append(make_dataframe(spark, [TODAY] * 8, EVENTS_LAYOUT.columns))
    dates = ["2019-02-04", "2019-02-05", "2019-02-06"]
    assert table.compact(dates, max_small_files=1) == ["2019-02-05"]
    assert collect_sorted_rows(table.read()) == [TODAY] * 9 + [TOMORROW]
    assert table.compact(dates, max_small_files=1) == []


def test_hourly_partitions_can_be_read_and_replaced_by_date(spark, database):
    table_name = f"{database}.hourly"
    later_row = ("later", at(3600))
    Table.open(spark, table_name, replace(EVENTS_LAYOUT, hourly=True)).append(
        make_dataframe(spark, [TODAY, later_row, TOMORROW], EVENTS_LAYOUT.columns)
    )
    table = Table.redefine(spark, table_name, EVENTS_LAYOUT)
    noon_partition, next_hour_partition, next_day_partition = table.partitions()
    assert collect_sorted_rows(table.read([next_hour_partition])) == [later_row]
    assert collect_sorted_rows(table.read(["2019-02-05"])) == [later_row, TODAY]
    table.replace(make_dataframe(spark, [TODAY], EVENTS_LAYOUT.columns), ["2019-02-05"])
    table.append(make_dataframe(spark, [TODAY], EVENTS_LAYOUT.columns))
    assert table.partitions() == [noon_partition, next_day_partition]
    assert table.compact(["2019-02-05"], max_small_files=1) == [noon_partition]


def test_apply_changes_appends_inserts_and_rewrites_only_changed_partitions(
    spark, table, tmp_path
):
    def apply_and_read_files(*rows: tuple) -> dict[str, bytes]:
        apply_changes(
            table,
            table.read(),
            make_dataframe(spark, list(rows), EVENTS_LAYOUT.columns),
        )
        assert collect_sorted_rows(table.read()) == sorted(rows)
        return read_tree(tmp_path / "tables/events")

    initial_files = read_tree(tmp_path / "tables/events")
    assert apply_and_read_files(TODAY, TOMORROW) == initial_files
    assert (
        apply_and_read_files(TODAY, TOMORROW, ("more", NOON)).items()
        > initial_files.items()
    )
    deleted_paths = (
        initial_files.keys() - apply_and_read_files(TOMORROW, ("other", NOON)).keys()
    )
    assert {path.partition("/")[0] for path in deleted_paths} == {"utc_date=2019-02-05"}


def test_redefine_updates_table_comment_and_schema(spark, table):
    updated_table = Table.redefine(
        spark, table.name, replace(EVENTS_LAYOUT, comment="It's new.")
    )
    assert spark.catalog.getTable(table.name).description == "It's new."
    assert collect_sorted_rows(updated_table.read()) == [TODAY, TOMORROW]
    counts_spec = TableSpec("Counts.", "name int, at timestamp", timed_by="at")
    counts_table = Table.redefine(spark, table.name, counts_spec)
    counts_table.replace(make_dataframe(spark, [(1, NOON)], counts_spec.columns))
    assert collect_sorted_rows(counts_table.read()) == [(1, NOON)]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, database, table):
    location = spark.catalog.getDatabase(database).locationUri
    new_database = ensure_database(spark, f"{database}_again", location)
    assert collect_sorted_rows(
        Table.existing(spark, f"{new_database}.events", EVENTS_LAYOUT).read()
    ) == [TODAY, TOMORROW]
    with pytest.raises(LookupError):
        Table.existing(spark, f"{new_database}.absent", EVENTS_LAYOUT)


def test_sql_injection_in_table_name_is_rejected(spark):
    with pytest.raises(ValueError, match="not a plain"):
        Table.open(spark, "events; DROP TABLE other", EVENTS_LAYOUT)


def test_lease_prevents_concurrent_runs(spark, tmp_path):
    lease_ttl = timedelta(seconds=2)
    with exclusive_run(spark, str(tmp_path), lease_ttl):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), exclusive_run(
            spark, str(tmp_path), lease_ttl
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    write_tree(tmp_path, {"00000001": b"killed"})
    with pytest.raises(AlreadyRunningError), exclusive_run(spark, str(tmp_path)):
        pass
    os.utime(tmp_path / "00000001", (1000, 1000))
    with exclusive_run(spark, str(tmp_path)):
        assert (tmp_path / "00000002").exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in scratch.new_scratch_path(spark, "work")
    assert scratch.new_scratch_path(spark, "work") != scratch.new_scratch_path(
        spark, "work"
    )


def test_scratch_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(InjectedFailure), scratch.working_copies(
        spark, "work"
    ) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert HadoopPath(spark, file).exists()
        raise InjectedFailure("made-up crash")
    assert not HadoopPath(spark, file).exists()


@pytest.mark.parametrize(
    "text",
    [
        json.dumps(HOME_ZONE_ROW),
        json.dumps(HOME_ZONE_ROW, indent=2),
        json.dumps([HOME_ZONE_ROW | {"zone": "other"}, HOME_ZONE_ROW], indent=2),
        json.dumps(HOME_ZONE_ROW | {"zone": "other"})
        + "\n\n"
        + json.dumps(HOME_ZONE_ROW),
        json.dumps(
            {"note": "text", "home": HOME_ZONE_ROW | {"zone": None, "name": "x"}},
            indent=2,
        ),
    ],
)
def test_home_zone_is_loaded_from_json(spark, tmp_path, text):
    (tmp_path / "zones.json").write_text(text)
    assert ride_zones(read_zones(spark, str(tmp_path / "zones.json"))) == [HOME, PARK]


def test_ride_zones_returns_only_park_when_home_is_missing(spark):
    spark.createDataFrame([HOME_ZONE_ROW | {"zone": "Home"}]).createOrReplaceTempView(
        "other_zones"
    )
    assert ride_zones(read_zones(spark, "other_zones")) == [PARK]


def test_incomplete_home_zone_is_rejected(spark, tmp_path):
    (tmp_path / "zones.json").write_text(json.dumps(HOME_ZONE_ROW | {"radius_m": None}))
    with pytest.raises(ValueError, match="radius_m"):
        ride_zones(read_zones(spark, str(tmp_path / "zones.json")))


def test_zone_repr_omits_coordinates():
    assert str(HOME.lat) not in repr(HOME)


def test_watch_list_is_loaded_from_json(spark, tmp_path):
    document = {
        "note": "ignored",
        "lines": [{"line": "L1-10", "direction": 2}, {"line": "L2-10"}],
    }
    (tmp_path / "routes.json").write_text(json.dumps(document, indent=2))
    watch_list = read_watch_list(spark, str(tmp_path / "routes.json"), "feed")
    assert collect_sorted_rows(watch_list) == [
        ("feed", "L1-10", 2),
        ("feed", "L2-10", None),
    ]
