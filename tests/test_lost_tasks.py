"""Tests that no write path loses or duplicates rows when every task fails once and is retried."""

import pytest

from ridetime.relations import repartition_for_compute
from ridetime.sources.files import list_files, read_files, write_files
from ridetime.sources.scratch import checkpoint_df, lookup_table, checkpoint_to_parquet
from ridetime.sources.tables import TableSpec, Table
from ridetime.streaming.trips import LiveTrips
from tests.builders import (
    ZONES,
    at,
    make_dataframe,
    collect_sorted_rows,
    make_position_snapshot,
    snapshots,
)
from tests.faults import inject_task_failures

EVENTS_LAYOUT = TableSpec(
    "Things that happened.", "name string, at timestamp", timed_by="at"
)
ROWS = [(f"event {n:02d}", at(n * 7200)) for n in range(30)]


@pytest.fixture
def events(spark):
    return inject_task_failures(
        repartition_for_compute(
            make_dataframe(spark, ROWS, EVENTS_LAYOUT.columns), "name"
        )
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_table_writes_each_row_exactly_once(spark, database, events, write):
    table = Table.open(spark, f"{database}.events", EVENTS_LAYOUT)
    write(table, events)
    assert collect_sorted_rows(table.read()) == ROWS


def test_materialized_dataframes_contain_each_row_exactly_once(events):
    for materialized_df in (
        checkpoint_df(events),
        lookup_table(events),
        checkpoint_to_parquet(events, "events"),
    ):
        assert collect_sorted_rows(materialized_df) == ROWS


def test_files_are_fully_written_and_counted_once(spark, events, tmp_path):
    files_df = events.selectExpr("name AS relative_path", "binary(name) AS content")
    assert write_files(files_df, str(tmp_path)) == len(ROWS)
    committed_df = list_files(spark, str(tmp_path)).filter(
        "relative_path NOT LIKE '%.tmp'"
    )
    assert collect_sorted_rows(
        read_files(committed_df, str(tmp_path))
    ) == collect_sorted_rows(files_df)


def test_live_table_publishes_each_ride_exactly_once(spark, database):
    live = LiveTrips(spark, f"{database}.live", ZONES)
    snapshots_df = snapshots(
        spark, *[make_position_snapshot(1800 * n, "HP"[n % 2]) for n in range(60)]
    )
    live.merge(inject_task_failures(live.changes(snapshots_df)))
    assert collect_sorted_rows(live.read(), "ride_minutes") == [30.0] * 59
