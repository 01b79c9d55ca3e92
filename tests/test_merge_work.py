"""Shuffle volume tests for writes to the live position tables."""

from ridetime.operators import copies
from ridetime.operators.cleaning import deduplicate
from ridetime.streaming import merges
from ridetime.streaming.positions import AppendedPositions, MergedPositions
from tests.builders import make_fleet_snapshot, snapshots
from tests.compare import assert_same_rows
from tests.work import counted_work


def test_merge_shuffles_each_row_once_even_when_updating_existing_hour(spark, database):
    live_table = MergedPositions(spark, f"{database}.live")
    first_batch = live_table.changes(
        snapshots(spark, make_fleet_snapshot(0, "H", delay=10))
    )
    second_batch = live_table.changes(
        snapshots(
            spark, make_fleet_snapshot(60, "H"), make_fleet_snapshot(0, "P", buses=1)
        )
    )
    live_table.merge(first_batch)
    with counted_work(spark) as metrics:
        live_table.merge(second_batch)
    assert 1000 <= metrics["shuffled"] < 1100
    assert_same_rows(live_table.read(), deduplicate(first_batch.union(second_batch)))


def test_merge_splits_skewed_hour_without_changing_result(spark, database, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(merges, "_CROWDED_HOUR", 400)
    live_table = MergedPositions(spark, f"{database}.live")
    runs = (
        make_fleet_snapshot(0, "H", delay=10),
        make_fleet_snapshot(0, "O", delay=20),
        make_fleet_snapshot(0, "P", buses=50),
    )
    live_table.merge(live_table.changes(snapshots(spark, *runs[:2])))
    assert len(live_table.read().inputFiles()) > 1
    live_table.merge(live_table.changes(snapshots(spark, *runs)))
    assert_same_rows(
        live_table.read(), deduplicate(live_table.changes(snapshots(spark, *runs)))
    )


def test_append_shuffles_each_row_once(spark, database):
    live_table = AppendedPositions(spark, f"{database}.live")
    live_table.merge(live_table.changes(snapshots(spark, make_fleet_snapshot(0, "H"))))
    with counted_work(spark) as metrics:
        live_table.merge(
            live_table.changes(
                snapshots(
                    spark,
                    make_fleet_snapshot(60, "H"),
                    make_fleet_snapshot(0, "P", buses=1),
                )
            )
        )
    assert 1000 <= metrics["shuffled"] < 1100
    assert live_table.read().count() == 1000
