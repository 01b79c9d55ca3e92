"""Shuffle volume tests for a rebuild and its dry run."""

from ridetime.jobs import gold, silver
from ridetime.jobs.reprocessing import LAYERS, preview_reprocessing
from tests.builders import ZONES, make_fleet_snapshot, collect_sorted_rows, snapshots
from tests.work import counted_work


def test_rebuild_and_preview_each_shuffle_positions_once(spark, database):
    tables = {layer: f"{database}.{layer}" for layer in LAYERS}
    with counted_work(spark) as rebuild_metrics:
        silver.rebuild(snapshots(spark, make_fleet_snapshot(0, "O")), tables["silver"])
    gold.rebuild_trips(spark, tables["silver"], tables["trips"], ZONES)
    gold.rebuild_stats(spark, tables["trips"], tables["stats"])

    runs = snapshots(
        spark,
        make_fleet_snapshot(0, "O"),
        make_fleet_snapshot(60, "H", buses=1),
        make_fleet_snapshot(660, "P", buses=1),
    )
    with counted_work(spark) as preview_metrics:
        diff_counts = collect_sorted_rows(
            preview_reprocessing(runs, tables, f"{database}.diff", ZONES)
        )
    assert diff_counts == [
        ("silver", 2, 0, 0, 500),
        ("stats", 1, 0, 0, 0),
        ("trips", 1, 0, 0, 0),
    ]
    assert rebuild_metrics["shuffled"] == 500
    assert preview_metrics["shuffled"] < 1100
