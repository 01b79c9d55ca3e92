"""Run the daily pipeline, from raw files in the bucket to published ride times."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row, SparkSession

from ridetime.config import RAW_PREFIX, CleaningRules, RideRules, Zone
from ridetime.jobs import bronze, gold, silver, sync
from ridetime.sources.lease import exclusive_run
from ridetime.sources.tables import Table, ensure_database
from ridetime.streaming.live import LiveTable, bronze_stream
from ridetime.streaming.positions import MergedPositions
from ridetime.streaming.trips import LiveTripStats

TASKS = ("sync", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Storage:
    """Locations of persistent pipeline state: folders under ``root``, tables in ``database``."""

    root: str
    database: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def checkpoint(self, task: str) -> str:
        return f"{self.root}/checkpoints/{task}"

    @property
    def claims(self) -> str:
        return f"{self.root}/claims"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def bronze(self) -> str:
        return f"{self.database}.bronze_snapshots"

    @property
    def silver(self) -> str:
        return f"{self.database}.silver_positions"

    @property
    def trips(self) -> str:
        return f"{self.database}.gold_trips"

    @property
    def stats(self) -> str:
        return f"{self.database}.gold_ride_time_stats"


def refresh(
    spark: SparkSession,
    bucket: sync.Bucket,
    storage: Storage,
    zones: Sequence[Zone],
    prefix: str = RAW_PREFIX,
    cleaning_rules: CleaningRules = CleaningRules(),
    ride_rules: RideRules = RideRules(),
    last_task: str = TASKS[-1],
    incremental: bool = False,
    since: date | None = None,
) -> dict[str, object]:
    """Run the tasks in order through ``last_task`` and return their results by task name.

    A task failure aborts the run. Tasks share state only through storage, so the next run restarts
    from the first task: it copies and ingests only new files, and rebuilds the downstream tables.

    With ``incremental``, silver and gold process only new bronze rows instead of rebuilding, and
    return their row counts. The tables match a full rebuild as long as the zones and rules are
    unchanged. ``since`` lets sync and bronze skip listing raw files in earlier date partitions.
    """

    def load_bronze() -> int:
        checkpoint = storage.checkpoint("bronze")
        return bronze.ingest(spark, storage.landing, checkpoint, storage.bronze, since)

    def run_incremental(task: str, live_table: LiveTable) -> int:
        snapshots = bronze_stream(spark, storage.bronze)
        live_table.start(snapshots, storage.checkpoint(task)).awaitTermination()
        return live_table.read().count()

    def build_silver() -> silver.SilverReport | int:
        if incremental:
            return run_incremental(
                "silver", MergedPositions(spark, storage.silver, cleaning_rules)
            )
        snapshots = Table.existing(spark, storage.bronze, bronze.SNAPSHOTS).read()
        return silver.rebuild(snapshots, storage.silver, cleaning_rules)

    def build_gold() -> list[Row] | int:
        if incremental:
            live_trips = LiveTripStats(
                spark, storage.trips, zones, cleaning_rules, ride_rules, storage.stats
            )
            return run_incremental("gold", live_trips)
        gold.rebuild_trips(spark, storage.silver, storage.trips, zones, ride_rules)
        return gold.rebuild_stats(spark, storage.trips, storage.stats)

    tasks = {
        "sync": lambda: sync.sync_bucket(
            spark, bucket, storage.landing, prefix, since=since
        ),
        "bronze": load_bronze,
        "silver": build_silver,
        "gold": build_gold,
    }
    selected_tasks = TASKS[: TASKS.index(last_task) + 1]
    with exclusive_run(spark, storage.claims):
        ensure_database(spark, storage.database, storage.tables)
        return {name: tasks[name]() for name in selected_tasks}
