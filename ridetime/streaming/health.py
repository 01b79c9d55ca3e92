"""Live monitoring of the feeds and of the collectors that poll them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import (
    QUARTER_HOUR,
    elapsed_micros,
    floor_to,
    to_micros,
    period_number,
)
from ridetime.operators.monitoring import health_columns, snapshots_with_run_time
from ridetime.relations import cached, null_safe_join
from ridetime.schemas import MINIMAL_SNAPSHOT_SCHEMA
from ridetime.sources.changes import apply_changes
from ridetime.sources.tables import (
    NULL_DATE_PARTITION,
    TableSpec,
    date_partitions_for_hours,
)
from ridetime.streaming.live import LiveTable
from ridetime.streaming.merges import touched_hours

RUN_SESSIONS = TableSpec(
    "Working table: stretches of a collector's healthy, or wholly failed, runs without a silence.",
    "collector string, all_failed boolean, "
    "first_at timestamp, last_at timestamp, next_at timestamp",
    timed_by="next_at",
)

_SESSION_KEY = ("collector", "all_failed")


class LiveFeedHealth(LiveTable):
    """Counts of runs, polls, failures and vehicle reports per feed and 15-minute window.

    The stream is stateless: each batch's totals are added to the stored windows, regardless of age.
    Each window records the last batch ID applied to it, so retried batches aren't double-counted.
    """

    layout = TableSpec(
        "The health of each feed per quarter of an hour.",
        "source string, window_start timestamp, snapshots bigint, polls bigint, failed bigint, "
        "vehicles bigint, failed_runs bigint, batch_id bigint",
        timed_by="window_start",
    )
    input_schema = MINIMAL_SNAPSHOT_SCHEMA

    def changes(self, snapshots: DataFrame) -> DataFrame:
        window_start = floor_to("run_at", QUARTER_HOUR).alias("window_start")
        return snapshots_with_run_time(snapshots).select(
            "source", window_start, *health_columns()
        )

    def apply(self, batch: DataFrame) -> None:
        key_cols = ["source", "window_start"]
        counter_cols = ("snapshots", "polls", "failed", "vehicles", "failed_runs")
        agg_exprs = [F.sum(name).alias(name) for name in counter_cols]
        agg_exprs.append(F.max("batch_id").alias("batch_id"))
        derived_cols = {
            "snapshots": F.lit(1),
            "failed_runs": F.col("all_failed").cast("int"),
            "batch_id": F.lit(self.batch_id).cast("bigint"),
        }
        with cached(
            batch.withColumns(derived_cols).groupBy(*key_cols).agg(*agg_exprs)
        ) as incoming_df:
            if self.batch_id == 0:
                # A stream with a new checkpoint reprocesses every file.
                self.table.replace(incoming_df)
                return
            candidates_df = self.table.read_hours(
                touched_hours(incoming_df, "window_start")
            )
            unapplied_df = null_safe_join(
                incoming_df, candidates_df, [*key_cols, "batch_id"], "anti"
            )
            existing_df = null_safe_join(candidates_df, incoming_df, key_cols, "semi")
            apply_changes(
                self.table,
                existing_df,
                existing_df.union(unapplied_df).groupBy(*key_cols).agg(*agg_exprs),
            )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")


class LiveCollectorAlerts(LiveTable):
    """Heartbeat alerts for gaps longer than ``silence`` between a collector's healthy runs.

    Runs are stored only as sessions, which late-arriving runs can extend, create or merge. The
    current time is the latest run time across all collectors, never the wall clock, so replays
    produce the same alerts.
    """

    layout = TableSpec(
        "Silences of a collector; recovered_at is null while one lasts.",
        "collector string, last_ok_at timestamp, recovered_at timestamp",
        timed_by="recovered_at",
    )
    input_schema = MINIMAL_SNAPSHOT_SCHEMA

    def __init__(
        self, spark: SparkSession, name: str, silence: timedelta = timedelta(minutes=5)
    ):
        super().__init__(spark, name)
        self.silence = silence

    def settings(self) -> tuple:
        return (self.silence,)

    def _open_working_tables(self, name: str) -> None:
        self.spells = self._open(f"{name}_spells", RUN_SESSIONS)

    def changes(self, snapshots: DataFrame) -> DataFrame:
        runs_df = snapshots_with_run_time(snapshots).select(
            "collector", "run_at", *health_columns()
        )
        return runs_df.select("collector", "all_failed", "run_at")

    def apply(self, batch: DataFrame) -> None:
        with cached(self._short_spells(batch)) as incoming_df:
            if not (hours := touched_hours(incoming_df, "first_at")):
                return
            # Sessions are partitioned by the next session's start, so earlier dates can't change.
            since = date_partitions_for_hours(hours)[0]
            candidates_df = self.spells.read(self.spells.partitions(since))
            existing_df = null_safe_join(
                candidates_df,
                incoming_df.select(*_SESSION_KEY).distinct(),
                _SESSION_KEY,
                "semi",
            )
            merged_df = self._unite(
                existing_df.drop("next_at").unionByName(incoming_df)
            )
            apply_changes(self.spells, existing_df, merged_df)

        alerts_df = self._alerts(self.spells.partitions(since))
        apply_changes(
            self.table, self.table.read(self.table.partitions(since)), alerts_df
        )

    def _short_spells(self, runs_df: DataFrame) -> DataFrame:
        """Pre-aggregate runs into partial sessions using tumbling windows of length ``silence``.

        No gap between runs in the same window can exceed the threshold.
        """
        return (
            runs_df.withColumn("period", period_number("run_at", self.silence))
            .groupBy("collector", "all_failed", "period")
            .agg(F.min("run_at").alias("first_at"), F.max("run_at").alias("last_at"))
            .drop("period")
        )

    def _unite(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``silence`` apart.

        Each collector has at most two sessions per period.
        """
        window_spec = Window.partitionBy(*_SESSION_KEY).orderBy("first_at")
        prev_max_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.when(
            elapsed_micros(prev_max_end, "first_at") <= to_micros(self.silence), 0
        ).otherwise(1)
        return (
            sessions_df.withColumn("starts", is_new_session)
            .withColumn("spell", F.sum("starts").over(window_spec))
            .groupBy(*_SESSION_KEY, "spell")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("next_at", F.lead("first_at").over(window_spec))
        )

    def _alerts(self, dates: list[str]) -> DataFrame:
        latest_run_at = (
            self.spells.read([NULL_DATE_PARTITION]).agg(F.max("last_at")).scalar()
        )
        gap_micros = elapsed_micros("last_at", F.coalesce("next_at", latest_run_at))
        return (
            self.spells.read(dates)
            .filter(~F.col("all_failed") & (gap_micros > to_micros(self.silence)))
            .withColumnsRenamed({"last_at": "last_ok_at", "next_at": "recovered_at"})
        )
