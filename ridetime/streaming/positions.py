"""Live tables of vehicle positions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import CleaningRules
from ridetime.jobs.silver import POSITIONS
from ridetime.operators.cleaning import DEDUP_ORDER, valid_reports
from ridetime.operators.copies import IS_STORED, position_hash
from ridetime.relations import broadcast_if_small, cached, null_safe_join
from ridetime.schemas import POSITION_KEY, PRUNED_SNAPSHOT_SCHEMA
from ridetime.sources.scratch import checkpoint_df
from ridetime.sources.tables import TableSpec
from ridetime.streaming.live import LiveTable
from ridetime.streaming.merges import (
    deduplicate_incoming,
    compact_past_dates,
    count_rows_by_hour,
    touched_hours,
    upsert,
)


class LiveReportTable(LiveTable):
    """Base class for live tables that consume the stream's valid vehicle reports."""

    input_schema = PRUNED_SNAPSHOT_SCHEMA

    def __init__(
        self, spark: SparkSession, name: str, cleaning: CleaningRules = CleaningRules()
    ):
        super().__init__(spark, name)
        self.cleaning = cleaning

    def settings(self) -> tuple:
        return (self.cleaning,)

    def changes(self, snapshots: DataFrame) -> DataFrame:
        return valid_reports(snapshots, self.cleaning)


class AppendedPositions(LiveReportTable):
    """Append-only table that deduplicates positions, keeping the first report to arrive."""

    layout = POSITIONS

    def apply(self, batch: DataFrame) -> None:
        if hourly_counts := count_rows_by_hour(batch):
            incoming = deduplicate_incoming(
                self.table, batch, hourly_counts, POSITION_KEY, old=F.max(IS_STORED)
            )
            self.table.append(incoming.filter("NOT old"), grouped=True)
            compact_past_dates(self.table, hourly_counts)


class MergedPositions(LiveReportTable):
    """Incrementally maintained silver table that matches a full rebuild after every batch.

    New positions are appended. An hourly partition is rewritten only when a higher-ranked
    duplicate of a stored position arrives, for example in a late file.
    """

    layout = replace(POSITIONS, block_hours=1, hourly=True)

    def apply(self, batch: DataFrame) -> None:
        if not (hourly_counts := count_rows_by_hour(batch)):
            return
        stored_run = F.min(F.when(F.col(IS_STORED), F.col("run_at")))
        columns = [*POSITION_KEY, "run_at"]
        incoming = deduplicate_incoming(
            self.table, batch, hourly_counts, columns, stored_run=stored_run
        )
        with cached(incoming):
            # Checkpoint first: writing to the table invalidates cached data derived from it.
            candidates = checkpoint_df(
                incoming.filter("run_at <= stored_run").drop("stored_run")
            )
            self.table.append(incoming.filter("stored_run IS NULL"), grouped=True)
        if candidate_hours := touched_hours(candidates, "position_at"):
            self._put_in_place(self._better(candidates, candidate_hours))
        compact_past_dates(self.table, hourly_counts)

    def _better(self, candidates: DataFrame, hours: list[int]) -> DataFrame:
        """Return the ``candidates`` that outrank their stored row. All must fall in ``hours``."""
        rank = F.struct(*DEDUP_ORDER)
        hashes = candidates.select(position_hash().alias("hash"))
        stored = (
            self.table.read_hours(hours)
            .join(broadcast_if_small(hashes), position_hash() == F.col("hash"), "semi")
            .select(*POSITION_KEY, rank.alias("stored"))
        )
        updates = null_safe_join(
            candidates, stored, POSITION_KEY, "semi", rank < F.col("stored")
        )
        return checkpoint_df(self.table.laid_out(updates).select(*self.table.columns))

    def _put_in_place(self, updates: DataFrame) -> None:
        """Rewrite the affected partitions, replacing matching stored rows with ``updates``."""
        partitions_df = (
            self.table.with_partition(updates).select("partition").distinct()
        )
        if partitions := [name for (name,) in partitions_df.collect()]:
            keys = updates.select(*POSITION_KEY)
            join_keys = broadcast_if_small(keys)
            unchanged = null_safe_join(
                self.table.read(partitions), join_keys, POSITION_KEY, "anti"
            )
            # Only a broadcast join preserves the input partitioning of the unchanged rows.
            self.table.rewrite(
                unchanged.unionByName(updates),
                partitions,
                grouped=join_keys is not keys,
            )


class LatestPositions(LiveReportTable):
    """The last known position of every vehicle with a non-null ID.

    State is one row per vehicle, so it is kept in Spark's state store, which emits only the
    vehicles reported in each batch. The table is partitioned by last-seen hour, so a batch
    rewrites only the rows of buses in service.
    """

    layout = TableSpec(
        "Where each bus was last seen.",
        "vehicle string, line string, direction int, position_at timestamp, lat double, lon double",
        timed_by="position_at",
        hourly=True,
    )
    output_mode = "update"

    def changes(self, snapshots: DataFrame) -> DataFrame:
        newest_first = (-F.unix_micros("position_at")).alias("recency")
        rank = F.struct(
            newest_first, "line", "direction", "run_at", "lat", "lon", "position_at"
        )
        return (
            super()
            .changes(snapshots)
            .filter(F.col("vehicle").isNotNull())
            .groupBy("vehicle")
            .agg(F.min(rank).alias("best"))
            .select("vehicle", "best.*")
            .drop("recency", "run_at")
        )

    def apply(self, batch: DataFrame) -> None:
        with cached(batch):
            upsert(self.table, batch, ["vehicle"], self.table.read())
