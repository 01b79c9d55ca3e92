"""Streaming snapshot sources and the base class for live tables."""

import hashlib
import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ridetime import schemas
from ridetime.jobs.bronze import SNAPSHOTS, with_collector
from ridetime.operators.cleaning import parse_run_timestamps
from ridetime.sources.paths import HadoopPath
from ridetime.sources.tables import TableSpec, Table

_MIN_SNAPSHOTS_PER_FILE = 2500
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class SettingsChangedError(RuntimeError):
    """Raised when a live table is resumed with different zones or rules than it started with."""


def snapshot_stream(
    spark: SparkSession,
    inbox: str,
    max_batch_bytes: int | None = None,
    schema: StructType | str = schemas.RAW_SNAPSHOT_SCHEMA,
) -> DataFrame:
    """Stream raw snapshots from Parquet files under ``inbox`` and parse ``run_at``."""
    reader = _stream_reader(spark, max_batch_bytes).schema(schema)
    return parse_run_timestamps(reader.parquet(inbox, recursiveFileLookup=True))


def bronze_stream(
    spark: SparkSession, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream snapshots from a bronze table and add the ``collector`` column."""
    bronze = Table.existing(spark, table, SNAPSHOTS)
    snapshots = _stream_reader(spark, max_batch_bytes).table(bronze.name)
    return with_collector(snapshots.select(*bronze.columns))


def stage_history(
    raw_df: DataFrame, staging_dir: HadoopPath, batches: int
) -> list[HadoopPath]:
    """Split snapshots into equal-sized batches by ``landed_at`` and return their directories.

    Fewer than ``batches`` are returned only if there are fewer snapshots than batches.
    """
    landed_micros = F.unix_micros("landed_at")
    min_micros, count = (
        value or 0 for value in raw_df.agg(F.min(landed_micros), F.count("*")).first()
    )
    # Sub-microsecond jitter breaks ties, so files that landed together can be split across batches.
    sort_key = (
        landed_micros
        - min_micros
        + F.pmod(F.xxhash64("source_file"), F.lit(2**30)) / 2**31
    )
    quantiles = [i / batches for i in range(batches)]
    _, *bounds = raw_df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or [0]
    batch_index = sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
    batched_df = raw_df.withColumn("batch", F.format_string("%06d", batch_index))
    # Input sorted by landing time has few writers per batch; split files so all cores can read it.
    rows_per_file = math.ceil(
        count / batches / raw_df.sparkSession.sparkContext.defaultParallelism
    )
    writer = batched_df.write.option(
        "maxRecordsPerFile", max(rows_per_file, _MIN_SNAPSHOTS_PER_FILE)
    )
    with _concurrent_writers(raw_df.sparkSession, batches):
        writer.partitionBy("batch").parquet(str(staging_dir))
    return [
        child for child in staging_dir.children() if child.name.startswith("batch=")
    ]


class LiveTable(ABC):
    """Base class for tables that are updated incrementally from a snapshot stream.

    Any working tables use the main table's name plus a suffix.
    """

    layout: TableSpec
    # The subset of the snapshot schema that the table requires.
    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._tables: list[Table] = []
        self._interrupted = False
        # ID of the current micro-batch; a retried batch keeps the same ID.
        self.batch_id = 0
        self.table = self._open(name, self.layout)
        self._open_working_tables(name)

    @abstractmethod
    def changes(self, snapshots: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the table with one micro-batch of :meth:`changes`. Must be idempotent."""

    def settings(self) -> tuple:
        """Return the configuration values that affect the table's contents."""
        return ()

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.table.read()

    def merge(self, batch: DataFrame) -> None:
        """Recover any writes interrupted in the previous batch, then :meth:`apply` this one."""
        if self._interrupted:
            for table in self._tables:
                table.recover()
        self._interrupted = True
        self.apply(batch)
        self._interrupted = False

    def start(
        self, snapshots: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``snapshots``.

        Without a ``trigger_interval`` such as ``"1 minute"``, it processes the backlog and stops.
        """
        self._hold_to_settings(HadoopPath(self.spark, checkpoint) / "settings")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.batch_id = batch_id
            self.merge(batch)

        return (
            self.changes(snapshots)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )

    def replay(self, raw_df: DataFrame, work_dir: str, batches: int = 3) -> DataFrame:
        """Replay historical snapshots through the stream in landing order and return the table.

        Used for the initial backfill. ``work_dir`` must be new; it holds the ``inbox`` and the
        ``checkpoint`` from which the stream resumes for each batch and after the backfill.
        """
        root = HadoopPath(self.spark, work_dir)
        inbox = root / "inbox"
        checkpoint = root / "checkpoint"
        for batch_dir in stage_history(raw_df, root / "history", batches):
            batch_dir.move_into(inbox)
            snapshots = snapshot_stream(self.spark, str(inbox), schema=raw_df.schema)
            self.start(snapshots, str(checkpoint)).awaitTermination()
        return self.read()

    def _hold_to_settings(self, settings_dir: HadoopPath) -> None:
        """Fail if the settings have changed. Only their hash is stored, as zones may be private."""
        digest = hashlib.sha256(repr(self.settings()).encode()).hexdigest()
        if any(marker.name != digest for marker in settings_dir.children()):
            raise SettingsChangedError(
                f"{self.table.name} was begun under other zones or rules."
            )
        (settings_dir / digest).write_text("", overwrite=True)

    def _open_working_tables(self, name: str) -> None:
        """Open any additional working tables that the subclass needs."""

    def _open(self, name: str, spec: TableSpec) -> Table:
        self._tables.append(Table.open(self.spark, name, spec))
        return self._tables[-1]


@contextmanager
def _concurrent_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task write to ``count`` partitions concurrently to avoid sorting its rows first."""
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
    spark.conf.set(_MAX_WRITERS_CONF, count + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_limit)


def _stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    if max_batch_bytes is None:
        return spark.readStream
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
