"""Partitioned Parquet tables, registered with comments in the session catalog.

Each table is stored in a directory of the same name under its database location, so a session
with an empty catalog can rediscover the data. Writes overwrite only the affected partitions, and
the old rows stay readable until the new ones are fully written.
"""

from __future__ import annotations

import json
import math
import re
import secrets
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ridetime.functions.instants import DAY, HOUR, floor_div, period_number
from ridetime.relations import isin_integers
from ridetime.sources.paths import HadoopPath
from ridetime.sources.scratch import new_scratch_path

UTC_HOUR = "utc_hour"
UTC_DATE = "utc_date"
# Sentinel partition for rows with a null timestamp, such as intervals that are still open.
NULL_DATE_PARTITION = "9999-12-31"

# Below this size, opening a file costs more than reading it.
_SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning. Specify either ``timed_by`` or ``split_by``.

    ``timed_by`` names a timestamp column and adds two derived columns: ``utc_date``, the partition
    column, and ``utc_hour`` (hours since the Unix epoch), used for sorting and data skipping.
    ``split_by`` names a non-null, low-cardinality partition column.

    Large tables write each date in blocks of ``block_hours`` to keep parallelism high when writing
    only a few dates. Frequently updated tables set ``hourly`` to partition by ``<date>/<hour>``;
    a date in any partition list then selects all of its hours. An existing table keeps the
    partition granularity it was created with.
    """

    comment: str
    columns: str
    timed_by: str | None = None
    split_by: str | None = None
    block_hours: int = 24
    hourly: bool = False

    @property
    def partition(self) -> str:
        return self.split_by or UTC_DATE

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition, UTC_HOUR] if self.hourly else [self.partition]

    @property
    def stored_columns(self) -> str:
        if not self.timed_by:
            return self.columns
        return f"{self.columns}, {UTC_HOUR} bigint, {UTC_DATE} date"


def ensure_database(spark: SparkSession, name: str, location: str) -> str:
    """Create the database ``name`` at ``location`` if it doesn't exist, and return its name."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_validate_name(name)} LOCATION :at",
        {"at": location},
    )
    return name


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in the shared scratch directory and return its name."""
    location = new_scratch_path(spark, label)
    return ensure_database(spark, location.rpartition("/")[2], location)


def date_partitions_for_hours(hours: Iterable[int]) -> list[str]:
    """Return the date partitions that contain the given ``utc_hour`` values."""
    return [
        str(np.datetime64(day, "D")) for day in sorted({hour // 24 for hour in hours})
    ]


def date_partitions_in_range(
    start: date,
    end: date,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> list[str]:
    """Return the date partitions in an inclusive range, padded by ``before`` and ``after``."""
    if start > end:
        raise ValueError(f"The range from {start} to {end} is empty.")
    day_offsets = range(
        -math.ceil(before / DAY), (end - start).days + math.ceil(after / DAY) + 1
    )
    return [str(start + offset * DAY) for offset in day_offsets]


class Table:
    """A single-writer table. The writer uses :meth:`open`, and readers use :meth:`existing`."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = _validate_name(name)
        self.layout = spec
        self.columns = DataType.fromDDL(spec.columns).names
        database, _, table = name.lower().rpartition(".")
        db_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        self._location = HadoopPath(spark, f"{unquote(db_uri)}/{table}")
        self._journal = HadoopPath(spark, f"{unquote(db_uri)}/_journal/{table}")
        if spec.timed_by and (date_dir := self._location.first_child(f"{UTC_DATE}=")):
            self.layout = replace(
                spec, hourly=date_dir.first_child(f"{UTC_HOUR}=") is not None
            )

    @classmethod
    def open(cls, spark: SparkSession, name: str, spec: TableSpec) -> Table:
        """Open the table for writing, creating it if needed and recovering interrupted writes."""
        table = cls(spark, name, spec)
        table._register()
        table.recover()
        return table

    @classmethod
    def redefine(cls, spark: SparkSession, name: str, spec: TableSpec) -> Table:
        """Open the table for a full rebuild, replacing an outdated comment or schema.

        If the schema already matches, existing rows are kept until they are overwritten.
        """
        table = cls(spark, name, spec)
        if spark.catalog.tableExists(name):
            if table._is_defined_as_laid_out():
                params = {"comment": spec.comment}
                spark.sql(
                    f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = :comment)",
                    params,
                )
            else:
                spark.sql(f"DROP TABLE {name}")
        table._register()
        table.recover()
        return table

    @classmethod
    def existing(cls, spark: SparkSession, name: str, spec: TableSpec) -> Table:
        """Open an existing table for reading, or raise ``LookupError`` if it doesn't exist."""
        table = cls(spark, name, spec)
        if not spark.catalog.tableExists(name):
            if not table._location.exists():
                raise LookupError(f"There is no table {name}.")
            table._register()
            table._register_partitions()
        return table

    def partitions(self, since: str = "") -> list[str]:
        """Return the sorted partition names at or after ``since``."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (unquote(re.sub(r"\w+=", "", name)) for (name,) in partition_rows)
        return sorted(value for value in values if value >= since)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to ``partitions``."""
        if partitions is None:
            return self._read_where(F.lit(True))
        predicate = F.col(self.layout.partition).isin(
            [p.partition("/")[0] for p in partitions]
        )
        if self.layout.hourly:
            name_cols = F.col(UTC_DATE).cast("string"), self._partition_name()
            predicate &= name_cols[0].isin(list(partitions)) | name_cols[1].isin(
                list(partitions)
            )
        return self._read_where(predicate)

    def read_hours(self, hours: Collection[int]) -> DataFrame:
        """Read the rows with the given ``utc_hour`` values."""
        date_filter = F.col(UTC_DATE).isin(date_partitions_for_hours(hours))
        return self._read_where(date_filter & isin_integers(UTC_HOUR, hours))

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add a ``partition`` column with the name of each row's target partition."""
        name = self._partition_name().alias("partition")
        return self._with_time_columns(df).select(*df.columns, name)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the storage schema and rebalance it by partition for even task sizes."""
        output_df = self._with_time_columns(df.select(*self.columns))
        if not self.layout.timed_by:
            return output_df.hint("rebalance", self.layout.partition)
        block = F.expr(f"{UTC_HOUR} div {self.layout.block_hours:d}")
        return (
            output_df.withColumn("_block", block)
            .hint("rebalance", "_block")
            .drop("_block")
        )

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df``. Set ``grouped`` to skip the shuffle if it is clustered by partition."""
        self._insert_into(self._in_order(df, grouped))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        grouped: bool = False,
    ) -> int:
        """Overwrite ``partitions`` (all by default) with ``df`` and return the row count.

        Target partitions with no new rows are cleared. ``df`` must not read from this table.
        """
        existing_partitions = set(self.partitions())
        metrics = Observation()
        written_partitions = F.collect_set(self._partition_name()).alias("partitions")
        sorted_df = self._in_order(df, grouped)
        observed_df = sorted_df.observe(
            metrics, F.count("*").alias("rows"), written_partitions
        )
        self._insert("OVERWRITE", "'partitionOverwriteMode' = 'dynamic'", observed_df)
        targets = (
            existing_partitions
            if partitions is None
            else _matching_partitions(existing_partitions, partitions)
        )
        for partition in sorted(targets - set(metrics.get["partitions"])):
            self._empty(partition)
        return metrics.get["rows"]

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], grouped: bool = False
    ) -> None:
        """Like :meth:`replace`, but ``df`` may be derived from the partitions it overwrites.

        Spark commits partitions one at a time, so a failure mid-commit could lose data. The rows
        are therefore staged in a write-ahead journal that :meth:`recover` can replay.
        """
        entry = self._journal / uuid.uuid4().hex
        df.select(*self.columns).write.parquet(str(entry / "rows"))
        (entry / "partitions.json").write_text(json.dumps(sorted(partitions)))
        (entry / "ready").claim()
        self._publish(entry, grouped)
        (entry / "ready").remove()
        entry.remove()

    def compact(
        self, partitions: Collection[str], max_small_files: int = 100
    ) -> list[str]:
        """Compact any of ``partitions`` that have too many small files and return their names."""

        def is_fragmented(partition: str) -> bool:
            segments = map("=".join, self._partition_values(partition).items())
            num_files, size_bytes = (
                self._location / "/".join(segments)
            ).files_and_bytes()
            return (
                num_files > max_small_files
                and size_bytes < num_files * _SMALL_FILE_BYTES
            )

        if self.layout.hourly:
            partitions = sorted(_matching_partitions(self.partitions(), partitions))
        if fragmented := list(filter(is_fragmented, partitions)):
            self.rewrite(self.read(fragmented), fragmented)
        return fragmented

    def recover(self) -> None:
        """Register partitions from interrupted writes and replay any unfinished :meth:`rewrite`."""
        self._register_partitions()
        for entry in self._journal.children():
            if (entry / "ready").exists() and not (entry / "recovered").exists():
                self._publish(entry)
                (entry / "recovered").claim()

    def _register(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layout.stored_columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.layout.partition_columns)}) "
            "LOCATION :location COMMENT :comment",
            {"location": str(self._location), "comment": self.layout.comment},
        )

    def _is_defined_as_laid_out(self) -> bool:
        schema = DataType.fromDDL(self.layout.stored_columns)
        partition_cols = self.layout.partition_columns
        types = {field.name: field.dataType.simpleString() for field in schema}
        # DESCRIBE lists the partition columns last, then repeats them under a section header.
        names = [
            *(name for name in types if name not in partition_cols),
            *partition_cols,
            *partition_cols,
        ]
        describe_rows = self.spark.sql(f"DESCRIBE {self.name}").collect()
        return [row[:2] for row in describe_rows if row[0][0] != "#"] == [
            (n, types[n]) for n in names
        ]

    def _partition_name(self) -> Column:
        return F.concat_ws("/", *self.layout.partition_columns)

    def _partition_values(self, name: str) -> dict[str, str]:
        columns = self.layout.partition_columns
        return dict(zip(columns, name.split("/", len(columns) - 1)))

    def _register_partitions(self) -> None:
        # A streaming sink tracks files in its metadata log, so Spark needs no catalog partitions.
        if (
            self._location.exists()
            and not (self._location / "_spark_metadata").exists()
        ):
            self.spark.catalog.recoverPartitions(self.name)

    def _read_where(self, condition: Column) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(condition).select(*self.columns)

    def _with_time_columns(self, df: DataFrame) -> DataFrame:
        if not self.layout.timed_by:
            return df
        utc_hour = period_number(self.layout.timed_by, HOUR)
        utc_date = F.date_from_unix_date(floor_div(utc_hour, 24).cast("int"))
        sentinel_date = F.lit(NULL_DATE_PARTITION).cast("date")
        return df.withColumns(
            {UTC_HOUR: utc_hour, UTC_DATE: F.coalesce(utc_date, sentinel_date)}
        )

    def _in_order(self, df: DataFrame, grouped: bool) -> DataFrame:
        sort_cols = (
            [UTC_DATE, UTC_HOUR] if self.layout.timed_by else [self.layout.partition]
        )
        if grouped:
            return self._with_time_columns(
                df.select(*self.columns)
            ).sortWithinPartitions(*sort_cols)
        return self.laid_out(df).sortWithinPartitions(*sort_cols)

    def _insert_into(self, df: DataFrame) -> None:
        # A unique attempt ID keeps the commit from picking up files left by a killed append.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbelow(2**31)}'"
        )
        self._insert("INTO", attempt_option, df)

    def _insert(self, mode: str, option: str, df: DataFrame) -> None:
        statement = f"INSERT {mode} {self.name} WITH ({option}) BY NAME SELECT * FROM {{stored}}"
        df.sparkSession.sql(statement, stored=df)

    def _empty(self, name: str) -> None:
        values = self._partition_values(name)
        partition_clause = (
            f"PARTITION ({', '.join(f'{column} = :{column}' for column in values)})"
        )
        empty_df = self.spark.createDataFrame([], self.layout.stored_columns).limit(0)
        statement = (
            f"INSERT OVERWRITE {self.name} {partition_clause} SELECT * FROM {{nothing}}"
        )
        self.spark.sql(statement, values, nothing=empty_df.drop(*values))
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}", values
        )

    def _publish(self, entry: HadoopPath, grouped: bool = False) -> None:
        staged_df = self.spark.read.schema(self.layout.columns).parquet(
            str(entry / "rows")
        )
        self.replace(
            staged_df, json.loads((entry / "partitions.json").read_text()), grouped
        )


def _matching_partitions(
    existing: Iterable[str], requested: Collection[str]
) -> set[str]:
    """Return the ``existing`` partitions that match ``requested`` by full name or by date."""
    return {
        name
        for name in existing
        if name in requested or name.partition("/")[0] in requested
    }


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database or table name.")
    return name
