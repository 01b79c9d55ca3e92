"""Reconcile the source bucket with the landing folder that mirrors it.

A *manifest* has one row per file, with ``relative_path`` and ``size_bytes``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.functions.names import (
    DATE_FOLDER,
    TEMP_FILE_SUFFIX,
    folder_prefix,
    relative_path,
)


def filter_under_folder(df: DataFrame, path_col: str, folder: str) -> DataFrame:
    """Keep rows whose path is under ``folder``, replacing ``path_col`` with ``relative_path``."""
    filtered = df.filter(F.col(path_col).startswith(folder_prefix(folder)))
    return filtered.withColumn(
        "relative_path", relative_path(F.col(path_col), folder)
    ).drop(path_col)


def bucket_manifest(objects: DataFrame, prefix: str) -> DataFrame:
    """Build a manifest of the objects under ``prefix``, preserving their other columns."""
    size_bytes = F.octet_length("content").cast("bigint")
    return filter_under_folder(objects, "object_key", prefix).withColumn(
        "size_bytes", size_bytes
    )


def filter_partitions_since(files: DataFrame, since: date | None) -> DataFrame:
    """Filter out files in ``dt=`` partitions before ``since``; unpartitioned files are kept."""
    partition_date = F.regexp_extract("relative_path", DATE_FOLDER, 1)
    return (
        files.filter((partition_date == "") | (partition_date >= str(since)))
        if since
        else files
    )


def pending_files(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the source files missing from the landing folder, comparing by path only."""
    return source.join(landed.select("relative_path"), "relative_path", "left_anti")


def flag_path_presence(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row per path in either manifest, with ``at_source`` and ``has_landed`` flags."""
    at_source = F.col("at_source")
    return (
        source.select("relative_path", F.lit(True).alias("at_source"))
        .unionByName(landed.select("relative_path", F.lit(False).alias("at_source")))
        .groupBy("relative_path")
        .agg(
            F.bool_or(at_source).alias("at_source"),
            F.bool_or(~at_source).alias("has_landed"),
        )
    )


def sync_summary(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row counting source (``seen``), landed (``existing``) and ``pending`` files."""
    pending_bytes = F.when(F.col("landed_bytes").isNull(), F.col("source_bytes"))
    return _join_manifests(source, landed).agg(
        F.count("source_bytes").alias("seen"),
        F.count("landed_bytes").alias("existing"),
        F.count(pending_bytes).alias("pending"),
        F.coalesce(F.sum(pending_bytes), F.lit(0)).alias("pending_bytes"),
    )


def diff_manifests(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return paths that are missing from one side or differ in size, classified by ``status``."""
    status = (
        F.when(F.col("landed_bytes").isNull(), "pending")
        .when(F.col("source_bytes").isNotNull(), "size_differs")
        .when(F.col("relative_path").endswith(TEMP_FILE_SUFFIX), "leftover_temp")
        .otherwise("orphan")
    )
    return (
        _join_manifests(source, landed)
        .filter(~F.col("source_bytes").eqNullSafe(F.col("landed_bytes")))
        .select("relative_path", status.alias("status"), "source_bytes", "landed_bytes")
    )


def _join_manifests(source: DataFrame, landed: DataFrame) -> DataFrame:
    return source.select(
        "relative_path", F.col("size_bytes").alias("source_bytes")
    ).join(
        landed.select("relative_path", F.col("size_bytes").alias("landed_bytes")),
        "relative_path",
        "full",
    )
