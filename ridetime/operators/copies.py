"""Deduplicate incoming and stored positions in a single shuffle.

Rows are repartitioned by time rather than by their full key. This co-locates all duplicates without
a join, and each task holds rows for only a few table partitions, so it can write them directly.
"""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import HOUR, QUARTER_HOUR, period_number
from ridetime.operators.cleaning import DEDUP_ORDER
from ridetime.schemas import POSITION_KEY, TRACK_KEY

IS_STORED = "_stored"
PARTITION_KEY = "_portion"
# Sorting this many positions takes about 100 MB per task.
ROWS_PER_TASK = 500_000


def position_hash() -> Column:
    """Hash the position key. Collisions are possible, so a match only identifies candidates."""
    return F.xxhash64(*POSITION_KEY)


def union_with_stored(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Union incoming and stored rows, flagged by ``IS_STORED``. ``stored`` may lack columns."""
    incoming = reports.withColumn(IS_STORED, F.lit(False))
    return incoming.unionByName(
        stored.withColumn(IS_STORED, F.lit(True)), allowMissingColumns=True
    )


def repartition_by_hour_blocks(
    copies: DataFrame, rows_by_hour: Mapping[int, int], block_hours: int
) -> DataFrame:
    """Repartition by ``PARTITION_KEY``: a block of hours, salted if any block is too large."""
    rows_by_block = Counter()
    for hour, row_count in rows_by_hour.items():
        rows_by_block[hour // block_hours] += row_count
    parallelism = copies.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(rows_by_block.total() / ROWS_PER_TASK))
    # Keys are hash partitioned, so each task needs several of them to balance the load.
    num_salts = math.ceil(4 * max(rows_by_block.values()) / ROWS_PER_TASK)
    block = period_number("position_at", block_hours * HOUR)
    salted_key = block * num_salts + F.pmod(position_hash(), F.lit(num_salts))
    return copies.withColumn(PARTITION_KEY, salted_key).repartition(
        num_partitions, PARTITION_KEY
    )


def repartition_by_quarter_hour(copies: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Repartition by a quarter-hour ``PARTITION_KEY`` when row counts are unavailable.

    Fleet size bounds the rows per key. Uses more partitions than ``spark.sql.shuffle.partitions``
    if ``expected_rows`` requires it.
    """
    keyed = copies.withColumn(PARTITION_KEY, period_number("position_at", QUARTER_HOUR))
    num_partitions = math.ceil(expected_rows / ROWS_PER_TASK)
    if num_partitions > int(
        copies.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return keyed.repartition(num_partitions, PARTITION_KEY)
    return keyed.repartition(PARTITION_KEY)


def deduplicate_partitioned(partitioned: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first row per position by ``DEDUP_ORDER``, preferring incoming over stored rows.

    ``partitioned`` must have ``IS_STORED`` and be partitioned by ``PARTITION_KEY``. ``aggregates``
    are computed over all duplicates of a position and added as columns.
    """
    order_cols = [
        IS_STORED,
        *(name for name in DEDUP_ORDER if name in partitioned.columns),
    ]
    position_window = Window.partitionBy(
        "position_at", *TRACK_KEY, PARTITION_KEY
    ).orderBy(*order_cols)
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregate_cols = {
        name: aggregate.over(full_window) for name, aggregate in aggregates.items()
    }
    ranked = partitioned.withColumns(
        {**aggregate_cols, "_rank": F.row_number().over(position_window)}
    )
    return ranked.filter("_rank = 1").drop("_rank", PARTITION_KEY)
