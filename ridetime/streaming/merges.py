"""Idempotent helpers for merging a micro-batch into a table and finding the hours it affects."""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.functions.instants import HOUR, period_number
from ridetime.operators.cleaning import deduplicate
from ridetime.operators.copies import (
    ROWS_PER_TASK,
    IS_STORED,
    union_with_stored,
    repartition_by_hour_blocks,
    deduplicate_partitioned,
)
from ridetime.relations import null_safe_join
from ridetime.sources.changes import apply_changes
from ridetime.sources.tables import Table, date_partitions_for_hours

# Skew guard: above this many reports in an hour, deduplicate before repartitioning. They would
# overload a single task if they were all duplicates of one position.
_CROWDED_HOUR = 10 * ROWS_PER_TASK


def touched_hours(df: DataFrame, at: str) -> list[int]:
    """Return the distinct epoch hours in ``df``, bounded by its time span, not its row count."""
    return sorted(
        hour for (hour,) in df.select(period_number(at, HOUR)).distinct().collect()
    )


def count_rows_by_hour(positions: DataFrame) -> Counter[int]:
    """Count the ``positions`` in each of their :func:`touched_hours`."""
    return Counter(
        dict(positions.groupBy(period_number("position_at", HOUR)).count().collect())
    )


def deduplicate_incoming(
    table: Table,
    reports: DataFrame,
    counts: Counter[int],
    columns: Sequence[str],
    **aggs: Column
) -> DataFrame:
    """Return the top-ranked row per position in ``reports``, partitioned for writing to ``table``.

    ``counts`` is the :func:`count_rows_by_hour` of ``reports``. ``aggs`` are aggregates over all
    rows for a position, including those already in the table (flagged ``IS_STORED``), from which
    only ``columns`` are read.
    """
    if max(counts.values()) > _CROWDED_HOUR:
        reports = deduplicate(reports)
    stored = table.read_hours(counts).select(*columns)
    combined = union_with_stored(reports, stored)
    partitioned = repartition_by_hour_blocks(
        combined, counts + count_rows_by_hour(stored), table.layout.block_hours
    )
    return (
        deduplicate_partitioned(partitioned, **aggs)
        .filter(~F.col(IS_STORED))
        .drop(IS_STORED)
    )


def expand_hours(hours: Iterable[int], before: int = 0, after: int = 0) -> list[int]:
    """Return ``hours`` plus the ``before`` preceding and ``after`` following hours of each."""
    return sorted(
        {hour + offset for hour in hours for offset in range(-before, after + 1)}
    )


def insert_new(
    table: Table, df: DataFrame, key: Sequence[str], hours: Collection[int]
) -> None:
    """Append rows whose key is not in the table. Rows must be unique and fall within ``hours``."""
    stored = table.read_hours(hours).select(*key)
    table.append(null_safe_join(df, stored, key, "left_anti"))
    compact_past_dates(table, hours)


def compact_past_dates(table: Table, hours: Collection[int]) -> None:
    """Compact the small files left by micro-batches in date partitions that are no longer active.

    This covers the date before the latest of a batch's ``hours`` and any that received late data.
    """
    *past_dates, _latest = date_partitions_for_hours([*hours, max(hours) - 24])
    table.compact(past_dates)


def upsert(
    table: Table, updates: DataFrame, key: Sequence[str], stored: DataFrame
) -> None:
    """Upsert ``updates`` by ``key``. ``stored`` must include every existing row they match."""
    apply_changes(
        table, null_safe_join(stored, updates.select(*key), key, "left_semi"), updates
    )
