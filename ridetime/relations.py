"""DataFrame and Column utilities shared by operators, sources and jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Session config key for the broadcast size threshold, in bytes; -1 disables broadcasting.
BROADCAST_LIMIT = "spark.ridetime.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_ARROW_BATCH_BYTES = 8 * 1024 * 1024


def evaluated_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated exactly once per row in a ``select``.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    repeats expensive work such as parsing. Generator output is not inlined.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once however often ``body`` references it."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def isin_integers(col_name: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for many integers, avoiding the per-value JVM calls of ``isin``."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"`{col_name}` IN ({literals})") if literals else F.lit(False)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``count``
    rows per group, even for a skewed key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(f"{rank_col} <= {count:d}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Nulls sort first, and null keys are grouped together."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and any additional ``conditions``.

    Supports inner, left, semi and anti joins. Unless one side is broadcast, both are reshuffled,
    even if already grouped by ``keys``. This plan shape lets adaptive query execution (AQE) split
    skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [key_condition, *conditions], how
    )
    return joined.drop(*right_aliases.values())


def total_bytes() -> Column:
    """Return an aggregate of total row size as JSON, a conservative estimate of memory use."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Measure ``rows`` and add a broadcast hint if the size is within the threshold.

    Larger inputs get no hint and use a shuffle join, where Spark handles skewed keys.
    """
    return broadcast_by_size(rows, rows.agg(total_bytes()).first()[0], max_bytes)


def broadcast_by_size(
    rows: DataFrame, size_bytes: int, max_bytes: int | None = None
) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a known size. Defaults to the session's threshold."""
    if max_bytes is None:
        max_bytes = int(
            rows.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
        )
    return F.broadcast(rows) if size_bytes <= max_bytes else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-intensive data that Spark would otherwise coalesce."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a compute-intensive input if its partition count is below default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, since a plain list would start a Python task per core."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Replace each row with the tuples yielded by ``func(*row)``, using ``mapInArrow``.

    Intended for per-file processing that has no built-in Spark function. Output is batched by
    byte size, since one file may expand to any number of rows.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*records)], schema=arrow_schema
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                for result in func(*row):
                    buffer.append(result)
                    buffer_bytes += sum(
                        len(v) if isinstance(v, str | bytes) else 8 for v in result
                    )
                    if buffer_bytes >= _ARROW_BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return rows.mapInArrow(map_batches, schema)
