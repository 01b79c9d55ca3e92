"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards. Adding a shard moves a proportional
share of rows to the new shard; no rows move between existing shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.expressions import flatten_row_struct
from ridetime.sources.scratch import lookup_table

# Multiplier of the linear congruential generator used in the paper.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Total hash ranges across all shards. Slots are numbered per range so no task sorts a whole shard.
_NUM_HASH_RANGES = 1 << 16


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for ``key``. Keys are hashed as strings; null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64(F.concat(key).cast("string")))


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        keys = keys * _LCG_MULTIPLIER + 1
        next_shard = (shard_ids[active_idx] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        keys = keys[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Each shard is ordered by a hash of the whole row, which gives a deterministic shuffle and
    spreads rows with a duplicate or null key across tasks. Identical rows get adjacent slots.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
    keyed = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        row_hash.alias("order"),
    ).withColumn(
        "range", F.pmod("order", F.lit(max(1, _NUM_HASH_RANGES // num_shards)))
    )
    # Use a null-safe join, or Spark would hash every key again to filter out nulls before joining.
    join_condition = F.expr("shard <=> known_shard AND range <=> known_range")

    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    offsets = (
        keyed.groupBy("shard", "range").count().select("shard", "range", range_offset)
    )
    offsets = lookup_table(offsets.toDF("known_shard", "known_range", "before"))
    range_row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order")
    )
    numbered = keyed.withColumn("within", range_row_number).join(
        offsets, join_condition
    )
    return flatten_row_struct(
        numbered, shard=F.col("shard"), slot=F.col("before") + F.col("within") - 1
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write ``df`` and its slots as Parquet, partitioned by shard. ``path`` must not exist."""
    assign_shards(df, num_shards, key).write.partitionBy("shard").parquet(path)
