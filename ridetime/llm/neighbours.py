"""Approximate nearest neighbour search by inner product, using one-bit quantisation.

Each vector's residual from its block centroid is randomly rotated and quantised to sign bits. With
two scalars per vector, these bits give an unbiased estimate of any inner product and an error
bound (Gao and Long, 2024). Only vectors whose upper bound could put them in a query's top k are
scored exactly.

Each task keeps a group of query blocks (a *panel*) in memory and streams through a group of index
blocks (a *stripe*). This bounds its memory and work, and lets each index block be pruned against
the top k from all previous blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm.tasks import limit_arrow_batch_size
from ridetime.relations import first_per_group, top_per_group
from ridetime.sources.scratch import lookup_table

Block = dict[str, int | bytes]

_QUERY_FIELDS = ("ids", "vectors")
_INDEX_FIELDS = (
    *_QUERY_FIELDS,
    "centre",
    "codes",
    "scales",
    "errors",
    "earlier_copies",
)
_GRID_CELL_KEY = ("dim", "panel", "stripe")
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Approximate limit on the number of elements in any intermediate array during a search.
_MAX_BATCH_ELEMENTS = 1 << 20
# Upper bound on rounding error, relative to the terms of a score.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class IndexRules:
    # Shorter vectors are projected up to this many dimensions. Error scales as 1 / sqrt(bits).
    min_bits: int = 256
    # Width of the error bound in standard deviations. Higher values trade speed for recall.
    confidence: float = 2.5
    # Target size of a block in task memory.
    block_bytes: int = 8 * 1024 * 1024
    # Maximum blocks per panel. The index is shuffled once per panel.
    panel_blocks: int = 32
    # Maximum blocks per stripe. The queries are shuffled once per stripe.
    stripe_blocks: int = 128
    seed: int = 1


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    rules: IndexRules = IndexRules(),
) -> DataFrame:
    """Return each query's top inner-product matches as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. The search is approximate, but scores are exact
    in double precision, with ties broken by the smaller id. Each query is searched against all
    vectors of the same dimension, excluding its own id. Rows with a null id, and vectors that are
    null, all zero or contain non-finite values, are ignored. The remaining rows are deduplicated by
    id, keeping the vector that sorts first. The result is empty if either input is empty.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = _select_valid_vectors(queries)
    vectors = _select_valid_vectors(vectors)
    grid = lookup_table(_plan_grid(queries, vectors, count, num_partitions, rules))
    query_blocks = _pack_blocks(
        queries, grid, "query_blocks", _serialize_vectors, _QUERY_FIELDS
    )
    index_blocks = _pack_blocks(
        vectors,
        grid,
        "index_blocks",
        partial(_encode_index_block, rules=rules),
        _INDEX_FIELDS,
    )

    panel = F.expr("block % panels AS panel")
    stripe = F.expr("block % stripes AS stripe")
    query_blocks = query_blocks.select(
        "*", panel, _explode_range("stripes").alias("stripe")
    )
    index_blocks = index_blocks.select(
        "*", _explode_range("panels").alias("panel"), stripe
    )
    # Assign cells round-robin: Spark packs tasks by data size, which far understates a cell's cost.
    partition_id = F.expr(f"int((dim + panel * stripes + stripe) % {num_partitions:d})")
    cells = (
        query_blocks.unionByName(index_blocks, True)
        .withColumn("is_index", F.isnotnull("codes"))
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*_GRID_CELL_KEY, "is_index", "block")
    )
    search = partial(_search, count=count, rules=rules)
    candidates = cells.mapInArrow(search, "query_id long, vec_id long, score double")
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_rows = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dim"),
    )


def _plan_grid(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    num_partitions: int,
    rules: IndexRules,
) -> DataFrame:
    """Compute block, panel and stripe counts for each ``dim`` present in both inputs."""
    dim = F.col("dim")
    # The float64 vector, its float32 rotation, and the ids and scores of its neighbours.
    row_bytes = 8 * dim + 4 * F.greatest(dim, F.lit(rules.min_bits)) + 16 * count
    num_blocks = F.ceil(F.sum(row_bytes) / rules.block_bytes)
    query_block_counts = queries.groupBy("dim").agg(num_blocks.alias("query_blocks"))
    block_counts = query_block_counts.join(
        vectors.groupBy("dim").agg(num_blocks.alias("index_blocks")), "dim"
    )
    num_panels = F.ceil(F.col("query_blocks") / rules.panel_blocks)
    stripes_for_parallelism = F.least(
        F.ceil(num_partitions / num_panels), "index_blocks"
    )
    num_stripes = F.greatest(
        F.ceil(F.col("index_blocks") / rules.stripe_blocks), stripes_for_parallelism
    )
    return block_counts.withColumns({"panels": num_panels, "stripes": num_stripes})


def _pack_blocks(
    df: DataFrame,
    grid: DataFrame,
    num_blocks_col: str,
    pack_fn: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    fields: tuple[str, ...],
) -> DataFrame:
    """Return one row per block, with the binary ``fields`` from ``pack_fn`` and grid columns."""

    def pack_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        vectors = group["vector"].combine_chunks().flatten().to_numpy()
        packed = pack_fn(group["vec_id"].to_numpy(), vectors.reshape(len(group), -1))
        columns = {name: [packed[name].tobytes()] for name in fields}
        return pa.table(
            {"dim": pa.repeat(key[0], 1), "block": pa.repeat(key[1], 1), **columns}
        )

    deduplicated = first_per_group(df, ["vec_id"], ["vector"]).join(grid, "dim")
    block = F.pmod(F.xxhash64("vec_id"), F.col(num_blocks_col)).alias("block")
    schema = ", ".join(["dim int, block long", *(f"{name} binary" for name in fields)])
    grouped = deduplicated.select("dim", block, "vec_id", "vector").groupBy(
        "dim", "block"
    )
    return grouped.applyInArrow(pack_block, schema).join(grid, "dim")


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _serialize_vectors(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Return a block's ids and vectors, downcasting the vectors to float32 when lossless."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return {"ids": ids, "vectors": downcast if (downcast == vectors).all() else vectors}


def _deserialize_vectors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    itemsize = len(block["vectors"]) // (len(ids) * block["dim"])
    return ids, np.frombuffer(block["vectors"], f"f{itemsize}").reshape(
        len(ids), -1
    ).astype(float)


def _random_rotation(dim: int, rules: IndexRules) -> np.ndarray:
    """Return a random matrix with ``dim`` orthonormal rows."""
    num_bits = 64 * -(-max(dim, rules.min_bits) // 64)
    return np.linalg.qr(
        np.random.default_rng(rules.seed).standard_normal((num_bits, dim))
    ).Q.T


def _encode_index_block(
    ids: np.ndarray, vectors: np.ndarray, rules: IndexRules
) -> dict[str, np.ndarray]:
    """Quantise vectors into an index block.

    ``errors`` holds the standard deviation of each score estimate for a unit-norm query.
    """
    centroid = vectors.mean(axis=0)
    rotated = (vectors - centroid) @ _random_rotation(len(centroid), rules)
    num_bits = rotated.shape[1]
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scales = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(ids)), where=l1_norms > 0
    )
    errors = np.sqrt(
        np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
    )
    return _serialize_vectors(ids, vectors) | {
        "centre": centroid,
        "codes": np.packbits(rotated > 0, axis=1),
        "scales": scales,
        "errors": errors
        + _ROUNDING_TOLERANCE * (np.linalg.norm(centroid) + np.sqrt(squared_norms)),
        "earlier_copies": _count_prior_duplicates(vectors),
    }


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows preceding each row."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    prior_counts = np.empty(len(group_ids), np.int32)
    prior_counts[order] = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return prior_counts


def _search(
    batches: Iterator[pa.RecordBatch], count: int, rules: IndexRules
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k per cell. A cell's query blocks must precede its index blocks."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, cell in groupby(blocks, itemgetter(*_GRID_CELL_KEY)):
        accumulator = None
        for is_index, block_group in groupby(cell, itemgetter("is_index")):
            if not is_index:
                accumulator = _TopKAccumulator(block_group, count, rules)
            elif accumulator:
                for block in block_group:
                    accumulator.meet(block)
                yield accumulator.found()


class _TopKAccumulator:
    """Tracks the running top k for each query in a panel. Empty slots have a NaN score."""

    def __init__(self, blocks: Iterable[Block], count: int, rules: IndexRules):
        self._count = count
        self._confidence = rules.confidence
        self._ids, self._queries = map(
            np.concatenate, zip(*map(_deserialize_vectors, blocks))
        )
        self._norms = np.linalg.norm(self._queries, axis=1, keepdims=True)
        rotation = _random_rotation(self._queries.shape[1], rules).astype(np.float32)
        self._rotated = (self._queries / self._norms).astype(np.float32) @ rotation
        self._best_ids = np.zeros((len(self._ids), count), np.int64)
        self._best_scores = np.full((len(self._ids), count), np.nan)

    def meet(self, block: Block) -> None:
        """Estimate scores for an index block and rerank the vectors that could enter the top k."""
        ids, vectors = _deserialize_vectors(block)
        centroid, scales, errors = (
            np.frombuffer(block[name]) for name in ("centre", "scales", "errors")
        )
        bits = np.unpackbits(np.frombuffer(block["codes"], np.uint8)).reshape(
            len(ids), -1
        )
        signs = bits.astype(np.float32) * 2 - 1
        # Only the first k + 1 duplicates matter: earlier ones win ties, and one may be the query.
        is_eligible = np.frombuffer(block["earlier_copies"], np.int32) <= self._count
        k = min(self._count, len(ids))
        batch_size = max(1, _MAX_BATCH_ELEMENTS // len(ids))

        for start in range(0, len(self._ids), batch_size):
            batch = slice(start, start + batch_size)
            norms = self._norms[batch]
            estimates = self._rotated[batch] @ signs.T * scales
            estimates += self._queries[batch] @ centroid[:, None] / norms
            is_candidate = is_eligible & (self._ids[batch, None] != ids)
            if np.isnan(self._best_scores[batch]).any():
                # Fill empty slots from the highest estimates to establish a pruning threshold.
                ranking = np.argpartition(
                    np.where(is_candidate, -estimates, np.inf), k - 1
                )
                is_top_estimate = np.zeros_like(is_candidate)
                np.put_along_axis(is_top_estimate, ranking[:, :k], True, axis=1)
                self._rerank(start, is_candidate & is_top_estimate, ids, vectors)
                is_candidate &= ~is_top_estimate
            estimates += self._confidence * errors
            is_pruned = estimates < self._best_scores[batch, -1:] / norms
            self._rerank(start, is_candidate & ~is_pruned, ids, vectors)

    def found(self) -> pa.RecordBatch:
        filled = np.nonzero(~np.isnan(self._best_scores))
        columns = [
            self._ids[filled[0]],
            self._best_ids[filled],
            self._best_scores[filled],
        ]
        return pa.record_batch(columns, schema=_RESULT_SCHEMA)

    def _rerank(
        self,
        start: int,
        candidate_mask: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score candidates exactly and update the top k for the query batch at offset ``start``."""
        query_idx, vector_idx = np.nonzero(candidate_mask)
        query_idx += start
        scores = _scores(self._queries, vectors, query_idx, vector_idx)
        meets_threshold = ~(scores < self._best_scores[query_idx, -1])
        updated_idx = np.unique(query_idx[meets_threshold])
        query_idx = np.append(
            updated_idx.repeat(self._count), query_idx[meets_threshold]
        )
        candidate_ids = np.append(
            self._best_ids[updated_idx], ids[vector_idx[meets_threshold]]
        )
        scores = np.append(self._best_scores[updated_idx], scores[meets_threshold])
        order = np.lexsort((candidate_ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None]
            + np.arange(self._count)
        ]
        self._best_ids[updated_idx], self._best_scores[updated_idx] = (
            candidate_ids[top_k],
            scores[top_k],
        )


def _scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product in a fixed summation order so equal vectors tie exactly."""
    scores = np.empty(len(vector_idx))
    batch_size = max(1, _MAX_BATCH_ELEMENTS // vectors.shape[1])
    for start in range(0, len(vector_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    return scores
