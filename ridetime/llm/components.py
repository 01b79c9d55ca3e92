"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.relations import null_safe_join
from ridetime.sources.scratch import Materializer

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    ``edges`` has two long columns. In each iteration, tasks contract bounded chunks of edges to
    stars, which also reduces the edges of high-degree nodes. Joins then hook the stars together
    and halve the paths between them. The iteration count is logarithmic in the longest path length.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    edges = materialize(edges.toDF("node", "root"))
    while True:
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        stars_df = materialize(
            edges.coalesce(num_tasks).mapInArrow(
                contract_partition, "node long, root long"
            )
        )
        if _find_unconverged_nodes(stars_df).isEmpty():
            return stars_df
        edges = materialize(_hook_to_min_roots(stars_df))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return nodes that appear as a child more than once, or as both a child and a root."""
    roles_df = stars_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, below, above)"
    )
    occurrences = (F.sum("below") + F.max("above")).alias("mentions")
    return roles_df.groupBy("node").agg(occurrences).filter("mentions > 1")


def _hook_to_min_roots(stars_df: DataFrame) -> DataFrame:
    """Redirect each edge towards its endpoints' smallest known roots, preserving the components."""
    min_roots_df = stars_df.groupBy("node").agg(F.min("root"))
    joined_df = null_safe_join(stars_df, min_roots_df.toDF("node", "best"), ["node"])
    joined_df = null_safe_join(
        joined_df, min_roots_df.toDF("root", "above"), ["root"], "left"
    )
    src = F.when(F.col("root") == F.col("best"), F.col("node")).otherwise(F.col("best"))
    dst = F.coalesce("above", "root")
    edges_df = joined_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return edges_df.filter("node != root").distinct()
