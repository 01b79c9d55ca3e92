"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

Two documents match if the weighted Jaccard similarity of their vectors (the sum of element-wise
minimums over the sum of maximums) meets a threshold. Clusters are the connected components of the
match graph. Candidate pairs come from LSH banding of samples drawn by improved consistent weighted
sampling (Ioffe, 2010). Every match is verified against the full vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridetime.llm.arrays import random_odd_multipliers, mix64
from ridetime.llm.components import connected_components
from ridetime.llm.expressions import null_to_empty
from ridetime.llm.shingles import ShingleVector, map_tfidf_vectors
from ridetime.llm.tasks import limit_arrow_batch_size
from ridetime.relations import (
    broadcast_if_small,
    first_per_group,
    null_safe_join,
    top_per_group,
)
from ridetime.sources.scratch import Materializer, lookup_table, working_copies

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "lightest": pa.float64(),
        "parity": pa.list_(pa.int64()),
        "buckets": pa.list_(pa.int64()),
        "vector": pa.binary(),
    }
)
_VECTOR_ENTRY_DTYPE = np.dtype([("shingle", np.uint64), ("weight", np.float32)])
_SHINGLE_BATCH_SIZE = 256
_PARITY_WORDS = 16
# Number of pivots per bucket in the first, second and all subsequent passes.
_PIVOTS_PER_PASS = (1, 32, 512)
# Prevents floating-point error from rejecting a pair exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateRules:
    """MinHash LSH settings.

    With the defaults, a pair at the threshold shares a band with probability 0.99995.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    seed: int = 1


def near_duplicate_classes(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return ``(doc_id, class_id, is_duplicate)`` for every row.

    ``class_id`` is the smallest id in the cluster. Matching ignores case and whitespace type, so
    null, empty and blank texts form one cluster. Identical rows get the same result. Different
    texts that share an id may merge their clusters. A row with a null id is assigned to the cluster
    of its exact duplicates, if any.
    """
    hashed_docs = docs.select(F.col("doc_id").cast("long"), _digest())
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    clustered = hashed_docs.join(
        _find_duplicate_groups(docs, rules), "digest", "left"
    ).select("doc_id", class_id)
    return clustered.withColumn("is_duplicate", F.expr("NOT class_id <=> doc_id"))


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Drop rows flagged by :func:`near_duplicate_classes` and deduplicate repeated rows."""
    hashed_docs = docs.select(F.struct("*").alias("row"), _digest())
    duplicate_groups = _find_duplicate_groups(docs, rules)
    canonical_docs = hashed_docs.join(duplicate_groups, "digest").where(
        "row.doc_id <=> class_id"
    )
    deduplicated = first_per_group(canonical_docs, ["digest"], [F.to_json("row")])
    return (
        hashed_docs.join(duplicate_groups, "digest", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Draw one consistent weighted sample per column of ``salts``.

    Returns two rows: shingle indices and quantisation levels. Two vectors sample the same shingle
    at the same level with probability equal to their weighted Jaccard similarity. The five uniform
    variates for each sample are derived by hashing the shingle.
    """
    num_samples = salts.shape[1]
    sample_idx = np.arange(num_samples)
    min_cost = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros((2, num_samples), np.int64)
    shingle_hashes = (
        mix64(shingles + np.arange(5, dtype=np.uint64)[:, None]) >> 32
    ).astype(np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        u = [
            _bits_to_uniform(np.multiply.outer(salt, hashes[batch]))
            for salt, hashes in zip(salts, shingle_hashes)
        ]
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        level = np.floor(np.log(weights[batch]) / r + beta)
        cost = np.log(c) - r * (level - beta + 1)
        best = cost.argmin(axis=1)
        samples = np.where(
            cost[sample_idx, best] < min_cost,
            [start + best, level[sample_idx, best]],
            samples,
        )
        min_cost = np.minimum(min_cost, cost[sample_idx, best])
    return samples.astype(np.int64)


def sample_salts(count: int, seed: int) -> np.ndarray:
    return random_odd_multipliers(5 * count, seed).astype(np.uint32).reshape(5, count)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert the high bits to floats in the open interval (0, 1)."""
    return ((bits >> 9) | 0x3F800000).view(np.float32) - np.float32(1 - 2**-24)


def _digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256)).alias("digest")


def _find_duplicate_groups(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return ``(digest, class_id)`` for texts that repeat or belong to another text's cluster."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), _digest(), null_to_empty("text").alias("text")
    )
    with working_copies(docs.sparkSession, "near_duplicates") as materialize:
        distinct_texts = materialize(
            texts.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.max(F.octet_length("text")).alias("bytes"),
            )
        )
        signature_fn = partial(_compute_signatures, rules=rules)
        schema = from_arrow_schema(_SIGNATURE_SCHEMA).toDDL()
        signatures = materialize(
            map_tfidf_vectors(
                texts, distinct_texts, rules.shingle_words, signature_fn, schema
            )
        )
        clusters = _cluster_signatures(
            signatures, rules.threshold - _TOLERANCE, materialize
        )
        duplicate_groups = distinct_texts.join(clusters, "doc_id", "left").where(
            "copies > 1 OR root IS NOT NULL"
        )
        return lookup_table(
            duplicate_groups.selectExpr("digest", "coalesce(root, doc_id) AS class_id")
        )


def _compute_signatures(
    vectors: Iterator[ShingleVector], rules: NearDuplicateRules
) -> pa.Table:
    """Compute the LSH buckets and shared-shingle vector of each document that could have a match.

    Shingles unique to one row never contribute to an overlap. Documents with too much weight in
    unique shingles are therefore skipped, as are bands that sample a unique shingle.
    """
    salts = sample_salts(rules.bands * rules.samples_per_band, rules.seed)
    position_multipliers = random_odd_multipliers(salts.shape[1])
    rows = []
    for doc_id, shingles, weights, is_shared in vectors:
        total_weight = weights.sum(dtype=float)
        shared_weight = weights[is_shared].sum(dtype=float)
        if (
            doc_id is None
            or shared_weight < (rules.threshold - _TOLERANCE) * total_weight
        ):
            continue
        shingle_idx, levels = weighted_samples(shingles, weights, salts)
        sample_hashes = (
            mix64(shingles[shingle_idx] + levels.view(np.uint64)) * position_multipliers
        )
        buckets = sample_hashes.reshape(rules.bands, -1).sum(axis=1).view(np.int64)
        buckets = buckets[is_shared[shingle_idx].reshape(rules.bands, -1).all(axis=1)]
        shingles = shingles[is_shared]
        weights = weights[is_shared]
        vector = np.rec.fromarrays([shingles, weights], _VECTOR_ENTRY_DTYPE).tobytes()
        row = (
            doc_id,
            total_weight,
            shared_weight,
            float(weights.min()),
            _parity_bitmap(shingles),
            buckets,
            vector,
        )
        rows.append(dict(zip(_SIGNATURE_SCHEMA.names, row)))
    return pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    num_bits = 64 * _PARITY_WORDS
    flip_counts = np.bincount(
        (shingles >> 32).view(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts % 2).view(np.int64)


def _cluster_signatures(
    signatures: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Return ``(doc_id, root)`` clusters, equivalent to verifying all pairs in every bucket.

    Each pass compares a few pivots per bucket with the bucket's members from other clusters, then
    removes those pivots. A bucket is finished once its remaining members are all in one cluster.
    A large group of near-duplicates therefore costs about one comparison per member, without
    missing any edge that would merge two clusters.
    """
    members = signatures.selectExpr(
        "* EXCEPT (buckets, vector)", "explode(buckets) AS bucket"
    )
    members = members.withColumn("root", F.col("doc_id"))
    clusters = members.select("doc_id", "root").limit(0)
    pivot_limits = iter(_PIVOTS_PER_PASS)
    while not (
        members := materialize(_filter_multi_cluster_buckets(members))
    ).isEmpty():
        pivot_order = [F.desc(F.col("shared") / F.col("total")), "doc_id"]
        pivot_candidates = members.where("root != main_root")
        pivot_limit = next(pivot_limits, _PIVOTS_PER_PASS[-1])
        pivots = materialize(
            top_per_group(
                pivot_candidates, ["bucket"], pivot_order, pivot_limit, "turn"
            )
        )
        pivots = broadcast_if_small(pivots)
        pairs = broadcast_if_small(
            materialize(_generate_candidate_pairs(members, pivots, threshold))
        )
        edges = clusters.union(_verify_pairs(pairs, signatures, threshold))
        clusters = connected_components(edges, materialize).toDF("doc_id", "root")
        remaining = members.join(pivots, ["bucket", "doc_id", "total"], "anti")
        members = (
            remaining.drop("root", "main_root")
            .join(broadcast_if_small(clusters), "doc_id", "left")
            .withColumn("root", F.coalesce("root", "doc_id"))
        )
    return clusters


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple clusters, adding the largest as ``main_root``."""
    cluster_sizes = members.groupBy("bucket", "root").count()
    main_root = F.max(F.struct("count", "root"))["root"].alias("main_root")
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(main_root, F.count("*").alias("roots"))
        .where("roots > 1")
    )
    return null_safe_join(members, mixed_buckets.drop("roots"), ["bucket"])


def _generate_candidate_pairs(
    members: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Pair bucket members with pivots from other clusters, pruning by upper bounds on overlap."""
    min_overlap = _min_required_overlap("m.total", "p.total", threshold)
    hamming_distance = sum(
        F.expr(f"bit_count(m.parity[{n}] ^ p.parity[{n}])")
        for n in range(_PARITY_WORDS)
    )
    min_unmatched_weight = hamming_distance * F.least("m.lightest", "p.lightest")
    can_match = (F.least("m.shared", "p.shared") >= min_overlap) & (
        F.col("m.shared") + F.col("p.shared") - min_unmatched_weight >= 2 * min_overlap
    )
    join_condition = F.expr("m.bucket = p.bucket AND m.root != p.root")
    id_cols = "m.doc_id", "p.doc_id"
    pairs = members.alias("m").join(pivots.alias("p"), join_condition & can_match)
    return pairs.select(
        F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    @F.arrow_udf("double")
    def overlap_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_weighted_overlap, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    vectors = signatures.select("doc_id", "total", "vector")
    for side in ("one", "other"):
        pairs = pairs.join(vectors.toDF(side, f"{side}_total", f"{side}_vector"), side)
    min_overlap = _min_required_overlap("one_total", "other_total", threshold)
    return pairs.where(overlap_udf("one_vector", "other_vector") >= min_overlap).select(
        "one", "other"
    )


def _min_required_overlap(
    left_total_col: str, right_total_col: str, threshold: float
) -> Column:
    """Solve ``overlap / (totals - overlap) = threshold`` for the overlap."""
    return (
        (F.col(left_total_col) + F.col(right_total_col)) * threshold / (1 + threshold)
    )


def _weighted_overlap(one: bytes, other: bytes) -> float:
    """Sum the minimum weight of each shingle present in both vectors."""
    a = np.frombuffer(one, _VECTOR_ENTRY_DTYPE)
    b = np.frombuffer(other, _VECTOR_ENTRY_DTYPE)
    match = b.take(np.searchsorted(b["shingle"], a["shingle"]), mode="clip")
    min_weights = np.minimum(a["weight"], match["weight"])
    return min_weights[a["shingle"] == match["shingle"]].sum(dtype=float)
