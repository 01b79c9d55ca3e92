import numpy as np
import pytest

from ridetime.llm import queries
from ridetime.llm.neighbours import IndexRules, nearest_neighbours
from ridetime.relations import create_small_df
from tests.llm import corpora

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results: list, vectors: np.ndarray) -> float:
    """Return recall@20, using every 20th vector as a query.

    Also assert that each query has 20 neighbours, ranked by their exact scores.
    """
    vectors, hits = vectors.astype(float), []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(scores[ids], reverse=True), 1e-12
        )
        hits += [vec_id in ids for vec_id in np.argsort(-scores)[:20]]
    return np.mean(hits)


def test_recall_on_clustered_vectors_with_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(15)
    centroids = 3 + rng.normal(size=(12, 48))
    vectors = centroids[rng.integers(12, size=3000)] + rng.normal(size=(3000, 48))
    vectors = (vectors * rng.uniform(0.8, 1.2, (3000, 1))).astype(np.float32)
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    small_block_rules = IndexRules(block_bytes=50_000)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, small_block_rules
    )
    assert compute_recall(neighbours_df.collect(), vectors) > 0.98


def test_compares_each_query_vector_pair_once_across_panels_and_stripes(spark):
    vectors = np.random.default_rng(16).normal(size=(2000, 12))
    vectors_df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    # A confidence bound this wide makes the search exact. Doubles must keep their full precision.
    rules = IndexRules(
        confidence=100, block_bytes=20_000, panel_blocks=2, stripe_blocks=20
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, rules
    )
    assert compute_recall(neighbours_df.collect(), vectors) == 1


def test_returns_smallest_ids_for_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(17).normal(size=(3000, 16)).astype(np.float32)
    vectors[::3] = 5
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    rules = IndexRules(block_bytes=200_000)
    neighbours = sorted(
        nearest_neighbours(
            vectors_df.filter("vec_id IN (6, 900)"), vectors_df, 4, rules
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 3, 9, 12, 0, 3, 6, 9]


def test_embedding_neighbours_query_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(queries.read_table(spark, data_dir, "embeddings").collect())
    neighbours = queries.embedding_neighbours(spark, data_dir).collect()
    assert compute_recall(neighbours, np.array([row.embedding for row in rows])) > 0.98


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_small_df(
        spark, [(n, [0.1, 0.7, -0.3]) for n in range(400, 0, -1)], VECTORS_SCHEMA
    )
    neighbours = nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, 3
    ).collect()
    assert [(row.rank, row.vec_id) for row in sorted(neighbours)] == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
        (2, [4.0, 0.0]),
    ]
    rows += [(None, [1.0, 1.0]), (3, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, VECTORS_SCHEMA)
    )
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 0, -2.0),
        (1, 2, 2, -6.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -6.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
    single_vector_df = create_small_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(single_vector_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, single_vector_df).collect() == []
