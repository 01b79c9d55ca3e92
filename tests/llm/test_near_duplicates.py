import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ridetime.llm.components import connected_components
from ridetime.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    sample_salts,
    weighted_samples,
)
from ridetime.relations import create_small_df
from ridetime.sources.scratch import working_copies
from tests.llm import corpora


def label_connected_components(count: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def compute_expected_clusters(texts: list[str | None]) -> list[int]:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    counts = list(map(count_shingles, texts))
    doc_freq = Counter(shingle for shingles in counts for shingle in shingles)

    def sum_weights(shingles: Counter) -> float:
        return sum(
            n * (2 - math.log(doc_freq[s], len(texts))) for s, n in shingles.items()
        )

    pairs = combinations(range(len(texts)), 2)
    candidate_pairs = (
        (a, b) for a, b in pairs if not counts[a].keys().isdisjoint(counts[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if sum_weights(counts[a] & counts[b])
        >= 0.8 * sum_weights(counts[a] | counts[b])
    ]
    return label_connected_components(len(texts), edges)


def test_clusters_match_brute_force_comparison(spark):
    rng = random.Random(1)

    def replace_random_words(words: list[str], edits: int) -> list[str]:
        words = list(words)
        for i in rng.sample(range(len(words)), edits):
            words[i] = corpora.generate_text(rng, 1)
        return words

    texts = [
        None,
        "",
        " \n",
        "One two",
        "one  TWO",
        "two one",
        "la " * 50,
        "la " * 47,
        "la " * 20,
    ]
    for copies in (2, 2, 3, 5, 70):
        original = corpora.generate_words(rng, rng.randint(80, 160))
        texts += [
            " ".join(replace_random_words(original, rng.randint(0, 4)))
            for _ in range(copies)
        ]
    # Sliding windows over one text form a chain of near duplicates whose ends do not overlap.
    base_words = corpora.generate_words(rng, 400)
    texts += [
        " ".join(base_words[i : i + 100]) for i in [*range(0, 200, 8), 230, 236, 290]
    ]
    # Combinations of a few passages collide in many buckets but are only about 50% similar.
    passages = [corpora.generate_text(rng, 40) for _ in range(9)]
    texts += [
        f"{base_words[0]} {passages[0]} {a} {b}"
        for a, b in combinations(passages[1:], 2)
    ]
    texts += [corpora.generate_text(rng, 50) for _ in range(20)]
    rng.shuffle(texts)

    expected = compute_expected_clusters(texts)
    assert 60 < len(set(expected)) < len(texts) - 60
    clusters_df = near_duplicate_classes(
        corpora.make_documents(spark, texts).repartition(5)
    )
    assert corpora.collect_column_by_doc_id(clusters_df, "class_id") == expected


@pytest.mark.parametrize("size", [3, 1000])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**64, size=size, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.5, 6, (2, size)).astype(np.float32)
    salts = sample_salts(6000, seed=1)
    matches = weighted_samples(shingles, weights_a, salts) == weighted_samples(
        shingles, weights_b, salts
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.all(axis=0).mean() == pytest.approx(similarity, abs=0.025)


def test_finds_components_spanning_multiple_partitions(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 90)),
        (95, 95),
        (90, 91),
    ]
    rng.shuffle(edges)
    with working_copies(spark, "test") as materialize:
        components_df = connected_components(
            create_small_df(spark, edges, "a long, b long"), materialize, 12
        )
        roots = dict(components_df.collect())
    assert [roots.get(node, node) for node in range(100)] == label_connected_components(
        100, edges
    )


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    docs_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, corpora.DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    blank_duplicates = {
        row for row in rows if not (row[1] or "").strip(" \n") and row[0] != 0
    }
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(
        set(rows) - blank_duplicates
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(corpora.make_documents(spark, [])).collect() == []
