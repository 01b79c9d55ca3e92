import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridetime.llm import mixing, queries
from ridetime.relations import create_small_df
from tests.llm import corpora

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    targets, capped = {}, set()
    while len(capped) < len(sizes):
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else budget_per_weight * weights[s]
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            break
        capped |= over_cap
    return targets


def test_mix_matches_sorting_each_source_by_sampling_key(spark):
    rng = random.Random(14)
    doc_counts = {"B": 2000, "a": 150, "b": 900, "blank": 0, "é": 400, None: 300}
    rows = [
        (corpora.generate_text(rng, rng.randint(1, 30)), source, rng.uniform(0.1, 3))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [(n, *row) for n, row in enumerate([*rows, (" \t", "blank", 1.0)])]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, source string, quality double"
    )
    docs_df = docs_df.withColumn("draw", F.xxhash64(F.lit(1), "doc_id", "text"))
    plan_df = mixing.plan_mix(
        docs_df, queries.source_weights(docs_df), quality=F.col("quality")
    )
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(plan_df))
    plan_rows = plan_df.collect()

    sizes = {
        s: sum(len(row[1].split()) for row in rows if row[2] == s) for s in doc_counts
    }
    targets = compute_expected_targets(sizes, dict(zip(doc_counts, [5, 2, 1, 5, 2, 1])))
    assert len(plan_rows) == len(rows)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    cumulative_sizes = Counter()
    for row in sorted(
        plan_rows, key=lambda row: -math.log(row.draw % 2**64 / 2**64) / row.quality
    ):
        epochs, remainder = divmod(row.target, row.source_size or 1)
        is_sampled = cumulative_sizes[row.source] + row.size / 2 <= remainder
        assert row.taken == (epochs + is_sampled) * len(row.text.split())
        cumulative_sizes[row.source] += row.size


def test_sampling_favours_high_quality_documents_and_excludes_unweighted_sources(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'one word' AS text", "if(id < 2000, 'web', 'other') AS source"
    )
    weights_df = create_small_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    quality = F.expr("if(doc_id % 2 = 0, 9, 1)")
    rules = mixing.MixRules(budget=0.05)
    mixed_rows = mixing.mix_sources(
        docs_df, weights_df, rules, quality=quality
    ).collect()
    assert Counter((row.source, row.epoch) for row in mixed_rows) == {("web", 0): 150}
    assert sum(row.doc_id % 2 == 0 for row in mixed_rows) / 150 == pytest.approx(
        0.9, abs=0.07
    )


def test_mixing_is_deterministic_for_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    docs_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, corpora.DOCUMENTS_SCHEMA)
    )
    weights_df = queries.source_weights(docs_df)
    quality = F.expr(
        "get(array(double('NaN'), -1, 0, double('Infinity')), int(pmod(doc_id, 5)))"
    )
    plan_rows = mixing.plan_mix(docs_df, weights_df, quality=quality).collect()
    mixed_df = mixing.mix_sources(docs_df.repartition(5), weights_df, quality=quality)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert Counter(row[:5] for row in plan_rows) == Counter(rows)
    assert {row.copies for row in plan_rows} == {1, 2}
    expected_counts = Counter(row[:5] for row in plan_rows for _ in range(row.copies))
    assert Counter(row[:5] for row in mixed_df.collect()) == expected_counts


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_small_df(spark, [], corpora.DOCUMENTS_SCHEMA)
    assert mixing.plan_mix(docs_df, queries.source_weights(docs_df)).collect() == []
