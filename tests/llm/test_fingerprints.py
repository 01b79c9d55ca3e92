import random

import pytest

from ridetime.llm import fingerprints
from ridetime.relations import create_small_df
from tests.llm import corpora


def test_each_level_splits_text_into_short_contiguous_phrases():
    text = corpora.generate_text(random.Random(10), 500) + "z" * 99 + "ab" * 99
    count = len(text)
    for level in fingerprints.parse_phrases([text], min_chars=1):
        assert [0, *(level.starts + level.lengths)] == [*level.starts, len(text)]
        assert count / 12 <= len(level.names) <= count / 2
        count = len(level.names)
    assert count == 1


def test_inner_phrase_signatures_are_independent_of_offset(spark):
    rng = random.Random(11)
    passage = corpora.generate_text(rng, 1500)
    prefixes = ["", "é", "😀x", corpora.generate_text(rng, 77)]
    texts = [prefix + passage + corpora.generate_text(rng, 30) for prefix in prefixes]
    rows = fingerprints.phrase_signatures(
        corpora.make_documents(spark, [*texts, None]), 16
    ).collect()
    inner_phrases = [set() for _ in prefixes]
    for doc_id, start, length, signature in rows:
        start -= len(prefixes[doc_id])
        if length < 100 and 1500 < start < len(passage) - 1500:
            inner_phrases[doc_id].add((start, length, signature))
    assert len(inner_phrases[0]) > 100
    assert all(phrases == inner_phrases[0] for phrases in inner_phrases)


def test_fingerprints_depend_only_on_full_text(spark):
    long_text = corpora.generate_text(random.Random(12), 60_000)
    distinct_texts = [
        *corpora.EDGE_CASE_TEXTS[1:],
        "a" * 3001,
        "ba",
        "ab",
        "\x00",
        long_text,
        long_text + ".",
    ]
    mirrored_df = corpora.make_documents(
        spark, [*distinct_texts, *distinct_texts[:0:-1], None]
    ).coalesce(1)
    result_df = fingerprints.fingerprint_documents(
        corpora.with_conflicting_columns(mirrored_df)
    )
    doc_fingerprints = corpora.collect_column_by_doc_id(result_df, "fingerprint")
    assert doc_fingerprints == doc_fingerprints[::-1]
    assert len(
        {fingerprint.partition(":")[0] for fingerprint in doc_fingerprints}
    ) == len(distinct_texts)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(13)
    a, b, c, d, e = (corpora.generate_text(rng, 400) for _ in range(5))
    pairs = [
        (a, a),
        (None, ""),
        (a + b + c + d, a + b + c + e),
        (a + b, b + a),
        (a, b),
        (a, ""),
    ]
    pairs_df = create_small_df(spark, pairs, "one string, other string").coalesce(1)
    fingerprint_cols = fingerprints.fingerprint_columns(spark, *pairs_df.columns)
    scores = [
        value
        for (value,) in pairs_df.select(
            fingerprints.fingerprint_similarity(*fingerprint_cols)
        ).collect()
    ]
    assert scores == [
        1,
        1,
        pytest.approx(0.6, abs=0.15),
        pytest.approx(0.95, abs=0.1),
        0,
        0,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        fingerprints.fingerprint_documents(corpora.make_documents(spark, [])).collect()
        == []
    )
