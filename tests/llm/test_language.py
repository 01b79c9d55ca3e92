import random
import zlib

import numpy as np
import pytest

from ridetime.llm import language, queries
from ridetime.relations import create_small_df
from tests.llm import corpora

# Eleven synthetic languages with overlapping alphabets: too many for a single-byte bitmask.
LETTERS = "abcdefghijklmnopqrstuvwäéжя"
ALPHABETS = {f"l{n}": LETTERS[2 * n : 2 * n + 7] for n in range(11)}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(4)
    rows = [
        (lang, corpora.generate_text(rng, 400, alphabet))
        for lang, alphabet in [*ALPHABETS.items()] * 9
    ]
    # Add mislabelled text, missing labels and a language whose text has no letters.
    rows += [("l0", corpora.generate_text(rng, 100, ALPHABETS["l9"]))]
    rows += [(None, "abc"), ("l1", None), ("x", "1")]
    return language.train_language_filters(
        create_small_df(spark, rows, "lang string, text string")
    )


def test_identifies_unseen_texts_regardless_of_case(spark, filters):
    rng = random.Random(5)
    texts = [
        corpora.generate_text(rng, 25, alphabet).upper()
        for alphabet in ALPHABETS.values()
    ]
    predictions_df = language.identify_languages(
        corpora.make_documents(spark, texts), filters
    )
    assert sorted(filters.languages) == sorted(ALPHABETS)
    assert corpora.collect_column_by_doc_id(predictions_df, "lang_pred") == list(
        ALPHABETS
    )


def test_prediction_uses_full_text(spark, filters):
    rng = random.Random(6)
    text = corpora.generate_text(rng, 30_000, ALPHABETS["l0"]) + corpora.generate_text(
        rng, 60_000, ALPHABETS["l8"]
    )
    (row,) = language.identify_languages(
        corpora.make_documents(spark, [text]), filters
    ).collect()
    assert (row.lang_pred, row.score) == ("l8", pytest.approx(2 / 3, abs=0.08))


def test_rare_words_and_loanwords_count_towards_language_score(spark):
    rows = [("a", "abc " * 50_000 + "xyz rst"), ("x", "xyz " * 100)]
    trained_filters = language.train_language_filters(
        create_small_df(spark, rows, "lang string, text string")
    )
    predictions_df = language.identify_languages(
        corpora.make_documents(spark, ["rst", "abc abc xyz"]), trained_filters
    )
    assert corpora.collect_column_by_doc_id(predictions_df, "lang_pred") == ["a", "a"]
    assert corpora.collect_column_by_doc_id(predictions_df, "score") == [1.0, 1.0]


def test_distinguishes_languages_with_identical_vocabularies(spark):
    rows = [("a", "abc " * 200 + "xyz"), ("x", "xyz " * 100 + "abc")]
    trained_filters = language.train_language_filters(
        create_small_df(spark, rows, "lang string, text string")
    )
    predictions_df = language.identify_languages(
        corpora.make_documents(spark, ["abc", "xyz"]), trained_filters
    )
    assert corpora.collect_column_by_doc_id(predictions_df, "lang_pred") == ["a", "x"]


def test_filter_size_scales_with_ngram_cardinality(spark):
    # A synthetic language of random ideographs, in which almost every n-gram is unique.
    rng = random.Random(8)
    alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    text = corpora.generate_text(rng, 20_000, alphabet)
    trained_filters = language.train_language_filters(
        create_small_df(spark, [("z", text)], "lang string, text string")
    )
    assert trained_filters.masks.mean() < 0.26
    docs_df = corpora.make_documents(spark, [text, corpora.generate_text(rng, 2000)])
    scores = corpora.collect_column_by_doc_id(
        language.identify_languages(docs_df, trained_filters), "score"
    )
    assert scores == [1.0, pytest.approx(0, abs=0.02)]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, filters
):
    texts = [None, "", "12 + 3 = 15!", "日本語のテキスト", "abc def gab"]
    docs_df = corpora.with_conflicting_columns(corpora.make_documents(spark, texts))
    predictions = sorted(language.identify_languages(docs_df, filters).collect())
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert (predictions[3].lang_pred, predictions[3].score) == (
        filters.languages[0],
        0.0,
    )
    assert [
        row.doc_id
        for row in language.filter_identified_languages(docs_df, filters).collect()
    ] == [4]


def test_score_is_independent_of_adjacent_rows(spark, filters):
    texts = [*corpora.EDGE_CASE_TEXTS, *reversed(corpora.EDGE_CASE_TEXTS)]
    predictions_df = language.identify_languages(
        corpora.make_documents(spark, texts).coalesce(1), filters
    )
    scores = corpora.collect_column_by_doc_id(predictions_df, "score")
    assert scores == scores[::-1]


def test_false_positives_do_not_favour_saturated_filter(spark, filters):
    noise = np.random.default_rng(0).random(filters.masks.shape[1]) < 0.9
    masks = (filters.masks[:1] & 1) | (noise.astype(np.uint8) << 1)
    saturated_filters = language.LanguageFilters((filters.languages[0], "noise"), masks)
    rng = random.Random(7)
    text = corpora.generate_text(rng, 500, ALPHABETS[filters.languages[0]])
    text += corpora.generate_text(rng, 500, "αβγδεζηθ")
    (row,) = language.identify_languages(
        corpora.make_documents(spark, [text]), saturated_filters
    ).collect()
    assert row.lang_pred == filters.languages[0]


def test_unlabelled_training_identifies_nothing_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = corpora.make_documents(spark, ["some words", "42", None])
    filters = language.train_language_filters(
        docs_df.selectExpr("text", "string(null) AS lang")
    )
    predictions_df = language.identify_languages(docs_df, filters)
    assert corpora.collect_column_by_doc_id(predictions_df, "lang_pred") == ["und"] * 3
    assert [
        row.doc_id
        for row in language.filter_identified_languages(docs_df, filters).collect()
    ] == [0]


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
