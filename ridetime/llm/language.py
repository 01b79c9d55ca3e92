"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives
a mask of all languages that contain it. A text's hits are counted per language and corrected for
each filter's false positive rate, and the highest-scoring language is predicted.

In a large corpus, quotations and mislabelled documents put most n-grams in every language. A second
set of filters therefore holds the n-grams typical of each language, which get double weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.llm.arrays import GOLDEN_RATIO_64, code_points, mix64
from ridetime.llm.tasks import (
    iter_text_chunks,
    broadcast_per_worker,
    make_text_udf,
    limit_arrow_batch_size,
)
from ridetime.sources.scratch import working_copies

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_MIN_SLOTS = 1 << 20
# Keeps the false positive rate of the fullest filter under 2%.
_SLOTS_PER_NGRAM = 10
_NUM_HASHES = 3
_TRAINING_CHUNK_BYTES = 1024 * 1024
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``, which are ordered most common first.

    Bit ``i % 8`` of ``masks[i // 8]`` is the filter for ``languages[i]``. The number of slots is a
    power of two. ``typical`` has the same layout and holds the double-weighted n-grams; if it is
    omitted, all n-grams have equal weight.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    typical: np.ndarray | None = None


def train_language_filters(
    docs: DataFrame, *, min_affinity: float = 0.3
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-grams of every ``text`` with a ``lang`` label.

    The filters are sized for the language with the most distinct n-grams. An n-gram is typical of a
    language if its frequency there is at least ``min_affinity`` times its highest frequency in any
    language. Labels whose texts contain no letters are skipped.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select("lang", "text").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    with working_copies(docs.sparkSession, "language_grams") as materialize:
        counts_df = materialize(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        stats_df = counts_df.groupBy("lang").agg(
            F.sum("n").alias("n"), F.count("*").alias("grams")
        )
        lang_stats = stats_df.orderBy(F.desc("n"), "lang").take(MAX_LANGUAGES + 1)
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"The filters hold {MAX_LANGUAGES} languages at most.")
        totals = {row.lang: row.n for row in lang_stats}
        required_slots = max(
            [_MIN_SLOTS, *(_SLOTS_PER_NGRAM * row.grams for row in lang_stats)]
        )
        num_slots = 1 << (required_slots - 1).bit_length()
        masks, typical = np.zeros((2, -(-len(totals) // 8), num_slots), np.uint8)
        if totals:
            for batch in (
                _compute_filter_bytes(counts_df, totals, num_slots, min_affinity)
                .toArrow()
                .to_batches()
            ):
                offsets, bits, typical_bits = (
                    column.to_numpy() for column in batch.columns
                )
                masks.flat[offsets], typical.flat[offsets] = bits, typical_bits
    return LanguageFilters(tuple(totals), masks, typical)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Prediction uses the full text and no other column. Ties go to the language with more training
    text. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    filters contain no languages.
    """
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text has letters and, if any language was trained, meets ``min_score``."""
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their start offsets for each n from 2 to 4.

    Letters are lowercased and all other characters are treated as spaces. Each text is padded with
    a space at both ends, and no n-gram contains consecutive spaces, so none spans two texts.
    """
    points = code_points(" " + "  ".join(texts) + " ")
    case_fold_table = np.zeros(int(points.max()) + 1, np.uint64)
    case_fold_table[points] = 1
    for point in np.flatnonzero(case_fold_table).tolist():
        case_fold_table[point] = (
            ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
        )
    letters = case_fold_table[points]
    pair_has_letter = (letters[:-1] | letters[1:]) != 0
    hashes = letters + GOLDEN_RATIO_64
    is_valid = np.ones(len(letters), bool)
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + letters[length - 1 :]
        is_valid = is_valid[:-1] & pair_has_letter[length - 2 :]
        starts = np.flatnonzero(is_valid)
        yield mix64(hashes[starts]), starts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_text_chunks(texts, _TRAINING_CHUNK_BYTES):
                for hashes, _ in ngrams(chunk.to_pylist()):
                    grams, n = np.unique(hashes.view(np.int64), return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": grams, "n": n}
                    )


def _compute_filter_bytes(
    counts_df: DataFrame, totals: dict[str, int], num_slots: int, min_affinity: float
) -> DataFrame:
    """Return ``(place, bits, typical_bits)`` per non-zero filter byte; ``place`` is its offset."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    frequency = F.col("n") / F.lit([float(n) for n in totals.values()])[lang_index]
    ngrams_df = counts_df.select(
        "gram", lang_index.alias("number"), frequency.alias("frequency")
    )
    max_frequency = F.max("frequency").over(Window.partitionBy("gram"))
    ngrams_df = ngrams_df.withColumn(
        "is_typical", F.col("frequency") >= min_affinity * max_frequency
    )
    first_slot = F.col("gram").bitwiseAND(num_slots - 1)
    stride = F.shiftright("gram", 32).bitwiseOR(1)
    slots = [
        (first_slot + n * stride).bitwiseAND(num_slots - 1) for n in range(_NUM_HASHES)
    ]
    return (
        ngrams_df.select(
            "number", "is_typical", F.explode(F.array(*slots)).alias("slot")
        )
        .groupBy(F.expr(f"number div 8 * {num_slots} + slot").alias("place"))
        .agg(
            F.expr("smallint(bit_or(shiftleft(1, number % 8))) AS bits"),
            F.expr(
                "smallint(bit_or(shiftleft(int(is_typical), number % 8))) AS typical_bits"
            ),
        )
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    if not filters.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    num_languages = len(filters.languages)
    labels = pa.array([*filters.languages, UNDETERMINED])
    typical = filters.masks if filters.typical is None else filters.typical
    planes = np.vstack([filters.masks, typical])
    set_bits = [
        np.count_nonzero(plane & (1 << bit)) for plane in planes for bit in range(8)
    ]
    fp_rates = (np.array(set_bits) / planes.shape[1]) ** _NUM_HASHES
    get_masks = broadcast_per_worker(spark, planes, np.asarray)

    def predict_batch(texts: list[str]) -> pa.Array:
        hits, ngram_counts = _count_filter_hits(texts, get_masks())
        hit_rates = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        overall_rates, typical_rates = (
            half[:, :num_languages] for half in np.hsplit(hit_rates.clip(0, 1), 2)
        )
        best_indices = (overall_rates + typical_rates).argmax(axis=1)
        langs = labels.take(np.where(ngram_counts > 0, best_indices, num_languages))
        scores = pa.array(overall_rates[np.arange(len(texts)), best_indices])
        return pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    return make_text_udf(spark, predict_batch, "struct<lang: string, score: double>")(
        "text"
    )


def _count_filter_hits(
    texts: list[str], masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hit count per language filter, and its total n-gram count."""
    row_offsets = np.repeat(
        256 * np.arange(len(texts)), [len(text) + 2 for text in texts]
    )
    histograms = np.zeros((len(masks), 256 * len(texts)), np.int64)
    slot_mask = masks.shape[1] - 1
    for hashes, starts in ngrams(texts):
        first_slot, stride = (
            hashes.view(np.int64) & slot_mask,
            (hashes.view(np.int64) >> 32) | 1,
        )
        slots = [(first_slot + n * stride) & slot_mask for n in range(_NUM_HASHES)]
        bin_offsets = row_offsets[starts]
        for plane, histogram in zip(masks, histograms):
            hit_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            histogram += np.bincount(bin_offsets + hit_masks, minlength=len(histogram))
    histograms = histograms.reshape(len(masks), len(texts), 256)
    return np.hstack(histograms @ _BITS_OF_BYTE), histograms[0].sum(axis=1)
