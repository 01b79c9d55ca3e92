"""Document fingerprints based on locally consistent parsing.

A text is split into phrases of a few symbols and each phrase is hashed. This repeats on the hashes
until a single root hash remains. Phrase boundaries are chosen by deterministic coin tossing
(Cole and Vishkin, 1986), which looks only at a few neighbours. Apart from its two ends, a passage
is therefore parsed the same way in any context, so texts that share passages share phrase hashes.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    random_odd_multipliers,
    lengths_to_offsets,
    mix64,
)
from ridetime.llm.tasks import iter_text_chunks, make_text_udf, limit_arrow_batch_size

SKETCH_SIZE = 64
# Shorter phrases are common to any two texts in the same language.
MIN_PHRASE_CHARS = 8

# Four rounds reduce 64-bit hashes to six labels, whose local maxima are at most ten symbols apart.
_COIN_TOSSING_ROUNDS = 4
_POSITION_MULTIPLIERS = random_odd_multipliers(16)
_CHUNK_BYTES = 256 * 1024


class Phrases(NamedTuple):
    """Phrases at one parse level for a batch of texts. Offsets are code points within each text."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray


def fingerprint_columns(spark: SparkSession, *texts: Column | str) -> list[Column]:
    """Return a fingerprint for each text column. Duplicate texts in a batch are parsed only once.

    The format is ``root:hash-hash-...`` in hex: the hash of the whole text, then its smallest
    phrase hashes. Equal texts have equal fingerprints, and different texts have different roots.
    Null is treated as empty.
    """
    limit_arrow_batch_size(spark)

    @F.arrow_udf("array<string>")
    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        chunks = iter_text_chunks(encoded.dictionary, _CHUNK_BYTES)
        fingerprints = pa.concat_arrays(
            [_compute_fingerprints(chunk.to_pylist()) for chunk in chunks]
        )
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        offsets = np.arange(0, len(row_major_indices) + 1, len(columns), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, fingerprints.take(row_major_indices))

    fingerprint_array = fingerprint_batch(*texts)
    return [fingerprint_array[index] for index in range(len(texts))]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's full text."""
    return docs.withColumn(
        "fingerprint", *fingerprint_columns(docs.sparkSession, "text")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints."""
    a, b = (
        F.split(F.substring_index(sketch, ":", -1), "-") for sketch in (left, right)
    )
    union_sketch = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(union_sketch, F.array_intersect(a, b))) / F.size(
        union_sketch
    )


def phrase_signatures(docs: DataFrame, min_chars: int = 64) -> DataFrame:
    """Return ``(doc_id, start, length, name)`` for full texts and phrases of ``min_chars`` or more.

    Group by ``name``, the phrase hash, to find shared passages. Null and empty texts yield no rows.
    """

    def compute_signatures(texts: list[str]) -> pa.Array:
        phrases = _parse_all_levels(texts, min_chars)
        order = np.argsort(phrases.texts, kind="stable")
        fields = (
            phrases.starts[order],
            phrases.lengths[order],
            phrases.names[order].view(np.int64),
        )
        rows = pa.StructArray.from_arrays(fields, ["start", "length", "name"])
        offsets = lengths_to_offsets(np.bincount(phrases.texts, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)

    result_type = "array<struct<start: long, length: long, name: long>>"
    signatures_udf = make_text_udf(
        docs.sparkSession, compute_signatures, result_type, _CHUNK_BYTES
    )
    return docs.select("doc_id", F.inline(signatures_udf("text")))


def parse_phrases(texts: list[str], min_chars: int) -> Iterator[Phrases]:
    """Yield each parse level's phrases that are at least ``min_chars`` long or span a full text."""
    offsets = lengths_to_offsets(list(map(len, texts)))
    symbols = code_points("".join(texts)).astype(np.uint64)
    starts = np.arange(len(symbols))
    is_first = np.zeros(len(symbols) + 1, bool)
    is_first[offsets] = True
    is_first = is_first[:-1]
    while len(symbols):
        # Coin tossing requires adjacent symbols to differ, so collapse each run into one symbol.
        run_starts = np.flatnonzero(is_first | (symbols != np.roll(symbols, 1)))
        run_lengths = np.diff(run_starts, append=len(symbols)).view(np.uint64)
        symbols = symbols[run_starts] + run_lengths * GOLDEN_RATIO_64
        is_first = is_first[run_starts]

        boundaries = _phrase_starts(symbols, is_first)
        positions = np.arange(len(symbols)) - np.repeat(
            boundaries, np.diff(boundaries, append=len(symbols))
        )
        prefix_sums = np.cumsum(symbols * _POSITION_MULTIPLIERS[positions & 15])
        symbols = mix64(
            np.diff(
                prefix_sums[boundaries[1:] - 1],
                prepend=np.uint64(0),
                append=prefix_sums[-1],
            )
        )
        starts = starts[run_starts[boundaries]]
        is_first = is_first[boundaries]

        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        lengths = (
            np.minimum(np.append(starts[1:], offsets[-1]), offsets[text_ids + 1])
            - starts
        )
        is_root = is_first & np.roll(is_first, -1)
        selected = np.flatnonzero(is_root | (lengths >= min_chars))
        yield Phrases(
            text_ids[selected],
            starts[selected] - offsets[text_ids[selected]],
            lengths[selected],
            symbols[selected],
        )
        if is_root.any():
            symbols = symbols[~is_root]
            starts = starts[~is_root]
            is_first = is_first[~is_root]


def _phrase_starts(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the indices of text starts and local label maxima, avoiding one-symbol phrases."""
    labels = symbols
    text_starts = np.flatnonzero(is_first)
    for _ in range(_COIN_TOSSING_ROUNDS):
        # Relabel with the index and value of the lowest bit that differs from the previous symbol.
        differences = labels ^ np.roll(labels, 1)
        differences[text_starts] = 1
        lowest_bit = differences & -differences
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return np.flatnonzero(
        is_first | is_peak & ~np.roll(is_first, 1) & ~np.roll(is_first, -1)
    )


def _parse_all_levels(texts: list[str], min_chars: int) -> Phrases:
    empty = Phrases(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    return Phrases(*map(np.concatenate, zip(empty, *parse_phrases(texts, min_chars))))


def _compute_fingerprints(texts: list[str]) -> pa.Array:
    phrases = _parse_all_levels(texts, MIN_PHRASE_CHARS)
    roots = np.zeros(len(texts), np.uint64)
    is_root = phrases.lengths == np.array(list(map(len, texts)))[phrases.texts]
    roots[phrases.texts[is_root]] = phrases.names[is_root]

    sorted_keys = np.sort(phrases.texts << 32 | (phrases.names >> 32).view(np.int64))
    sorted_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    spans = pairwise(np.searchsorted(sorted_keys >> 32, np.arange(len(texts) + 1)))
    sketches = (
        sorted_keys[a:b][:SKETCH_SIZE].astype(">u4").tobytes().hex("-", 4)
        for a, b in spans
    )
    return pa.array(
        [f"{r:016x}:{s}" for r, s in zip(roots.tolist(), sketches)], pa.string()
    )
