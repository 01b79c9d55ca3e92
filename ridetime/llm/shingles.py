"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, so their frequencies can't be broadcast, and
one row per shingle would be several times the size of the text. Instead, documents are
hash-partitioned into blocks of a few megabytes, and the shingle hash range is split into the same
number of buckets:

1. Each block emits one row per bucket with its distinct shingles in that bucket and their partial
   document frequencies. Even a very common shingle is shuffled only once per block.
2. Each bucket sums the partial counts and returns the inverse document frequencies for every row.
3. Each block is cogrouped with its IDF values and computes its documents' TF-IDF weights.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.llm.arrays import (
    random_odd_multipliers,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)

BLOCK_BYTES = 4 * 1024 * 1024

# Number of low-order hash bytes that identify a shingle within its bucket.
_KEY_BYTES = 6
# Per-document overhead, added to the text size when sizing blocks.
_ROW_BYTES = 256
_MAX_IDF = 2.0


class ShingleVector(NamedTuple):
    """A document's sorted distinct shingles, their weights, and whether each is in another row."""

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


def inverse_document_frequency(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Return ``1 + log(num_docs / doc_freqs) / log(num_docs)``: 2 if unique, 1 if in all documents.

    The standard ``log(num_docs / doc_freqs)`` approaches zero for a large group of duplicates,
    whose similarity would then depend only on their few differences.
    """
    return _MAX_IDF - np.log(doc_freqs) / math.log(max(num_docs, 2))


def shingle_counts(texts: pa.Array, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct shingle hashes and their occurrence counts for each text.

    Texts are lowercased and split on whitespace. A text of under ``width`` words is one shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()]
    multipliers = random_odd_multipliers(width)
    padded = np.pad(hashes, (0, width))
    window_hashes = sum(
        padded[i : i + len(hashes)] * multipliers[i] for i in range(width)
    )

    def get_shingle_hashes(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return window_hashes[start : end - width + 1]
        return (hashes[start:end] * multipliers[: end - start]).sum(keepdims=True)

    spans = pairwise(words.offsets.to_numpy().tolist())
    return [np.unique(get_shingle_hashes(*span), return_counts=True) for span in spans]


def map_tfidf_vectors(
    texts: DataFrame,
    distinct_docs: DataFrame,
    width: int,
    map_fn: Callable[[Iterator[ShingleVector]], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to the TF-IDF vectors of ``distinct_docs``, one block at a time.

    ``texts`` has ``doc_id``, ``digest`` and ``text``; all its rows count towards the frequencies.
    ``distinct_docs`` has one row per distinct text: ``digest``, the ``doc_id`` of one row with that
    text, the number of such rows in ``copies``, and the text's size in ``bytes``.
    """
    size_aggs = F.sum("copies"), F.sum(F.col("copies") * (F.col("bytes") + _ROW_BYTES))
    num_docs, total_bytes = (
        value or 0 for value in distinct_docs.agg(*size_aggs).first()
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(num_blocks)).alias("block")

    def count_block_frequencies(docs: pa.Table) -> pa.Table:
        term_counts = shingle_counts(docs["text"].combine_chunks(), width)
        shingles, doc_freqs = np.unique(
            np.concatenate([c[0] for c in term_counts]), return_counts=True
        )
        buckets, lengths = np.unique(
            ((shingles >> 32) * num_blocks) >> 32, return_counts=True
        )
        keys = shingles.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "block": pa.repeat(docs["block"][0], len(buckets)),
                "keys": pack_binary_column(keys, lengths_to_offsets(lengths)),
                "holders": pack_binary_column(
                    doc_freqs.astype(np.uint32), lengths_to_offsets(lengths)
                ),
            }
        )

    def compute_bucket_idf(rows: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary_column(rows["keys"], (np.uint8, _KEY_BYTES))
        int_keys = np.pad(keys, ((0, 0), (0, 8 - _KEY_BYTES))).view(np.uint64).ravel()
        _, inverse = np.unique(int_keys, return_inverse=True)
        doc_freqs = np.bincount(
            inverse, unpack_binary_column(rows["holders"], np.uint32)[0]
        )
        idf = inverse_document_frequency(doc_freqs, num_docs).astype(np.float32)[
            inverse
        ]
        return rows.select(["block", "bucket"]).append_column(
            "idf", pack_binary_column(idf, offsets)
        )

    def iter_vectors(docs: pa.Table, lookup_rows: pa.Table) -> Iterator[ShingleVector]:
        idf_rows = lookup_rows.filter(pc.field("bucket").is_valid()).sort_by("bucket")
        idf, _ = unpack_binary_column(idf_rows["idf"], np.float32)
        term_counts = shingle_counts(docs["text"].combine_chunks(), width)
        _, inverse = np.unique(
            np.concatenate([c[0] for c in term_counts]), return_inverse=True
        )
        idf_by_doc = np.split(
            idf[inverse], lengths_to_offsets([len(c[0]) for c in term_counts])[1:-1]
        )
        pending = set(_iter_document_keys(lookup_rows))
        for doc_key, (shingles, counts), doc_idf in zip(
            _iter_document_keys(docs), term_counts, idf_by_doc
        ):
            if doc_key in pending:
                pending.remove(doc_key)
                weights = counts.astype(np.float32) * doc_idf
                yield ShingleVector(doc_key[0], shingles, weights, doc_idf < _MAX_IDF)

    def map_block(docs: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return map_fn(iter_vectors(docs, lookup_rows))

    partitioned = texts.select(block, "doc_id", "digest", "text").repartition(
        num_partitions, "block"
    )
    partial_counts = partitioned.groupBy("block").applyInArrow(
        count_block_frequencies, "bucket long, block long, keys binary, holders binary"
    )
    block_idf = partial_counts.groupBy("bucket").applyInArrow(
        compute_bucket_idf, "block long, bucket long, idf binary"
    )
    lookup_rows = block_idf.unionByName(
        distinct_docs.select(block, "doc_id", "digest"), True
    )
    return (
        partitioned.groupBy("block")
        .cogroup(lookup_rows.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _iter_document_keys(rows: pa.Table) -> Iterator[tuple[int, bytes]]:
    return zip(rows["doc_id"].to_pylist(), rows["digest"].to_pylist())
