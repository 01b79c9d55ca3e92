"""Encode text to SentencePiece BPE token ids and decode ids back to text.

Each task splits its texts into words, looks them up in a per-worker cache, and encodes cache misses
with a backtracking encoder. No shuffle is required.
"""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.llm.arrays import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from ridetime.llm.backtracking import BacktrackingEncoder
from ridetime.llm.tasks import (
    broadcast_per_worker,
    make_text_udf,
    limit_arrow_batch_size,
)

# SentencePiece's space marker and its decoded form of the unknown piece.
_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "

# Pieces never span a word start or a newline, so each match can be encoded independently.
_WORD = re.compile(r" *[^ \n]+| +|\n")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_CACHED_WORDS = 1 << 19
_LONGEST_CACHED_WORD = 32
_CHUNK_BYTES = 2 * 1024 * 1024


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column matching SentencePiece's encoding of the full text, without BOS or EOS.

    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to byte pieces.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: get_codec().encode(texts),
        "array<int>",
        _CHUNK_BYTES,
    )
    return docs.withColumn("ids", encode_udf("text"))


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column matching SentencePiece's decoding of the ``ids`` column.

    Control ids, null ids and null arrays produce no text. Invalid UTF-8 bytes become U+FFFD.
    Out-of-vocabulary ids are treated as the unknown piece.
    """
    limit_arrow_batch_size(df.sparkSession)
    get_codec = _broadcast_codec(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn(
        "decoded", decode_udf(F.coalesce(F.array_compact("ids"), F.array()))
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in a single Python UDF."""
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_and_decode(texts: list[str]) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    result_type = "struct<ids: array<int>, decoded: string>"
    result = make_text_udf(
        docs.sparkSession, encode_and_decode, result_type, _CHUNK_BYTES
    )("text")
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class _Codec:
    """Batch encoder and decoder for a SentencePiece BPE vocabulary.

    ``pieces`` maps each mergeable piece to its id and score. ``surfaces`` holds each id's bytes.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        surfaces: list[bytes],
        unknown_id: int,
    ):
        self._encoder = BacktrackingEncoder(pieces, byte_ids)
        self._unknown_id = unknown_id
        self._cache: dict[str, bytes] = {}
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._spaced = {
            piece_id for piece, (piece_id, _) in pieces.items() if piece[0] == " "
        }

    def encode(self, texts: list[str]) -> pa.ListArray:
        prefixed_texts = [
            f" {text}".replace(_SPACE_MARKER, " ") if text else "" for text in texts
        ]
        data, text_offsets = unpack_binary_column(
            pa.array(prefixed_texts, pa.string()), np.uint8
        )
        word_offsets = _word_starts(data, text_offsets)
        words = (
            pack_binary_column(data, word_offsets).cast(pa.string()).dictionary_encode()
        )
        ids, id_offsets = unpack_binary_column(
            self._word_ids(words.dictionary).take(words.indices), np.int32
        )
        return pa.ListArray.from_arrays(
            id_offsets[word_offsets.searchsorted(text_offsets)].astype(np.int32), ids
        )

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._cache.get, words), object)
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = self._encoder.encode(words[is_cache_miss].tolist())
        if len(self._cache) > _CACHED_WORDS:
            self._cache.clear()
        should_cache = is_cache_miss & (
            pc.binary_length(distinct_words).to_numpy() <= _LONGEST_CACHED_WORD
        )
        self._cache.update(zip(words[should_cache], ids[should_cache]))
        return pa.array(ids, pa.binary())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids, offsets = sequences.flatten().to_numpy(), lengths_to_offsets(
            sequences.value_lengths().to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        # Split runs at control ids, since byte pieces cannot form a character across one.
        run_offsets = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        surfaces = pa.ListArray.from_arrays(
            run_offsets.astype(np.int32), self._surfaces.take(ids)
        )
        runs = list(map(_decode_utf8, pc.binary_join(surfaces, b"").to_pylist()))
        texts = []
        for first_run, end_run in pairwise(np.searchsorted(run_offsets, offsets)):
            text = "".join(runs[first_run:end_run])
            non_control_ids = (
                n
                for n in ids[run_offsets[first_run] : run_offsets[end_run]]
                if not self._is_control[n]
            )
            texts.append(
                text[1:] if next(non_control_ids, None) in self._spaced else text
            )
        return pa.array(texts, pa.string())


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each ``_WORD`` match in the UTF-8 texts, plus the end offset."""
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _broadcast_codec(spark: SparkSession, model_file: str) -> Callable[[], _Codec]:
    """Broadcast the vocabulary so executors need neither the model file nor ``sentencepiece``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, surfaces = {}, [], []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes([len(byte_ids)]))
            byte_ids.append(piece_id)
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(
                _UNKNOWN_SURFACE.encode() if model.is_unknown(piece_id) else b""
            )
        else:
            surfaces.append(piece.encode())
            pieces[piece] = piece_id, model.get_score(piece_id)
    vocabulary = pieces, byte_ids, surfaces, model.unk_id()

    # Probe for unsupported models: unigram, normalising, or with user-defined pieces.
    probe = "  Aﬁ é\t " + "".join(list(pieces)[::97])
    probe += "".join(piece for piece, (_, score) in pieces.items() if score == 0)
    is_supported = (
        len(byte_ids) == 256
        and "\n" not in pieces
        and all(map(_WORD.fullmatch, pieces))
    )
    if not is_supported or _Codec(*vocabulary).encode([probe]).to_pylist() != [
        model.encode(probe)
    ]:
        raise ValueError(f"{model_file} is not a plain BPE model with byte fallback.")
    return broadcast_per_worker(spark, vocabulary, lambda fields: _Codec(*fields))
