"""Count tokens with a byte-level BPE tokenizer, without shuffling texts or pre-tokens.

The tokenizer splits a text into pre-tokens (roughly words) and encodes each independently, so a
token count is a sum over pre-tokens. Tasks look these up in two tiers: a broadcast hash table of
frequent pre-tokens, then a per-worker cache that calls the tokenizer's model on a miss.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridetime.llm.arrays import lengths_to_offsets, mix64, unpack_binary_column
from ridetime.llm.tasks import (
    BoundedCache,
    iter_text_chunks,
    broadcast_per_worker,
    make_text_udf,
    limit_arrow_batch_size,
)

# The byte-level pre-tokenizer's regex, with placeholders for letters, numbers and whitespace.
_PRE_TOKEN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CLASS_EXAMPLES = {"L": "a", "N": "1", "S": "\t", "other": "!"}

# A table key is a pre-token of up to 15 bytes followed by its length, so a match is always exact.
_KEY_BYTES = 16
_CACHE_ENTRIES = 1 << 18
_SAMPLE_TASKS = 4
_CHUNK_BYTES = 1024 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = 1 << 16,
    sample_size: int = 5000,
) -> DataFrame:
    """Add ``n_tokens``: the number of token ids that ``tokenizers`` produces for the whole text.

    No special tokens are added, and one that appears in a text counts as one token. Null is treated
    as empty. About ``sample_size`` documents are sampled to select the ``table_entries`` pre-tokens
    to broadcast, at 34 bytes each; both parameters affect only performance.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = broadcast_per_worker(
        spark, _read_tokenizer_definition(tokenizer_file), _PreTokenEncoder
    )
    frequent_counts = _sample_frequent_token_counts(
        docs, get_encoder, table_entries, sample_size
    )
    get_table = broadcast_per_worker(spark, _build_hash_table(frequent_counts), tuple)

    def count_batch_tokens(texts: list[str]) -> pa.Array:
        pre_tokens = get_encoder().pre_tokens(texts)
        encoded = pa.array(
            list(chain.from_iterable(pre_tokens)), pa.string()
        ).dictionary_encode()
        counts = _lookup_token_counts(*get_table(), encoded.dictionary).astype(np.int64)
        misses = np.flatnonzero(counts == 0)
        cache = get_encoder().lengths
        counts[misses] = [
            cache[pre_token]
            for pre_token in encoded.dictionary.take(misses).to_pylist()
        ]
        prefix_sums = lengths_to_offsets(counts[encoded.indices.to_numpy()])
        return pa.array(
            np.diff(prefix_sums[lengths_to_offsets(list(map(len, pre_tokens)))])
        )

    return docs.withColumn(
        "n_tokens",
        make_text_udf(spark, count_batch_tokens, "long", _CHUNK_BYTES)("text"),
    )


class _PreTokenEncoder:
    """Splits texts as the tokenizer does and caches each pre-token's token count in ``lengths``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._added = {
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._classes = dict.fromkeys(_CLASS_EXAMPLES, "")
        self._classify(map(chr, range(128)))
        self.lengths = BoundedCache(self._length, _CACHE_ENTRIES)

    def pre_tokens(self, texts: list[str]) -> list[list[str]]:
        if unseen := set(self._unseen.findall("".join(texts))):
            self._classify(unseen)
        return list(map(self._split, texts))

    def _split(self, text: str) -> list[str]:
        pre_tokens = []
        for index, segment in enumerate(self._around_added.split(text)):
            pre_tokens += [segment] if index % 2 else self._pattern.findall(segment)
        return pre_tokens

    def _classify(self, characters: Iterable[str]) -> None:
        """Classify characters with the tokenizer, whose Unicode version may not match Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for character in characters:
            for name, example in _CLASS_EXAMPLES.items():
                if len(pre_tokenize(example + character)) == 1:
                    self._classes[name] += re.escape(character)
        self._pattern = re.compile(_PRE_TOKEN.format(**self._classes))
        self._unseen = re.compile(f"[^{''.join(self._classes.values())}]")

    def _length(self, pre_token: str) -> int:
        if pre_token in self._added:
            return 1
        ((byte_encoded, _),) = self._as_bytes.pre_tokenize_str(pre_token)
        return len(self._tokenizer.model.tokenize(byte_encoded))


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        t[o]
        for t in config["added_tokens"]
        for o in ("lstrip", "rstrip", "single_word")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer.")
    return definition


def _sample_frequent_token_counts(
    docs: DataFrame, get_encoder, max_entries: int, sample_size: int
) -> dict[str, int]:
    """Return token counts for up to ``max_entries`` frequent short pre-tokens in a sample."""

    def find_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freqs = Counter()
        for texts in chain.from_iterable(
            iter_text_chunks(batch["text"]) for batch in batches
        ):
            freqs.update(
                chain.from_iterable(get_encoder().pre_tokens(texts.to_pylist()))
            )
            if len(freqs) > 4 * max_entries:
                freqs = Counter(dict(freqs.most_common(max_entries)))
        pre_tokens = [
            p for p, _ in freqs.most_common(max_entries) if len(p.encode()) < _KEY_BYTES
        ]
        if pre_tokens:
            columns = (
                pre_tokens,
                [freqs[p] for p in pre_tokens],
                [get_encoder().lengths[p] for p in pre_tokens],
            )
            yield pa.record_batch(list(columns), ["part", "uses", "length"])

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=1
    )
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        find_top_pre_tokens, "part string, uses long, length long"
    )
    merged = (
        partial_counts.toArrow()
        .group_by(["part", "length"])
        .aggregate([("uses", "sum")])
    )
    top = merged.sort_by([("uses_sum", "descending")])[:max_entries]
    return dict(zip(top["part"].to_pylist(), top["length"].to_pylist()))


def _compute_keys_and_slots(
    pre_tokens: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's key (two uint64s) and initial slot. Oversized ones never match."""
    data, offsets = unpack_binary_column(pre_tokens, np.uint8)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    indices = np.arange(_KEY_BYTES)
    key_bytes = np.pad(data, (0, _KEY_BYTES))[offsets[:-1, None] + indices] * (
        indices < sizes[:, None]
    )
    key_bytes[:, -1] = sizes
    keys = key_bytes.view(np.uint64)
    return keys, (mix64(keys[:, 0] ^ mix64(keys[:, 1])) % num_slots).astype(np.int64)


def _build_hash_table(token_counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing table with load factor 0.5; a count of 0 marks an empty slot."""
    num_slots = 2 * len(token_counts) + 1
    table_keys = np.zeros((num_slots, 2), np.uint64)
    table_counts = np.zeros(num_slots, np.uint8)
    keys, initial_slots = _compute_keys_and_slots(
        pa.array(list(token_counts), pa.string()), num_slots
    )
    for key, slot, count in zip(keys, initial_slots.tolist(), token_counts.values()):
        while table_counts[slot]:
            slot = (slot + 1) % num_slots
        table_keys[slot], table_counts[slot] = key, count
    return table_keys, table_counts


def _lookup_token_counts(
    table_keys: np.ndarray, table_counts: np.ndarray, pre_tokens: pa.Array
) -> np.ndarray:
    """Return the stored token count of each pre-token, or 0 if it is not in the table."""
    keys, slots = _compute_keys_and_slots(pre_tokens, len(table_keys))
    pending = np.arange(len(keys))
    while len(pending):
        probe_slots = slots[pending]
        pending = pending[
            (table_counts[probe_slots] > 0)
            & (table_keys[probe_slots] != keys[pending]).any(axis=1)
        ]
        slots[pending] = (slots[pending] + 1) % len(table_keys)
    return table_counts[slots]
