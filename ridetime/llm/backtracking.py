"""Exact byte-pair encoding (BPE) without replaying the merges over the text.

The BPE tokenization of a word is the only segmentation in which every pair of adjacent tokens is
compatible: encoding their concatenation yields the same two tokens. The encoder finds it with a
left-to-right, longest-match-first search that backtracks at dead ends, vectorized across words.
"""

import sys
from itertools import chain, pairwise

import ahocorasick
import numpy as np

from ridetime.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    lengths_to_offsets,
    pack_binary_column,
)

# Sentinel token indices: no token, and an out-of-vocabulary (OOV) character.
_NOTHING, _FOREIGN = 0, 1
# Word separator and placeholder for OOV characters. Must not occur in any token.
_SEPARATOR = "\n"
_PAIR_CACHE_BITS = 21
_NO_MERGE_SCORE = float("-inf")


class BacktrackingEncoder:
    """BPE encoder. ``pieces`` maps tokens to ``(id, score)``; OOV characters use ``byte_ids``."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self._spellings = ["", _SEPARATOR, *pieces]
        self._scores = {token: score for token, (_, score) in pieces.items()}
        self._ids = np.array(
            [-1, -1, *(token_id for token_id, _ in pieces.values())], np.int32
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._lengths = np.array(list(map(len, self._spellings)))
        # Use a lookup table for single characters; thousands of them would slow the automaton down.
        self._singles = np.full(sys.maxunicode + 1, _FOREIGN)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, token in enumerate(pieces, _FOREIGN + 1):
            if len(token) == 1:
                self._singles[ord(token)] = index
            else:
                self._matcher.add_word(token, index)
        self._matcher.make_automaton()
        self._shorter = np.array(list(map(self._longest_prefix, self._spellings)))
        # Direct-mapped cache of token pairs. Each entry is 2 * pair_key, plus 1 if compatible.
        self._verdicts = np.zeros(1 << _PAIR_CACHE_BITS, np.int64)

    def encode(self, words: list[str]) -> np.ndarray:
        """Encode each non-empty word as a ``bytes`` object of 32-bit token ids."""
        text = _SEPARATOR.join([*words, ""])
        offsets = lengths_to_offsets([len(word) + 1 for word in words])
        tokens = self._search(self._longest_matches(text))
        tokens[offsets[1:] - 1] = _NOTHING

        utf8_bytes = np.frombuffer(text.encode(), np.uint8)
        is_char_start = utf8_bytes & 0xC0 != 0x80
        char_indices = np.cumsum(is_char_start) - 1
        is_oov = tokens[char_indices] == _FOREIGN
        has_id = is_oov | is_char_start & (tokens[char_indices] != _NOTHING)
        ids = np.where(
            is_oov, self._byte_ids[utf8_bytes], self._ids[tokens[char_indices]]
        )[has_id]
        return pack_binary_column(
            ids, char_indices[has_id].searchsorted(offsets)
        ).to_numpy(zero_copy_only=False)

    def _longest_matches(self, text: str) -> np.ndarray:
        matches = np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int64)
        end_indices, tokens = matches.reshape(-1, 2).T
        match_keys = self._singles[code_points(text)]
        num_tokens = len(self._spellings)
        lengths = self._lengths[tokens]
        np.maximum.at(
            match_keys, end_indices + 1 - lengths, lengths * num_tokens + tokens
        )
        return match_keys % num_tokens

    def _search(self, longest: np.ndarray) -> np.ndarray:
        """Return the token that starts at each position, given the longest match there.

        Spans that no match connects are searched in parallel, even in scripts without spaces.
        Dead-end positions are marked as failed, which keeps the search linear.
        """
        positions = np.arange(len(longest))
        is_last = (
            np.maximum.accumulate(positions + self._lengths[longest]) == positions + 1
        )
        is_first = np.roll(is_last, 1)
        pos, stop = positions[is_first & ~is_last], positions[is_last & ~is_first] + 1
        token_by_start = np.where(is_first & is_last, longest, _NOTHING)
        token_by_end = np.full(len(longest), _NOTHING)
        failed = np.zeros(len(longest) // 8 + 1, np.uint8)
        token = longest[pos]
        while len(pos):
            end = pos + self._lengths[token]
            previous = token_by_end[pos]
            is_dead_end = token == _NOTHING
            np.bitwise_or.at(
                failed,
                pos[is_dead_end] >> 3,
                (1 << (pos[is_dead_end] & 7)).astype(np.uint8),
            )
            is_valid = (failed[end >> 3] >> (end & 7) & 1 == 0) & self._are_compatible(
                previous, token
            )
            has_next = is_valid & (end < stop)
            token_by_start[pos], token_by_end[end[has_next]] = (
                np.where(is_valid, token, _NOTHING),
                token[has_next],
            )
            # Advance to the next longest match, try a shorter token, or backtrack one token.
            token = np.where(
                is_valid,
                longest[end],
                self._shorter[np.where(is_dead_end, previous, token)],
            )
            pos = np.where(is_valid, end, pos - is_dead_end * self._lengths[previous])
            pos, stop, token = (values[pos < stop] for values in (pos, stop, token))
        return token_by_start

    def _are_compatible(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        pair_keys = left_tokens * len(self._spellings) + right_tokens
        slots = (
            (pair_keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                2 * new_keys + list(map(self._survives_merging, new_keys.tolist()))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _survives_merging(self, pair_key: int) -> bool:
        """Return whether standard BPE (highest score first, leftmost on ties) yields this pair."""
        expected = [
            self._spellings[token]
            for token in divmod(pair_key, len(self._spellings))
            if token
        ]
        parts = list("".join(expected))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == expected

    def _longest_prefix(self, token: str) -> int:
        if len(token) <= 1:
            return _NOTHING
        prefixes = (
            self._matcher.get(token[:end], _NOTHING)
            for end in range(len(token) - 1, 1, -1)
        )
        return next(filter(None, prefixes), self._singles[ord(token[0])])
