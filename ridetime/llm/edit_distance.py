"""Bounded edit distance and candidate filters, implemented as native column expressions.

An edit inserts, deletes or replaces one code point.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.relations import let

# A band of 2 * MAX_EDITS + 1 diagonals must fit in a long with room for a carry bit.
MAX_EDITS = 30

# The lowest bit of each of the 21 three-bit counters in a long.
_COUNTERS = 21
_LOW_BITS = int("001" * _COUNTERS, 2)


def to_fixed_width(line: Column) -> Column:
    """Encode a line as UTF-32 (four bytes per character) so that substring access needs no scan."""
    return F.encode(line, "UTF-32")


def segment_keys(line: Column, max_edits: int) -> Column:
    """Return ``max_edits + 1`` segment hashes of a :func:`to_fixed_width` line, then probe hashes.

    Up to ``max_edits`` edits leave at least one segment intact, so if two lines are within that
    distance, a segment key of the shorter is among the keys of the longer. Each key includes the
    segmented line's length and the segment index. Probes cover only the shifts that edits before
    and after an intact segment can cause (Li, Deng, Wang and Feng, 2011).
    """

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = F.shiftright(F.length(line), 2).cast("long") - length_diff
        start, end = (
            F.floor(length * n / (max_edits + 1)).cast("int")
            for n in (segment, segment + 1)
        )
        segment_bytes = F.substring(line, 4 * (start + shift) + 1, 4 * (end - start))
        return F.xxhash64(length, F.lit(segment), segment_bytes)

    indices = range(max_edits + 1)
    probes = [
        hash_segment(length_diff, segment, shift)
        for length_diff in indices
        for segment in indices
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    return F.array(*(hash_segment(0, segment, 0) for segment in indices), *probes)


def code_points(line: Column) -> Column:
    return F.transform(F.split(line, ""), lambda character: F.ascii(character))


def alphabet_keys(points: Column, max_edits: int) -> Column:
    """Split the alphabet into ``2 * max_edits + 1`` buckets and hash a line's subsequence in each.

    An edit affects at most two buckets, so lines within ``max_edits`` share a key. Unlike segment
    keys, each key spans the whole line, which distinguishes lines generated from the same template.
    """
    num_buckets = 2 * max_edits + 1
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_buckets - 1)),
        lambda bucket: F.xxhash64(
            bucket, F.filter(points, lambda point: point % num_buckets == bucket)
        ),
    )


def letter_tally(points: Column) -> Column:
    """Count 21 character classes modulo 4, Gray-coded so that an edit flips at most 2 bits."""

    def increment_counter(counts: Column, point: Column) -> Column:
        increment = F.call_function(
            "shiftleft", F.lit(1).cast("long"), point % _COUNTERS * 3
        )
        return (counts + increment).bitwiseAND(3 * _LOW_BITS)

    def to_gray_code(counts: Column) -> Column:
        return counts.bitwiseXOR(F.shiftright(counts, 1).bitwiseAND(_LOW_BITS))

    return F.aggregate(points, F.lit(0).cast("long"), increment_counter, to_gray_code)


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two non-empty strings is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm in Hyyrö's banded form (2003). A long holds the deltas
    between adjacent cells on the ``2 * max_edits + 1`` central diagonals of the distance matrix.
    Each character of ``left`` advances it by one column, regardless of the string lengths.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be from 0 to {MAX_EDITS}.")
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1

    def compute_distance(pair: Column) -> Column:
        def advance(state: Column, pos: Column) -> Column:
            v_plus, v_minus = state["up"], state["down"]
            bits = (
                F.when(
                    F.get(pair["other"], pos + (bit - max_edits)) == pair["one"][pos],
                    1 << bit,
                )
                for bit in range(width)
            )
            matches = _bitwise_or_all(*(bit.otherwise(0).cast("long") for bit in bits))

            def find_zero_diagonals(match_mask: Column) -> Column:
                carried = (match_mask.bitwiseAND(v_plus) + v_plus).bitwiseXOR(v_plus)
                return _bitwise_or_all(carried, match_mask, v_minus).bitwiseAND(
                    band_mask
                )

            def compute_next_column(d_zero: Column) -> Column:
                h_plus = _bitwise_or_all(
                    v_minus, F.bitwise_not(_bitwise_or_all(d_zero, v_plus))
                )
                h_minus = d_zero.bitwiseAND(v_plus)
                shifted = F.shiftright(d_zero, 1)
                return _band_state(
                    _bitwise_or_all(
                        h_minus, F.bitwise_not(_bitwise_or_all(shifted, h_plus))
                    ).bitwiseAND(band_mask),
                    shifted.bitwiseAND(h_plus),
                    state["cost"] + 1 - F.bit_get(d_zero, pair["surplus"] + max_edits),
                )

            next_state = let(let(matches, find_zero_diagonals), compute_next_column)
            return F.when(state["cost"] > max_edits, state).otherwise(next_state)

        initial = _band_state(
            F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(pair["surplus"])
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(pair["one"]) - 1), initial, advance
        )["cost"]

    pair = F.struct(
        F.split(left, "").alias("one"),
        F.split(right, "").alias("other"),
        (F.length(right) - F.length(left)).alias("surplus"),
    )
    return let(pair, compute_distance) <= max_edits


def _band_state(v_plus: Column, v_minus: Column, cost: Column) -> Column:
    """Pack a matrix column's +1 and -1 vertical delta masks and its cost on the result diagonal."""
    deltas = v_plus.cast("long").alias("up"), v_minus.cast("long").alias("down")
    return F.struct(*deltas, cost.alias("cost"))


def _bitwise_or_all(*bits: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
