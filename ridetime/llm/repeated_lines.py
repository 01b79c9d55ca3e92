"""Corpus-wide line deduplication by exact match or edit distance.

Uses only the DataFrame API. Lines are shuffled as hashes; a line's text is fetched only if it
shares a segment with a different line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.llm import edit_distance
from ridetime.llm.expressions import null_to_empty, flatten_row_struct
from ridetime.relations import broadcast_if_small, evaluated_once, let
from ridetime.sources.scratch import Materializer, lookup_table, working_copies


@dataclass(frozen=True)
class LineDedupRules:
    """Settings for detecting duplicate lines."""

    max_edits: int = 2
    # Shorter lines must match exactly, since two edits are enough to turn "yes" into "no.".
    min_near_length: int = 20
    # Skew threshold: segment keys with more lines are split further. Does not affect the result.
    crowd: int = 64

    def __post_init__(self):
        if self.min_near_length <= 2 * self.max_edits:
            raise ValueError("min_near_length must be more than twice max_edits.")


def remove_repeated_lines(
    docs: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove lines from ``docs`` that match an earlier line exactly or within ``max_edits``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. An
    earlier line counts as a match even if it is also removed. Adds the original line count,
    ``n_lines``, and the removal counts ``n_exact_removed`` and ``n_near_removed``.

    Blank lines and null texts are preserved. A document that loses all its non-blank lines is
    returned blank, or dropped if ``drop_emptied`` is set. Rows with the same id and text are
    treated as one document and get the same result; other rows that share an id are ordered by
    text hash.
    """
    lines = _explode_lines(docs)
    with working_copies(docs.sparkSession, "repeated_lines") as materialize:
        first_occurrences = materialize(_get_first_occurrences(lines, rules))
        repeated = first_occurrences.filter("copies > 1").select(
            "digest", F.col("place").alias("first")
        )
        exact_duplicates = lines.join(broadcast_if_small(repeated), "digest").filter(
            "place != first"
        )
        near_duplicates = _find_near_duplicate_lines(
            _build_segment_index(lines, first_occurrences, rules, materialize),
            rules.max_edits,
        )
        duplicates = exact_duplicates.select(
            "place.doc", F.col("place.number").alias("exact")
        ).unionByName(
            near_duplicates.select("place.doc", F.col("place.number").alias("near")),
            True,
        )
        line_number_aggs = (
            F.collect_set(kind).alias(kind) for kind in ("exact", "near")
        )
        removals = lookup_table(
            materialize(duplicates.groupBy("doc").agg(*line_number_aggs))
        )

    joined = docs.select(F.struct("*").alias("row"), _document_key()).join(
        removals, "doc", "left"
    )
    text = F.col("row.text")
    cleaned_text = F.when(F.isnull("exact"), text).otherwise(
        _remove_lines(text, F.concat("exact", "near"))
    )
    joined = joined.select("*", evaluated_once(cleaned_text).alias("rest"))
    return flatten_row_struct(
        (
            joined.filter(F.isnull("exact") | F.col("rest").rlike(r"\S"))
            if drop_emptied
            else joined
        ),
        text=F.col("rest"),
        n_lines=F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)),
        n_exact_removed=F.coalesce(F.array_size("exact"), F.lit(0)),
        n_near_removed=F.coalesce(F.array_size("near"), F.lit(0)),
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``(place, line, digest)`` for every non-blank line."""
    exploded = F.posexplode(F.split(null_to_empty("text"), "\n")).alias(
        "number", "line"
    )
    lines = (
        docs.select(_document_key(), "text")
        .select("doc", exploded)
        .filter(F.col("line").rlike(r"\S"))
    )
    digest = F.struct(F.xxhash64("line").alias("high"), F.crc32("line").alias("low"))
    return lines.select(
        F.struct("doc", "number").alias("place"), "line", digest.alias("digest")
    )


def _get_first_occurrences(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return the first position, occurrence count and segment keys of each distinct line."""
    # Compute keys for short lines too: a conditional makes the generated code too large to JIT.
    keyed = lines.withColumn(
        "wide", edit_distance.to_fixed_width(F.col("line"))
    ).select(
        "digest.*",
        "place",
        (F.length("wide") >= 4 * rules.min_near_length).alias("is_long"),
        edit_distance.segment_keys(F.col("wide"), rules.max_edits).alias("keys"),
    )
    distinct_lines = keyed.groupBy("high", "low", "is_long").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    return distinct_lines.selectExpr(
        "struct(high, low) AS digest",
        "place",
        "copies",
        "if(is_long, keys, NULL) AS keys",
    )


def _build_segment_index(
    lines: DataFrame,
    first_occurrences: DataFrame,
    rules: LineDedupRules,
    materialize: Materializer,
) -> DataFrame:
    """Return one row, with the line's text, per join key that could match a different line."""
    entries = first_occurrences.select(
        "place", F.posexplode("keys").alias("slot", "key")
    )
    entries = entries.withColumn("is_segment", F.col("slot") <= rules.max_edits)
    key_aggs = F.count("*").alias("uses"), F.max("is_segment").alias("is_indexed")
    key_stats = entries.groupBy("key").agg(*key_aggs)
    shared_keys = materialize(
        key_stats.filter("uses > 1 AND is_indexed").select("key", "uses")
    )
    hits = F.collect_list(F.struct("key", "is_segment", "uses")).alias("hits")
    candidates = materialize(
        entries.join(broadcast_if_small(shared_keys), "key").groupBy("place").agg(hits)
    )

    candidate_lines = lines.drop("digest").join(broadcast_if_small(candidates), "place")
    distinct_lines = candidate_lines.dropDuplicates(["place"])
    code_points = F.col("points")
    has_hot_key = F.exists("hits", lambda hit: hit["uses"] > rules.crowd)
    line_features = distinct_lines.withColumn(
        "points", edit_distance.code_points(F.col("line"))
    ).withColumns(
        {
            "tally": edit_distance.letter_tally(code_points),
            "splits": F.when(
                has_hot_key, edit_distance.alphabet_keys(code_points, rules.max_edits)
            ),
        }
    )
    subkeys = F.when(F.col("uses") > rules.crowd, F.col("splits")).otherwise(
        F.array(F.lit(0))
    )
    by_key = materialize(line_features.drop("points")).select("*", F.inline("hits"))
    return by_key.withColumn("split", F.explode(subkeys)).drop("hits", "uses", "splits")


def _find_near_duplicate_lines(index: DataFrame, max_edits: int) -> DataFrame:
    """Return index entries whose line is within ``max_edits`` of an earlier line.

    A semi join avoids materialising pairs and stops at a line's first match. It also lets adaptive
    query execution split skewed partitions.
    """
    keys_match = F.expr("a.key = b.key AND a.split = b.split")
    prefilter = F.expr(
        f"bit_count(a.tally ^ b.tally) <= {2 * max_edits:d}"
        " AND (a.is_segment OR b.is_segment) AND b.place < a.place"
    )
    is_within_distance = edit_distance.is_within_edit_distance(
        F.col("a.line"), F.col("b.line"), max_edits
    )
    return index.alias("a").join(
        index.alias("b"), keys_match & prefilter & is_within_distance, "semi"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_idx, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
