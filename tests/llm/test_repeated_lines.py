import random
import re

import pytest
from pyspark.sql import functions as F

from ridetime.llm import edit_distance
from ridetime.llm.repeated_lines import LineDedupRules, remove_repeated_lines
from ridetime.relations import create_small_df
from tests.llm import corpora


def apply_random_edits(
    rng: random.Random, line: str, edits: int, alphabet: str = "abé😀 "
) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randrange(2) :]
        )
    return line or alphabet[0]


def is_close(a: str, b: str, max_edits: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_close(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def compute_expected_results(texts: list[str], rules: LineDedupRules) -> list[tuple]:
    seen_lines, results = set(), []
    for text in texts:
        output_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                s for s in seen_lines if min(len(s), len(line)) >= rules.min_near_length
            )
            if not line.strip():
                output_lines.append(line)
                continue
            if line in seen_lines:
                exact_count += 1
            elif any(
                is_close(line, candidate, rules.max_edits) for candidate in candidates
            ):
                near_count += 1
            else:
                output_lines.append(line)
            seen_lines.add(line)
        results.append(
            ("\n".join(output_lines), text.count("\n") + 1, exact_count, near_count)
        )
    return results


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_distance_and_prefilters_agree_with_full_levenshtein(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("abé😀 ", k=rng.randint(1, 90))) for _ in range(1500)]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, 2 * edits + 3)))
        for line in lines
    ]
    text_cols = F.col("a"), F.col("b")
    keys_a, keys_b = (
        edit_distance.segment_keys(edit_distance.to_fixed_width(col), edits)
        for col in text_cols
    )
    code_point_cols = [edit_distance.code_points(col) for col in text_cols]
    bitmask_a, bitmask_b = map(edit_distance.letter_tally, code_point_cols)
    has_shared_segment = F.arrays_overlap(
        F.slice(keys_a, 1, edits + 1), keys_b
    ) | F.arrays_overlap(F.slice(keys_b, 1, edits + 1), keys_a)
    checks_df = create_small_df(spark, pairs, "a string, b string").select(
        F.levenshtein(*text_cols) <= edits,
        edit_distance.is_within_edit_distance(*text_cols, edits),
        has_shared_segment | (F.least(*map(F.length, text_cols)) <= 2 * edits),
        F.arrays_overlap(
            *(edit_distance.alphabet_keys(col, edits) for col in code_point_cols)
        ),
        F.bit_count(bitmask_a.bitwiseXOR(bitmask_b)) <= 2 * edits,
    )
    outcomes = set(map(tuple, checks_df.collect()))
    assert {outcome[:2] for outcome in outcomes} == {(True, True), (False, False)}
    assert {outcome for outcome in outcomes if outcome[0]} == {(True,) * 5}


@pytest.mark.parametrize(
    "rules", [LineDedupRules(), LineDedupRules(3, min_near_length=8, crowd=3)], ids=str
)
def test_line_deduplication_matches_brute_force_comparison(spark, rules):
    rng = random.Random(3)
    base_lines = [corpora.generate_text(rng, rng.randint(1, 9)) for _ in range(40)]

    def generate_line() -> str:
        boilerplate = (
            f"Page {rng.randrange(10**6)} of the very same long catalogue of things"
        )
        variant = apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        return rng.choice(
            [
                variant,
                variant,
                boilerplate,
                corpora.generate_text(rng, 6),
                rng.choice(["", " "]),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12))) for _ in range(90)
    ]
    expected = compute_expected_results(texts, rules)
    assert min(sum(row[count_index] for row in expected) for count_index in (2, 3)) > 20
    cleaned_df = remove_repeated_lines(
        corpora.make_documents(spark, texts).repartition(3), rules
    )
    assert [row[1:] for row in sorted(cleaned_df.collect())] == expected
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(cleaned_df))


def test_preserves_edge_case_rows_and_columns_and_drops_only_emptied_documents(spark):
    rows = corpora.make_edge_case_rows()
    longest_text = max((row[1] or "" for row in rows), key=len)
    duplicates = [
        (500, longest_text[1:] + "!", None, None, None),
        (501, "a\n\n", None, None, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows + duplicates, corpora.DOCUMENTS_SCHEMA)
    )
    cleaned_rows = remove_repeated_lines(docs_df, drop_emptied=True).collect()
    assert sorted((row[:5] for row in cleaned_rows), key=str) == sorted(rows, key=str)
    assert {
        row[name] for row in cleaned_rows for name in corpora.CONFLICTING_COLUMNS
    } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpora.make_documents(spark, [])).collect() == []


def test_rejects_min_near_length_too_short_for_max_edits():
    with pytest.raises(ValueError):
        LineDedupRules(max_edits=4, min_near_length=8)
