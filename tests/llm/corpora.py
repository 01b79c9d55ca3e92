"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from ridetime.relations import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row doc digest key size count score shard slot range order exact near rest class_id ids "
    "decoded n_tokens copies target fingerprint"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "1234 !!",
    "  two  spaces \t tab\r\nend ",
    "it's we'll 'tis ''s",
    "<|endoftext|> x<|endoftext|><|endoftext|>y <s></s><unk>",
    "▁a b▁▁c",
    "\x00\x1c\x85\xa0 ﻿�",
    "İstanbul ǅ ß ﬁ é",
    "日本語のテキスト 😀👍🏽 \U0001e5d0x \U00010940y \U000323b0z",
    " " * 70 + "x" + " " * 33,
    "a" * 3000,
    "ab" * 700 + "=" * 301,
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(generate_words(rng, count, alphabet))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, a very long text, and duplicate rows and IDs."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 40) for _ in range(8)),
    ]
    rows = [
        (n, text, "xx" if n % 3 else None, f"s{n % 2}", None)
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(rng, 30), "xx", None, 0),
        (None, generate_text(rng, 30), "xx", "s0", 0),
        (None, None, None, None, None),
        (-(2**63), generate_text(rng, 30), "yy", "s1", 0),
        (2**63 - 1, generate_text(rng, 30), "yy", "s1", 0),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
