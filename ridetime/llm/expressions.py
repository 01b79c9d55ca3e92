"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def flatten_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing fields with the same name.

    Operators nest the caller's columns in this struct to avoid collisions with internal columns.
    """
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
