"""Expressions to parse, serialize and count entries in the feed's nested JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.relations import let

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITE_SPACE = " \t\r\n"


def trim_json(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace from ``text``."""
    return F.btrim(text, F.lit(_JSON_WHITE_SPACE))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    return _parse_json_strict(text, "_seal string").isNotNull()


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with a fixed schema. Other input, including truncated JSON, yields null.

    Undeclared fields are dropped, missing ones are null, and numbers in string fields are cast.
    Input is parsed only once unless it is malformed or has a mistyped value, which becomes null.
    """
    return F.coalesce(
        let(
            _parse_json_strict(text, f"{schema}, _seal string"),
            lambda parsed: parsed.dropFields("_seal"),
        ),
        F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS)),
    )


def encode_document() -> Column:
    """Serialize ``run_at``, ``source`` and ``lines`` as one compact JSON line, keeping nulls."""
    return F.to_json(
        F.struct("run_at", "source", "lines"), {"ignoreNullFields": "false"}
    )


def count_entries(array: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def count_reports() -> Column:
    """Count all vehicle reports in a snapshot, regardless of poll status."""
    total = F.aggregate(
        "lines.response.vs", F.lit(0), lambda acc, vs: acc + count_entries(vs)
    )
    return F.coalesce(total, F.lit(0))


def count_distinct_vehicles() -> Column:
    """Count the distinct vehicle ids in a snapshot."""
    reports = F.flatten(F.array_compact("lines.response.vs"))
    return count_entries(F.array_distinct(F.array_compact(reports["p"])))


def is_failure(error: Column) -> Column:
    """Check whether a poll counts as failed in monitoring: its error is neither null nor empty.

    Cleaning is stricter and also rejects polls whose error is an empty string.
    """
    return error.isNotNull() & (error != "")


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as a single JSON object with ``schema``, returning null on any error.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array between two hash-based sentinels that it can't forge. The array parses as
    ``[sentinel, payload, sentinel]`` only if the text is exactly one value.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), text_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"}

    def extract_payload(parsed: Column) -> Column:
        before, payload, after = (F.get(parsed["items"], i) for i in range(3))
        sentinels_match = (F.size(parsed["items"]) == 3) & (
            before["_seal"] == after["_seal"]
        )
        return F.when(parsed["flaw"].isNull() & sentinels_match, payload)

    return let(
        F.from_json(wrapped, f"items array<struct<{schema}>>, flaw string", options),
        extract_payload,
    )
