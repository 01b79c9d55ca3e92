"""The fields and types that raw files really hold, against the schema under which they are loaded.

Objects are read as maps of text, which unlike variants keep a repeated name and have no size limit.
Text alone wouldn't tell ``1`` from ``"1"``, so every string is first marked with a leading letter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from ridetime import schemas
from ridetime.functions.documents import is_json_object
from ridetime.operators.raw_files import filter_snapshot_files, text_lines, unpack_rows
from ridetime.relations import flat_map, ensure_min_parallelism

LEVELS = ("snapshot", "poll", "response", "report")

_STRING_MARKER = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# JSON can spell half a surrogate pair, which no string column can hold. Group 2 is its backslash.
_LONE_SURROGATE_PATTERN = r"(?i)(\\ud[89ab]..\\ud[c-f]..|\\[^u])|(\\)(?=ud[89a-f])"
_TYPE_BY_INITIAL = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_DECLARED_TYPES = {
    StringType: "string",
    NumericType: "number",
    BooleanType: "boolean",
    StructType: "object",
    ArrayType: "array",
}


def schema_drift(files: DataFrame) -> DataFrame:
    """Every field and JSON type that the files hold, and what the fixed schema makes of it."""
    packed = filter_snapshot_files(files).select(
        "relative_path", F.unix_micros("modified_at"), "content"
    )
    blocks = flat_map(
        ensure_min_parallelism(packed),
        unpack_rows,
        "file string, modified long, block string",
    )
    escaped = F.regexp_replace("text", _LONE_SURROGATE_PATTERN, "$1$2$2")
    document = F.regexp_replace(escaped, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    schema = DataType.fromDDL(schemas.DOCUMENT_SCHEMA)
    per_file = (
        blocks.withColumn("text", F.explode(text_lines()))
        .filter(is_json_object(F.col("text")))
        .select("file", "modified", F.inline(_extract_fields(document, schema)))
        .groupBy("file", "modified", "depth", "name", _json_type().alias("json_type"))
        .count()
    )

    declared = F.coalesce(*_declared_types(schema))
    status = (
        F.when(declared.isNull(), "undeclared")
        .when(F.col("json_type").isin(declared, "null"), "ok")
        .otherwise("retyped")
    )
    level = F.lit(list(LEVELS))[F.col("depth")].alias("level")
    field = F.substr("name", F.lit(len(_STRING_MARKER) + 1)).alias("field")
    return per_file.groupBy(level, field, "json_type", status.alias("status")).agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("files"),
        F.timestamp_micros(F.min("modified")).alias("first_seen"),
    )


def _extract_fields(node: Column, struct: StructType, depth: int = 0) -> Column:
    """``(depth, name, initial of the value)`` for an object's members and the levels below them."""
    link, inner = _next_level(struct)

    def listed(member: Column) -> Column:
        name, value = member["key"], member["value"]
        initial = value.substr(1, 1).alias("initial")
        own = F.array(
            F.struct(F.lit(depth).alias("depth"), name.alias("name"), initial)
        )
        if link is None:
            return own
        is_array = isinstance(struct[link].dataType, ArrayType)
        entries = F.from_json(value, "array<string>") if is_array else F.array(value)
        objects = F.filter(entries, lambda entry: entry.startswith("{"))
        below = F.flatten(
            F.transform(objects, lambda entry: _extract_fields(entry, inner, depth + 1))
        )
        leads_on = (name == _STRING_MARKER + link) & value.startswith(
            "[" if is_array else "{"
        )
        return F.when(leads_on, F.concat(own, below)).otherwise(own)

    return F.flatten(
        F.transform(F.map_entries(F.from_json(node, "map<string, string>")), listed)
    )


def _json_type() -> Column:
    json_type = F.when(F.isnull("initial"), "null")
    for initial, name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(F.col("initial") == initial, name)
    return json_type.otherwise("number")


def _declared_types(struct: StructType, depth: int = 0) -> list[Column]:
    """For each declared field: its JSON type on the rows that are about it, else null."""
    types = [
        F.when(
            (F.col("depth") == depth) & (F.col("name") == _STRING_MARKER + field.name),
            json_type,
        )
        for field in struct
        for kind, json_type in _DECLARED_TYPES.items()
        if isinstance(field.dataType, kind)
    ]
    link, inner = _next_level(struct)
    return types if link is None else types + _declared_types(inner, depth + 1)


def _next_level(struct: StructType) -> tuple[str, StructType] | tuple[None, None]:
    """The one member that holds objects, directly or in an array, and their fields."""
    for field in struct:
        if isinstance(
            inner := getattr(field.dataType, "elementType", field.dataType), StructType
        ):
            return field.name, inner
    return None, None
