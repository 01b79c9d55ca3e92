"""Decode and validate raw files, given as rows of ``relative_path`` and gzipped ``content``.

Spark has no function to decompress a binary column, and its file readers either fail on a truncated
gzip file or return partial data. A small Arrow helper therefore decompresses each file on an
all-or-nothing basis and emits blocks of text, which Spark splits and parses.
"""

import gzip
import io
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.functions.documents import parse_json_object
from ridetime.functions.instants import parse_iso_timestamp
from ridetime.functions.names import RAW_FILE_SUFFIX
from ridetime.operators.cleaning import parse_run_timestamps
from ridetime.relations import (
    evaluated_once,
    flat_map,
    null_safe_join,
    ensure_min_parallelism,
)

CORRUPT_STATUSES = ("empty", "bad_gzip", "bad_json", "no_run_time")
TEXT_BLOCK_SCHEMA = "source_file string, block string"

_BLOCK_CHARS = 1 << 20
_BLOCKS_IN_MEMORY = 64


def filter_snapshot_files(files: DataFrame) -> DataFrame:
    """Return the files whose suffix marks them as completed snapshots."""
    return files.filter(F.col("relative_path").endswith(RAW_FILE_SUFFIX))


def decompress_gzip(content: bytes) -> Iterable[str] | None:
    """Decompress gzip content into blocks of complete lines, or return None if any part fails.

    Only files too large to buffer during validation are decompressed a second time.
    """
    blocks = _iter_text_blocks(content)
    try:
        buffered = list(islice(blocks, _BLOCKS_IN_MEMORY))
        has_more = bool(deque(blocks, maxlen=1))
    except (OSError, EOFError, zlib.error):
        return None
    return _iter_text_blocks(content) if has_more else buffered


def unpack_rows(*file) -> Iterator[tuple]:
    """Emit a file's row once per decompressed block, replacing the last column with the block."""
    *metadata, content = file
    return ((*metadata, block) for block in decompress_gzip(content) or ())


def text_lines() -> Column:
    """Split the ``block`` column into an array of non-blank lines."""
    return F.filter(F.split("block", "\n"), lambda line: line.rlike(r"(?U)\S"))


def decode_snapshots(blocks: DataFrame) -> DataFrame:
    """Parse each line of ``TEXT_BLOCK_SCHEMA`` rows into a nested snapshot with ``ingested_at``.

    A line that is not a JSON object produces null document fields.
    """
    document = evaluated_once(parse_json_object(F.col("text"), schemas.DOCUMENT_SCHEMA))
    json_lines = blocks.select("source_file", F.explode(text_lines()).alias("text"))
    raw = json_lines.withColumn("document", document).select(
        "document.*", "source_file"
    )
    return parse_run_timestamps(raw).withColumn("ingested_at", F.current_timestamp())


def classify_files(files: DataFrame) -> DataFrame:
    """Assign each file a ``status``: ``ok``, ``ignored`` or one of ``CORRUPT_STATUSES``.

    Files are validated independently of one another. Also returns ``size_bytes``, ``modified_at``
    and the SHA-256 ``digest`` of the content.
    """

    def decompress_row(*row) -> Iterator[tuple]:
        *metadata, status, content = row
        blocks = () if status else decompress_gzip(content)
        yield (*metadata, "bad_gzip" if blocks is None else status, None)
        yield from ((*metadata, None, block) for block in blocks or ())

    metadata_schema = (
        "relative_path string, size_bytes bigint, modified_micros bigint, digest string"
    )
    compressed = ensure_min_parallelism(files).select(
        "relative_path",
        "size_bytes",
        F.unix_micros("modified_at").alias("modified_micros"),
        F.sha2("content", 256).alias("digest"),
        F.when(~F.col("relative_path").endswith(RAW_FILE_SUFFIX), "ignored")
        .when(F.col("size_bytes") == 0, "empty")
        .alias("status"),
        "content",
    )
    blocks = flat_map(
        compressed, decompress_row, f"{metadata_schema}, unread string, block string"
    )
    json_lines = blocks.withColumn("text", F.explode_outer(text_lines()))

    line_count = F.count("text")
    parse_status = (
        F.when((line_count == 0) | (F.count("document") < line_count), "bad_json")
        .when(
            F.count(parse_iso_timestamp("document.run_at")) < line_count, "no_run_time"
        )
        .otherwise("ok")
    )
    modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
    return (
        json_lines.withColumn(
            "document",
            evaluated_once(parse_json_object(F.col("text"), "run_at string")),
        )
        .groupBy("relative_path", "size_bytes", modified_at, "digest", "unread")
        .agg(F.coalesce("unread", parse_status).alias("status"))
        .drop("unread")
    )


def mark_duplicates(classified: DataFrame) -> DataFrame:
    """Change ``ok`` to ``duplicate`` for all but the earliest file with the same digest."""
    arrival_order = F.struct("modified_at", "relative_path")
    is_ok = F.col("status") == "ok"
    originals = (
        classified.filter(is_ok)
        .groupBy("digest")
        .agg(F.min(arrival_order).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    status = F.when(is_ok & (arrival_order > F.col("original")), "duplicate").otherwise(
        F.col("status")
    )
    return null_safe_join(classified, originals, ["digest"], "left").select(
        "relative_path", status.alias("status"), "size_bytes"
    )


def _iter_text_blocks(content: bytes) -> Iterator[str]:
    with gzip.open(
        io.BytesIO(content), "rt", encoding="utf-8-sig", errors="replace"
    ) as stream:
        while block := stream.read(_BLOCK_CHARS):
            yield block + stream.readline()
