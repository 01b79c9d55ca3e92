"""Pure-Python reference implementations of distance and the raw-file ingestion rules.

The file rules are implemented here because SQL cannot decompress the files.
"""

import gzip
import json
import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

PREFIX = "raw/positions/"
DECLARED_TYPES = {
    "snapshot": {"run_at": "string", "source": "string", "lines": "array"},
    "poll": {"direction": "number", "code": "number", "response": "object"}
    | dict.fromkeys(
        ["line", "sign_main", "sign_secondary", "requested_at", "error"], "string"
    ),
    "response": {"hr": "string", "vs": "array"},
    "report": {
        "p": "string",
        "a": "boolean",
        "ta": "string",
        "py": "number",
        "px": "number",
    },
}
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def distance_m(a: Sequence[float], b: Sequence[float]) -> float:
    """Compute the great-circle distance between two (lat, lon) points from their chord length."""

    def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(*(unit_vector(*map(math.radians, point)) for point in (a, b)))
    return 2 * 6_371_000 * math.asin(min(chord / 2, 1))


def bucket_files(data_dir: Path) -> list[tuple[datetime, str, bytes]]:
    """Return (modified time, relative path, content) per object under the prefix, oldest first."""
    return sorted(
        (row["modified_at"], row["object_key"].removeprefix(PREFIX), row["content"])
        for row in pq.read_table(data_dir / "bucket_objects.parquet").to_pylist()
        if row["object_key"].startswith(PREFIX)
    )


def parse_documents(path: str, content: bytes) -> list[dict | None] | None:
    """Parse each non-blank line as a JSON object, using None for invalid lines.

    Return None if the file is not a ``.json.gz`` or cannot be decompressed.
    """
    try:
        lines = gzip.decompress(content).splitlines()
    except (OSError, EOFError):
        return None
    return (
        [_parse_json_object(line) for line in lines if line.strip()]
        if path.endswith(".json.gz")
        else None
    )


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        time = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def entries_by_level(document: dict) -> dict[str, list]:
    """Return a document's entries at each of its four nesting levels, including nulls."""
    polls = document.get("lines") or []
    responses = [
        poll["response"] for poll in polls if poll and poll.get("response") is not None
    ]
    reports = [entry for response in responses for entry in response.get("vs") or []]
    return {
        "snapshot": [document],
        "poll": polls,
        "response": responses,
        "report": reports,
    }


def load_snapshots(files: list[tuple]) -> list[dict]:
    """Return the raw_snapshots rows expected from ingesting ``files``."""
    rows = []
    for modified_at, path, content in files:
        for document in parse_documents(path, content) or []:
            for entry in entries_by_level(document or {})["report"]:
                if entry and entry.get("p") is not None:
                    entry["p"] = str(entry["p"])
            metadata = {
                "source_file": path,
                "collector": "any",
                "landed_at": modified_at,
            }
            rows.append((document or {}) | metadata)
    return rows


def bronze_summary(files: list[tuple]) -> list[tuple]:
    rows = []
    for row in load_snapshots(files):
        polls, reports = entries_by_level(row)["poll"], entries_by_level(row)["report"]
        vehicles = {entry.get("p") for entry in reports if entry} - {None}
        counts = len(polls), len(reports), len(vehicles)
        rows.append(
            (
                row["source_file"],
                parse_timestamp(row.get("run_at")),
                row.get("source"),
                *counts,
            )
        )
    return rows


def file_statuses(files: list[tuple]) -> list[tuple]:
    rows, accepted = [], set()
    for _, path, content in files:
        documents = parse_documents(path, content)
        if not path.endswith(".json.gz"):
            status = "ignored"
        elif not content:
            status = "empty"
        elif documents is None:
            status = "bad_gzip"
        elif not documents or None in documents:
            status = "bad_json"
        elif any(
            parse_timestamp(document.get("run_at")) is None for document in documents
        ):
            status = "no_run_time"
        else:
            status = "duplicate" if content in accepted else "ok"
            accepted.add(content)
        rows.append((path, status, len(content)))
    return rows


def schema_drift(files: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    for modified_at, path, content in files:
        for document in filter(None, parse_documents(path, content) or []):
            for level, entries in entries_by_level(document).items():
                for field, value in (
                    item for entry in entries if entry for item in entry.items()
                ):
                    json_type = JSON_TYPES.get(type(value), "number")
                    occurrences[level, field, json_type].append((modified_at, path))
    return [
        (
            *key,
            _drift_status(*key),
            len(source_files),
            len(set(source_files)),
            min(source_files)[0],
        )
        for key, source_files in occurrences.items()
    ]


def _drift_status(level: str, field: str, json_type: str) -> str:
    if field not in DECLARED_TYPES[level]:
        return "undeclared"
    return "ok" if json_type in ("null", DECLARED_TYPES[level][field]) else "retyped"


def _parse_json_object(line: bytes) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
