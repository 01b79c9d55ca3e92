"""Helpers for building and parsing line names, trip labels and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime.functions.instants import to_local_time

RAW_FILE_SUFFIX = ".json.gz"
TEMP_FILE_SUFFIX = ".tmp"
# Captures the UTC partition date from a raw file's relative path.
DATE_FOLDER = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def trip_label(origin: Column | str, destination: Column | str) -> Column:
    """``home_to_park`` and the like."""
    return F.concat(origin, F.lit("_to_"), destination)


def split_line_name(line: Column) -> tuple[Column, Column]:
    """Split a line name into number and suffix at the last hyphen; both are null without one."""
    suffix = F.when(line.contains("-"), F.substring_index(line, "-", -1))
    return F.left(line, F.length(line) - F.length(suffix) - 1), suffix


def folder_prefix(folder: str) -> str:
    """Return ``folder`` with exactly one trailing slash; an empty string stays empty."""
    return folder.rstrip("/") + "/" if folder else ""


def relative_path(path: Column, folder: str) -> Column:
    """Return ``path`` relative to ``folder``, or null if it is outside the folder."""
    prefix = folder_prefix(folder)
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def snapshot_folder(
    prefix: str, collector: Column | str, run_at: Column | str
) -> Column:
    """Build the folder path for a run's snapshot, partitioned by collector, UTC date and hour."""
    datetime_str = to_local_time(run_at).cast("string")
    date = datetime_str.substr(1, 10)
    hour = datetime_str.substr(12, 2)
    root = F.lit(folder_prefix(prefix))
    return F.concat(root, collector, F.lit("/dt="), date, F.lit("/hour="), hour)


def snapshot_stem(run_at: Column | str) -> Column:
    """Build the file stem ``positions_YYYYMMDDTHHMMSSZ`` from the run time in UTC."""
    datetime_str = to_local_time(run_at).cast("string").substr(1, 19)
    return F.concat(
        F.lit("positions_"), F.translate(datetime_str, " -:", "T"), F.lit("Z")
    )


def snapshot_key(prefix: str, collector: Column | str, run_at: Column | str) -> Column:
    """Build the object key for a run's snapshot."""
    folder = snapshot_folder(prefix, collector, run_at)
    return F.concat(folder, F.lit("/"), snapshot_stem(run_at), F.lit(RAW_FILE_SUFFIX))
