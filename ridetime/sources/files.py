"""Distributed file listing, reading, writing and copying that preserves exact file names.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers
generate their own file names. Neither works for a mirror, so tasks use Arrow's file systems
(local and mounted directories, HDFS, S3, GCS, Azure). Listings remain DataFrames end to end.
"""

import posixpath
import re
import shutil
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridetime.functions.names import DATE_FOLDER, TEMP_FILE_SUFFIX
from ridetime.relations import repartition_for_compute, flat_map
from ridetime.sources.paths import HadoopPath
from ridetime.sources.scratch import checkpoint_df

_LISTING_SCHEMA = "relative_path string, size_bytes bigint"
# Directories a task lists per assigned directory before deferring the rest to the next pass.
_FOLDERS_PER_PASS = 256

# Object keys can contain the segments "", "." and "..", which would allow path traversal outside
# the root. On disk they are escaped with a leading "%", as are names that would collide with them.
_UNSAFE_SEGMENT = re.compile(r"(?:^|(?<=/))(?=%*\.{0,2}(?:/|\Z))")
_ESCAPED_SEGMENT = re.compile(r"(?:^|(?<=/))%(?=%*\.{0,2}(?:/|\Z))")


def list_files(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    """Recursively list the ``relative_path`` and ``size_bytes`` of every file under ``root``.

    Listing runs in passes, each of which distributes the pending directories across tasks.
    ``dt=`` directories dated before ``since`` are pruned.
    """
    store, base = _resolve_filesystem(spark, root)
    # A pending directory is represented by its full path and a null size.
    dirs_df = spark.range(1, numPartitions=1).select(F.lit(base).alias("relative_path"))
    files_df = dirs_df.withColumn("size_bytes", F.lit(None).cast("bigint")).limit(0)
    is_dir = F.isnull("size_bytes")

    def matches_date_filter(info: fs.FileInfo) -> bool:
        path = info.path[len(base) :] + ("" if info.is_file else "/")
        date_match = since and re.search(DATE_FOLDER, path)
        return not date_match or date_match[1] >= str(since)

    def walk(dir_budget: int, start_dir: str) -> Iterator[tuple]:
        queue = deque([start_dir])
        while len(queue) == 1 or queue and dir_budget > 0:
            dir_budget -= 1
            for info in filter(
                matches_date_filter,
                store.get_file_info(fs.FileSelector(queue.popleft())),
            ):
                if info.is_file:
                    yield _ESCAPED_SEGMENT.sub(
                        "", info.path[len(base) + 1 :]
                    ), info.size
                elif info.type == fs.FileType.Directory:
                    queue.append(info.path)
        yield from ((path, None) for path in queue)

    num_pending = int(store.get_file_info(base).type != fs.FileType.NotFound)
    while num_pending:
        # With fewer directories than cores, stop at the first branch to redistribute the work.
        dir_budget = (
            _FOLDERS_PER_PASS
            if num_pending >= spark.sparkContext.defaultParallelism
            else 1
        )
        partitioned_df = (
            repartition_for_compute(dirs_df, "relative_path")
            if num_pending > 1
            else dirs_df
        )
        metrics = Observation()
        entries_df = flat_map(
            partitioned_df, partial(walk, dir_budget), _LISTING_SCHEMA
        )
        entries_df = checkpoint_df(
            entries_df.observe(metrics, F.count_if(is_dir).alias("folders"))
        )
        files_df = files_df.union(entries_df.filter(~is_dir))
        dirs_df = entries_df.filter(is_dir).select("relative_path")
        num_pending = metrics.get["folders"]
    return files_df


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the ``relative_path`` and ``content`` of the listed files."""
    return flat_map_files(
        paths_df, root, lambda *row: [row], "relative_path string, content binary"
    )


def flat_map_files(
    paths_df: DataFrame,
    root: str,
    func: Callable[[str, bytes], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over each listed file's path and content. Supports streaming input."""
    store, base = _resolve_filesystem(paths_df.sparkSession, root)

    def read(path: str) -> Iterable[tuple]:
        with store.open_input_stream(
            _storage_path(base, path), compression=None
        ) as stream:
            return func(path, stream.read())

    return _flat_map_paths(paths_df, read, schema)


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each ``content`` to its ``relative_path`` and return the file count."""
    store, base = _resolve_filesystem(files_df.sparkSession, root)

    def write(path: str, content: bytes) -> Iterator[tuple]:
        with _open_atomic_writer(store, _storage_path(base, path)) as stream:
            stream.write(content)
        yield (path,)

    return flat_map(
        files_df.select("relative_path", "content"), write, "path string"
    ).count()


def copy_files(paths_df: DataFrame, source_root: str, target_root: str) -> int:
    """Copy the listed files by streaming between file systems and return the file count."""
    source_store, source_base = _resolve_filesystem(paths_df.sparkSession, source_root)
    target_store, target_base = _resolve_filesystem(paths_df.sparkSession, target_root)

    def copy(path: str) -> Iterator[tuple]:
        with (
            source_store.open_input_stream(
                _storage_path(source_base, path), compression=None
            ) as src,
            _open_atomic_writer(target_store, _storage_path(target_base, path)) as dst,
        ):
            shutil.copyfileobj(src, dst)
        yield (path,)

    return _flat_map_paths(paths_df, copy, "path string").count()


@contextmanager
def _open_atomic_writer(store: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``path`` on success.

    Each attempt uses a unique temporary name, so task retries are safe.
    """
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
    store.create_dir(parent_dir)
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, path)


def _flat_map_paths(
    paths_df: DataFrame, func: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    return flat_map(
        repartition_for_compute(paths_df.select("relative_path"), "relative_path"),
        func,
        schema,
    )


def _storage_path(base: str, relative_path: str) -> str:
    return f"{base}/{_UNSAFE_SEGMENT.sub('%', relative_path)}"


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = str(HadoopPath(spark, root)).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
