"""Path operations on the cluster's file system, for marker files and other metadata."""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration; ``str`` includes its scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[HadoopPath]:
        """Return this directory's entries sorted by name, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        paths = sorted(entry.getPath().toString() for entry in entries)
        return [HadoopPath(self._spark, path) for path in paths]

    def first_child(self, prefix: str) -> HadoopPath | None:
        """Return an arbitrary entry whose name starts with ``prefix``, or ``None``."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return next((self / name for name in names if name.startswith(prefix)), None)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size, or zeros if the path doesn't exist."""
        if not self.exists():
            return 0, 0
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def age_seconds(self) -> float:
        return (
            time.time()
            - self._fs.getFileStatus(self._path).getModificationTime() / 1000
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim(self, text: str = "") -> bool:
        """Create this file if it doesn't exist and return whether this call created it."""
        try:
            self.write_text(text)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def move_into(self, target_dir: HadoopPath) -> None:
        """Move this file or directory. Use only on paths created by the current job."""
        self._fs.mkdirs(target_dir._path)
        if not self._fs.rename(self._path, (target_dir / self.name)._path):
            raise OSError(f"Could not move {self} into {target_dir}.")

    def remove(self) -> None:
        """Delete this file or directory. Use only on paths created by the current job."""
        self._fs.delete(self._path, True)
