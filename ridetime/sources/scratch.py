"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridetime.relations import broadcast_by_size, total_bytes
from ridetime.sources.paths import HadoopPath

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return str(
        HadoopPath(spark, _scratch_root(spark)) / f"{label}_{uuid.uuid4().hex[:12]}"
    )


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark removes the files once no plan
    refers to them.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch space and read them back.

    Prefer this to :func:`checkpoint_df` for detail-level data: Parquet is much smaller and
    supports column pruning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def working_copies(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`checkpoint_to_parquet` whose output is deleted on exit.

    Shuffle files are cleaned up right after each write, so a multi-step job only needs enough
    disk space for its largest step rather than for all steps combined.
    """
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, label))

    def materialize(rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return _write_and_reload(rows, str(scratch_dir / uuid.uuid4().hex))

    try:
        yield materialize
    finally:
        scratch_dir.remove()


def lookup_table(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` for reuse across joins, with a broadcast hint if small enough."""
    metrics = Observation()
    checkpointed_df = checkpoint_df(rows.observe(metrics, total_bytes().alias("bytes")))
    return broadcast_by_size(checkpointed_df, metrics.get["bytes"], max_bytes)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    # Local sessions without a checkpoint directory fall back to the warehouse directory.
    return root or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
