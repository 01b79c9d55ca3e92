"""A file-based lease that prevents concurrent runs on the same storage."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from ridetime.sources.paths import HadoopPath


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, expiry: timedelta = timedelta(minutes=10)
) -> Iterator[None]:
    """Hold a lease file in ``folder`` while the block runs, or raise ``AlreadyRunningError``.

    A heartbeat thread renews the lease. If the holder is killed, the lease lapses after ``expiry``
    and the next run acquires the next sequence number. If two runs race, only one creates the file.
    """
    lease_dir = HadoopPath(spark, folder)
    existing_leases = [lease for lease in lease_dir.children() if lease.name.isdigit()]
    lease_file = (
        lease_dir / f"{int(existing_leases[-1].name) + 1 if existing_leases else 1:08d}"
    )
    app_id = spark.sparkContext.applicationId
    is_held = any(
        lease.age_seconds() < expiry.total_seconds() for lease in existing_leases
    )
    if is_held or not lease_file.claim(app_id):
        raise AlreadyRunningError(f"Another run holds a claim in {lease_dir}.")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(expiry.total_seconds() / 4):
            lease_file.write_text(app_id, overwrite=True)

    heartbeat_thread = threading.Thread(
        target=renew_lease, name="ridetime-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove()
