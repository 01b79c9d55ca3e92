"""Shared helpers for Python UDF operators: batch size limits and per-worker model caching."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Data = TypeVar("Data")
Built = TypeVar("Built")

# Small enough that the arrays derived from one text chunk fit in the CPU cache.
CHUNK_BYTES = 64 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default Arrow batch size, which suits rows far shorter than documents.

    A limit explicitly set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def broadcast_per_worker(
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter that caches ``build(data)`` per process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of about ``max_bytes``. Nulls become empty strings."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to chunks of texts, treating null as empty."""
    limit_arrow_batch_size(spark)

    @F.arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(chunk.to_pylist())
                for chunk in iter_text_chunks(texts, max_bytes)
            ]
        )

    return process_texts


class BoundedCache(dict):
    """A cache that memoizes ``compute`` for short keys and evicts all entries when full."""

    def __init__(self, compute: Callable, max_entries: int, max_key_length: int = 64):
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries
        self._max_key = max_key_length

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._max_key:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value
