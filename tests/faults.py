"""Stopping a job at a chosen step, as a crash would, and losing tasks, as a cluster does."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import DataFrame


class InjectedFailure(RuntimeError):
    """A made-up crash."""


def fail_on_call(owner: object, name: str, call: int = 1) -> AbstractContextManager:
    """Within the block, the ``call``-th call of the function ``owner.name`` raises instead."""
    original = getattr(owner, name)
    calls = itertools.count(1)

    def stop_or_run(*args, **kwargs):
        if next(calls) == call:
            raise InjectedFailure(f"made-up crash in {name}")
        return original(*args, **kwargs)

    return mock.patch.object(owner, name, stop_or_run)


def inject_task_failures(rows: DataFrame) -> DataFrame:
    """``rows``, from tasks whose first attempt fails after it has handed all of them on."""

    def pass_on_and_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return rows.mapInArrow(pass_on_and_fail, rows.schema)
