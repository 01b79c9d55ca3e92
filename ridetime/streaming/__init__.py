"""Tables updated incrementally by Structured Streaming as snapshots arrive.

Files can arrive days late and must still be processed, so there are no watermarks. To avoid
unbounded state store growth, state is kept in time-partitioned tables. Each micro-batch recomputes
the affected rows, diffs them against the stored rows, and writes only the changed partitions.
Batches are idempotent, which together with checkpointing gives every table exactly-once semantics.
"""
