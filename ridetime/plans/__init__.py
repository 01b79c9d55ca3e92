"""Named queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that persist data write to a new location under ``spark.checkpoint.dir``; the underlying
jobs take their target tables as arguments. The ``sql`` folder contains plain SQL reference
implementations, not optimized for scale, which the tests compare against these queries.
"""
