"""Assemble fetched responses into one nested snapshot document per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.functions.documents import count_entries, parse_json_object, trim_json
from ridetime.functions.instants import format_iso_timestamp
from ridetime.operators.routes import resolve_codes, with_edition
from ridetime.relations import repartition_for_compute, evaluated_once, first_per_group
from ridetime.sources.scratch import lookup_table

INVALID_BODY = "JSONDecodeError: invalid body"

_ROUTE_FIELDS = ("line", "direction", "code", "sign_main", "sign_secondary")
_RESULT_FIELDS = ("requested_at", "error", "body")


def attach_results(
    runs: DataFrame, results: DataFrame, routes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per route that a run was expected to poll, with its ``body`` or ``error``.

    Routes are resolved against the registry edition in effect at run time. Routes that failed or
    have no result are kept. Multiple results for one request are deduplicated to the earliest.
    """
    return attach_results_by_edition(
        with_edition(runs, registry), results, routes, registry
    )


def attach_results_by_edition(
    runs: DataFrame, results: DataFrame, routes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Like :func:`attach_results`, for runs that already have their edition's ``published_at``."""
    expected_polls = runs.join(
        lookup_table(resolve_codes(routes, registry)), ["source", "published_at"]
    )
    request_key = ["run_id", "code"]
    earliest_results = first_per_group(results, request_key, _RESULT_FIELDS)
    return expected_polls.join(earliest_results, request_key, "left").select(
        "run_id", *_ROUTE_FIELDS, *_RESULT_FIELDS
    )


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Return :func:`attach_results` rows with a flat summary of the decoded response."""
    summary = {
        "has_response": F.col("response").isNotNull(),
        "hr": F.col("response.hr"),
        "vehicles": count_entries("response.vs"),
    }
    return _decode(polls).withColumns(summary).drop("response")


def assemble_snapshots(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Decode each run's :func:`attach_results` rows and nest them in ``lines``, sorted by line.

    A run has one poll per watched route, so the array size is bounded by its feed's watchlist.
    """
    poll = F.struct(
        *_ROUTE_FIELDS,
        format_iso_timestamp("requested_at").alias("requested_at"),
        "error",
        "response"
    )
    nested = (
        _decode(polls)
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(poll)).alias("lines"))
    )
    return runs.join(nested, "run_id", "left").withColumn(
        "lines", F.coalesce("lines", F.array())
    )


def _decode(polls: DataFrame) -> DataFrame:
    body = F.col("body")
    has_body = F.col("error").isNull() & (body != "") & (trim_json(body) != "null")
    response = F.when(has_body, parse_json_object(body, schemas.RESPONSE_SCHEMA))
    decoded = repartition_for_compute(polls, "run_id").withColumn(
        "response", evaluated_once(response)
    )
    error = F.when(has_body & F.col("response").isNull(), INVALID_BODY).otherwise(
        F.col("error")
    )
    return decoded.withColumn("error", error).drop("body")
