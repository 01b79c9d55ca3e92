"""Run one corpus query over a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridetime.config import SESSION_SETTINGS
from ridetime.llm import queries

_QUERIES = (
    queries.language_predictions,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.document_fingerprints,
    queries.document_token_counts,
    queries.source_mix,
    queries.piece_digests,
    queries.formatted_conversations,
    queries.document_shards,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ridetime.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "inputs", help="folder of tables, each named <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else it is shown"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    result = args.query(spark, args.inputs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
