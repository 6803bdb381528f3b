"""Run a corpus query on a folder of Parquet tables and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wearwatch.errors import UsageError
from wearwatch.llm import queries
from wearwatch.session import session_builder

_QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.quality_classifier,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.toxicity,
        queries.personal_data,
        queries.secrets,
        queries.licenses,
        queries.piece_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser("python -m wearwatch.llm", description=__doc__)
    parser.add_argument(
        "query", choices=_QUERIES, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="a folder with the input tables as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        _QUERIES[args.query](spark, args.data).write.parquet(args.output)
    except UsageError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
