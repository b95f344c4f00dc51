"""Command-line interface: ``python -m isotherm.llm QUERY --source FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from isotherm.llm import queries
from isotherm.session import build_session

QUERIES = (
    queries.page_texts,
    queries.quality_rules,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.chat_perspectives,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query. Without ``--output``, show the first rows and do not save the result."""
    parser = argparse.ArgumentParser(
        prog="isotherm.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--source", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)

    result_df = options.query(build_session(), options.source)
    if options.output is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(options.output)
