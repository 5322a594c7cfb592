"""Run one of the corpus queries on a folder of tables, and show or save its result."""

import argparse
from collections.abc import Sequence

from corkboard.llm import queries
from corkboard.session import build_session

_QUERIES = (
    queries.quality_report,
    queries.similar_documents,
    queries.deduplicated_passages,
    queries.similar_embeddings,
    queries.best_matches,
    queries.secret_report,
    queries.license_report,
    queries.source_mix,
    queries.piece_round_trip,
    queries.stored_tokens,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m corkboard.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data-dir", required=True, help="folder with the corpus tables"
        )
        command.add_argument(
            "--save-to", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--master", help="by default the one Spark is configured with"
        )
    return parser.parse_args(argv)


def main() -> None:
    args = parse_arguments()
    with build_session(args.master) as spark:
        result_df = args.query(spark, args.data_dir)
        if args.save_to:
            result_df.write.parquet(args.save_to)
            result_df = spark.read.parquet(args.save_to)
        result_df.show()


if __name__ == "__main__":
    main()
