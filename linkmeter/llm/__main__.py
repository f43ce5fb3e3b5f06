"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from linkmeter.llm import queries
from linkmeter.scratch import scratch_scope
from linkmeter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="linkmeter.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in queries.__all__:
        subparser = subparsers.add_parser(name, help=getattr(queries, name).__doc__)
        subparser.add_argument(
            "--source", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--result", required=True, help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        getattr(queries, args.job)(spark, args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
