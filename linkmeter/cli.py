"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from linkmeter.catalog import JOBS
from linkmeter.scratch import scratch_scope
from linkmeter.session import build_session
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Database, Locations
from linkmeter.streaming.runner import Pace

_SENSITIVE_COLUMNS = ("snmp_ro",)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if isinstance(default, Pace):
            parser.add_argument(
                "--files-per-batch", type=int, help="limit each micro-batch"
            )
            parser.add_argument(
                "--interval",
                help='keep running, with a micro-batch every "1 minute", say',
            )
            parser.add_argument(
                "--final", action="store_true", help="no more input will come"
            )
        elif name == "output":
            parser.add_argument(
                flag,
                help="folder for what the job stores; without one, nothing is kept for later",
            )
        elif parameter.annotation == "Moment":
            parser.add_argument(
                flag, required=True, help="ISO time; UTC unless it names a zone"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(flag, type=int, nargs="+", **common_kwargs)
        elif name not in ("handler", "terms", "rates"):
            parser.add_argument(
                flag, type=int if isinstance(default, int) else str, **common_kwargs
            )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkmeter", description="Traffic accounting for a fleet of routers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--inventory",
            help="folder, published inventory or JDBC URL, if not in the source",
        )
        subparser.add_argument(
            "--compacted", help="catalog table from sample_compact, for reports to read"
        )
        subparser.add_argument(
            "--names",
            type=Path,
            help="JSON file with the inventory's own table and column names",
        )
        subparser.add_argument(
            "--trap-feed",
            help="output of stream_trap_feed, for the jobs on links to read",
        )
        subparser.add_argument(
            "--refreshed",
            help="output of walk_snapshot_refresh, to read along with the snapshots",
        )
        subparser.add_argument(
            "--login", type=Path, help="JSON file with the JDBC connection properties"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        result_group = subparser.add_mutually_exclusive_group()
        result_group.add_argument(
            "--result",
            help="new folder for the result as Parquet, instead of printing its start",
        )
        result_group.add_argument(
            "--result-table", help="new table in the inventory database for the result"
        )
        _add_job_options(subparser, job)
    return parser


def _resolve_inventory_source(
    spark: SparkSession, args: argparse.Namespace
) -> str | Database:
    location = args.inventory or args.source
    if location.startswith("jdbc:"):
        return Database(
            location, json.loads(args.login.read_text()) if args.login else {}
        )
    return SnapshotStore(spark, location).current() or location


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.result_table and not (args.inventory or "").startswith("jdbc:"):
        parser.error("--result-table needs a JDBC URL as --inventory")
    if "interval" in args:
        args.pace = Pace(args.files_per_batch, args.interval, args.final)
    job = JOBS[args.job]
    param_names = list(inspect.signature(job).parameters)[2:]
    job_kwargs = {name: getattr(args, name) for name in param_names if name in args}

    spark = build_session(args.master)
    inventory = _resolve_inventory_source(spark, args)
    name_mapping = json.loads(args.names.read_text()) if args.names else {}
    source = Locations(
        args.source,
        inventory,
        args.compacted,
        name_mapping,
        args.trap_feed,
        args.refreshed,
    )
    with scratch_scope(spark):
        result_df = job(spark, source, **job_kwargs)
        if args.result:
            result_df.write.parquet(args.result)
        elif args.result_table:
            inventory.write(result_df, args.result_table)
        else:
            result_df.drop(*_SENSITIVE_COLUMNS).show(truncate=60)
