"""Command-line interface for running jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ridelake.catalog import get_all_queries
from ridelake.functions.for_sql import register_sql_functions
from ridelake.ingest.trip_files import load_new_files
from ridelake.ingest.unload import open_trip_stage
from ridelake.maintenance.typed_table import rebuild_typed_table, refresh_typed_table
from ridelake.model.masking import ANALYST
from ridelake.model.views import TYPED_TRIPS, register_store_views
from ridelake.plans.build_model import build_model
from ridelake.plans.rebuild_stage import DEFAULT_SIZE, rebuild_stage
from ridelake.plans.update_model import update_model
from ridelake.reports.queries import REPORT_YEAR
from ridelake.session import start_session
from ridelake.sources.store import TableStore
from ridelake.sources.tables import SCHEMAS
from ridelake.streaming.jobs import JOBS, create_stream_job
from ridelake.streaming.trips import load_files

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show or save the resulting DataFrame, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    if args.command is None:
        for name, query in get_all_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    result = args.command(spark or start_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of raw tables, or a report on a table store."""
    return get_all_queries()[args.query](spark, args.data_dir, **dict(args.set))


def _rebuild_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate synthetic trips from weight and rider files, and unload them as JSON partitioned by month."""
    return rebuild_stage(
        spark,
        args.weights,
        args.riders,
        args.store,
        size=args.size,
        seed=args.seed,
        as_of=args.as_of,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new staged trip files, either once or continuously as they arrive."""
    stage = open_trip_stage(spark, args.trips)
    store = TableStore(spark, args.store)
    if args.every:
        load_files(stage, store).start(args.every).awaitTermination()
    else:
        load_new_files(stage, store, args.prefix)


def _build_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load trips, build the station and daily weather tables, and report a year's popular routes."""
    paths = args.trips, args.feeds, args.weather, args.store
    return build_model(spark, *paths, feed_tags=dict(args.tag), year=args.year)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new trip files and weather corrections, and refresh the daily summary."""
    updates = spark.read.schema(SCHEMAS["weather_updates"]).parquet(
        args.weather_updates
    )
    return update_model(
        TableStore(spark, args.store),
        open_trip_stage(spark, args.trips),
        updates,
        args.cutoff,
    )


def _materialize(spark: SparkSession, args: Namespace) -> None:
    """Materialize trips as a typed table sorted by start time, or refresh that table incrementally."""
    job = rebuild_typed_table if args.rebuild else refresh_typed_table
    job(TableStore(spark, args.store))


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the model's views and functions, with role-based masking."""
    snapshot = TableStore(spark, args.store).snapshot()
    register_store_views(snapshot, args.role, TYPED_TRIPS if args.typed else None)
    register_sql_functions(spark)
    return spark.sql(args.statement, args=dict(args.set))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a stored table from Parquet files in a landing directory."""
    job = create_stream_job(
        args.job, args.inbox, TableStore(spark, args.store), args.max_batch_bytes
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _import_parquet(spark: SparkSession, args: Namespace) -> None:
    """Create a stored table from existing Parquet files."""
    with TableStore(spark, args.store).transaction() as transaction:
        transaction.adopt(args.table, args.path)


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse a `name=value` argument. The value is decoded as JSON, falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {"type": _parse_parameter, "action": "append", "default": []}
    trips_help = "folder of staged trip files, or the store that they were unloaded to"
    store_parser, output_parser, params_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    store_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    output_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no --output"
    )
    params_parser.add_argument(
        "--set",
        **key_value_kwargs,
        metavar="NAME=VALUE",
        help="a parameter, as JSON or as plain text",
    )

    parser = ArgumentParser(prog="ridelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run_query, params_parser, output_parser)
    run.add_argument("query", choices=get_all_queries(), metavar="query")
    run.add_argument("data_dir")

    rebuild = add_command("rebuild-stage", _rebuild_stage, store_parser, output_parser)
    rebuild.add_argument("--weights", required=True, help="folder of weight files")
    rebuild.add_argument("--riders", required=True, help="folder of rider files")
    rebuild.add_argument("--size", type=int, default=DEFAULT_SIZE, help="trips to draw")
    rebuild.add_argument("--seed", type=int, default=0)
    rebuild.add_argument(
        "--as-of", help="leave out trips from this date's week on; by default today"
    )

    load = add_command("load", _load, store_parser)
    load.add_argument("--trips", required=True, help=trips_help)
    load_mode_group = load.add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--prefix", default="", help="load only paths that start with this"
    )
    load_mode_group.add_argument(
        "--every", help="keep looking at this interval, such as '1 minute'"
    )

    build = add_command("build-model", _build_model, store_parser, output_parser)
    build.add_argument("--trips", required=True, help=trips_help)
    build.add_argument(
        "--feeds",
        required=True,
        help="folder with the subfolders region, station and neighborhood",
    )
    build.add_argument(
        "--tag",
        **key_value_kwargs,
        metavar="FILE=TYPE",
        help="type of a feed file outside those subfolders",
    )
    build.add_argument("--weather", required=True, help="the provider's Parquet table")
    build.add_argument("--year", type=int, default=REPORT_YEAR)

    update = add_command("update", _update, store_parser, output_parser)
    update.add_argument("--trips", required=True, help=trips_help)
    update.add_argument(
        "--weather-updates",
        required=True,
        help="the provider's Parquet table of corrections",
    )
    update.add_argument(
        "--cutoff", help="leave what came at this time or later for the next run"
    )

    materialize = add_command("materialize", _materialize, store_parser)
    materialize.add_argument(
        "--rebuild",
        action="store_true",
        help="type all documents, not only the changed ones",
    )

    sql = add_command("sql", _run_sql, store_parser, params_parser, output_parser)
    sql.add_argument("statement")
    sql.add_argument(
        "--role",
        help=f"personal data is masked unless this is a trusted role, such as {ANALYST}",
    )
    sql.add_argument(
        "--typed",
        action="store_true",
        help="read the stored typed trips even if they lag behind",
    )

    stream = add_command("stream", _stream, store_parser)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("--inbox", required=True, help="folder to watch")
    stream.add_argument(
        "--every", help="keep looking at this interval; by default catch up and stop"
    )
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )

    adopt = add_command("adopt", _import_parquet, store_parser)
    adopt.add_argument("table")
    adopt.add_argument("path")
    return parser
