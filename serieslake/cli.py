"""Run the lake's jobs and queries from the command line."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from serieslake.jobs import (
    cleaning,
    incremental,
    ingest,
    layers,
    maintenance,
    refresh,
    retraction,
    serving,
    star,
    wide_landing,
)
from serieslake.operators import requests
from serieslake.operators.responses import RECORD_FIELDS
from serieslake.plans.fetching import BACKFILL_START
from serieslake.plans.registry import QUERIES
from serieslake.sources.database import SETTINGS_PREFIX, Database
from serieslake.sources.inputs import Inputs, read_dropped_files
from serieslake.sources.lake import LAYER_FORMATS, Lake
from serieslake.sources.service import Service, live_service, recorded_service
from serieslake.streaming import calls, observations

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Maps each job name to its function and the Inputs attributes passed after the lake argument.
_JOBS = {
    "clean": (cleaning.build_clean_silver, ["bronze", "catalog"]),
    "gate-loads": (cleaning.gate_loads, ["bronze"]),
    "check-headers": (cleaning.check_headers, ["landing_files"]),
    "apply-refreshes": (ingest.apply_refreshes, ["responses"]),
    "start-merged-silver": (incremental.initialize_merged_silver, ["bronze"]),
    "merge-files": (incremental.merge_files, ["landing_files"]),
    "refresh-means": (incremental.refresh_annual_means, ["bronze_path"]),
    "land-all-fields": (wide_landing.land_all_fields, ["responses"]),
    "build-star": (star.build_star_schema, ["bronze", "catalog", "holidays"]),
}
_STREAMS = {
    "responses": (calls.ingest_responses, ["response_stream"]),
    "health": (calls.monitor_health, ["response_stream"]),
    "episodes": (calls.track_episodes, ["response_stream"]),
    "observations": (observations.upsert_observations, ["bronze_stream"]),
    "annual-means": (observations.maintain_annual_means, ["bronze_stream"]),
    "revisions": (observations.monitor_revisions, ["bronze_stream"]),
    "bounds": (observations.monitor_bounds, ["bronze_stream", "catalog"]),
}


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.layer_format)


def _get_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"name the database with --conf {SETTINGS_PREFIX}url=...")
    return database


def _resolve_source(inputs: Inputs, args: Namespace) -> tuple[Service, str]:
    if args.url_template:
        return live_service(), args.url_template
    return recorded_service(inputs.responses), requests.URL_TEMPLATE


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest every catalog series into the landing zone and the raw database table."""
    inputs = Inputs(spark, args.data_dir)
    lake = _get_lake(spark, args)
    database = _get_database(spark)
    service, template = _resolve_source(inputs, args)
    ingest.land_series(
        lake,
        inputs.catalog,
        service,
        args.run_date,
        template,
        args.allow_empty,
        fields=args.fields,
    )
    ingest.copy_landing(lake, database)


def _build_bronze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite bronze with records from the landing zone or from other CSV files."""
    if args.csv:
        layers.load_csv(_get_lake(spark, args), args.csv)
    else:
        files = read_dropped_files(spark, args.files) if args.files else None
        layers.build_bronze(_get_lake(spark, args), files)


def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Overwrite silver with typed rows from bronze."""
    bronze = spark.read.parquet(args.bronze) if args.bronze else None
    layers.build_silver(_get_lake(spark, args), bronze)


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Overwrite gold with annual means computed from silver."""
    layers.build_gold(_get_lake(spark, args))


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Preview gold and load it into the database."""
    serving.serve_gold(_get_lake(spark, args), _get_database(spark))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, bronze, silver, gold and serve in order."""
    inputs = Inputs(spark, args.data_dir)
    lake = _get_lake(spark, args)
    database = _get_database(spark)
    (service, template), catalog = _resolve_source(inputs, args), inputs.catalog
    refresh.full_refresh(
        lake, catalog, service, database, args.run_date, template, args.run_id
    )


def _apply_retention(spark: SparkSession, args: Namespace) -> None:
    """Delete silver rows outside the run date's lookback window."""
    maintenance.apply_retention(_get_lake(spark, args), args.run_date)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact silver's data files and partition them by year."""
    lake = _get_lake(spark, args)
    maintenance.compact_silver(lake)
    maintenance.silver_inventory(lake).orderBy("ano").show(args.show)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Run a request plan against the live API and append the responses to api_responses."""
    inputs = Inputs(spark, args.data_dir)
    if args.plan == "backfill":
        ranges = requests.backfill_requests(inputs.catalog, args.since, args.run_date)
    elif args.plan == "incremental":
        ranges = requests.incremental_requests(
            inputs.catalog, inputs.bronze, args.run_date
        )
    else:
        ranges = requests.retry_ranges(inputs.responses)
    ingest.log_calls(requests.with_url(ranges, args.url), inputs.path("api_responses"))


def _serve_latest(spark: SparkSession, args: Namespace) -> None:
    """Refresh the database table that holds the latest value for each series."""
    bronze_path = Inputs(spark, args.data_dir).bronze_path
    serving.serve_latest_values(
        Lake(spark, args.lake), bronze_path, _get_database(spark)
    )


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Retract an ingestion period's loads from the stored observations and annual means."""
    bronze = Inputs(spark, args.data_dir).bronze
    retraction.retract_loads(Lake(spark, args.lake), bronze, args.start, args.end)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a cleaning or incremental job."""
    job_fn, sources = _JOBS[args.job]
    job_fn(
        Lake(spark, args.lake),
        *(getattr(Inputs(spark, args.data_dir), name) for name in sources),
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_stream, sources = _STREAMS[args.stream]
    tables = [getattr(Inputs(spark, args.data_dir), source) for source in sources]
    start_stream(Lake(spark, args.lake), *tables, every=args.every).awaitTermination()


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the lake's tables, each named after its directory."""
    serving.ask(spark, _get_lake(spark, args).stored(), args.question).show(
        args.show, truncate=False
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show or save the result."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.into:
        Lake(spark, args.into).plain_table(args.name).replace(result)
    else:
        result.show(args.show)


_ARGUMENTS = {
    "--lake": dict(required=True, help="the lake's root folder"),
    "--layer-format": dict(
        choices=LAYER_FORMATS, default="parquet", help="of silver and gold"
    ),
    "--data-dir": dict(required=True, help="the folder of the input tables"),
    "--run-date": dict(
        type=date.fromisoformat, default=date.today(), help="by default today"
    ),
    "--url-template": dict(
        help="the live service's address, with {id}, {start} and {end}; "
        "without it the calls logged in the data folder are replayed"
    ),
    "--allow-empty": dict(
        action="store_true", help="let a fetch without records wipe the landing"
    ),
    "--run-id": dict(help="the id of a stopped run, to resume it"),
    "--files": dict(help="load the series_id=N/*.csv files of this folder instead"),
    "--csv": dict(
        help="load this CSV file or folder instead, with inferred column types"
    ),
    "--fields": dict(
        nargs="+", default=RECORD_FIELDS, help="the keys of each record to land"
    ),
    "--bronze": dict(help="type this Parquet table instead"),
    "--every": dict(help="keep running at this interval, such as '1 minute'"),
    "--into": dict(
        metavar="LAKE", help="store the result in this lake, under the query's name"
    ),
    "--show": dict(type=int, default=20, metavar="ROWS", help="how many rows to print"),
    "--conf": dict(
        action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
    ),
    "--since": dict(
        type=date.fromisoformat, default=BACKFILL_START, help="a backfill's first day"
    ),
    "plan": dict(choices=["backfill", "incremental", "retry"]),
    "url": dict(help="the live service's address, with {id}, {start} and {end}"),
    "start": dict(
        type=datetime.fromisoformat, help="the period's first moment of ingestion"
    ),
    "end": dict(type=datetime.fromisoformat, help="the first moment after the period"),
    "job": dict(choices=_JOBS),
    "stream": dict(choices=_STREAMS),
    "name": dict(choices=QUERIES, metavar="name", help="see the list command"),
    "question": dict(help="SQL text"),
}
_LAKE_ARGS = ["--lake", "--layer-format"]
_FETCH_ARGS = [*_LAKE_ARGS, "--data-dir", "--run-date", "--url-template"]
_COMMANDS = {
    "ingest": (_ingest, [*_FETCH_ARGS, "--allow-empty", "--fields"]),
    "bronze": (_build_bronze, [*_LAKE_ARGS, "--files", "--csv"]),
    "silver": (_build_silver, [*_LAKE_ARGS, "--bronze"]),
    "gold": (_build_gold, _LAKE_ARGS),
    "serve": (_serve, _LAKE_ARGS),
    "refresh": (_refresh, [*_FETCH_ARGS, "--run-id"]),
    "retain": (_apply_retention, [*_LAKE_ARGS, "--run-date"]),
    "compact": (_compact, [*_LAKE_ARGS, "--show"]),
    "fetch": (_fetch, ["plan", "url", "--data-dir", "--run-date", "--since"]),
    "serve-latest": (_serve_latest, ["--lake", "--data-dir"]),
    "retract": (_retract, ["start", "end", "--lake", "--data-dir"]),
    "job": (_run_job, ["job", "--lake", "--data-dir"]),
    "stream": (_run_stream, ["stream", "--lake", "--data-dir", "--every"]),
    "sql": (_run_sql, ["question", *_LAKE_ARGS, "--show"]),
    "query": (_run_query, ["name", "--data-dir", "--into", "--show"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="serieslake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in [*arguments, "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors are logged and re-raised, resulting in a non-zero exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s [%(levelname)s] %(message)s")
    logging.getLogger("serieslake").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    builder = SparkSession.builder.appName(f"serieslake {args.command}")
    spark = builder.config(map=_SESSION_DEFAULTS | settings).getOrCreate()
    with refresh.stage(args.command):
        _COMMANDS[args.command][0](spark, args)
