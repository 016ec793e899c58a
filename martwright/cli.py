"""Command-line interface: one subcommand per warehouse stage, plus one to run any job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import JOB_GROUPS, JOBS, Job
from martwright.errors import LoadError
from martwright.functions.columns import literal
from martwright.operators.sets import count_table_rows
from martwright.plans.increments import load_increment
from martwright.plans.project import CHECK_RESULTS, Project, run_project
from martwright.plans.staging import reload_staging
from martwright.quality import control, delivery
from martwright.schema.live import LOAD_LOG
from martwright.schema.star import FACT_RELOADS
from martwright.session import build_session
from martwright.sources.csv_files import (
    DEFAULT_MANIFEST,
    OptionalFiles,
    get_file_globs,
    read_records,
)
from martwright.sources.database import Database
from martwright.sources.extracts import Extracts
from martwright.streaming.feeds import AVAILABLE_NOW
from martwright.streaming.file_ingest import start_file_ingest

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(_format_job_list())
        return 0

    for table in getattr(args, "optional", ()):
        globs = [OptionalFiles(glob) for glob in get_file_globs(args.manifest, table)]
        args.manifest = {**args.manifest, table: globs}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result_df = args.action(spark, args)
    except (LoadError, FileNotFoundError) as error:
        print(f"martwright: {error.args[0]}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)
    return 0


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline: CSV files to source tables, staging, star schema, checks and marts."""
    return run_project(
        spark,
        args.delivery,
        args.root,
        manifest=args.manifest,
        strict=args.strict,
        keep_history=args.keep_history,
        mart_database=args.mart_database,
    )


def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """List every record and field in a CSV delivery that would fail a strict load."""
    return delivery.find_conformance_errors(
        read_records(spark, args.delivery, manifest=args.manifest), args.strict
    )


def _stage_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the source and staging layers from a CSV delivery."""
    project = Project(spark, args.root)
    project.ingest(args.delivery, args.manifest, args.strict)
    return project.ingest_summary()


def _stage_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite staging from the source database's six tables and a delivery's three flat files."""
    project = Project(spark, args.root)
    project.extract(
        Database(**args.connection), args.delivery, args.manifest, args.strict
    )
    return count_table_rows(project.staging)


def _stage_parquet(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite staging from Parquet extracts of the nine source tables."""
    staging = Project(spark, args.root).staging
    reload_staging(staging, Extracts(spark, args.data, as_found=True))
    return count_table_rows(staging)


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append incoming CSV files to staging, processing each file exactly once."""
    staging = Project(spark, args.root).staging
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    start_file_ingest(args.delivery, staging, args.manifest, trigger).awaitTermination()
    return staging[LOAD_LOG.name]


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge staging into the warehouse, run the data quality checks and publish the marts."""
    project = Project(spark, args.root)
    project.load_warehouse(args.strict)
    project.publish_marts(args.mart_database)
    return project.warehouse[CHECK_RESULTS]


def _load_increment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply incremental extracts to staging and the warehouse, reloading only affected years."""
    project = Project(spark, args.root)
    load_increment(
        project.staging, project.warehouse, Extracts(spark, args.increment), args.number
    )
    return project.warehouse[FACT_RELOADS.name]


def _compute_control_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute row counts, totals and yearly revenue from a CSV delivery's raw records."""
    return control.compute_control_totals(
        read_records(spark, args.delivery, manifest=args.manifest)
    )


def _check_control_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile the warehouse against control totals."""
    warehouse = Project(spark, args.root).warehouse
    return control.reconcile_control_totals(warehouse, spark.read.parquet(args.figures))


def _merge_sellers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a CSV delivery of sellers and geolocation points into the seller dimension."""
    return Project(spark, args.root).merge_seller_delivery(args.delivery, args.manifest)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL query over staging, the warehouse and the marts."""
    Project(spark, args.root).register_views()
    return spark.sql(args.query)


def _list_unused_folders(spark: SparkSession, args: Arguments) -> DataFrame:
    """List folders that a retention job can delete when no load or stale reader is running."""
    folders = literal(Project(spark, args.root).unused_folders(), "array<string>")
    return spark.tvf.explode(folders).toDF("folder")


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    return args.job(spark, args.data, **job_kwargs)


def _read_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _read_manifest(path: str) -> dict:
    globs = _read_json_file(path)
    if unknown := sorted(set(globs) - set(DEFAULT_MANIFEST)):
        raise argparse.ArgumentTypeError(f"unknown tables: {', '.join(unknown)}")
    return {**DEFAULT_MANIFEST, **globs}


_OPTIONS = {
    "delivery": {"help": "folder of CSV files"},
    "data": {
        "help": "folder of <table>.parquet extracts, or a staging or warehouse layer"
    },
    "root": {"help": "folder that holds the layers"},
    "query": {
        "help": "for example 'SELECT year, sum(price) FROM sales_mart GROUP BY year'"
    },
    "increment": {"help": "folder of later extracts, such as item_updates.parquet"},
    "number": {"type": int, "help": "this run's number, higher than the last one's"},
    "figures": {"help": "Parquet table of check_name, year and expected"},
    "connection": {
        "type": _read_json_file,
        "help": "JSON file with the JDBC url and properties",
    },
    "--manifest": {
        "type": _read_manifest,
        "default": DEFAULT_MANIFEST,
        "help": "JSON file of globs per table (default: any name that contains the table's)",
    },
    "--optional": {
        "action": "append",
        "default": [],
        "choices": DEFAULT_MANIFEST,
        "metavar": "TABLE",
        "help": "load this table as empty if its files are absent, rather than fail",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on what would be quarantined or logged",
    },
    "--keep-history": {
        "action": "store_true",
        "help": "merge into the warehouse, not reset it",
    },
    "--mart-database": {
        "help": "catalog database in which to publish the marts as views"
    },
    "--every": {
        "help": "keep running, and look for files at an interval like '5 minutes'"
    },
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "number of rows to show"},
}
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "help": "default: %(default)s"},
    tuple: {"nargs": "+", "help": "default: %(default)s"},
}
_COMMON_OPTIONS = ["--master", "--save", "--rows"]
_CSV_OPTIONS = ["--manifest", "--optional", "--strict"]
_COMMANDS = {
    "build": (
        _build,
        ["delivery", "root", *_CSV_OPTIONS, "--keep-history", "--mart-database"],
    ),
    "inspect": (_inspect, ["delivery", *_CSV_OPTIONS]),
    "stage-files": (_stage_files, ["delivery", "root", *_CSV_OPTIONS]),
    "stage-database": (
        _stage_database,
        ["connection", "delivery", "root", *_CSV_OPTIONS],
    ),
    "stage-parquet": (_stage_parquet, ["data", "root"]),
    "watch": (_watch, ["delivery", "root", "--manifest", "--every"]),
    "load": (_load, ["root", "--strict", "--mart-database"]),
    "load-increment": (_load_increment, ["increment", "root", "number"]),
    "merge-sellers": (_merge_sellers, ["delivery", "root", "--manifest", "--optional"]),
    "control-figures": (
        _compute_control_totals,
        ["delivery", "--manifest", "--optional"],
    ),
    "check-figures": (_check_control_totals, ["root", "figures"]),
    "sql": (_sql, ["root", "query"]),
    "unused": (_list_unused_folders, ["root"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="An order warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        _configure_command(subparser, action, options)

    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")
    run_parser = subparsers.add_parser("run", help="Run one job by name.")
    job_parsers = run_parser.add_subparsers(
        required=True, metavar="job", help="see `martwright jobs`"
    )
    for name, job in JOBS.items():
        subparser = job_parsers.add_parser(name, description=job.__doc__)
        subparser.set_defaults(job=job)
        _configure_command(subparser, _run, ["data"])
        for param in _get_job_parameters(job):
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type(param.default), {})
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(flag, default=param.default, **argparse_kwargs)
    return parser


def _configure_command(
    parser: argparse.ArgumentParser, action: Callable, options: list[str]
) -> None:
    parser.set_defaults(action=action)
    for option in options + _COMMON_OPTIONS:
        parser.add_argument(option, **_OPTIONS[option])


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the SparkSession and input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _format_job_list() -> str:
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines.append(f"{group}:")
        lines += [
            f"  {name:32} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ]
    return "\n".join(lines)
