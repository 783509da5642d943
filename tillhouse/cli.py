"""Run loads, exports and reports for the retail warehouse. Paths may be on any file system accessible to Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.catalog import available_queries
from tillhouse.plans.load import LoadRefused, load_folder
from tillhouse.plans.marts import export_marts
from tillhouse.plans.seen import refresh_id_summary
from tillhouse.plans.staging import refresh_staging
from tillhouse.plans.upkeep import compact, find_obsolete_folders
from tillhouse.plans.uploads import load_uploads
from tillhouse.reports.estimates import refresh_buyer_sketches
from tillhouse.scratch import Scratch
from tillhouse.session import build_session
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.database import Database
from tillhouse.sources.drop import DropFolder
from tillhouse.sources.uploads import read_upload_folder
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.streaming.folders import watch_drop_folder, watch_upload_folder
from tillhouse.streaming.sink import run_available_now

MAX_DISPLAY_ROWS = 200

# Argument definitions shared across subcommands.
_ARGUMENTS = {
    "drop": {
        "help": "folder with stores.csv, products.csv, customers_*.csv and sales_*.csv"
    },
    "warehouse": {"help": "folder of the warehouse"},
    "marts": {"help": "folder for the CSV marts"},
    "uploads": {"help": "folder below which stores leave their sales files"},
    "extract": {
        "help": "folder with the Parquet tables of a warehouse dumped from a database"
    },
    "capture": {
        "help": "new folder for the archived drop and the warehouse as it is now"
    },
    "name": {
        "help": "a name from the list that 'queries' prints",
        "choices": available_queries(),
        "metavar": "name",
    },
    "statement": {"help": "the text of the query"},
    "folder": {"help": "a warehouse, an extract or a capture"},
    "--marts": {"help": "also export the CSV marts to this folder"},
    "--uploads": {"help": "also archive the store uploads below this folder"},
    "--strict": {
        "help": "refuse the load if any dimension row is faulty",
        "action": "store_true",
    },
    "--every": {
        "help": "keep running and look for files every so many seconds",
        "type": int,
    },
    "--out": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load new files from a drop folder into the warehouse."""
    return load_folder(
        spark, given.drop, given.warehouse, given.marts, strict=given.strict
    )


def uploads(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load sales files uploaded directly by stores."""
    return load_uploads(
        read_upload_folder(spark, given.uploads), Warehouse(spark, given.warehouse)
    )


def follow_drop(spark: SparkSession, given: Namespace) -> None:
    """Load a drop folder as a stream."""
    _run_stream(
        watch_drop_folder(given.drop, Warehouse(spark, given.warehouse), given.marts),
        given.every,
    )


def follow_uploads(spark: SparkSession, given: Namespace) -> None:
    """Load store uploads as a stream."""
    _run_stream(
        watch_upload_folder(given.uploads, Warehouse(spark, given.warehouse)),
        given.every,
    )


def marts(spark: SparkSession, given: Namespace) -> None:
    """Export the three marts as CSV."""
    export_marts(Warehouse(spark, given.warehouse), given.marts)


def stage(spark: SparkSession, given: Namespace) -> None:
    """Overwrite the staging tables in the database configured by environment variables."""
    with Scratch(spark) as scratch:
        refresh_staging(spark, given.drop, Database.from_environment(), scratch)


def adopt(spark: SparkSession, given: Namespace) -> None:
    """Create a warehouse from an extract without copying its data."""
    Warehouse(spark, given.warehouse).adopt(open_warehouse(spark, given.extract))


def capture(spark: SparkSession, given: Namespace) -> None:
    """Archive a drop folder with the current warehouse snapshot, for source data reports and dry runs."""
    uploaded_files = read_upload_folder(spark, given.uploads) if given.uploads else None
    DropArchive.create(DropFolder(spark, given.drop), given.capture, uploaded_files)
    Warehouse(spark, given.capture).adopt(Warehouse(spark, given.warehouse).snapshot())


def upkeep(spark: SparkSession, given: Namespace) -> DataFrame:
    """Refresh stored summaries, compact small writes and list obsolete folders."""
    warehouse = Warehouse(spark, given.warehouse)
    refresh_id_summary(warehouse)
    refresh_buyer_sketches(warehouse)
    compact(warehouse)
    return find_obsolete_folders(warehouse)


def query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Execute a report, audit, model or dry run by name."""
    return available_queries()[given.name](spark, given.folder)


def sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a Spark SQL query over FactSales, the four dimensions, the ledger and the rejections."""
    open_warehouse(spark, given.folder).create_views()
    return spark.sql(given.statement)


_COMMANDS = {
    load: ("drop", "warehouse", "--marts", "--strict", "--out"),
    uploads: ("uploads", "warehouse", "--out"),
    follow_drop: ("drop", "warehouse", "--marts", "--every"),
    follow_uploads: ("uploads", "warehouse", "--every"),
    marts: ("warehouse", "marts"),
    stage: ("drop",),
    adopt: ("extract", "warehouse"),
    capture: ("drop", "warehouse", "capture", "--uploads"),
    upkeep: ("warehouse", "--out"),
    query: ("name", "folder", "--out"),
    sql: ("statement", "folder", "--out"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for a rejected strict load, 2 for a missing path."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in available_queries().items():
            print(f"{name:40} {_get_doc_summary(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except LoadRefused as exc:
        print(exc)
        _write_or_show(exc.offending_rows, args.out)
        return 1
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return 2
    if result_df is not None:
        _write_or_show(result_df, args.out)
    return 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the Spark defaults name one",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(run=handler, out=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("queries", help="List what 'query' can run.")
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _run_stream(writer: DataStreamWriter, interval_seconds: int | None) -> None:
    if interval_seconds is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{interval_seconds} seconds"
        ).start().awaitTermination()
