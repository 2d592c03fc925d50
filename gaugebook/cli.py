"""The command line: one command per job, for a scheduler or an operator to call."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.times import to_date_key
from gaugebook.jobs import (
    asset_merge,
    dimensions,
    etl,
    kpi,
    maintenance,
    publishing,
    tables,
)
from gaugebook.jobs.open_run import UnfinishedRunError
from gaugebook.operators.constraints import ConstraintViolation
from gaugebook.queries import all_queries
from gaugebook.schema import FEEDS, MART_TABLES, STG_ASSET, STG_FIELD
from gaugebook.session import build_session
from gaugebook.sources.dataset import read_mart, read_table
from gaugebook.sources.scratch import temporary_scratch
from gaugebook.sources.warehouse import (
    ConcurrentWriteError,
    Warehouse,
    distinct_periods,
)
from gaugebook.streaming.ingest import stream_feed_files

CLUSTERED_TABLES = {
    table.name: table for table in MART_TABLES if table not in FEEDS.values()
}


def create(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse's missing tables, empty or filled from a data set."""
    imports = read_mart(spark, options.data_set) if options.data_set else None
    tables.create_warehouse(spark, options.location, imports)


def calendar(spark: SparkSession, options: Namespace) -> None:
    """Add a range's days to the calendar, or else those that staging needs, and load the readings that lacked them."""
    etl.add_calendar_days(Warehouse(spark, options.location), options.range)


def load_dimensions(spark: SparkSession, options: Namespace) -> None:
    """Check and upsert the field and asset records of a data set."""
    warehouse = Warehouse(spark, options.location)
    with warehouse.transaction():
        dimensions.load_dim_field(
            warehouse, read_table(spark, options.data_set, STG_FIELD)
        )
        dimensions.load_dim_asset(
            warehouse, read_table(spark, options.data_set, STG_ASSET)
        )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Stage the CSV files in the feeds' folders that have not been staged before."""
    folders = {feed: getattr(options, feed) for feed in FEEDS}
    stream_feed_files(Warehouse(spark, options.location), folders).awaitTermination()


def load_new(spark: SparkSession, options: Namespace) -> None:
    """Load the staged rows that no earlier run took, and refresh the KPIs of their days."""
    etl.load_new_rows(Warehouse(spark, options.location))


def load_all(spark: SparkSession, options: Namespace) -> None:
    """Load all of staging, or finish an interrupted run. The KPIs are not refreshed."""
    etl.run_etl(spark, options.location, options.run_id)


def refresh_kpis(spark: SparkSession, options: Namespace) -> None:
    """Recompute the daily KPIs of a range, or else of all history."""
    warehouse = Warehouse(spark, options.location)
    if options.range:
        kpi.refresh_kpi_daily(warehouse, *options.range)
    else:
        kpi.rebuild_kpi_daily(warehouse)


def restate(spark: SparkSession, options: Namespace) -> None:
    """Replace the readings of a range by those in re-sent files, and refresh the range's KPIs."""
    warehouse = Warehouse(spark, options.location)
    with warehouse.transaction():
        maintenance.replace_production_range(
            warehouse, options.production, *options.range
        )
        kpi.refresh_kpi_daily(warehouse, *options.range)


def replay_rejects(spark: SparkSession, options: Namespace) -> None:
    """Recover the logged readings whose asset has been listed since, and refresh the KPIs of their days."""
    warehouse = Warehouse(spark, options.location)
    with warehouse.transaction():
        recovered = maintenance.replay_rejected_readings(warehouse)
        kpi.refresh_kpi_days(
            warehouse, distinct_periods(recovered, to_date_key("prod_dt"))
        )


def remove_copies(spark: SparkSession, options: Namespace) -> None:
    """Keep one copy of each stored incident, and refresh the KPIs of the days that had more."""
    warehouse = Warehouse(spark, options.location)
    with warehouse.transaction():
        repeated = maintenance.remove_duplicate_incidents(warehouse).filter(
            "copies > 1"
        )
        kpi.refresh_kpi_days(
            warehouse, distinct_periods(repeated, to_date_key("start_dt"))
        )


def merge_assets(spark: SparkSession, options: Namespace) -> None:
    """Merge the assets that are listed twice, and correct their facts and KPIs."""
    asset_merge.merge_duplicate_assets(Warehouse(spark, options.location))


def publish(spark: SparkSession, options: Namespace) -> None:
    """Bring the Parquet folders up to date from which a dashboard tool reads the three reporting views."""
    publishing.publish_reports(Warehouse(spark, options.location), options.folder)


def cluster(spark: SparkSession, options: Namespace) -> None:
    """Compact a table and arrange its files for lookups."""
    maintenance.cluster_table(
        Warehouse(spark, options.location), CLUSTERED_TABLES[options.table]
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables and reporting views."""
    kpi.register_views(Warehouse(spark, options.location))
    _write_or_show(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data set."""
    _write_or_show(all_queries()[options.name](spark, options.data_set), options.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each command is named after the function that it runs."""
    parser = argparse.ArgumentParser(
        prog="gaugebook", description="Run the production and downtime data mart."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=_docstring_summary(run),
            description=_docstring_summary(run),
        )
        command.set_defaults(run=run)
        if on_warehouse:
            command.add_argument("location", help="the warehouse's folder")
        return command

    date_range = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "dates, both included",
    }
    data_set = {"help": "a folder with one <table>.parquet per table"}
    output = {
        "help": "write the whole result to this new Parquet folder, rather than show its first rows"
    }

    add(create).add_argument("--data-set", **data_set)
    add(calendar).add_argument("--range", **date_range)
    add(load_dimensions).add_argument("data_set", **data_set)
    command = add(stage)
    for feed in FEEDS:
        command.add_argument(
            f"--{feed}",
            required=True,
            metavar="FOLDER",
            help=f"where the {feed} files land",
        )
    add(load_new)
    add(load_all).add_argument(
        "--run-id", help="a name under which the run takes effect only once"
    )
    add(refresh_kpis).add_argument("--range", **date_range)
    command = add(restate)
    command.add_argument(
        "--production", required=True, metavar="FOLDER", help="the re-sent files"
    )
    command.add_argument("--range", required=True, **date_range)
    add(replay_rejects)
    add(remove_copies)
    add(merge_assets)
    add(publish).add_argument("folder", help="where each view has its place")
    add(cluster).add_argument("table", choices=CLUSTERED_TABLES)
    command = add(sql)
    command.add_argument("statement")
    command.add_argument("--output", **output)
    names = add(query, on_warehouse=False).add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, function in all_queries().items():
        command = names.add_parser(
            name,
            help=_docstring_summary(function),
            description=_docstring_summary(function),
        )
        command.add_argument("data_set", **data_set)
        command.add_argument("--output", **output)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Refusals are reported in a line, without a traceback."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    spark = build_session(options.master)
    if (
        options.run not in (create, query)
        and Warehouse(spark, options.location).version == 0
    ):
        print(
            f"There is no warehouse at {options.location}; run 'create' first.",
            file=sys.stderr,
        )
        return 1
    try:
        with temporary_scratch(spark):
            options.run(spark, options)
    except (ConcurrentWriteError, ConstraintViolation, UnfinishedRunError) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
