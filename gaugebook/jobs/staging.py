"""Ingest raw rows into the staging tables as strings, preserving delivery order."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import resolve_run_time
from gaugebook.jobs.open_run import require_no_open_run
from gaugebook.jobs.tables import get_last_id, quarantine
from gaugebook.operators.constraints import (
    check_width,
    conform_schema,
    raise_on_violations,
)
from gaugebook.operators.running import with_running_aggregates, sum_before
from gaugebook.schema import FEEDS, QUARANTINED_LINES, Table, record_columns
from gaugebook.session import default_settings, file_listing_settings
from gaugebook.sources.feeds import (
    select_feed_records,
    parsed_feed_lines,
    read_feed_lines,
    select_rejected_lines,
)
from gaugebook.sources.scratch import materialized
from gaugebook.sources.warehouse import Warehouse


def stage_files(
    warehouse: Warehouse, folders: Mapping[str, str], now: datetime | None = None
) -> None:
    """Stage every CSV file under the folder of each given feed (``production`` or ``downtime``)."""
    with default_settings(warehouse.spark, file_listing_settings(warehouse.spark)):
        lines = read_feed_lines(warehouse.spark.read, folders)
    stage_lines(warehouse, lines, list(folders), now)


def stage_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Collection[str],
    now: datetime | None = None,
) -> None:
    """Append well-formed lines to their feed's staging table and quarantine the rest, in one transaction.

    Load ids are ordered by file name and line number, so a correction later in the delivery counts as newer.
    """
    now = resolve_run_time(now)
    with parsed_feed_lines(lines, feeds) as parsed, warehouse.transaction():
        for feed in feeds:
            table = FEEDS[feed]
            records = select_feed_records(parsed, feed).withColumn(
                "load_id", F.col("record_no") + get_last_id(warehouse, table)
            )
            warehouse.append(table, conform_schema(records, table.with_lineage, now))
        quarantine(warehouse, QUARANTINED_LINES, select_rejected_lines(parsed), now)


def stage_rows(
    warehouse: Warehouse, feed: str, rows: DataFrame, now: datetime | None = None
) -> None:
    """Stage raw rows from another source, such as a historian export, assigning load ids in DataFrame order.

    Missing columns are null. A string that exceeds its column width raises `ConstraintViolation`, and nothing is staged.
    """
    table = FEEDS[feed]
    record_schema = Table(table.name, record_columns(table))
    indexed = conform_schema(rows, record_schema).withColumns(
        {
            "feed": F.lit(feed),
            "block": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
    )
    with materialized(indexed) as snapshot, warehouse.transaction():
        raise_on_violations(
            {
                f"over-long text for {table.name}": check_width(
                    snapshot, "place", record_schema.columns
                )
            }
        )
        with_offsets = with_running_aggregates(
            snapshot, ["feed"], "block", ["place"], {"earlier": sum_before(F.lit(1))}
        )
        with_ids = with_offsets.withColumn(
            "load_id", get_last_id(warehouse, table) + F.col("earlier") + 1
        )
        warehouse.append(table, conform_schema(with_ids, table, now))


def clear_staging(warehouse: Warehouse) -> None:
    """Truncate both staging tables without resetting their load id sequences."""
    with warehouse.transaction():
        require_no_open_run(warehouse)
        for table in FEEDS.values():
            get_last_id(warehouse, table)
            warehouse.clear(table)
