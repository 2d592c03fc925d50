"""Maintenance jobs that repair the fact tables and optimize their file layout."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import date_to_key, resolve_run_time
from gaugebook.jobs.tables import get_last_id, quarantine
from gaugebook.operators.merge import keep_latest
from gaugebook.plans.corrections import (
    READING_KEY,
    deduplicate_incidents,
    find_recoverable_readings,
)
from gaugebook.plans.validation import is_accepted, validate_production
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    FEEDS,
    QUARANTINED_LINES,
    QUARANTINED_READINGS,
    VOLUMES,
    Table,
)
from gaugebook.sources.feeds import (
    select_feed_records,
    parsed_feed_lines,
    read_feed_lines,
    select_rejected_lines,
)
from gaugebook.sources.scratch import materialize, materialized
from gaugebook.sources.warehouse import Warehouse, distinct_periods


def cluster_table(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a table range-partitioned by its sort columns, or by its key if it has none.

    This enables data skipping: lookups can use Parquet statistics to prune files. It also
    compacts the small files that accumulate over many loads.
    """
    if table in FEEDS.values():
        raise ValueError(
            f"Rewriting {table.name} would make its rows look newly staged"
        )
    if not table.key:
        raise ValueError(f"{table.name} has no key to cluster by")
    with warehouse.transaction():
        _write_clustered(warehouse, table, warehouse.read(table.with_lineage))


def _write_clustered(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    warehouse.replace_all(
        table, rows.repartitionByRange(*table.file_order), arranged=True
    )


def replace_production_range(
    warehouse: Warehouse,
    folder: str,
    from_date: date,
    to_date: date,
    now: datetime | None = None,
) -> None:
    """Overwrite the readings in an inclusive date range with those from re-sent production files.

    Stored readings in the range that are absent from the files are deleted, and input rows outside the range are
    ignored. Staging is bypassed so that the next load does not pick up those rows. Malformed lines go
    to ``quarantined_lines`` and rejected rows to ``quarantined_readings``. A reversed range is a no-op.
    """
    if from_date > to_date:
        return
    now = resolve_run_time(now)
    start_key = date_to_key(from_date)
    end_key = date_to_key(to_date)
    lines = read_feed_lines(warehouse.spark.read, {"production": folder})
    with warehouse.transaction(), parsed_feed_lines(lines, ["production"]) as parsed:
        quarantine(warehouse, QUARANTINED_LINES, select_rejected_lines(parsed), now)
        dim_asset = warehouse.read(DIM_ASSET)
        dim_date = warehouse.read(DIM_DATE)
        with materialized(
            validate_production(
                select_feed_records(parsed, "production"), dim_asset, dim_date
            )
        ) as validated:
            quarantine_cols = {
                "reason": F.col("outcome"),
                **{volume: F.col(f"{volume}_text") for volume in VOLUMES},
            }
            quarantine(
                warehouse,
                QUARANTINED_READINGS,
                validated.filter(~is_accepted()).withColumns(quarantine_cols),
                now,
            )
            in_range = validated.filter(
                is_accepted() & F.col("date_key").between(start_key, end_key)
            )
            stale_days = [
                day
                for day in warehouse.partitions(FACT_PRODUCTION)
                if start_key <= day <= end_key
            ]
            warehouse.replace_partitions(
                FACT_PRODUCTION,
                keep_latest(in_range, READING_KEY, "record_no"),
                stale_days,
            )


def replay_rejected_readings(warehouse: Warehouse) -> DataFrame:
    """Insert rejected readings whose asset now exists in the dimension, and return them with their ``err_id``.

    Stored readings are never overwritten and the error log is not modified, so a second replay returns no rows.
    """
    recoverable = find_recoverable_readings(
        *map(warehouse.read, (ERROR_LOG, DIM_ASSET, DIM_DATE))
    )
    with warehouse.transaction(), materialized(
        recoverable.withColumnRenamed("load_id", "err_id")
    ) as candidates:
        existing = warehouse.read(
            FACT_PRODUCTION, distinct_periods(candidates, "date_key")
        )
        # Semi-join first to avoid shuffling the fact table when the candidates are small enough to broadcast.
        existing_keys = existing.select(*READING_KEY).join(
            candidates, READING_KEY, "left_semi"
        )
        recovered = materialize(
            candidates.join(existing_keys, READING_KEY, "left_anti")
        )
        warehouse.append(FACT_PRODUCTION, recovered)
    return recovered.select(*READING_KEY, *VOLUMES, "err_id")


def remove_duplicate_incidents(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate incidents created by reruns. Return the remaining rows with their ``copies`` count."""
    with warehouse.transaction():
        # Record the id high-water mark first so that the ids of removed duplicates are not reused.
        get_last_id(warehouse, FACT_DOWNTIME)
        deduplicated = materialize(deduplicate_incidents(warehouse.read(FACT_DOWNTIME)))
        _write_clustered(warehouse, FACT_DOWNTIME, deduplicated)
    return deduplicated
