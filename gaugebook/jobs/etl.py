"""ETL orchestration: resumable full loads, incremental loads and the end-to-end pipeline from feed files to report."""

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.times import resolve_run_time, to_date_key
from gaugebook.jobs import loads
from gaugebook.jobs.dimensions import (
    extend_calendar,
    fill_calendar,
    load_dim_asset,
    load_dim_field,
)
from gaugebook.jobs.kpi import kpi_view, rebuild_kpi_daily, refresh_kpi_days
from gaugebook.jobs.open_run import (
    OPEN_RUN_KEY,
    UnfinishedRunError,
    require_no_open_run,
)
from gaugebook.jobs.staging import stage_files
from gaugebook.plans.views import kpi_report
from gaugebook.schema import (
    DIM_DATE,
    FACT_DOWNTIME,
    FEEDS,
    STG_ASSET,
    STG_FIELD,
    PENDING_READINGS,
)
from gaugebook.sources.warehouse import Warehouse, distinct_periods

logger = logging.getLogger(__name__)


class FeedLoad(NamedTuple):
    """The ETL steps for one feed: log its rejected rows, then load its accepted rows."""

    screen: Callable[
        [Warehouse, DataFrame, bool], AbstractContextManager[loads.ValidationResult]
    ]
    load: Callable[[Warehouse, DataFrame], object]
    log_step: str
    load_step: str


FEED_LOADS = {
    "production": FeedLoad(
        loads.screened_readings,
        loads.upsert_readings,
        "log_reading_rejects",
        "merge_readings",
    ),
    "downtime": FeedLoad(
        loads.screened_incidents,
        loads.append_incidents,
        "log_incident_rejects",
        "append_incidents",
    ),
}
STEPS = tuple(
    step for load in FEED_LOADS.values() for step in (load.log_step, load.load_step)
)

# Progress key for the high-water mark of loaded data in each feed's staging table.
LOADED_POSITIONS_KEY = "loaded_staging"


def run_etl(
    spark: SparkSession,
    location: str,
    run_id: str | None = None,
    now: datetime | None = None,
    stop_after: str | None = None,
) -> Warehouse:
    """Load all staged readings, then all staged incidents, into the warehouse at ``location``. KPIs are not refreshed.

    Each of the `STEPS` commits atomically with its checkpoint. After a crash or ``stop_after``, repeating the call
    resumes from the last checkpoint, using the rows that were staged when the run began.
    Calling with the ``run_id`` of a finished run is a no-op. Once a run has finished, a call with no id or a new
    id starts a new run and reloads all of staging.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
    warehouse = Warehouse(spark, location)
    now = resolve_run_time(now)
    if run_id and warehouse.progress(f"finished_run/{run_id}"):
        logger.info("Run %s has already finished", run_id)
        return warehouse
    run = warehouse.progress(OPEN_RUN_KEY) or {
        "id": run_id,
        "staged": _staging_positions(warehouse),
        "done": [],
    }
    if run["id"] != run_id:
        raise UnfinishedRunError(run["id"])
    for feed, load in FEED_LOADS.items():
        if load.load_step in run["done"]:
            continue
        staged = warehouse.read_written(FEEDS[feed], 0, run["staged"][feed])
        rejects_only = stop_after == load.log_step
        with load.screen(warehouse, staged, rejects_only) as validation_result:
            steps = {
                load.log_step: partial(
                    loads.record_rejects, warehouse, validation_result, now
                ),
                load.load_step: partial(
                    load.load, warehouse, validation_result.accepted
                ),
            }
            for step, step_fn in steps.items():
                _run_step_once(warehouse, run, step, step_fn)
                if step == stop_after:
                    return warehouse
    _finish_run(warehouse, run)
    return warehouse


def _run_step_once(
    warehouse: Warehouse, run: dict, step: str, step_fn: Callable[[], object]
) -> None:
    if step not in run["done"]:
        logger.info("Starting step %s", step)
        with warehouse.transaction():
            step_fn()
            run["done"].append(step)
            warehouse.record_progress(OPEN_RUN_KEY, run)


def _finish_run(warehouse: Warehouse, run: dict) -> None:
    with warehouse.transaction():
        warehouse.record_progress(OPEN_RUN_KEY, None)
        warehouse.record_progress(LOADED_POSITIONS_KEY, run["staged"])
        if run["id"]:
            warehouse.record_progress(f"finished_run/{run['id']}", True)


def _staging_positions(warehouse: Warehouse) -> dict[str, int]:
    return {feed: warehouse.position(table) for feed, table in FEEDS.items()}


def _loaded_positions(warehouse: Warehouse) -> dict[str, int]:
    """Return each feed's staging high-water mark from finished runs. Raises if a run is unfinished."""
    require_no_open_run(warehouse)
    return warehouse.progress(LOADED_POSITIONS_KEY, dict.fromkeys(FEEDS, 0))


def load_new_rows(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Incrementally load unprocessed staged rows and refresh the KPIs for the affected dates.

    Progress is tracked by staging write position, not by ``load_id`` or ``load_dtm``, so rows may arrive
    out of order and old staging files are never opened. The run is atomic.
    """
    with warehouse.transaction():
        loaded_positions = _loaded_positions(warehouse)
        latest_positions = _staging_positions(warehouse)
        if all(latest_positions[feed] <= loaded_positions[feed] for feed in FEEDS):
            logger.info("Nothing new has been staged")
            return
        new_rows = {
            feed: warehouse.read_written(table, loaded_positions[feed])
            for feed, table in FEEDS.items()
        }
        load_and_refresh(warehouse, new_rows["production"], new_rows["downtime"], now)
        warehouse.record_progress(LOADED_POSITIONS_KEY, latest_positions)


def load_and_refresh(
    warehouse: Warehouse,
    readings: DataFrame,
    incidents: DataFrame,
    now: datetime | None = None,
) -> None:
    """Load a batch of raw readings and incidents and refresh the KPIs for the affected dates, in one transaction."""
    now = resolve_run_time(now)
    with warehouse.transaction():
        reading_days = loads.load_production(warehouse, readings, now, keep_newer=True)
        start_position = warehouse.position(FACT_DOWNTIME)
        loads.load_downtime(warehouse, incidents, now)
        incident_days = distinct_periods(
            warehouse.read_written(FACT_DOWNTIME, start_position),
            to_date_key("start_dt"),
        )
        refresh_kpi_days(warehouse, {*reading_days, *incident_days}, now)


def add_calendar_days(
    warehouse: Warehouse,
    date_range: tuple[date, date] | None = None,
    now: datetime | None = None,
) -> list[int]:
    """Add a date range to the calendar (default: the dates staging needs) and load its pending readings.

    `load_new_rows` and the streams never reprocess a row, so readings rejected for a missing date would otherwise never
    load. They are backfilled here from ``waiting_readings``, and their KPIs computed, in the transaction that adds
    their dates. Unprocessed staged rows are left for the next run. Returns the date keys that received readings.
    """
    with warehouse.transaction():
        require_no_open_run(warehouse)
        if date_range:
            fill_calendar(warehouse, *date_range)
        else:
            extend_calendar(warehouse)
        date_keys = _load_pending_readings(warehouse)
        refresh_kpi_days(warehouse, date_keys, now)
    return date_keys


def _load_pending_readings(warehouse: Warehouse) -> list[int]:
    # Small enough to broadcast: at most one row per calendar day.
    calendar_keys = F.broadcast(warehouse.read(DIM_DATE).select("date_key"))
    months = distinct_periods(
        warehouse.read(PENDING_READINGS).join(calendar_keys, "date_key", "left_semi"),
        "month_key",
    )
    if not months:
        return []
    pending = warehouse.read(PENDING_READINGS, months)
    warehouse.replace_partitions(
        PENDING_READINGS, pending.join(calendar_keys, "date_key", "left_anti"), months
    )
    return loads.upsert_readings(
        warehouse, pending.join(calendar_keys, "date_key", "left_semi"), keep_newer=True
    )


def load_whole_warehouse(
    spark: SparkSession, location: str, now: datetime | None = None
) -> Warehouse:
    """Load all four staging tables of the warehouse at ``location``, dimensions first, and rebuild the KPIs.

    This order lets readings and incidents join to the latest assets and names, and to a calendar covering their dates.
    Dimensions are updated in one transaction. If the fact load is interrupted, the next call resumes it.
    """
    warehouse = Warehouse(spark, location)
    now = resolve_run_time(now)
    if not warehouse.progress(OPEN_RUN_KEY):
        with warehouse.transaction():
            load_dim_field(warehouse, warehouse.read(STG_FIELD), now)
            load_dim_asset(warehouse, warehouse.read(STG_ASSET), now)
            add_calendar_days(warehouse, now=now)
    warehouse = run_etl(spark, location, now=now)
    rebuild_kpi_daily(warehouse, now)
    return warehouse


def feeds_to_report(
    warehouse: Warehouse, feed_dirs: Mapping[str, str], now: datetime | None = None
) -> DataFrame:
    """Stage and load the feed files, refresh the KPIs, and return the daily KPI report."""
    now = resolve_run_time(now)
    with warehouse.transaction():
        stage_files(warehouse, feed_dirs, now)
        load_new_rows(warehouse, now)
    return kpi_report(kpi_view(warehouse))
