"""Keeping the stored KPI table and the reporting views up to date."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import date_to_key
from gaugebook.operators.constraints import conform_schema
from gaugebook.plans import views
from gaugebook.plans.kpi import (
    ASSET_DAY_KEY,
    daily_downtime,
    daily_kpis,
    daily_production,
    kpis_from_aggregates,
)
from gaugebook.schema import (
    DAILY_DOWNTIME,
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    KPI_DAILY,
    MART_TABLES,
    QUARANTINE_TABLES,
    AUXILIARY_TABLES,
)
from gaugebook.sources.warehouse import Warehouse

# The progress entry that lists the writes to the downtime facts which ``daily_downtime`` has summed.
DOWNTIME_PROGRESS_KEY = "summed_downtime"


def rebuild_kpi_daily(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Recompute the KPIs of all history."""
    with warehouse.transaction():
        kpis = daily_kpis(
            warehouse.read(FACT_PRODUCTION), warehouse.read(FACT_DOWNTIME)
        )
        warehouse.replace_all(KPI_DAILY, conform_schema(kpis, KPI_DAILY, now))


def refresh_kpi_daily(
    warehouse: Warehouse,
    from_date: date | None,
    to_date: date | None,
    now: datetime | None = None,
) -> None:
    """Recompute the KPIs of an inclusive date range. A reversed or open range holds no days and changes nothing."""
    if from_date is None or to_date is None:
        return
    with warehouse.transaction():
        stored_days = {
            *warehouse.partitions(FACT_PRODUCTION),
            *warehouse.partitions(KPI_DAILY),
        }
        days = [
            day
            for day in stored_days
            if date_to_key(from_date) <= day <= date_to_key(to_date)
        ]
        refresh_kpi_days(warehouse, days, now)


def refresh_kpi_days(
    warehouse: Warehouse, days: Collection[int], now: datetime | None = None
) -> None:
    """Recompute the KPIs of some date keys. A day without readings ends up empty; other days are not touched."""
    if not days:
        return
    with warehouse.transaction():
        kpis = kpis_from_aggregates(
            daily_production(warehouse.read(FACT_PRODUCTION, days)),
            get_daily_downtime(warehouse, days),
        )
        warehouse.replace_partitions(
            KPI_DAILY, conform_schema(kpis, KPI_DAILY, now), days
        )


def get_daily_downtime(warehouse: Warehouse, days: Collection[int]) -> DataFrame:
    """The ``downtime_hours`` of each asset on some date keys, read from those days' files alone.

    The facts are arranged by asset, so all of them would have to be scanned for a single day. Their sums are therefore
    kept by day in ``daily_downtime``. Incidents that were written since it was last asked for are added first, and it
    is summed afresh only if stored incidents have been replaced.
    """
    with warehouse.transaction():
        summed, stored = warehouse.progress(
            DOWNTIME_PROGRESS_KEY, []
        ), warehouse.writes(FACT_DOWNTIME)
        if not set(summed) <= set(stored):
            warehouse.clear(DAILY_DOWNTIME)
            summed = []
        if summed != stored:
            sums = daily_downtime(
                warehouse.read_written(FACT_DOWNTIME, max(summed, default=0))
            )
            warehouse.append(DAILY_DOWNTIME, conform_schema(sums, DAILY_DOWNTIME))
        warehouse.record_progress(DOWNTIME_PROGRESS_KEY, stored)
    return (
        warehouse.read(DAILY_DOWNTIME, days)
        .groupBy(*ASSET_DAY_KEY)
        .agg(F.sum("downtime_hours").alias("downtime_hours"))
    )


def kpi_view(warehouse: Warehouse, *further_columns: str) -> DataFrame:
    """The stored KPIs with their date, asset, field and operator."""
    return views.vw_kpi_daily(
        *map(warehouse.read, (KPI_DAILY, DIM_DATE, DIM_ASSET, DIM_FIELD)),
        *further_columns
    )


def reporting_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The three reporting views by name, as they are at this moment."""
    readings, incidents, calendar, assets = map(
        warehouse.read, (FACT_PRODUCTION, FACT_DOWNTIME, DIM_DATE, DIM_ASSET)
    )
    return {
        views.KPI_VIEW: kpi_view(warehouse),
        views.DOWNTIME_VIEW: views.vw_downtime_reason_daily(incidents, assets),
        views.PRODUCTION_VIEW: views.vw_production_hourly(readings, calendar, assets),
    }


def register_views(warehouse: Warehouse) -> None:
    """Offer the tables and the `reporting_views` to SQL in this session."""
    for table in (*MART_TABLES, *QUARANTINE_TABLES, *AUXILIARY_TABLES):
        warehouse.read(table).createOrReplaceTempView(table.name)
    for name, view in reporting_views(warehouse).items():
        view.createOrReplaceTempView(name)
