"""The three reporting views, which join the fact tables to their dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import exact_sum
from gaugebook.functions.times import event_date
from gaugebook.schema import VOLUMES

KPI_VIEW = "vw_kpi_daily"
DOWNTIME_VIEW = "vw_downtime_reason_daily"
PRODUCTION_VIEW = "vw_production_hourly"


def join_dimensions(
    facts: DataFrame,
    calendar: DataFrame,
    assets: DataFrame,
    fields: DataFrame | None = None,
) -> DataFrame:
    """Add ``full_date``, the asset columns and, optionally, the field columns. Unmatched rows are dropped.

    Fields are joined to assets first, so the facts are shuffled at most once. Only the calendar (one row per
    day) is guaranteed to be small enough to broadcast; Spark picks the other join strategies by size.
    """
    asset_details = assets if fields is None else assets.join(fields, "field_id")
    return facts.join(asset_details, "asset_id").join(
        F.broadcast(calendar.select("date_key", "full_date")), "date_key"
    )


def vw_kpi_daily(
    kpis: DataFrame,
    calendar: DataFrame,
    assets: DataFrame,
    fields: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return the daily KPIs with their date, asset, field and operator."""
    return join_dimensions(kpis, calendar, assets, fields).select(
        "full_date",
        *extra_columns,
        "asset_name",
        "asset_type",
        "field_name",
        "operator_name",
        *(f"{volume}_day" for volume in VOLUMES),
        "downtime_hours",
        "uptime_pct",
    )


def downtime_with_asset_names(
    incidents: DataFrame, assets: DataFrame, *group_columns: str
) -> DataFrame:
    """Sum downtime hours by asset and ``group_columns``, and add the asset name. Unknown assets are dropped.

    Incidents are aggregated before the join to keep its input small.
    """
    return (
        incidents.withColumn("event_date", event_date("start_dt"))
        .groupBy("asset_id", *group_columns)
        .agg(F.sum("duration_hours").alias("downtime_hours"))
        .join(assets.select("asset_id", "asset_name"), "asset_id")
    )


def vw_downtime_reason_daily(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Sum downtime hours by start date, asset and unnormalized reason, including days without readings."""
    return (
        downtime_with_asset_names(
            incidents, assets, "event_date", "reason_code", "reason_desc"
        )
        .groupBy("event_date", "asset_name", "reason_code", "reason_desc")
        .agg(exact_sum("downtime_hours").alias("downtime_hours"))
    )


def vw_production_hourly(
    readings: DataFrame, calendar: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return each reading with its date, asset name and asset type."""
    return join_dimensions(readings, calendar, assets).select(
        "prod_dt", "full_date", "asset_name", "asset_type", *VOLUMES, "source_system"
    )


def kpi_report(kpi_view: DataFrame) -> DataFrame:
    """Sort the KPI view by date and asset name."""
    return kpi_view.orderBy("full_date", "asset_name")
