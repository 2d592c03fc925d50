"""Queries for daily KPIs, reporting views and dashboard metrics."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.numbers import exact_sum
from gaugebook.jobs import etl, kpi, loads, publishing
from gaugebook.operators.merge import union_all
from gaugebook.plans import corrections, dashboard, views
from gaugebook.plans.kpi import daily_kpis, daily_production, sort_kpis
from gaugebook.plans.validation import (
    downtime_fact_rows,
    production_fact_rows,
    filter_readings_by_date,
    validate_downtime,
    validate_production,
)
from gaugebook.queries import sql_parts as sql
from gaugebook.queries.loads import LOAD_TABLES
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    FEEDS,
    KPI_DAILY,
    STG_DOWNTIME,
    STG_PRODUCTION,
    TOTAL_TYPE,
    VOLUMES,
)
from gaugebook.sources.dataset import read_table, read_tables, create_scratch_warehouse
from gaugebook.sources.scratch import materialize, new_scratch_path

# An asset filter: a collection of exact names, or a DataFrame with an ``asset_name`` column.
AssetNames = DataFrame | Collection[str]


def rebuild_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the KPI table from the full history and return it sorted by date and asset."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME
    )
    kpi.rebuild_kpi_daily(warehouse)
    return sort_kpis(warehouse.read(KPI_DAILY).drop("refresh_dtm"))


KPI_LISTING_SQL = f"FROM {sql.kpis()} ORDER BY ALL"


def refresh_kpi_daily(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2026, 1, 1),
    to_date: date = date(2026, 1, 5),
) -> DataFrame:
    """Build the KPIs, load staged data, refresh only the given date range, and return the KPI table."""
    warehouse = create_scratch_warehouse(
        spark,
        data_dir,
        *FEEDS.values(),
        FACT_PRODUCTION,
        FACT_DOWNTIME,
        DIM_ASSET,
        DIM_DATE,
    )
    kpi.rebuild_kpi_daily(warehouse)
    loads.load_production(warehouse)
    loads.load_downtime(warehouse)
    kpi.refresh_kpi_daily(warehouse, from_date, to_date)
    return warehouse.read(KPI_DAILY).drop("refresh_dtm")


PARTLY_REFRESHED_KPIS_SQL = f"""
FROM {sql.kpis()} WHERE date_key NOT BETWEEN 20260101 AND 20260105
UNION ALL
FROM {sql.kpis(sql.LOADED_READINGS, sql.LOADED_INCIDENTS)} WHERE date_key BETWEEN 20260101 AND 20260105"""


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported KPI rows that loading staged data would change, so consumers can be notified."""
    readings, incidents = read_tables(spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME)
    assets, calendar = read_tables(spark, data_dir, DIM_ASSET, DIM_DATE)
    late_readings = filter_readings_by_date(
        read_table(spark, data_dir, STG_PRODUCTION), readings
    )
    new_readings = production_fact_rows(
        validate_production(late_readings, assets, calendar)
    )
    new_incidents = downtime_fact_rows(
        validate_downtime(read_table(spark, data_dir, STG_DOWNTIME), assets)
    )
    return corrections.kpi_restatements(
        readings, incidents, new_readings, new_incidents
    )


KPI_RESTATEMENTS_SQL = f"""
SELECT date_key, asset_id,
    CAST(later.oil_bbl_day - earlier.oil_bbl_day AS DECIMAL(15, 2)) AS oil_change,
    CAST(later.gas_mcf_day - earlier.gas_mcf_day AS DECIMAL(15, 2)) AS gas_change,
    CAST(later.water_bbl_day - earlier.water_bbl_day AS DECIMAL(15, 2)) AS water_change,
    CAST(later.downtime_hours - earlier.downtime_hours AS DECIMAL(11, 2)) AS downtime_change,
    earlier.uptime_pct AS uptime_before, later.uptime_pct AS uptime_after
FROM {sql.kpis()} earlier JOIN {sql.kpis(sql.LOADED_READINGS, sql.LOADED_INCIDENTS)} later USING (date_key, asset_id)
WHERE oil_change <> 0 OR gas_change <> 0 OR water_change <> 0 OR downtime_change <> 0"""


def _read_for_assets(
    spark: SparkSession, data_dir: str, names: AssetNames | None
) -> list[DataFrame]:
    """Read the readings, incidents and assets, filtered to the named assets unless ``names`` is None."""
    *facts, assets = read_tables(
        spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME, DIM_ASSET
    )
    if names is None:
        return [*facts, assets]
    assets = dashboard.filter_assets(assets, names)
    return [*dashboard.prefilter_facts_by_assets(facts, assets), assets]


def _names_or_active_wells(
    spark: SparkSession, data_dir: str, names: AssetNames | None
) -> AssetNames:
    is_active_well = (F.col("asset_type") == "WELL") & (F.col("status") == "ACTIVE")
    return (
        read_table(spark, data_dir, DIM_ASSET)
        .filter(is_active_well)
        .select("asset_name")
        if names is None
        else names
    )


def _kpi_view(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    readings, incidents, assets = _read_for_assets(spark, data_dir, names)
    calendar, fields = read_tables(spark, data_dir, DIM_DATE, DIM_FIELD)
    return views.vw_kpi_daily(daily_kpis(readings, incidents), calendar, assets, fields)


def _daily_oil_with_dimensions(
    spark: SparkSession, data_dir: str, readings: DataFrame, assets: DataFrame
) -> DataFrame:
    calendar, fields = read_tables(spark, data_dir, DIM_DATE, DIM_FIELD)
    volumes = daily_production(readings).withColumnRenamed("oil_bbl", "oil_bbl_day")
    return views.join_dimensions(volumes, calendar, assets, fields)


def _register_view(name: str, view: DataFrame) -> DataFrame:
    view.createOrReplaceTempView(name)
    return view


def kpi_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily production and uptime per asset, sorted by date and name, and register ``vw_kpi_daily``."""
    return views.kpi_report(_register_view(views.KPI_VIEW, _kpi_view(spark, data_dir)))


KPI_REPORT_SQL = f"FROM {sql.kpi_view(sql.kpis())} ORDER BY ALL"


def downtime_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime hours per day, asset and reason, and register ``vw_downtime_reason_daily``."""
    view = views.vw_downtime_reason_daily(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )
    return _register_view(views.DOWNTIME_VIEW, view)


DOWNTIME_PER_DAY_AND_REASON_SQL = """
SELECT start_dt::DATE AS event_date, asset_name, reason_code, reason_desc, sum(duration_hours) AS downtime_hours
FROM fact_downtime_events JOIN dim_asset USING (asset_id) GROUP BY ALL"""


def production_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings joined to the date and asset dimensions, and register ``vw_production_hourly``."""
    view = views.vw_production_hourly(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_DATE, DIM_ASSET)
    )
    return _register_view(views.PRODUCTION_VIEW, view)


PRODUCTION_VIEW_SQL = """
SELECT prod_dt, full_date, asset_name, asset_type, oil_bbl, gas_mcf, water_bbl, source_system
FROM fact_production_hourly JOIN dim_asset USING (asset_id) JOIN dim_date USING (date_key)"""


def dashboard_totals(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return the dashboard's summary metrics: total oil, gas and water, and average uptime."""
    return dashboard.summary_metrics(_kpi_view(spark, data_dir, names))


_SUMMARY_AGGREGATES = f"""sum(oil_bbl_day) AS total_oil, sum(gas_mcf_day) AS total_gas, sum(water_bbl_day) AS total_water,
    {sql.divide_to_decimal("sum(uptime_pct) * 100", "nullif(count(*), 0)", 6)} AS average_uptime"""

SUMMARY_METRICS_SQL = f"SELECT {_SUMMARY_AGGREGATES} FROM {sql.kpi_view(sql.kpis())}"


def dashboard_asset_filter(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return summary metrics for each selected asset, plus a grand total. Defaults to all active wells."""
    return dashboard.summary_metrics_by_asset(
        _kpi_view(spark, data_dir, _names_or_active_wells(spark, data_dir, names))
    )


ACTIVE_WELL_METRICS_SQL = f"""
SELECT if(grouping(asset_name) = 1, 'ALL', 'ASSET') AS row_scope, asset_name, count(*) AS asset_days, {_SUMMARY_AGGREGATES}
FROM {sql.kpi_view(sql.kpis())}
WHERE asset_name IN (SELECT asset_name FROM dim_asset WHERE asset_type = 'WELL' AND status = 'ACTIVE')
GROUP BY ROLLUP (asset_name)"""


def daily_oil_trend(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return oil volume per day and asset for the dashboard's oil chart."""
    readings, _, assets = _read_for_assets(spark, data_dir, names)
    return dashboard.daily_oil_trend(
        _daily_oil_with_dimensions(spark, data_dir, readings, assets)
    )


DAILY_OIL_SQL = """
SELECT full_date, asset_name, sum(oil_bbl) AS oil_bbl
FROM fact_production_hourly
JOIN dim_date USING (date_key) JOIN dim_asset USING (asset_id) JOIN dim_field USING (field_id)
GROUP BY ALL"""


def downtime_by_reason(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return downtime hours per reason code for the dashboard's reason chart."""
    _, incidents, assets = _read_for_assets(spark, data_dir, names)
    return dashboard.downtime_by_reason(
        views.downtime_with_asset_names(incidents, assets, "reason_code")
    )


DOWNTIME_PER_REASON_SQL = """
SELECT reason_code, sum(duration_hours) AS downtime_hours
FROM fact_downtime_events JOIN dim_asset USING (asset_id) GROUP BY ALL"""


def daily_downtime_trend(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return downtime hours per start date and asset for the dashboard's downtime chart."""
    _, incidents, assets = _read_for_assets(spark, data_dir, names)
    return dashboard.daily_downtime_trend(
        views.downtime_with_asset_names(incidents, assets, "event_date")
    )


DAILY_DOWNTIME_SQL = """
SELECT start_dt::DATE AS event_date, asset_name, sum(duration_hours) AS downtime_hours
FROM fact_downtime_events JOIN dim_asset USING (asset_id) GROUP BY ALL"""


def dashboard_filtered_charts(
    spark: SparkSession, data_dir: str, names: AssetNames | None = None
) -> DataFrame:
    """Return the data for all three charts, filtered to the selected assets. Defaults to all active wells."""
    readings, incidents, assets = _read_for_assets(
        spark, data_dir, _names_or_active_wells(spark, data_dir, names)
    )
    downtime = views.downtime_with_asset_names(
        incidents, assets, "event_date", "reason_code"
    )
    return dashboard.build_chart_data(
        _daily_oil_with_dimensions(spark, data_dir, readings, assets), downtime
    )


ACTIVE_WELL_CHARTS_SQL = f"""
WITH chosen AS (
    FROM dim_asset SEMI JOIN (FROM dim_asset WHERE asset_type = 'WELL' AND status = 'ACTIVE') USING (asset_name))
FROM (
    WITH dim_asset AS (FROM chosen)
    SELECT 'daily_oil_trend' AS chart, full_date AS chart_date, asset_name, NULL AS reason_code, oil_bbl AS amount
    FROM ({DAILY_OIL_SQL})
    UNION ALL SELECT 'downtime_by_reason', NULL, NULL, * FROM ({DOWNTIME_PER_REASON_SQL})
    UNION ALL SELECT 'daily_downtime_trend', event_date, asset_name, NULL, downtime_hours
    FROM ({DAILY_DOWNTIME_SQL}))"""


def publish_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the three views before and after loading staged data, and return daily totals read back from each edition."""
    location = location or new_scratch_path(spark, "reports")
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_FIELD, *FEEDS.values(), *LOAD_TABLES
    )
    edition_totals = []
    for edition in (1, 2):
        warehouse = (
            etl.run_etl(spark, warehouse.location) if edition_totals else warehouse
        )
        kpi.rebuild_kpi_daily(warehouse)
        publishing.publish_reports(warehouse, location)
        view_names = views.KPI_VIEW, views.DOWNTIME_VIEW, views.PRODUCTION_VIEW
        totals = union_all(
            _daily_totals(name, publishing.read_published(spark, location, name))
            for name in view_names
        )
        edition_totals.append(
            materialize(totals.select(F.lit(edition).alias("edition"), "*"))
        )
    return union_all(edition_totals)


def _daily_totals(name: str, view: DataFrame) -> DataFrame:
    normalized = view.withColumnsRenamed(
        {"full_date": "report_date", "event_date": "report_date"}
        | {f"{volume}_day": volume for volume in VOLUMES}
    )
    sum_exprs = (
        (
            exact_sum(metric)
            if metric in normalized.columns
            else F.lit(None).cast(TOTAL_TYPE)
        ).alias(metric)
        for metric in (*VOLUMES, "downtime_hours")
    )
    grouped = normalized.groupBy(F.lit(name).alias("view_name"), "report_date")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("asset_name").alias("asset_names"),
        *sum_exprs,
    )


def _edition_sql(edition: int, readings: str, incidents: str) -> str:
    return f"""
SELECT {edition} AS edition, view_name, report_date, count(*) AS row_count, count(DISTINCT asset_name) AS asset_names,
    sum(oil) AS oil_bbl, sum(gas) AS gas_mcf, sum(water) AS water_bbl, sum(down) AS downtime_hours
FROM (
    SELECT 'vw_kpi_daily', full_date, asset_name, oil_bbl_day, gas_mcf_day, water_bbl_day, downtime_hours
    FROM {sql.kpi_view(sql.kpis(readings, incidents))}
    UNION ALL
    SELECT 'vw_downtime_reason_daily', start_dt::DATE, asset_name, NULL, NULL, NULL, sum(duration_hours)
    FROM {incidents} JOIN dim_asset USING (asset_id) GROUP BY start_dt::DATE, asset_name, reason_code, reason_desc
    UNION ALL
    SELECT 'vw_production_hourly', full_date, asset_name, oil_bbl, gas_mcf, water_bbl, NULL
    FROM {readings} JOIN dim_asset USING (asset_id) JOIN dim_date USING (date_key)
) published(view_name, report_date, asset_name, oil, gas, water, down)
GROUP BY ALL"""


PUBLISHED_EDITIONS_SQL = f"""{_edition_sql(1, FACT_PRODUCTION.name, FACT_DOWNTIME.name)}
UNION ALL {_edition_sql(2, sql.LOADED_READINGS, sql.LOADED_INCIDENTS)}"""
