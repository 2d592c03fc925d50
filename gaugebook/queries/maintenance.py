"""Warehouse setup and maintenance queries. Each runs a job on a scratch copy and returns results from its output."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.numbers import exact_sum, sum_or_zero
from gaugebook.jobs import asset_merge, dimensions, etl, kpi, maintenance, tables
from gaugebook.plans.monitoring import profile_columns
from gaugebook.queries import sql_parts as sql
from gaugebook.queries.loads import LOAD_TABLES
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    FEEDS,
    FEED_LINES,
    KPI_DAILY,
    MART_TABLES,
    MERGED_ASSETS,
    STG_ASSET,
    STG_FIELD,
    STG_PRODUCTION,
    VOLUMES,
)
from gaugebook.sources.dataset import read_mart, read_table, create_scratch_warehouse
from gaugebook.sources.landing import land_feed_lines
from gaugebook.sources.scratch import new_scratch_path


def create_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Import the dataset into a warehouse with an empty KPI table and return a profile of every column."""
    location = location or new_scratch_path(spark, "warehouse")
    warehouse = tables.create_warehouse(spark, location, read_mart(spark, data_dir))
    return profile_columns({table.name: warehouse.read(table) for table in MART_TABLES})


_EMPTY_KPIS_CTE = f"WITH kpi_daily_asset AS (SELECT *, NULL AS refresh_dtm FROM {sql.kpis()} WHERE false)\n"

COLUMN_PROFILE_SQL = _EMPTY_KPIS_CTE + "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS column_position,
        count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table.name}"""
    for table in MART_TABLES
    for position, name in enumerate(table.names, 1)
)


def load_dim_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged field records, quarantine invalid ones, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_FIELD)
    dimensions.load_dim_field(warehouse, read_table(spark, data_dir, STG_FIELD))
    return warehouse.read(DIM_FIELD)


LOADED_FIELDS_SQL = """
WITH winners AS (
    SELECT * EXCLUDE (load_id, load_dtm) FROM stg_field
    WHERE field_id IS NOT NULL AND length(field_name) <= 100
        AND (length(basin) > 120 OR length(province) > 10 OR length(operator_name) > 120) IS NOT TRUE
    QUALIFY load_id = max(load_id) OVER (PARTITION BY field_id))
FROM winners UNION ALL FROM dim_field ANTI JOIN winners USING (field_id)"""


def load_dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged asset records with unique names, quarantine the rest, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_ASSET, DIM_FIELD)
    dimensions.load_dim_asset(warehouse, read_table(spark, data_dir, STG_ASSET))
    return warehouse.read(DIM_ASSET)


LOADED_ASSETS_SQL = f"""
WITH winners AS {sql.ACCEPTED_ASSET_RECORDS}
FROM winners UNION ALL FROM dim_asset ANTI JOIN winners USING (asset_id)"""


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover the staged readings and return the inserted dates."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_DATE, DIM_ASSET, STG_PRODUCTION
    )
    start_position = warehouse.position(DIM_DATE)
    dimensions.extend_calendar(warehouse)
    return warehouse.read_written(DIM_DATE, start_position)


MISSING_DAYS_SQL = f"""
WITH needed AS (
    SELECT CAST(full_date AS TIMESTAMP) AS moment FROM dim_date
    UNION SELECT date_trunc('day', prod_dt) FROM {sql.validated_readings()} WHERE outcome = 'MISSING_DIM_DATE'),
days AS (SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 DAY)) AS moment FROM needed)
FROM (
    SELECT {sql.date_key("moment")} AS date_key, CAST(moment AS DATE) AS full_date,
        CAST(year(moment) AS SMALLINT) AS year_num, CAST(month(moment) AS TINYINT) AS month_num,
        CAST(day(moment) AS TINYINT) AS day_num, strftime(moment, '%a') AS day_name
    FROM days)
ANTI JOIN dim_date USING (date_key)"""


def cluster_production_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the production facts by date and asset, then aggregate the rewritten table per asset-day."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_PRODUCTION)
    maintenance.cluster_table(warehouse, FACT_PRODUCTION)
    return (
        warehouse.read(FACT_PRODUCTION)
        .groupBy("date_key", "asset_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("prod_dt").alias("first_dt"),
            F.max("prod_dt").alias("last_dt"),
            *(exact_sum(volume).alias(volume) for volume in VOLUMES),
        )
    )


READINGS_PER_ASSET_DAY_SQL = """
SELECT date_key, asset_id, count(*) AS readings, min(prod_dt) AS first_dt, max(prod_dt) AS last_dt,
    sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf, sum(water_bbl) AS water_bbl
FROM fact_production_hourly GROUP BY ALL"""


def cluster_downtime_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the downtime facts by asset and start time, then aggregate the rewritten table per asset."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_DOWNTIME)
    maintenance.cluster_table(warehouse, FACT_DOWNTIME)
    return (
        warehouse.read(FACT_DOWNTIME)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("incidents"),
            F.min("start_dt").alias("first_start"),
            F.max("start_dt").alias("last_start"),
            exact_sum("duration_hours").alias("downtime_hours"),
        )
    )


INCIDENTS_PER_ASSET_SQL = """
SELECT asset_id, count(*) AS incidents, min(start_dt) AS first_start, max(start_dt) AS last_start,
    sum(duration_hours) AS downtime_hours
FROM fact_downtime_events GROUP BY ALL"""


def replace_production_range(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2026, 1, 1),
    to_date: date = date(2026, 1, 5),
) -> DataFrame:
    """Overwrite a date range of readings from the archived feed files and return the production facts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, FACT_PRODUCTION, DIM_ASSET, DIM_DATE
    )
    landing_dirs = land_feed_lines(
        read_table(spark, data_dir, FEED_LINES),
        new_scratch_path(spark, "landing"),
        ["production"],
    )
    maintenance.replace_production_range(
        warehouse, landing_dirs["production"], from_date, to_date
    )
    return warehouse.read(FACT_PRODUCTION)


RESTATED_READINGS_SQL = f"""
FROM fact_production_hourly WHERE date_key NOT BETWEEN 20260101 AND 20260105
UNION ALL
SELECT * EXCLUDE (load_id) FROM {sql.latest_readings(sql.staged_lines("production"))}
WHERE date_key BETWEEN 20260101 AND 20260105"""


def replay_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected readings whose asset now exists in the dimension and return the recovered rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, ERROR_LOG, FACT_PRODUCTION, DIM_ASSET, DIM_DATE
    )
    return maintenance.replay_rejected_readings(warehouse)


RECOVERED_READINGS_SQL = f"""
WITH logged AS (
    SELECT err_id AS load_id, NULL AS source_system, unnest(regexp_extract(
        row_payload, '(?s)^asset_name=(.*?); prod_ts=(.*?); oil=(.*?); gas=(.*?); water=(.*)$',
        ['asset_name', 'prod_ts', 'oil_bbl', 'gas_mcf', 'water_bbl']))
    FROM etl_error_log WHERE process_name = 'sp_load_production_hourly' AND err_msg = 'Rejected row: UNKNOWN_ASSET')
SELECT asset_id, prod_dt, oil_bbl, gas_mcf, water_bbl, load_id AS err_id
FROM {sql.latest_readings("logged")} ANTI JOIN fact_production_hourly USING (asset_id, prod_dt)"""


def remove_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate downtime facts caused by reruns and return each distinct incident with its occurrence count."""
    return maintenance.remove_duplicate_incidents(
        create_scratch_warehouse(spark, data_dir, FACT_DOWNTIME)
    )


DEDUPLICATED_INCIDENTS_SQL = """
SELECT min(event_id) AS event_id, asset_id, start_dt, end_dt, duration_hours, reason_code, reason_desc, is_planned,
    count(*) AS copies
FROM fact_downtime_events GROUP BY ALL"""


def load_whole_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dimensions and both fact tables in one run and return the daily KPI report with asset IDs."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_FIELD, STG_ASSET, DIM_FIELD, *FEEDS.values(), *LOAD_TABLES
    )
    return kpi.kpi_view(etl.load_whole_warehouse(spark, warehouse.location), "asset_id")


def _override_table(table: str, rows: str, statement: str) -> str:
    """Wrap ``statement`` in a CTE that shadows ``table`` with the result of the ``rows`` query."""
    return f"WITH next_{table} AS MATERIALIZED ({rows}) FROM (WITH {table} AS (FROM next_{table}) FROM ({statement}))"


_FINAL_REPORT = f"FROM {sql.kpi_view(sql.kpis(sql.LOADED_READINGS, sql.LOADED_INCIDENTS), 'asset_id,')}"
_REPORT_WITH_FULL_CALENDAR = _override_table(
    "dim_date", f"FROM dim_date UNION ALL FROM ({MISSING_DAYS_SQL})", _FINAL_REPORT
)

REPORT_AFTER_ALL_LOADS_SQL = _override_table(
    "dim_field",
    LOADED_FIELDS_SQL,
    _override_table("dim_asset", LOADED_ASSETS_SQL, _REPORT_WITH_FULL_CALENDAR),
)


def merge_duplicate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged data, merge duplicate assets, and return fact counts and KPI totals per surviving asset."""
    warehouse = etl.run_etl(
        spark,
        create_scratch_warehouse(
            spark, data_dir, *FEEDS.values(), *LOAD_TABLES
        ).location,
    )
    kpi.rebuild_kpi_daily(warehouse)
    dropped_counts = asset_merge.merge_duplicate_assets(warehouse)
    lit_one = F.lit(1)
    metric_dfs = [
        warehouse.read(MERGED_ASSETS).select(
            F.col("survivor_id").alias("asset_id"), lit_one.alias("merged_assets")
        ),
        warehouse.read(FACT_PRODUCTION)
        .groupBy("asset_id")
        .agg(F.count("*").alias("readings")),
        warehouse.read(FACT_DOWNTIME)
        .groupBy("asset_id")
        .agg(F.count("*").alias("incidents")),
        warehouse.read(KPI_DAILY).withColumn("kpi_days", lit_one),
        warehouse.read(DIM_ASSET).select("asset_id", lit_one.alias("listed")),
    ]
    count_columns = (
        "listed",
        "merged_assets",
        "readings",
        "incidents",
        "dropped_readings",
        "dropped_incidents",
        "kpi_days",
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
            dropped_counts,
        )
        .groupBy("asset_id")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            *(sum_or_zero(f"{volume}_day").alias(volume) for volume in VOLUMES),
            sum_or_zero("downtime_hours").alias("downtime_hours"),
        )
        .filter(F.col("listed") > 0)
        .drop("listed")
    )


ASSETS_AFTER_MERGING_SQL = f"""
WITH sets AS (
    SELECT asset_id, min(asset_id) OVER (PARTITION BY {sql.name_key("asset_name")}) AS survivor FROM dim_asset),
passed_readings AS (
    SELECT * REPLACE (survivor AS asset_id), asset_id = min(asset_id) OVER (PARTITION BY survivor, prod_dt) AS stays
    FROM {sql.LOADED_READINGS} JOIN sets USING (asset_id)),
passed_incidents AS (
    SELECT * REPLACE (survivor AS asset_id), asset_id = min(asset_id) OVER (
        PARTITION BY survivor, start_dt, end_dt, duration_hours, reason_code, reason_desc, is_planned) AS stays
    FROM {sql.LOADED_INCIDENTS} JOIN sets USING (asset_id)),
tallies AS (
    SELECT survivor AS asset_id, 'asset' AS kind FROM sets
    UNION ALL BY NAME SELECT asset_id, 'reading' AS kind, stays FROM passed_readings
    UNION ALL BY NAME SELECT asset_id, 'incident' AS kind, stays FROM passed_incidents
    UNION ALL BY NAME FROM {sql.kpis("(FROM passed_readings WHERE stays)", "(FROM passed_incidents WHERE stays)")})
SELECT asset_id, count(*) FILTER (kind = 'asset') - 1 AS merged_assets,
    count(*) FILTER (kind = 'reading' AND stays) AS readings,
    count(*) FILTER (kind = 'incident' AND stays) AS incidents,
    count(*) FILTER (kind = 'reading' AND NOT stays) AS dropped_readings,
    count(*) FILTER (kind = 'incident' AND NOT stays) AS dropped_incidents, count(date_key) AS kpi_days,
    coalesce(sum(oil_bbl_day), 0) AS oil_bbl, coalesce(sum(gas_mcf_day), 0) AS gas_mcf,
    coalesce(sum(water_bbl_day), 0) AS water_bbl, coalesce(sum(downtime_hours), 0) AS downtime_hours
FROM tallies GROUP BY asset_id"""
