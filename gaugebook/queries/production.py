"""Production queries: time series, meter fault detection and portfolio reporting."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.jobs.dimensions import load_dim_asset
from gaugebook.plans import allocation, meters, portfolio, series, sketches
from gaugebook.plans.corrections import preview_readings_upsert
from gaugebook.plans.validation import production_fact_rows, validate_production
from gaugebook.queries import sql_parts as sql
from gaugebook.schema import (
    ASSET_VERSIONS,
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    FACT_PRODUCTION,
    STG_ASSET,
    STG_PRODUCTION,
    VOLUMES,
)
from gaugebook.sources.dataset import read_table, read_tables, create_scratch_warehouse


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between readings that are much longer than the asset's median reporting interval."""
    return meters.find_reading_gaps(read_table(spark, data_dir, FACT_PRODUCTION))


READING_GAPS_SQL = """
WITH steps AS (
    SELECT asset_id, lag(prod_dt) OVER (PARTITION BY asset_id ORDER BY prod_dt) AS gap_start, prod_dt AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM fact_production_hourly)
SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY asset_id) AS usual_seconds
FROM steps QUALIFY gap_seconds > 3600 AND 2 * gap_seconds > 3 * usual_seconds"""


def incomplete_reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset-days below 90% of the asset's median reading count, where KPI volumes are likely understated."""
    return meters.find_incomplete_reporting_days(
        read_table(spark, data_dir, FACT_PRODUCTION)
    )


INCOMPLETE_DAYS_SQL = """
SELECT *, readings / usual_readings AS completeness
FROM (
    SELECT *, quantile_disc(readings, 0.5) OVER (PARTITION BY asset_id) AS usual_readings
    FROM (SELECT asset_id, prod_dt::DATE AS prod_date, count(*) AS readings FROM fact_production_hourly GROUP BY ALL))
WHERE 10 * readings < 9 * usual_readings"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with identical non-zero volumes."""
    return meters.find_stuck_meter_runs(read_table(spark, data_dir, FACT_PRODUCTION))


STUCK_RUNS_SQL = """
SELECT asset_id, min(prod_dt) AS run_start, max(prod_dt) AS run_end, count(*) AS readings, oil_bbl, gas_mcf, water_bbl
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY prod_dt)
        - row_number() OVER (PARTITION BY asset_id, oil_bbl, gas_mcf, water_bbl ORDER BY prod_dt) AS others_before
    FROM fact_production_hourly)
WHERE oil_bbl <> 0 OR gas_mcf <> 0 OR water_bbl <> 0
GROUP BY asset_id, oil_bbl, gas_mcf, water_bbl, others_before HAVING readings >= 6"""


def production_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each asset's median volume, such as meter spikes that pass validation."""
    return meters.find_production_anomalies(
        read_table(spark, data_dir, FACT_PRODUCTION)
    )


_PRODUCT_VOLUMES = """(
    SELECT asset_id, prod_dt,
        unnest(['oil', 'gas', 'water']) AS product, unnest([oil_bbl, gas_mcf, water_bbl]) AS volume
    FROM fact_production_hourly)"""

ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT *, quantile_disc(volume, 0.5) OVER (PARTITION BY asset_id, product) AS median_volume
    FROM {_PRODUCT_VOLUMES} WHERE volume > 0)
SELECT *, CAST(
    quantile_disc(abs(volume - median_volume), 0.5) OVER (PARTITION BY asset_id, product) AS DECIMAL(12, 2)
) AS median_deviation
FROM centred QUALIFY median_deviation > 0 AND abs(volume - median_volume) > 6 * median_deviation"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's readings from any reporting interval to hourly, preserving total volumes."""
    return series.resample_hourly(read_table(spark, data_dir, FACT_PRODUCTION))


HOURLY_GRID_SQL = f"""
WITH reported AS (
    SELECT asset_id, date_trunc('hour', prod_dt) AS reported_hour, count(*) AS sent,
        sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf, sum(water_bbl) AS water_bbl
    FROM fact_production_hourly GROUP BY ALL),
grid AS (
    SELECT asset_id, unnest(generate_series(min(reported_hour), max(reported_hour), INTERVAL 1 HOUR)) AS hour_start
    FROM reported GROUP BY asset_id)
SELECT grid.asset_id, hour_start, if(hour_start = reported_hour, sent, 0) AS readings,
    {", ".join(f"{name}::DOUBLE / count(*) OVER sharing AS {name}" for name in VOLUMES)}
FROM grid ASOF JOIN reported ON grid.asset_id = reported.asset_id AND hour_start <= reported_hour
WINDOW sharing AS (PARTITION BY grid.asset_id, reported_hour)"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily series per asset, linearly interpolating days without readings."""
    return series.fill_missing_days(read_table(spark, data_dir, FACT_PRODUCTION))


FILLED_DAYS_SQL = f"""
WITH days AS {sql.DAILY_VOLUMES},
grid AS (
    SELECT asset_id, unnest(generate_series(min(prod_date), max(prod_date), INTERVAL 1 DAY))::DATE AS prod_date
    FROM days GROUP BY asset_id),
placed AS (
    SELECT grid.*, earlier, later,
        (grid.prod_date - earlier.prod_date) / greatest(later.prod_date - earlier.prod_date, 1) AS progress
    FROM grid
    ASOF JOIN days earlier ON grid.asset_id = earlier.asset_id AND grid.prod_date >= earlier.prod_date
    ASOF JOIN days later ON grid.asset_id = later.asset_id AND grid.prod_date <= later.prod_date)
SELECT asset_id, prod_date,
    {", ".join(f"earlier.{name} * (1 - progress) + later.{name} * progress AS {name}" for name in VOLUMES)},
    progress > 0 AS is_estimated
FROM placed"""


def rolling_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily oil per asset with its seven-day rolling average, day-over-day change and cumulative total."""
    return series.rolling_production(read_table(spark, data_dir, FACT_PRODUCTION))


ROLLING_OIL_SQL = f"""
SELECT asset_id, prod_date, oil_bbl,
    avg(oil_bbl) OVER (history RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS oil_avg_7d,
    oil_bbl - sum(oil_bbl) OVER (history RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS oil_change,
    sum(oil_bbl) OVER history AS oil_cumulative
FROM {sql.DAILY_VOLUMES} WINDOW history AS (PARTITION BY asset_id ORDER BY prod_date)"""


def monthly_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly volumes by field, with subtotals per operator and a total per month."""
    return portfolio.monthly_production_rollup(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET, DIM_FIELD)
    )


MONTHLY_ROLLUP_SQL = """
SELECT date_trunc('month', prod_dt)::DATE AS month_start,
    CASE grouping(operator_name, field_id) WHEN 0 THEN 'FIELD' WHEN 1 THEN 'OPERATOR' ELSE 'ALL' END AS row_scope,
    operator_name, field_id, count(DISTINCT asset_id) AS assets,
    sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf, sum(water_bbl) AS water_bbl
FROM fact_production_hourly JOIN dim_asset USING (asset_id) JOIN dim_field USING (field_id)
GROUP BY month_start, ROLLUP (operator_name, field_id)"""

_WELL_MONTHS = """(
    SELECT asset_id, field_id, date_trunc('month', prod_dt)::DATE AS month_start,
        sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf, sum(water_bbl) AS water_bbl
    FROM fact_production_hourly JOIN dim_asset USING (asset_id) WHERE asset_type = 'WELL' GROUP BY ALL)"""


def top_wells_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three wells by oil volume for each field and month."""
    return portfolio.top_wells_by_field(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


TOP_WELLS_SQL = f"""
SELECT month_start, field_id, row_number() OVER (peers ORDER BY oil_bbl DESC, asset_id)::INTEGER AS well_rank,
    asset_id, oil_bbl, oil_bbl::DOUBLE / sum(oil_bbl) OVER peers AS field_share
FROM {_WELL_MONTHS} WHERE oil_bbl > 0
WINDOW peers AS (PARTITION BY month_start, field_id) QUALIFY well_rank <= 3"""


def well_fluid_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly water cut and gas-oil ratio per well. A rising water cut is the first sign of an ageing well."""
    return portfolio.well_fluid_ratios(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


FLUID_RATIOS_SQL = f"""
WITH ratios AS (
    SELECT asset_id, month_start, water_bbl::DOUBLE / nullif(oil_bbl + water_bbl, 0) AS water_cut,
        gas_mcf::DOUBLE / nullif(oil_bbl, 0) AS gas_oil_ratio
    FROM {_WELL_MONTHS})
SELECT ratios.*, earlier.water_cut AS previous_water_cut
FROM ratios LEFT JOIN ratios earlier
ON ratios.asset_id = earlier.asset_id AND ratios.month_start = earlier.month_start + INTERVAL 1 MONTH"""


def well_type_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low, median and high daily oil rates by basin and well age, to benchmark existing and planned wells."""
    return portfolio.well_type_curves(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET, DIM_FIELD)
    )


TYPE_CURVES_SQL = f"""
WITH rates AS (
    SELECT asset_id, basin,
        year(prod_date) - year(start_date) - (strftime(prod_date, '%m%d') < strftime(start_date, '%m%d'))::INTEGER
            AS years_in_service,
        {sql.divide_to_decimal("sum(oil_bbl) * 100", "count(*)", 38)} AS rate
    FROM {sql.DAILY_VOLUMES} JOIN dim_asset USING (asset_id) JOIN dim_field USING (field_id)
    WHERE asset_type = 'WELL' AND oil_bbl > 0 AND prod_date >= start_date GROUP BY ALL)
SELECT basin, years_in_service, count(*) AS wells,
    list(rate ORDER BY rate)[(count(*) + 9) // 10] AS low_oil_bbl,
    list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_oil_bbl,
    list(rate ORDER BY rate)[(9 * count(*) + 9) // 10] AS high_oil_bbl
FROM rates GROUP BY basin, years_in_service"""


def weekly_oil_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each field's week-over-week oil change by assets whose output started, stopped, rose or fell."""
    return portfolio.weekly_oil_bridge(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


OIL_BRIDGE_SQL = """
WITH weeks AS (
    SELECT asset_id, date_trunc('week', prod_dt)::DATE AS week_start, sum(oil_bbl) AS total
    FROM fact_production_hourly GROUP BY ALL),
pairs AS (
    SELECT asset_id, week_start, coalesce(weeks.total, 0) AS oil, coalesce(earlier.total, 0) AS previous
    FROM weeks FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) earlier
    USING (asset_id, week_start))
SELECT field_id, week_start, sum(previous) AS previous_oil_bbl,
    sum(if(previous = 0, oil, 0)) AS started_bbl, sum(if(oil = 0, previous, 0)) AS stopped_bbl,
    sum(if(0 IN (oil, previous), 0, greatest(oil - previous, 0))) AS gained_bbl,
    sum(if(0 IN (oil, previous), 0, greatest(previous - oil, 0))) AS lost_bbl, sum(oil) AS oil_bbl
FROM pairs JOIN dim_asset USING (asset_id)
WHERE week_start - 7 >= (SELECT min(prod_dt)::DATE FROM fact_production_hourly)
    AND week_start + 6 <= (SELECT max(prod_dt)::DATE FROM fact_production_hourly)
GROUP BY ALL"""


def allocate_facility_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each field's daily facility volumes pro rata to its wells, so the rows sum to the received volume."""
    return allocation.allocate_facility_volumes(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


ALLOCATED_VOLUMES_SQL = f"""
WITH metered AS (
    SELECT field_id, prod_date, unnest(['oil', 'gas', 'water']) AS product, asset_id, asset_type,
        (unnest([oil_bbl, gas_mcf, water_bbl]) * 100)::HUGEINT AS units
    FROM {sql.DAILY_VOLUMES} JOIN dim_asset USING (asset_id)),
placed AS (
    SELECT *, sum(units) FILTER (asset_type = 'FACILITY') OVER network AS received,
        sum(units) FILTER (asset_type = 'WELL') OVER network AS fed,
        sum(units) FILTER (asset_type = 'WELL') OVER (network ORDER BY asset_id) AS so_far
    FROM metered WHERE units > 0 WINDOW network AS (PARTITION BY field_id, prod_date, product))
SELECT field_id, prod_date, product, asset_id, (units::DECIMAL(18, 0) * 0.01)::DECIMAL(38, 2) AS metered_volume,
    ((so_far * received // fed - (so_far - units) * received // fed)::DECIMAL(18, 0) * 0.01)::DECIMAL(38, 2)
        AS allocated_volume,
    received / fed AS allocation_factor,
    if(allocation_factor BETWEEN 0.8 AND 1.25, 'ALLOCATED', 'IMPLAUSIBLE_FACTOR') AS status
FROM placed WHERE asset_type = 'WELL' AND received > 0
UNION ALL
SELECT DISTINCT field_id, prod_date, product, NULL, NULL, received::DECIMAL(18, 0) * 0.01, NULL, 'UNALLOCATED'
FROM placed WHERE received > 0 AND fed IS NULL"""


def volumes_by_field_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the asset records, then aggregate stored and staged daily volumes by point-in-time field and status."""
    validated = validate_production(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    )
    readings = preview_readings_upsert(
        read_table(spark, data_dir, FACT_PRODUCTION), production_fact_rows(validated)
    )
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_ASSET, DIM_FIELD)
    load_dim_asset(warehouse, read_table(spark, data_dir, STG_ASSET))
    return allocation.point_in_time_field_volumes(
        readings, warehouse.read(DIM_ASSET), warehouse.read(ASSET_VERSIONS)
    )


POINT_IN_TIME_VOLUMES_SQL = f"""
WITH days AS (
    SELECT asset_id, prod_dt::DATE AS prod_date, sum(oil_bbl) AS oil, sum(gas_mcf) AS gas, sum(water_bbl) AS water
    FROM {sql.LOADED_READINGS} GROUP BY ALL),
records AS (FROM {sql.VALID_ASSET_RECORDS} SEMI JOIN {sql.ACCEPTED_ASSET_RECORDS} USING (asset_id)),
opening AS (
    SELECT asset_id, field_id, status FROM dim_asset
    UNION ALL
    SELECT asset_id, arg_min(field_id, load_id), arg_min(status, load_id)
    FROM records ANTI JOIN dim_asset USING (asset_id) GROUP BY asset_id),
booked AS (
    SELECT days.*, coalesce(records.field_id, listed.field_id) AS field_id,
        coalesce(records.status, listed.status) AS status
    FROM days LEFT JOIN opening listed ON listed.asset_id = days.asset_id
    LEFT JOIN records ON records.asset_id = days.asset_id AND load_dtm::DATE <= prod_date
    QUALIFY row_number() OVER (PARTITION BY days.asset_id, prod_date ORDER BY load_id DESC) = 1)
SELECT prod_date, field_id, status, count(*) AS assets,
    sum(oil) AS oil_bbl, sum(gas) AS gas_mcf, sum(water) AS water_bbl
FROM booked GROUP BY ALL"""


def asset_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active assets that have stopped producing and inactive assets that are still producing."""
    return portfolio.find_asset_status_mismatches(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


STATUS_MISMATCHES_SQL = f"""
SELECT asset_id, asset_name, if(status = 'ACTIVE', 'ACTIVE_BUT_IDLE', 'INACTIVE_BUT_PRODUCING') AS finding,
    (SELECT max(prod_dt) FROM fact_production_hourly own WHERE own.asset_id = dim_asset.asset_id AND {sql.PRODUCTIVE})
        AS last_productive_dt
FROM dim_asset
WHERE status = if(asset_id IN (
    SELECT asset_id FROM fact_production_hourly
    WHERE {sql.PRODUCTIVE} AND prod_dt >= (SELECT max(prod_dt)::DATE - 6 FROM fact_production_hourly)
), 'INACTIVE', 'ACTIVE')"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reading volumes per asset type and month, for setting validation thresholds."""
    return sketches.approx_volume_quantiles(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


SORTED_VOLUMES_SQL = f"""
SELECT asset_type, date_trunc('month', prod_dt)::DATE AS month_start, product, list(volume ORDER BY volume) AS volumes
FROM {_PRODUCT_VOLUMES} JOIN dim_asset USING (asset_id) GROUP BY ALL"""


def approx_producing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily cardinality sketches and use them to estimate distinct producing assets per day, week and month."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    daily_sketches = sketches.daily_asset_sketches(
        read_table(spark, data_dir, FACT_PRODUCTION)
    )
    warehouse.replace_all(sketches.DAILY_ASSET_SKETCHES, daily_sketches)
    return sketches.approx_producing_assets(
        warehouse.read(sketches.DAILY_ASSET_SKETCHES)
    )


EXACT_PRODUCING_ASSETS_SQL = f"""
SELECT period_type, date_trunc(period_type, prod_dt)::DATE AS period_start,
    count(*) AS readings, count(DISTINCT asset_id) AS producing_assets
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH']) AS period_type FROM fact_production_hourly WHERE {sql.PRODUCTIVE})
GROUP BY ALL"""
