"""Downtime queries: outages, their causes and their cost."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.plans import (
    co_failures,
    corrections,
    downtime_impact,
    outages,
    reliability,
)
from gaugebook.plans.validation import (
    passes_row_checks,
    validate_downtime,
    validate_production,
)
from gaugebook.queries import sql_parts as sql
from gaugebook.schema import (
    DAILY_PRICES,
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    STG_DOWNTIME,
    STG_PRODUCTION,
)
from gaugebook.sources.dataset import read_table, read_tables

_UNPLANNED = "is_planned = 'N'"
_REASON = f"coalesce(nullif({sql.name_key('reason_code')}, ''), 'UNSPECIFIED')"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _outages_sql(condition: str = "true") -> str:
    return f"""(
    SELECT asset_id, min(start_dt) AS outage_start, max(end_dt) AS outage_end,
        date_diff('second', outage_start, outage_end) AS outage_seconds, count(*) AS incidents
    FROM (
        SELECT *,
            count(*) FILTER (start_dt > reach) OVER (PARTITION BY asset_id ORDER BY start_dt, event_id) AS outage_no
        FROM (
            SELECT *, max(end_dt) OVER (PARTITION BY asset_id ORDER BY start_dt, event_id {_PRECEDING_ROWS_FRAME}) AS reach
            FROM fact_downtime_events WHERE end_dt > start_dt AND {condition}))
    GROUP BY asset_id, outage_no)"""


def _down_days_sql(intervals: str, keys: str = "asset_id") -> str:
    return f"""(
    SELECT {keys}, midnight::DATE AS down_date,
        sum(date_diff('second', greatest(outage_start, midnight), least(outage_end, midnight + INTERVAL 1 DAY)))::BIGINT
            AS down_seconds
    FROM (SELECT *, unnest(range(outage_start::DATE, outage_end, INTERVAL 1 DAY)) AS midnight FROM {intervals})
    GROUP BY ALL)"""


def merge_overlapping_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each asset's overlapping and duplicate incidents into distinct outages."""
    return outages.merge_overlapping_downtime(
        read_table(spark, data_dir, FACT_DOWNTIME)
    )


OUTAGES_SQL = f"FROM {_outages_sql()}"


def calendar_day_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime, splitting incidents at midnight and counting overlaps once."""
    return outages.calendar_day_uptime(read_table(spark, data_dir, FACT_DOWNTIME))


CALENDAR_UPTIME_SQL = f"""
SELECT total.*, coalesce(unplanned.down_seconds, 0) AS unplanned_seconds,
    {sql.divide_to_decimal("(86400 - total.down_seconds) * 100", 864, 6)} AS uptime_pct
FROM {_down_days_sql(_outages_sql())} total
LEFT JOIN {_down_days_sql(_outages_sql(_UNPLANNED))} unplanned USING (asset_id, down_date)"""


def asset_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure count, mean time to repair (MTTR) and mean time between failures (MTBF) per asset."""
    return reliability.asset_reliability(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


RELIABILITY_SQL = f"""
SELECT asset_id, count(outage_start) AS failures, avg(outage_seconds) / 3600 AS mttr_hours,
    avg(date_diff('second', previous_end, outage_start)) / 3600 AS mtbf_hours
FROM dim_asset LEFT JOIN (
    SELECT *, lag(outage_end) OVER (PARTITION BY asset_id ORDER BY outage_start) AS previous_end
    FROM {_outages_sql(_UNPLANNED)}) USING (asset_id)
GROUP BY ALL"""


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unplanned downtime reasons by hours within each asset type, with their cumulative share."""
    return reliability.downtime_pareto(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


DOWNTIME_PARETO_SQL = f"""
SELECT *, row_number() OVER worst_first::INTEGER AS reason_rank,
    sum(downtime_hours) OVER worst_first::DOUBLE / nullif(sum(downtime_hours) OVER (PARTITION BY asset_type), 0)
        AS cumulative_share
FROM (
    SELECT asset_type, {_REASON} AS reason, count(*) AS incidents, sum(coalesce(duration_hours, 0)) AS downtime_hours
    FROM fact_downtime_events JOIN dim_asset USING (asset_id) WHERE {_UNPLANNED} GROUP BY ALL)
WINDOW worst_first AS (PARTITION BY asset_type ORDER BY downtime_hours DESC, reason)"""


def chronic_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three or more failures with the same asset and reason, with gaps of at most 72 hours."""
    return reliability.chronic_failures(read_table(spark, data_dir, FACT_DOWNTIME))


CHRONIC_FAILURES_SQL = f"""
WITH failures AS (
    SELECT asset_id, {_REASON} AS reason, start_dt, max(end_dt) AS end_dt
    FROM fact_downtime_events WHERE {_UNPLANNED} AND end_dt > start_dt GROUP BY ALL),
reached AS (
    SELECT *, max(end_dt) OVER (PARTITION BY asset_id, reason ORDER BY start_dt {_PRECEDING_ROWS_FRAME}) AS reach
    FROM failures)
SELECT asset_id, reason, min(start_dt) AS first_start, max(end_dt) AS last_end, count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (start_dt > reach + INTERVAL 72 HOUR) OVER history AS spell_no
    FROM reached WINDOW history AS (PARTITION BY asset_id, reason ORDER BY start_dt))
GROUP BY asset_id, reason, spell_no HAVING count(*) >= 3"""


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure maintenance effectiveness by comparing failures in the week before and after planned stops."""
    return reliability.maintenance_effect(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


MAINTENANCE_EFFECT_SQL = f"""
WITH failures AS (SELECT DISTINCT asset_id, start_dt AS failed FROM fact_downtime_events WHERE {_UNPLANNED}),
stops AS (
    SELECT DISTINCT asset_id, asset_type, {_REASON} AS reason, start_dt, end_dt,
        start_dt - INTERVAL 7 DAY AS opening, end_dt + INTERVAL 7 DAY AS closing
    FROM fact_downtime_events JOIN dim_asset USING (asset_id) WHERE is_planned = 'Y' AND end_dt > start_dt)
SELECT asset_type, reason, count(DISTINCT (asset_id, start_dt, end_dt)) AS stops,
    count(*) FILTER (opening <= failed AND failed < start_dt) AS failures_before,
    count(*) FILTER (end_dt <= failed AND failed < closing) AS failures_after,
    failures_after / nullif(failures_before, 0) AS failure_ratio
FROM stops LEFT JOIN failures USING (asset_id)
WHERE opening >= (SELECT min(start_dt) FROM fact_downtime_events)
    AND closing <= (SELECT max(start_dt) FROM fact_downtime_events)
GROUP BY asset_type, reason"""


def field_peak_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of assets down concurrently in each field."""
    return outages.field_peak_outages(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


PEAK_OUTAGES_SQL = """
WITH down AS (FROM fact_downtime_events JOIN dim_asset USING (asset_id) WHERE end_dt > start_dt),
stretches AS (
    SELECT *, date_diff('second', moment, lead(moment) OVER (PARTITION BY field_id ORDER BY moment)) AS length
    FROM (SELECT field_id, start_dt AS moment FROM down UNION SELECT field_id, end_dt FROM down)),
peaks AS (
    SELECT field_id, moment, length, count(DISTINCT asset_id) AS peak_assets_down
    FROM stretches JOIN down USING (field_id) WHERE start_dt <= moment AND moment < end_dt
    GROUP BY field_id, moment, length QUALIFY peak_assets_down = max(peak_assets_down) OVER (PARTITION BY field_id))
SELECT field_id, field_assets, peak_assets_down, min(moment) AS first_peak_dt, sum(length)::BIGINT AS seconds_at_peak
FROM peaks JOIN (SELECT field_id, count(*) AS field_assets FROM dim_asset GROUP BY ALL) USING (field_id)
GROUP BY ALL"""


def downtime_without_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime on days without readings, which explains mismatches between the downtime view and the KPIs."""
    return downtime_impact.downtime_without_production(
        *read_tables(spark, data_dir, FACT_DOWNTIME, FACT_PRODUCTION)
    )


DOWNTIME_WITHOUT_PRODUCTION_SQL = """
SELECT asset_id, start_dt::DATE AS event_date, count(*) AS incidents, sum(coalesce(duration_hours, 0)) AS downtime_hours
FROM fact_downtime_events down ANTI JOIN fact_production_hourly reading
ON down.asset_id = reading.asset_id AND start_dt::DATE = prod_dt::DATE
GROUP BY ALL"""


def production_during_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings an asset reported during each of its downtime incidents."""
    return downtime_impact.production_during_downtime(
        *read_tables(spark, data_dir, FACT_DOWNTIME, FACT_PRODUCTION)
    )


PRODUCTION_DURING_DOWNTIME_SQL = f"""
SELECT event_id, down.asset_id, count(prod_dt) AS readings, count(*) FILTER {sql.PRODUCTIVE} AS productive_readings,
    sum(coalesce(oil_bbl, 0)) AS oil_bbl, sum(coalesce(gas_mcf, 0)) AS gas_mcf, sum(coalesce(water_bbl, 0)) AS water_bbl
FROM fact_downtime_events down LEFT JOIN fact_production_hourly reading
ON down.asset_id = reading.asset_id AND start_dt <= prod_dt AND prod_dt < end_dt
GROUP BY ALL"""


def readings_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last productive reading before each incident and the first after it, to measure recovery."""
    return downtime_impact.readings_around_incidents(
        *read_tables(spark, data_dir, FACT_DOWNTIME, FACT_PRODUCTION)
    )


READINGS_AROUND_INCIDENTS_SQL = f"""
WITH productive AS (FROM fact_production_hourly WHERE {sql.PRODUCTIVE})
SELECT event_id, down.asset_id,
    earlier.prod_dt AS before_dt, earlier.oil_bbl AS oil_before, earlier.gas_mcf AS gas_before,
    later.prod_dt AS after_dt, later.oil_bbl AS oil_after, later.gas_mcf AS gas_after,
    date_diff('second', end_dt, later.prod_dt) AS restart_seconds
FROM fact_downtime_events down
ASOF LEFT JOIN productive earlier ON down.asset_id = earlier.asset_id AND start_dt > earlier.prod_dt
ASOF LEFT JOIN productive later ON down.asset_id = later.asset_id AND end_dt <= later.prod_dt"""


def close_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an end time for each open staged incident, from a closing message or the stored and staged readings."""
    messages = validate_downtime(*read_tables(spark, data_dir, STG_DOWNTIME, DIM_ASSET))
    staged = validate_production(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    ).filter(passes_row_checks())
    readings = corrections.preview_readings_upsert(
        read_table(spark, data_dir, FACT_PRODUCTION), staged
    )
    return corrections.propose_incident_end_times(messages, readings)


PROPOSED_END_TIMES_SQL = f"""
WITH messages AS {sql.validated_incidents()},
undated AS (SELECT * EXCLUDE (load_id) FROM {sql.latest_readings(outcome="MISSING_DIM_DATE")}),
readings AS (
    FROM (FROM undated UNION ALL FROM {sql.LOADED_READINGS} ANTI JOIN undated USING (asset_id, prod_dt))
    WHERE {sql.PRODUCTIVE}),
opened AS (
    SELECT asset_id, start_dt, count(*) AS open_messages FROM messages
    WHERE asset_id IS NOT NULL AND start_dt IS NOT NULL AND coalesce(trim(sent.end_ts, ' '), '') = '' GROUP BY ALL),
ends AS (
    SELECT *,
        (SELECT arg_max(end_dt, load_id) FROM messages
            WHERE asset_id = opened.asset_id AND start_dt = opened.start_dt AND outcome = 'ACCEPTED') AS reported,
        (SELECT min(prod_dt) FROM readings WHERE asset_id = opened.asset_id AND prod_dt > opened.start_dt) AS produced
    FROM opened)
SELECT asset_id, start_dt, open_messages, coalesce(reported, produced) AS end_dt,
    CASE WHEN reported IS NOT NULL THEN 'MESSAGE' WHEN produced IS NOT NULL THEN 'READING' END AS closed_by,
    date_diff('second', start_dt, end_dt) AS down_seconds
FROM ends"""


def deferred_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the oil production deferred by downtime, per asset and day."""
    return downtime_impact.deferred_oil(
        *read_tables(spark, data_dir, FACT_DOWNTIME, FACT_PRODUCTION)
    )


DEFERRED_OIL_SQL = f"""
WITH down AS {_down_days_sql(_outages_sql())},
calm AS (FROM {sql.DAILY_VOLUMES} days ANTI JOIN down ON days.asset_id = down.asset_id AND prod_date = down_date)
SELECT down.*, count(prod_date) AS baseline_days, avg(oil_bbl)::DOUBLE AS baseline_oil,
    baseline_oil * down_seconds / 86400 AS deferred_oil_bbl
FROM down LEFT JOIN calm ON down.asset_id = calm.asset_id AND down_date - prod_date BETWEEN 1 AND 14
GROUP BY down.asset_id, down_date, down_seconds"""


def deferred_oil_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deferred oil by month and reason, attributing each second of downtime to exactly one reason."""
    return downtime_impact.deferred_oil_by_reason(
        *read_tables(spark, data_dir, FACT_DOWNTIME, FACT_PRODUCTION)
    )


def _attributed_downtime_sql(precedence: str) -> str:
    attributed_intervals = f"""(
    WITH covering AS (SELECT *, {_REASON} AS reason FROM fact_downtime_events WHERE end_dt > start_dt),
    stretches AS (
        SELECT *, lead(outage_start) OVER (PARTITION BY asset_id ORDER BY outage_start) AS outage_end
        FROM (SELECT asset_id, start_dt AS outage_start FROM covering UNION SELECT asset_id, end_dt FROM covering))
    SELECT asset_id, outage_start, outage_end, first(reason ORDER BY {precedence}) AS reason
    FROM stretches JOIN covering USING (asset_id) WHERE start_dt <= outage_start AND outage_start < end_dt
    GROUP BY ALL)"""
    return _down_days_sql(attributed_intervals, "asset_id, reason")


DEFERRED_OIL_BY_REASON_SQL = f"""
SELECT date_trunc('month', down_date)::DATE AS month_start, reason, sum(part.down_seconds)::BIGINT AS down_seconds,
    sum(if(baseline_oil IS NULL, part.down_seconds, 0))::BIGINT AS unvalued_seconds,
    sum(coalesce(baseline_oil, 0) * part.down_seconds / 86400) AS deferred_oil_bbl
FROM {_attributed_downtime_sql("start_dt, end_dt DESC, reason")} part JOIN ({DEFERRED_OIL_SQL}) USING (asset_id, down_date)
GROUP BY month_start, reason"""


def deferred_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deferred oil, gas and revenue by operator and reason, using prices as of each downtime date."""
    tables = read_tables(
        spark,
        data_dir,
        FACT_DOWNTIME,
        FACT_PRODUCTION,
        DIM_ASSET,
        DIM_FIELD,
        DAILY_PRICES,
    )
    return downtime_impact.deferred_revenue(*tables)


def _quotes_sql(price_col: str) -> str:
    return f"""(
    SELECT price_date, arg_max({price_col}, price_id) AS {price_col} FROM daily_prices WHERE {price_col} NOTNULL GROUP BY ALL)"""


DEFERRED_REVENUE_SQL = f"""
WITH charged AS {_attributed_downtime_sql("start_dt, event_id")},
calm AS (FROM {sql.DAILY_VOLUMES} days ANTI JOIN charged ON days.asset_id = charged.asset_id AND prod_date = down_date),
losses AS (
    SELECT charged.*, avg(oil_bbl) * down_seconds / 86400 AS oil, avg(gas_mcf) * down_seconds / 86400 AS gas
    FROM charged LEFT JOIN calm ON charged.asset_id = calm.asset_id AND down_date - prod_date BETWEEN 1 AND 14
    GROUP BY charged.asset_id, reason, down_date, down_seconds)
SELECT operator_name, reason, sum(down_seconds)::BIGINT AS down_seconds,
    sum(if(oil + oil_price + gas_price IS NULL, losses.down_seconds, 0))::BIGINT AS unvalued_seconds,
    coalesce(sum(oil), 0) AS deferred_oil_bbl, coalesce(sum(gas), 0) AS deferred_gas_mcf,
    coalesce(sum(oil * oil_price), 0) AS oil_revenue, coalesce(sum(gas * gas_price), 0) AS gas_revenue
FROM losses JOIN dim_asset USING (asset_id) JOIN dim_field USING (field_id)
ASOF LEFT JOIN {_quotes_sql("oil_price")} oil_quotes ON down_date >= oil_quotes.price_date
ASOF LEFT JOIN {_quotes_sql("gas_price")} gas_quotes ON down_date >= gas_quotes.price_date
GROUP BY operator_name, reason"""


def co_failing_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of assets that repeatedly fail within five minutes of each other."""
    return co_failures.find_co_failure_groups(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


CO_FAILURE_GROUPS_SQL = f"""
WITH RECURSIVE failures AS (FROM fact_downtime_events JOIN dim_asset USING (asset_id) WHERE {_UNPLANNED}),
links AS (
    SELECT own.asset_id, other.asset_id AS partner
    FROM failures own JOIN failures other USING (field_id)
    WHERE own.asset_id <> other.asset_id AND abs(date_diff('second', own.start_dt, other.start_dt)) <= 300
    GROUP BY ALL HAVING count(DISTINCT least(own.start_dt, other.start_dt)::DATE) >= 2),
reachable AS (
    SELECT asset_id, partner FROM links
    UNION SELECT reachable.asset_id, links.partner FROM reachable JOIN links ON reachable.partner = links.asset_id)
FROM (SELECT asset_id, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL)
JOIN (SELECT asset_id, count(*) AS direct_links FROM links GROUP BY ALL) USING (asset_id)"""
