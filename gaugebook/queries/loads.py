"""Staging, validation and load queries. Jobs write to a scratch warehouse, and results are read back from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.numbers import sum_or_zero
from gaugebook.jobs import etl, kpi, loads
from gaugebook.jobs.staging import stage_files
from gaugebook.operators.merge import union_all
from gaugebook.plans import validation
from gaugebook.plans.corrections import find_duplicate_reading_keys
from gaugebook.plans.rejects import (
    incident_log_entry,
    build_log_entries,
    reading_log_entry,
)
from gaugebook.queries import sql_parts as sql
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
    STG_DOWNTIME,
    STG_PRODUCTION,
    TOTAL_TYPE,
    VOLUMES,
)
from gaugebook.sources.dataset import (
    read_table,
    read_tables,
    table_path,
    create_scratch_warehouse,
)
from gaugebook.sources.landing import land_feed_lines
from gaugebook.sources.scratch import materialized, new_scratch_path

# Tables the loads read or write, excluding staging.
LOAD_TABLES = (DIM_ASSET, DIM_DATE, FACT_PRODUCTION, FACT_DOWNTIME, ERROR_LOG)

# Maps each ETL output table to the column summed for its control total, if any.
CONTROL_TOTALS = {
    FACT_PRODUCTION: "oil_bbl",
    FACT_DOWNTIME: "duration_hours",
    ERROR_LOG: None,
}


def _stage_archive(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    table = FEEDS[feed]
    warehouse = create_scratch_warehouse(spark, data_dir, table)
    start_position = warehouse.position(table)
    landing_dirs = land_feed_lines(
        read_table(spark, data_dir, FEED_LINES),
        new_scratch_path(spark, "landing"),
        [feed],
    )
    stage_files(warehouse, landing_dirs)
    return warehouse.read_written(table, start_position).drop("load_dtm")


def stage_production_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage the archived production files, and return the newly staged rows."""
    return _stage_archive(spark, data_dir, "production")


STAGED_READINGS_SQL = "FROM " + sql.staged_lines(
    "production", after="(SELECT coalesce(max(load_id), 0) FROM stg_production_hourly)"
)


def stage_downtime_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage the archived downtime files, and return the newly staged rows."""
    return _stage_archive(spark, data_dir, "downtime")


STAGED_INCIDENTS_SQL = "FROM " + sql.staged_lines(
    "downtime", after="(SELECT coalesce(max(load_id), 0) FROM stg_downtime_events)"
)


def validate_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the production load and return each staged reading's asset, typed values and outcome."""
    validated = validation.validate_production(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    )
    return validated.select("load_id", "asset_id", "prod_dt", *VOLUMES, "outcome")


READING_OUTCOMES_SQL = f"""
SELECT load_id, asset_id, prod_dt, oil_bbl, gas_mcf, water_bbl, outcome FROM {sql.validated_readings()}"""


def validate_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the downtime load and return each staged incident's asset, typed values and outcome."""
    validated = validation.validate_downtime(
        *read_tables(spark, data_dir, STG_DOWNTIME, DIM_ASSET)
    )
    return validated.select(
        "load_id",
        "asset_id",
        "start_dt",
        "end_dt",
        "duration_hours",
        "is_planned",
        "outcome",
    )


INCIDENT_OUTCOMES_SQL = f"""
SELECT load_id, asset_id, start_dt, end_dt, duration_hours, is_planned, outcome FROM {sql.validated_incidents()}"""


def _write_error_log(
    spark: SparkSession, data_dir: str, entries: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, ERROR_LOG)
    start_position = warehouse.position(ERROR_LOG)
    with materialized(entries) as rejects:
        loads.log_errors(warehouse, rejects)
    return warehouse.read_written(ERROR_LOG, start_position).drop("err_dtm")


def production_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected staged reading and return the new error log entries."""
    validated = validation.validate_production(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    )
    return _write_error_log(
        spark, data_dir, build_log_entries(validated, reading_log_entry())
    )


READING_REJECTS_WITHOUT_IDS_SQL = f"""
WITH rejected AS (FROM {sql.validated_readings()} WHERE outcome <> 'ACCEPTED')
SELECT 'sp_load_production_hourly' AS process_name, * FROM (
    SELECT concat(sent.asset_name, '|', sent.prod_ts) AS record_key, 'Rejected row: ' || outcome AS err_msg,
        concat('asset_name=', sent.asset_name, '; prod_ts=', sent.prod_ts, '; oil=', sent.oil_bbl,
            '; gas=', sent.gas_mcf, '; water=', sent.water_bbl) AS row_payload
    FROM rejected WHERE outcome <> 'MISSING_DIM_DATE'
    UNION ALL
    SELECT printf('%d|%s', asset_id, prod_dt), printf('Rejected row: %s date_key=%d', outcome, date_key),
        printf('asset_id=%d; prod_dt=%s; date_key=%d', asset_id, prod_dt, date_key)
    FROM rejected WHERE outcome = 'MISSING_DIM_DATE')"""


def downtime_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every rejected staged incident and return the new error log entries."""
    validated = validation.validate_downtime(
        *read_tables(spark, data_dir, STG_DOWNTIME, DIM_ASSET)
    )
    return _write_error_log(
        spark, data_dir, build_log_entries(validated, incident_log_entry())
    )


INCIDENT_REJECTS_WITHOUT_IDS_SQL = f"""
SELECT 'sp_load_downtime_events' AS process_name, concat(sent.asset_name, '|', sent.start_ts) AS record_key,
    'Rejected row: ' || outcome AS err_msg,
    concat('asset_name=', sent.asset_name, '; start_ts=', sent.start_ts, '; end_ts=', sent.end_ts,
        '; reason=', reason_code) AS row_payload
FROM {sql.validated_incidents()} WHERE outcome <> 'ACCEPTED'"""


def load_production_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged reading for each key and return the production fact table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE, FACT_PRODUCTION, ERROR_LOG
    )
    loads.load_production(warehouse)
    return warehouse.read(FACT_PRODUCTION)


LOADED_READINGS_SQL = f"FROM {sql.LOADED_READINGS}"


def load_production_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the all-or-nothing production load and return the duplicate keys that aborted it (empty on success)."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE, FACT_PRODUCTION, ERROR_LOG
    )
    try:
        loads.load_production_strict(warehouse)
    except loads.DuplicateReadingsError as error:
        return error.conflicts
    return find_duplicate_reading_keys(
        warehouse.read(FACT_PRODUCTION.with_lineage, partitions=[])
    )


DUPLICATE_READING_KEYS_SQL = f"""
SELECT asset_id, prod_dt, count(*) AS staged_rows, min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM {sql.validated_readings()} WHERE outcome = 'ACCEPTED' GROUP BY ALL HAVING staged_rows > 1"""


def load_downtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged incidents with new event ids and return the downtime fact table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_DOWNTIME, DIM_ASSET, FACT_DOWNTIME, ERROR_LOG
    )
    loads.load_downtime(warehouse)
    return warehouse.read(FACT_DOWNTIME)


LOADED_INCIDENTS_WITHOUT_IDS_SQL = f"FROM {sql.LOADED_INCIDENTS}"


def _control_total(column: str | None) -> Column:
    return sum_or_zero(column) if column else F.lit(None).cast(TOTAL_TYPE)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads and report row counts before and after, rows updated and the control total per output table."""
    before = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, STG_DOWNTIME, *LOAD_TABLES
    )
    after = etl.run_etl(spark, before.location)
    reports = []
    for table, column in CONTROL_TOTALS.items():
        # Only readings written by this run have a load id. Updates are upserts minus inserts.
        upserted = F.count("load_id") if table.lineage else F.lit(None)
        metrics = after.read(table.with_lineage).agg(
            F.count("*").alias("rows_after"),
            upserted.alias("upserted"),
            _control_total(column).alias("total_after"),
        )
        reports.append(
            metrics.withColumn(
                "rows_before", before.read(table).agg(F.count("*")).scalar()
            ).select(
                F.lit(table.name).alias("table_name"),
                "rows_before",
                F.zeroifnull(
                    F.col("upserted") - (F.col("rows_after") - F.col("rows_before"))
                ).alias("rows_matched"),
                "rows_after",
                "total_after",
            )
        )
    return union_all(reports)


TABLE_GROWTH_SQL = f"""
SELECT 'fact_production_hourly' AS table_name, (SELECT count(*) FROM fact_production_hourly) AS rows_before,
    (SELECT count(*) FROM fact_production_hourly SEMI JOIN {sql.latest_readings()} USING (asset_id, prod_dt))
        AS rows_matched,
    count(*) AS rows_after, CAST(coalesce(sum(oil_bbl), 0) AS DECIMAL(38, 2)) AS total_after
FROM {sql.LOADED_READINGS}
UNION ALL
SELECT 'fact_downtime_events', (SELECT count(*) FROM fact_downtime_events), 0,
    count(*), coalesce(sum(duration_hours), 0)
FROM {sql.LOADED_INCIDENTS}
UNION ALL
SELECT 'etl_error_log', count(*), 0,
    count(*) + (SELECT count(*) FROM {sql.validated_readings()} WHERE outcome <> 'ACCEPTED')
        + (SELECT count(*) FROM {sql.validated_incidents()} WHERE outcome <> 'ACCEPTED'),
    NULL
FROM etl_error_log"""


def rerun_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL twice without truncating staging and return the KPIs, which double-count the staged downtime."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, STG_DOWNTIME, *LOAD_TABLES
    )
    for _ in range(2):
        warehouse = etl.run_etl(spark, warehouse.location)
    kpi.rebuild_kpi_daily(warehouse)
    return warehouse.read(KPI_DAILY).drop("refresh_dtm")


KPIS_AFTER_TWO_RUNS_SQL = "FROM " + sql.kpis(
    sql.LOADED_READINGS,
    f"(FROM {sql.LOADED_INCIDENTS} UNION ALL FROM {sql.accepted_incidents()})",
)


def resume_etl_after_stop(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("log_reading_rejects", "append_incidents"),
) -> DataFrame:
    """Stop and resume a run after each step in ``stops``, then report row counts, key counts and control totals."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, STG_DOWNTIME, *LOAD_TABLES
    )
    for stop_after in (*stops, None):
        warehouse = etl.run_etl(
            spark, warehouse.location, run_id="interrupted", stop_after=stop_after
        )
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*table.key).alias("distinct_keys"),
            _control_total(column).alias("total"),
        )
        for table, column in CONTROL_TOTALS.items()
    )


TABLE_TOTALS_SQL = f"""
SELECT table_name, rows_after AS row_count, rows_after AS distinct_keys, total_after AS total
FROM ({TABLE_GROWTH_SQL})"""


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2026, 2, 1), date(2026, 3, 1)),
) -> DataFrame:
    """Incrementally load the rows staged before each run date, then the remainder, and return the final KPIs."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LOAD_TABLES)
    kpi.rebuild_kpi_daily(warehouse)
    for period_filter in _arrival_periods(run_dates):
        warehouse = warehouse.reopen()
        for table in FEEDS.values():
            warehouse.attach(table, table_path(data_dir, table), period_filter)
        etl.load_new_rows(warehouse)
    return warehouse.read(KPI_DAILY).drop("refresh_dtm")


def _arrival_periods(bounds: Sequence[date]) -> list[str]:
    """Build SQL predicates for the ``load_dtm`` ranges before, between and after the given dates."""
    timestamps = [
        f"TIMESTAMP_NTZ '{bound}'"
        for bound in sorted(bound.isoformat() for bound in bounds)
    ]
    starts = ["true", *(f"load_dtm >= {timestamp}" for timestamp in timestamps)]
    ends = [*(f"load_dtm < {timestamp}" for timestamp in timestamps), "true"]
    return [f"{start} AND {end}" for start, end in zip(starts, ends)]


KPIS_AFTER_LOAD_SQL = f"FROM {sql.kpis(sql.LOADED_READINGS, sql.LOADED_INCIDENTS)}"


def backfill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, backfill missing calendar dates and their rejected readings, and return the KPIs for those dates."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, STG_PRODUCTION, STG_DOWNTIME, *LOAD_TABLES
    )
    warehouse = etl.run_etl(spark, warehouse.location)
    backfilled_days = etl.add_calendar_days(warehouse)
    return warehouse.read(KPI_DAILY, backfilled_days).drop("refresh_dtm")


BACKFILLED_KPIS_SQL = f"""
WITH waiting AS (SELECT * EXCLUDE (load_id) FROM {sql.latest_readings(outcome="MISSING_DIM_DATE")}),
readings AS (FROM waiting UNION ALL FROM fact_production_hourly ANTI JOIN waiting USING (asset_id, prod_dt))
FROM {sql.kpis("readings", sql.LOADED_INCIDENTS)} SEMI JOIN waiting USING (date_key)"""


def feeds_to_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived feed files into a warehouse containing only dimensions, and return the KPI report."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_ASSET, DIM_FIELD, DIM_DATE
    )
    landing_dirs = land_feed_lines(
        read_table(spark, data_dir, FEED_LINES), new_scratch_path(spark, "landing")
    )
    return etl.feeds_to_report(warehouse, landing_dirs)


REPORT_FROM_FEEDS_SQL = "FROM " + sql.kpi_view(
    sql.kpis(
        sql.latest_readings(sql.staged_lines("production")),
        sql.accepted_incidents(sql.staged_lines("downtime")),
    )
)
