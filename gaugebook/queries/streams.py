"""Streaming queries. Each replays the full dataset in batches, restarts between batches, and reads the stored output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.operators.merge import union_all
from gaugebook.queries import sql_parts as sql
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    FEEDS,
    FEED_LINES,
    KPI_DAILY,
    QUARANTINED_LINES,
    STG_DOWNTIME,
    STG_PRODUCTION,
    Table,
)
from gaugebook.sources.dataset import read_table, create_scratch_warehouse
from gaugebook.sources.warehouse import Warehouse
from gaugebook.streaming import alerts, ingest, reject_rates, sessions
from gaugebook.streaming.replay import replay_feed_files, replay_staged_rows


def _replay(
    spark: SparkSession,
    data_dir: str,
    start: Callable,
    source_tables: Sequence[Table],
    *seed_tables: Table,
) -> Warehouse:
    source_dfs = {table: read_table(spark, data_dir, table) for table in source_tables}
    return replay_staged_rows(
        create_scratch_warehouse(spark, data_dir, *seed_tables), start, source_dfs
    )


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed files into staging, and count staged and quarantined lines per file."""
    warehouse = replay_feed_files(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, FEED_LINES),
    )
    staged = (
        warehouse.read(table.with_lineage).select(
            F.lit(feed).alias("feed"), "file_name", F.lit(True).alias("staged")
        )
        for feed, table in FEEDS.items()
    )
    quarantined = warehouse.read(QUARANTINED_LINES).select(
        "feed", "file_name", F.lit(False).alias("staged")
    )
    return (
        union_all([*staged, quarantined])
        .groupBy("feed", "file_name")
        .agg(
            F.count_if("staged").alias("staged_lines"),
            F.count_if(~F.col("staged")).alias("quarantined_lines"),
        )
    )


LINES_PER_FILE_SQL = f"""
SELECT feed, file_name, count(*) FILTER (sound) AS staged_lines, count(*) FILTER (NOT sound) AS quarantined_lines
FROM (FROM {sql.parsed_lines("production")} UNION ALL BY NAME FROM {sql.parsed_lines("downtime")})
GROUP BY ALL"""


def stream_production_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged readings as a stream, and return the production facts. The result matches the batch load."""
    seed_tables = DIM_ASSET, DIM_DATE, FACT_PRODUCTION, ERROR_LOG
    return _replay(
        spark, data_dir, ingest.stream_production_upsert, [STG_PRODUCTION], *seed_tables
    ).read(FACT_PRODUCTION)


UPSERTED_READINGS_SQL = f"FROM {sql.LOADED_READINGS}"


def stream_downtime_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged incidents as a stream, and return the downtime facts."""
    seed_tables = DIM_ASSET, FACT_DOWNTIME, ERROR_LOG
    return _replay(
        spark, data_dir, ingest.stream_downtime_load, [STG_DOWNTIME], *seed_tables
    ).read(FACT_DOWNTIME)


APPENDED_INCIDENTS_WITHOUT_IDS_SQL = f"FROM {sql.LOADED_INCIDENTS}"


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily KPIs incrementally from both raw streams, starting with no history, and return them."""
    warehouse = _replay(
        spark,
        data_dir,
        ingest.stream_daily_kpis,
        [STG_PRODUCTION, STG_DOWNTIME],
        DIM_ASSET,
        DIM_DATE,
    )
    return warehouse.read(KPI_DAILY).drop("refresh_dtm")


KPIS_OF_STAGED_ROWS_SQL = (
    f"FROM {sql.kpis(sql.latest_readings(), sql.accepted_incidents())}"
)


def stream_drop_resent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw incident messages so that resends cannot double-count downtime, and return the result."""
    warehouse = _replay(
        spark, data_dir, ingest.stream_distinct_incidents, [STG_DOWNTIME]
    )
    return warehouse.read(ingest.DISTINCT_INCIDENTS).drop("load_id", "load_dtm")


DISTINCT_MESSAGES_SQL = (
    "SELECT DISTINCT * EXCLUDE (load_id, load_dtm) FROM stg_downtime_events"
)


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source system's reject rate over six-hour sliding windows of ingestion time."""
    warehouse = _replay(
        spark,
        data_dir,
        reject_rates.stream_reject_rates,
        [STG_PRODUCTION],
        DIM_ASSET,
        DIM_DATE,
    )
    return warehouse.read(reject_rates.REJECT_RATES).drop("month_key")


REJECT_RATES_SQL = f"""
SELECT date_trunc('hour', load_dtm) - to_hours(back) AS window_start, source_system, count(*) AS staged_rows,
    count(*) FILTER (outcome <> 'ACCEPTED') AS rejected_rows, rejected_rows / staged_rows AS reject_rate
FROM (
    SELECT DISTINCT load_id, sent.load_dtm, source_system, outcome, unnest(range(6)) AS back
    FROM {sql.validated_readings()})
GROUP BY window_start, source_system"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's readings. A session ends when the asset stops reporting."""
    warehouse = _replay(
        spark,
        data_dir,
        sessions.stream_reporting_sessions,
        [STG_PRODUCTION],
        DIM_ASSET,
        DIM_DATE,
    )
    return warehouse.read(sessions.REPORTING_SESSIONS).drop("month_key")


REPORTING_SESSIONS_SQL = f"""
SELECT asset_id, min(prod_dt) AS first_dt, max(prod_dt) AS last_dt, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (pause > 36 * 3600) OVER (PARTITION BY asset_id ORDER BY prod_dt) AS session_no
    FROM (
        SELECT asset_id, prod_dt,
            date_diff('second', lag(prod_dt) OVER (PARTITION BY asset_id ORDER BY prod_dt), prod_dt) AS pause
        FROM {sql.validated_readings()} WHERE outcome = 'ACCEPTED'))
GROUP BY asset_id, session_no"""


def stream_readings_in_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for readings that report production during a downtime incident on the same asset."""
    source_tables = [STG_PRODUCTION, STG_DOWNTIME]
    warehouse = _replay(
        spark,
        data_dir,
        alerts.stream_readings_in_downtime,
        source_tables,
        DIM_ASSET,
        DIM_DATE,
    )
    return warehouse.read(alerts.DOWNTIME_ALERTS)


DOWNTIME_ALERTS_SQL = f"""
SELECT asset_id, reading.load_id AS reading_load_id, down.load_id AS incident_load_id,
    prod_dt, oil_bbl, gas_mcf, water_bbl
FROM {sql.validated_readings()} reading JOIN {sql.validated_incidents()} down USING (asset_id)
WHERE reading.outcome = 'ACCEPTED' AND down.outcome = 'ACCEPTED' AND {sql.PRODUCTIVE}
    AND start_dt <= prod_dt AND prod_dt < end_dt"""
