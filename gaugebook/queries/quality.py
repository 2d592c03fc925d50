"""Data quality checks on staging and warehouse tables, and feed monitoring reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.jobs.audits import audit_foreign_keys
from gaugebook.operators import constraints
from gaugebook.operators.merge import union_all
from gaugebook.plans import corrections, dimensions, monitoring, sketches
from gaugebook.plans.validation import (
    parse_production,
    production_fact_rows,
    resolve_asset,
    validate_production,
)
from gaugebook.queries import sql_parts as sql
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    KPI_DAILY,
    STG_ASSET,
    STG_DOWNTIME,
    STG_FIELD,
    STG_PRODUCTION,
    VOLUMES,
    VOLUME_COLUMNS,
    Table,
)
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.sources.scratch import new_scratch_path

# Staging columns that must be non-null for a row to load into the target table.
REQUIRED_COLUMNS = {
    STG_FIELD: DIM_FIELD.required,
    STG_ASSET: DIM_ASSET.required,
    STG_PRODUCTION: ["asset_name", "prod_ts", *VOLUMES],
    STG_DOWNTIME: ["asset_name", "start_ts", "end_ts"],
}


def _union_with_table_name(violations_by_table: dict[Table, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in violations_by_table.items()
    )


def _kpi_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a rebuilt KPI table would contain."""
    return (
        read_table(spark, data_dir, FACT_PRODUCTION).select(*KPI_DAILY.key).distinct()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the staged fields, assets and readings."""
    staged_fields, staged_assets, staged_readings, dim_asset = read_tables(
        spark, data_dir, STG_FIELD, STG_ASSET, STG_PRODUCTION, DIM_ASSET
    )
    reading_keys = resolve_asset(parse_production(staged_readings), dim_asset)

    def find_key_violations(
        df: DataFrame, id_column: str, *time_columns: str
    ) -> DataFrame:
        key_dt = (
            F.col(*time_columns) if time_columns else F.lit(None).cast("timestamp_ntz")
        )
        violations = constraints.check_primary_key(df, [id_column, *time_columns])
        return violations.select(
            F.col(id_column).alias("key_id"),
            key_dt.alias("key_dt"),
            "problem",
            "row_count",
        )

    return _union_with_table_name(
        {
            STG_FIELD: find_key_violations(staged_fields, *DIM_FIELD.key),
            STG_ASSET: find_key_violations(staged_assets, *DIM_ASSET.key),
            STG_PRODUCTION: find_key_violations(reading_keys, *FACT_PRODUCTION.key),
        }
    )


KEY_VIOLATIONS_SQL = f"""
SELECT table_name, key_id, key_dt, if(incomplete, 'NULL_KEY', 'REPEATED_KEY') AS problem, count(*) AS row_count
FROM (
    SELECT 'stg_production_hourly' AS table_name, asset_id AS key_id, prod_dt AS key_dt,
        asset_id IS NULL OR prod_dt IS NULL AS incomplete
    FROM {sql.validated_readings()}
    UNION ALL SELECT 'stg_field', field_id, NULL, field_id IS NULL FROM stg_field
    UNION ALL SELECT 'stg_asset', asset_id, NULL, asset_id IS NULL FROM stg_asset)
GROUP BY table_name, key_id, key_dt, incomplete HAVING incomplete OR count(*) > 1"""


def check_unique_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple existing or staged assets, which would cause join fan-out during loads."""
    return monitoring.find_duplicate_asset_names(
        *read_tables(spark, data_dir, DIM_ASSET, STG_ASSET)
    )


DUPLICATE_ASSET_NAMES_SQL = f"""
SELECT {sql.name_key("asset_name")} AS name_key, count(DISTINCT asset_id) AS assets,
    count(*) - count(load_id) AS stored_assets, min(asset_id) AS lowest_asset_id, max(asset_id) AS highest_asset_id
FROM (FROM dim_asset UNION ALL BY NAME FROM stg_asset)
WHERE asset_name IS NOT NULL GROUP BY ALL HAVING assets > 1"""


def check_foreign_keys(
    spark: SparkSession, data_dir: str, orphan_dir: str | None = None
) -> DataFrame:
    """Return orphan counts per foreign key. Orphan rows are written out and exposed as ``foreign_key_orphans``."""
    child_tables = DIM_ASSET, FACT_PRODUCTION, FACT_DOWNTIME, STG_ASSET
    child_dfs = {table: read_table(spark, data_dir, table) for table in child_tables}
    child_dfs[KPI_DAILY] = _kpi_keys(spark, data_dir)
    parent_dfs = {
        table.name: read_table(spark, data_dir, table)
        for table in (DIM_FIELD, DIM_ASSET, DIM_DATE)
    }
    return audit_foreign_keys(
        child_dfs, parent_dfs, orphan_dir or new_scratch_path(spark, "orphans")
    )


_KPI_KEYS = "WITH kpi_daily_asset AS (SELECT DISTINCT date_key, asset_id FROM fact_production_hourly)\n"

ORPHAN_COUNTS_SQL = _KPI_KEYS + "\nUNION ALL ".join(
    f"""SELECT '{child}.{key}' AS child_column, count({key}) AS checked_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_values
    FROM (SELECT {key}, CASE WHEN {key} NOT IN (SELECT {key} FROM {parent}) THEN {key} END AS orphan FROM {child})"""
    for child, key, parent in (
        ("dim_asset", "field_id", "dim_field"),
        ("stg_asset", "field_id", "dim_field"),
        ("fact_production_hourly", "asset_id", "dim_asset"),
        ("fact_production_hourly", "date_key", "dim_date"),
        ("fact_downtime_events", "asset_id", "dim_asset"),
        ("kpi_daily_asset", "asset_id", "dim_asset"),
        ("kpi_daily_asset", "date_key", "dim_date"),
    )
)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged asset types, statuses and planned flags outside the target column's allowed values."""
    target_tables = {STG_ASSET: DIM_ASSET, STG_DOWNTIME: FACT_DOWNTIME}
    return _union_with_table_name(
        {
            staging: constraints.check_domain(
                read_table(spark, data_dir, staging), "load_id", target.columns
            )
            for staging, target in target_tables.items()
        }
    )


DISALLOWED_VALUES_SQL = """
SELECT 'stg_asset' AS table_name, load_id, 'asset_type' AS column_name, asset_type AS bad_value
FROM stg_asset WHERE asset_type NOT IN ('WELL', 'COMPRESSOR', 'FACILITY')
UNION ALL SELECT 'stg_asset', load_id, 'status', status FROM stg_asset WHERE status NOT IN ('ACTIVE', 'INACTIVE')
UNION ALL SELECT 'stg_downtime_events', load_id, 'is_planned', is_planned
FROM stg_downtime_events WHERE is_planned NOT IN ('Y', 'N')"""


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with nulls in columns required by the target table."""
    return _union_with_table_name(
        {
            staging: constraints.check_not_null(
                read_table(spark, data_dir, staging), "load_id", required
            )
            for staging, required in REQUIRED_COLUMNS.items()
        }
    )


MISSING_VALUES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{staging.name}' AS table_name, load_id,
        concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in required)}) AS missing_columns
    FROM {staging.name} WHERE missing_columns <> ''"""
    for staging, required in REQUIRED_COLUMNS.items()
)


def check_value_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings and volumes that exceed the target column's length or precision."""
    target_columns = {
        STG_FIELD: DIM_FIELD.columns,
        STG_ASSET: DIM_ASSET.columns,
        STG_PRODUCTION: VOLUME_COLUMNS,
    }
    return _union_with_table_name(
        {
            staging: constraints.check_width(
                read_table(spark, data_dir, staging), "load_id", columns
            )
            for staging, columns in target_columns.items()
        }
    )


def _overflows_sql(text: str) -> str:
    return f"{sql.is_number(text)} AND TRY_CAST({text} AS DECIMAL(12, 2)) IS NULL"


OVERSIZED_VALUES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, load_id, '{name}' AS column_name, '{problem}' AS problem, {name} AS bad_value
    FROM {table} WHERE {condition}"""
    for table, name, problem, condition in (
        ("stg_field", "field_name", "TOO_LONG", "length(field_name) > 100"),
        ("stg_field", "basin", "TOO_LONG", "length(basin) > 120"),
        ("stg_field", "province", "TOO_LONG", "length(province) > 10"),
        ("stg_field", "operator_name", "TOO_LONG", "length(operator_name) > 120"),
        ("stg_asset", "asset_name", "TOO_LONG", "length(asset_name) > 100"),
        ("stg_asset", "asset_type", "TOO_LONG", "length(asset_type) > 30"),
        ("stg_asset", "status", "TOO_LONG", "length(status) > 20"),
        *(
            ("stg_production_hourly", name, "TOO_LARGE", _overflows_sql(name))
            for name in VOLUMES
        ),
    )
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the production staging, fact, date dimension and KPI tables for load reconciliation."""
    source_tables = (STG_PRODUCTION, FACT_PRODUCTION, FACT_DOWNTIME, DIM_DATE)
    tables = {table.name: read_table(spark, data_dir, table) for table in source_tables}
    return monitoring.table_row_counts(
        {**tables, KPI_DAILY.name: _kpi_keys(spark, data_dir)}
    )


ROW_COUNTS_SQL = """
SELECT 'kpi_daily_asset' AS table_name, count(DISTINCT (date_key, asset_id)) AS row_count FROM fact_production_hourly
UNION ALL SELECT 'stg_production_hourly', count(*) FROM stg_production_hourly
UNION ALL SELECT 'fact_production_hourly', count(*) FROM fact_production_hourly
UNION ALL SELECT 'fact_downtime_events', count(*) FROM fact_downtime_events
UNION ALL SELECT 'dim_date', count(*) FROM dim_date"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged rows by feed, load date and validation outcome to monitor data quality over time."""
    tables = read_tables(
        spark, data_dir, STG_PRODUCTION, STG_DOWNTIME, DIM_ASSET, DIM_DATE
    )
    return monitoring.load_reconciliation(*tables)


OUTCOME_SHARES_SQL = f"""
SELECT feed, load_date, outcome, count(*) AS staged_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feed, load_date) AS row_share
FROM (
    SELECT 'production' AS feed, load_id, sent.load_dtm::DATE AS load_date, outcome FROM {sql.validated_readings()}
    UNION SELECT 'downtime', load_id, sent.load_dtm::DATE, outcome FROM {sql.validated_incidents()})
GROUP BY feed, load_date, outcome"""


def production_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the readings that the production load would insert or update, with old and new values."""
    validated = validate_production(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    )
    existing_readings = read_table(spark, data_dir, FACT_PRODUCTION)
    return corrections.production_change_feed(
        existing_readings, production_fact_rows(validated)
    )


READING_CHANGES_SQL = f"""
SELECT asset_id, prod_dt, if(kept.date_key IS NULL, 'INSERT', 'UPDATE') AS change_type, load_id,
    kept.oil_bbl AS old_oil_bbl, sent.oil_bbl AS new_oil_bbl, kept.gas_mcf AS old_gas_mcf, sent.gas_mcf AS new_gas_mcf,
    kept.water_bbl AS old_water_bbl, sent.water_bbl AS new_water_bbl,
    kept.source_system AS old_source_system, sent.source_system AS new_source_system
FROM {sql.latest_readings()} sent LEFT JOIN fact_production_hourly kept USING (asset_id, prod_dt)
WHERE (old_oil_bbl, old_gas_mcf, old_water_bbl, old_source_system)
    IS DISTINCT FROM (new_oil_bbl, new_gas_mcf, new_water_bbl, new_source_system)"""


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the error log by day, process and reject code, distinguishing new errors from repeated ones."""
    return monitoring.error_log_summary(read_table(spark, data_dir, ERROR_LOG))


ERROR_COUNTS_SQL = """
SELECT err_dtm::DATE AS log_date, process_name,
    if(starts_with(err_msg, 'Rejected row: '), split_part(err_msg, ' ', 3), 'OTHER') AS err_code,
    count(*) AS entries, count(DISTINCT record_key) AS record_keys, count(*) FILTER (place > 1) AS repeated_entries
FROM (
    SELECT *, row_number() OVER (PARTITION BY process_name, record_key, err_msg, row_payload ORDER BY err_id) AS place
    FROM etl_error_log)
GROUP BY ALL"""


def unknown_asset_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched staged asset names with their row counts and the closest match within edit distance 2."""
    staged_dfs = read_tables(spark, data_dir, STG_PRODUCTION, STG_DOWNTIME)
    return monitoring.unknown_asset_suggestions(
        staged_dfs, read_table(spark, data_dir, DIM_ASSET)
    )


# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single-byte ones.
NAME_SUGGESTIONS_SQL = f"""
WITH listed AS (SELECT {sql.name_key("asset_name")} AS listed_key, asset_id FROM dim_asset),
unlisted AS (
    SELECT {sql.name_key("asset_name")} AS name_key, count(*) AS staged_rows
    FROM (SELECT asset_name FROM stg_production_hourly UNION ALL SELECT asset_name FROM stg_downtime_events)
    WHERE name_key <> '' AND name_key NOT IN (SELECT listed_key FROM listed) GROUP BY ALL),
near AS (
    SELECT name_key, asset_id, array_to_string(list_distinct(string_split(name_key || listed_key, '')), '') AS letters,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(name_key, letters, bytes), translate(listed_key, letters, bytes)) AS edits
    FROM unlisted JOIN listed ON length(listed_key) BETWEEN length(name_key) - 2 AND length(name_key) + 2
    WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY edits, asset_id) = 1)
SELECT name_key, staged_rows, asset_id AS suggested_asset_id, CAST(edits AS INTEGER) AS edit_distance
FROM unlisted LEFT JOIN near USING (name_key)"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion lag of staged readings, which determines the lookback window for KPI refreshes."""
    return monitoring.late_arrival_profile(
        *read_tables(spark, data_dir, STG_PRODUCTION, DIM_ASSET, DIM_DATE)
    )


ARRIVAL_LAGS_SQL = f"""
SELECT load_dtm::DATE AS load_date, source_system, count(*) AS readings, count(*) FILTER (lag > 86400) AS late_readings,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_seconds, min(prod_dt)::DATE AS oldest_prod_date
FROM (
    SELECT DISTINCT load_id, sent.load_dtm, source_system, prod_dt, date_diff('second', prod_dt, sent.load_dtm) AS lag
    FROM {sql.validated_readings()} WHERE outcome = 'ACCEPTED')
GROUP BY load_date, source_system"""


def approx_frequent_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent asset names in the raw production feed, with approximate row counts."""
    return sketches.approx_frequent_feed_names(
        read_table(spark, data_dir, STG_PRODUCTION)
    )


def asset_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each asset's status and field from the staged records."""
    return dimensions.asset_status_history(read_table(spark, data_dir, STG_ASSET))


ASSET_VERSIONS_SQL = """
SELECT asset_id, row_number() OVER history AS version_no, status, field_id, load_dtm AS valid_from,
    lead(load_dtm) OVER history AS valid_to
FROM (
    FROM stg_asset WHERE asset_id IS NOT NULL AND field_id IS NOT NULL AND status IN ('ACTIVE', 'INACTIVE')
    QUALIFY (status, field_id) IS DISTINCT FROM lag((status, field_id)) OVER (PARTITION BY asset_id ORDER BY load_id))
WINDOW history AS (PARTITION BY asset_id ORDER BY load_id)"""
