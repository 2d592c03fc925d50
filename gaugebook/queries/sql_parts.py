"""Shared DuckDB SQL fragments for cross-checking query results.

DuckDB divides decimals in floating point, which rounds ties incorrectly, so division uses integer hundredths.
"""


def name_key(expr: str) -> str:
    """Return SQL that normalizes a name for matching by trimming spaces and uppercasing it."""
    return f"upper(trim({expr}, ' '))"


def date_key(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a yyyymmdd integer key."""
    return f"CAST(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}) AS BIGINT)"


def is_number(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a well-formed number of any magnitude."""
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+) *')"


def _parse_decimal(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST(trim({expr}, ' ') AS DECIMAL(12, 2)) END"


def _parse_timestamp(expr: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND trim({expr}, ' ') NOT LIKE '0000%'
        THEN TRY_CAST(trim({expr}, ' ') AS TIMESTAMP) END"""


def divide_to_decimal(hundredths: str, divisor: str | int, precision: int) -> str:
    """Return SQL that converts ``hundredths / divisor`` to a decimal with scale 2, rounding ties away from zero."""
    dividend = f"CAST({hundredths} AS HUGEINT)"
    rounded_quotient = (
        f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"CAST(CAST({rounded_quotient} AS DECIMAL(18, 0)) * 0.01 AS DECIMAL({precision}, 2))"


PRODUCTIVE = "(oil_bbl > 0 OR gas_mcf > 0 OR water_bbl > 0)"


def _with_assets(staging_table: str) -> str:
    return f"{staging_table} sent LEFT JOIN dim_asset ON {name_key('sent.asset_name')} = {name_key('dim_asset.asset_name')}"


def validated_readings(staging_table: str = "stg_production_hourly") -> str:
    """Return SQL for staged readings with asset ID, parsed values and validation outcome. ``sent`` holds the raw row."""
    return f"""(
    SELECT *, CASE
        WHEN asset_id IS NULL THEN 'UNKNOWN_ASSET'
        WHEN prod_dt IS NULL THEN 'BAD_TIMESTAMP'
        WHEN oil_bbl + gas_mcf + water_bbl IS NULL THEN 'BAD_NUMERIC'
        WHEN least(oil_bbl, gas_mcf, water_bbl) < 0 THEN 'NEGATIVE_VOLUME'
        WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'MISSING_DIM_DATE'
        ELSE 'ACCEPTED' END AS outcome
    FROM (
        SELECT sent, load_id, asset_id, source_system, {_parse_timestamp("prod_ts")} AS prod_dt, {date_key("prod_dt")} AS date_key,
            {_parse_decimal("oil_bbl")} AS oil_bbl, {_parse_decimal("gas_mcf")} AS gas_mcf, {_parse_decimal("water_bbl")} AS water_bbl
        FROM {_with_assets(staging_table)}))"""


def validated_incidents(staging_table: str = "stg_downtime_events") -> str:
    """Return SQL for staged incidents with asset ID, parsed values and validation outcome. ``sent`` holds the raw row."""
    duration_hours = divide_to_decimal("date_diff('second', start_dt, end_dt)", 36, 8)
    return f"""(
    SELECT sent, load_id, asset_id, reason_code, reason_desc,
        {_parse_timestamp("start_ts")} AS start_dt, {_parse_timestamp("end_ts")} AS end_dt,
        if({name_key("is_planned")} IN ('Y', 'YES', 'TRUE', '1'), 'Y', 'N') AS is_planned,
        CASE
            WHEN asset_id IS NULL THEN 'UNKNOWN_ASSET'
            WHEN start_dt < end_dt THEN 'ACCEPTED'
            WHEN start_dt >= end_dt THEN 'END_BEFORE_START'
            ELSE 'BAD_TIMESTAMP' END AS outcome,
        CASE WHEN outcome = 'ACCEPTED' THEN {duration_hours} END AS duration_hours
    FROM {_with_assets(staging_table)})"""


def latest_readings(
    staging_table: str = "stg_production_hourly", outcome: str = "ACCEPTED"
) -> str:
    """Return SQL for the latest reading per asset and timestamp, among those with the given outcome."""
    return f"""(
    SELECT asset_id, date_key, prod_dt, oil_bbl, gas_mcf, water_bbl, source_system, load_id
    FROM {validated_readings(staging_table)} WHERE outcome = '{outcome}'
    QUALIFY load_id = max(load_id) OVER (PARTITION BY asset_id, prod_dt))"""


def accepted_incidents(staging_table: str = "stg_downtime_events") -> str:
    """Return SQL for the accepted incidents as fact rows without ``event_id``."""
    return f"""(
    SELECT asset_id, start_dt, end_dt, duration_hours, reason_code, reason_desc, is_planned
    FROM {validated_incidents(staging_table)} WHERE outcome = 'ACCEPTED')"""


LOADED_READINGS = f"""(
    WITH winners AS {latest_readings()}
    SELECT * EXCLUDE (load_id) FROM winners
    UNION ALL FROM fact_production_hourly ANTI JOIN winners USING (asset_id, prod_dt))"""

LOADED_INCIDENTS = f"(SELECT * EXCLUDE (event_id) FROM fact_downtime_events UNION ALL FROM {accepted_incidents()})"


VALID_ASSET_RECORDS = """(
    FROM stg_asset SEMI JOIN dim_field USING (field_id)
    WHERE asset_id IS NOT NULL AND length(asset_name) <= 100
        AND asset_type IN ('WELL', 'COMPRESSOR', 'FACILITY') AND status IN ('ACTIVE', 'INACTIVE'))"""

ACCEPTED_ASSET_RECORDS = f"""(
    WITH candidates AS (
        SELECT * EXCLUDE (load_id, load_dtm) FROM {VALID_ASSET_RECORDS}
        QUALIFY load_id = max(load_id) OVER (PARTITION BY asset_id))
    FROM candidates own ANTI JOIN (FROM candidates UNION ALL FROM dim_asset) other
    ON {name_key("own.asset_name")} = {name_key("other.asset_name")} AND own.asset_id <> other.asset_id)"""


def kpis(
    readings: str = "fact_production_hourly", incidents: str = "fact_downtime_events"
) -> str:
    """Return SQL that computes KPIs for each asset and day with at least one reading."""
    return f"""(
    SELECT date_key, asset_id,
        CAST(sum(oil_bbl) AS DECIMAL(14, 2)) AS oil_bbl_day,
        CAST(sum(gas_mcf) AS DECIMAL(14, 2)) AS gas_mcf_day,
        CAST(sum(water_bbl) AS DECIMAL(14, 2)) AS water_bbl_day,
        CAST(coalesce(sum(duration_hours), 0) AS DECIMAL(10, 2)) AS downtime_hours,
        {divide_to_decimal("(24 - downtime_hours) * 10000", 24, 6)} AS uptime_pct
    FROM (
        FROM {readings}
        UNION ALL BY NAME SELECT asset_id, {date_key("start_dt")} AS date_key, duration_hours FROM {incidents})
    GROUP BY date_key, asset_id HAVING count(prod_dt) > 0)"""


def kpi_view(kpi_rows: str, extra_columns: str = "") -> str:
    """Return SQL that joins KPI rows to the date, asset and field dimensions."""
    return f"""(
    SELECT full_date, {extra_columns} asset_name, asset_type, field_name, operator_name,
        kpi.* EXCLUDE (date_key, asset_id)
    FROM {kpi_rows} kpi
    JOIN dim_asset USING (asset_id) JOIN dim_field USING (field_id) JOIN dim_date USING (date_key))"""


# Each feed's fields and their maximum lengths.
_FEED_WIDTHS = {
    "production": dict(
        asset_name=100,
        prod_ts=19,
        oil_bbl=50,
        gas_mcf=50,
        water_bbl=50,
        source_system=30,
    ),
    "downtime": dict(
        asset_name=100,
        start_ts=19,
        end_ts=19,
        reason_code=20,
        reason_desc=200,
        is_planned=5,
    ),
}


def parsed_lines(feed: str) -> str:
    """Return SQL that parses a feed's CSV lines, skipping headers and empty lines. ``sound`` flags valid lines."""
    max_lengths = _FEED_WIDTHS[feed]
    record_pattern = (
        "^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(max_lengths)) + "$"
    )
    fields = ", ".join(
        f"""nullif(if(cut.{name} LIKE '"%', replace(cut.{name}[2:-2], '""', '"'), cut.{name}), '') AS {name}"""
        for name in max_lengths
    )
    length_checks = " AND ".join(
        f"coalesce(length({name}), 0) <= {max_length}"
        for name, max_length in max_lengths.items()
    )
    return f"""(
    SELECT feed, file_name, line_no, {fields}, regexp_full_match(line_text, '{record_pattern}') AND {length_checks} AS sound
    FROM (SELECT *, regexp_extract(line_text, '{record_pattern}', {list(max_lengths)}) AS cut FROM feed_lines)
    WHERE feed = '{feed}' AND line_no <> 1 AND line_text <> '')"""


def staged_lines(feed: str, after: str = "0") -> str:
    """Return SQL for a feed's valid lines as staging rows, with load IDs starting at ``after + 1``."""
    return f"""(
    SELECT {after} + row_number() OVER (ORDER BY file_name, line_no) AS load_id, {", ".join(_FEED_WIDTHS[feed])}
    FROM {parsed_lines(feed)} WHERE sound)"""


DAILY_VOLUMES = """(
    SELECT asset_id, CAST(prod_dt AS DATE) AS prod_date,
        sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf, sum(water_bbl) AS water_bbl
    FROM fact_production_hourly GROUP BY ALL)"""
