"""Format and parse error log entries for rejected rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import (
    concat_text,
    format_labelled_text,
    parse_labelled_text,
)
from gaugebook.plans.validation import MISSING_DIM_DATE, is_accepted

# Process names, message prefix and payload labels used in stored logs. Each label maps to its
# source column.
PRODUCTION_PROCESS = "sp_load_production_hourly"
DOWNTIME_PROCESS = "sp_load_downtime_events"
REJECT_PREFIX = "Rejected row: "
READING_PAYLOAD = {
    "asset_name": "asset_name",
    "prod_ts": "prod_ts",
    "oil": "oil_bbl_text",
    "gas": "gas_mcf_text",
    "water": "water_bbl_text",
}
MISSING_DATE_PAYLOAD = {
    "asset_id": "asset_id",
    "prod_dt": "prod_dt",
    "date_key": "date_key",
}
INCIDENT_PAYLOAD = {
    "asset_name": "asset_name",
    "start_ts": "start_ts",
    "end_ts": "end_ts",
    "reason": "reason_code",
}


def reading_log_entry() -> Column:
    """Build the log entry struct for a reading that failed validation.

    Invalid rows are logged with their raw values. An otherwise valid row whose date is missing from the
    date dimension is logged with its parsed values, because the error is in the warehouse.
    """
    outcome = F.col("outcome")
    missing_date_message = concat_text(outcome, F.lit(" date_key="), F.col("date_key"))
    missing_date_entry = _build_log_entry(
        PRODUCTION_PROCESS, MISSING_DATE_PAYLOAD, missing_date_message
    )
    raw_entry = _build_log_entry(PRODUCTION_PROCESS, READING_PAYLOAD, outcome)
    return F.when(outcome == MISSING_DIM_DATE, missing_date_entry).otherwise(raw_entry)


def incident_log_entry() -> Column:
    """Build the log entry struct for an incident that failed validation, using its raw values."""
    return _build_log_entry(DOWNTIME_PROCESS, INCIDENT_PAYLOAD, F.col("outcome"))


def build_log_entries(validated: DataFrame, entry: Column) -> DataFrame:
    """Return ``load_id`` and the fields of the ``entry`` struct for each rejected row."""
    return (
        validated.filter(~is_accepted())
        .withColumn("entry", entry)
        .select("load_id", "entry.*")
    )


def _build_log_entry(
    process_name: str, payload_cols: Mapping[str, str], message: Column
) -> Column:
    """Build a log entry struct. The payload must start with the asset and timestamp, which form the record key."""
    asset_col, time_col, *_ = payload_cols.values()
    return F.struct(
        F.lit(process_name).alias("process_name"),
        concat_text(F.col(asset_col), F.lit("|"), F.col(time_col)).alias("record_key"),
        concat_text(F.lit(REJECT_PREFIX), message).alias("err_msg"),
        format_labelled_text(payload_cols).alias("row_payload"),
    )


def extract_reject_code(message: Column) -> Column:
    """Extract the reject code from a log message, or return OTHER if it lacks the reject prefix."""
    first_word = F.substring_index(
        F.substr(message, F.lit(len(REJECT_PREFIX) + 1)), " ", 1
    )
    return F.when(message.startswith(REJECT_PREFIX), first_word).otherwise("OTHER")


def parse_logged_readings(log: DataFrame, code: str) -> DataFrame:
    """Reconstruct the staged readings rejected with ``code``, using ``err_id`` as ``load_id``.

    The log does not store the source system. Malformed payloads parse to nulls, which fail validation.
    """
    values = parse_labelled_text(F.col("row_payload"), list(READING_PAYLOAD))
    staging_cols = (name.removesuffix("_text") for name in READING_PAYLOAD.values())
    entries = log.filter(
        (F.col("process_name") == PRODUCTION_PROCESS)
        & (F.col("err_msg") == REJECT_PREFIX + code)
    )
    return entries.select(
        F.col("err_id").alias("load_id"),
        *(value.alias(name) for value, name in zip(values, staging_cols)),
        F.lit(None).cast("string").alias("source_system"),
    )
