"""Parse and validate staged rows, adding an ``outcome`` column that determines whether each row is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of, first_match
from gaugebook.functions.numbers import duration_hours, try_decimal
from gaugebook.functions.text import normalize_name, planned_flag
from gaugebook.functions.times import from_date_key, to_date_key, try_timestamp
from gaugebook.schema import FACT_DOWNTIME, FACT_PRODUCTION, VOLUMES

ACCEPTED = "ACCEPTED"
UNKNOWN_ASSET = "UNKNOWN_ASSET"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
BAD_NUMERIC = "BAD_NUMERIC"
NEGATIVE_VOLUME = "NEGATIVE_VOLUME"
MISSING_DIM_DATE = "MISSING_DIM_DATE"
END_BEFORE_START = "END_BEFORE_START"

# Columns loaded from accepted rows: the source load id plus the fact columns, excluding the event id.
READING_COLUMNS = ("load_id", *FACT_PRODUCTION.names)
INCIDENT_COLUMNS = (
    "load_id",
    *(name for name in FACT_DOWNTIME.names if name != "event_id"),
)


def is_accepted() -> Column:
    """Return a predicate for rows that passed validation."""
    return F.col("outcome") == ACCEPTED


def passes_row_checks() -> Column:
    """Return a predicate for readings that pass row-level checks, even if their date is not in the calendar."""
    return F.col("outcome").isin(ACCEPTED, MISSING_DIM_DATE)


def resolve_asset(staged: DataFrame, assets: DataFrame) -> DataFrame:
    """Left join on asset name to add ``asset_id``, ignoring case and leading or trailing spaces.

    There is no broadcast hint because the asset dimension is unbounded. Spark broadcasts it if it is small
    enough, and otherwise shuffles and splits skewed partitions.
    """
    asset_lookup = assets.select(
        normalize_name("asset_name").alias("_name"), "asset_id"
    )
    return (
        staged.withColumn("_name", normalize_name("asset_name"))
        .join(asset_lookup, "_name", "left")
        .drop("_name")
    )


def deduplicate_assets_by_name(assets: DataFrame) -> DataFrame:
    """Keep one asset per normalized name, so the validation join does not inflate feed row counts."""
    assets_by_name = assets.groupBy(normalize_name("asset_name").alias("name_key"))
    return assets_by_name.agg(
        F.min("asset_name").alias("asset_name"), F.min("asset_id").alias("asset_id")
    )


def unvalidated_reading_date() -> Column:
    """Cast ``prod_ts`` to a date. This is correct for every valid timestamp and much cheaper than validation."""
    return F.col("prod_ts").try_cast("date")


def filter_readings_by_date(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Filter staged readings to the ``date_key`` values in ``days``, ahead of the expensive validation step."""
    # Safe to broadcast: at most one row per calendar day.
    dates = F.broadcast(
        days.select("date_key")
        .distinct()
        .select(from_date_key("date_key").alias("day"))
    )
    return staged.join(dates, unvalidated_reading_date() == F.col("day"), "left_semi")


def parse_production(staged: DataFrame) -> DataFrame:
    """Add ``prod_dt`` and ``date_key`` and cast the volumes, keeping the raw strings as ``<volume>_text``."""
    return staged.withColumns(
        {
            "prod_dt": try_timestamp(F.col("prod_ts")),
            **{f"{volume}_text": F.col(volume) for volume in VOLUMES},
        }
    ).withColumns(
        {
            "date_key": to_date_key("prod_dt"),
            **{volume: try_decimal(F.col(volume)) for volume in VOLUMES},
        }
    )


def validate_production(
    staged: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per staged reading and matching asset, with typed values and an ``outcome``.

    A missing volume is rejected rather than treated as zero. The sign is checked after rounding, so -0.004 passes.
    """
    # Safe to broadcast: at most one narrow row per day up to the year 9999, regardless of fact table size.
    calendar_lookup = F.broadcast(
        calendar.select("date_key", F.lit(True).alias("_in_calendar"))
    )
    outcome = first_match(
        {
            UNKNOWN_ASSET: F.col("asset_id").isNull(),
            BAD_TIMESTAMP: F.col("prod_dt").isNull(),
            BAD_NUMERIC: any_of(F.col(volume).isNull() for volume in VOLUMES),
            NEGATIVE_VOLUME: any_of(F.col(volume) < 0 for volume in VOLUMES),
            MISSING_DIM_DATE: F.col("_in_calendar").isNull(),
        },
        otherwise=ACCEPTED,
    )
    resolved = resolve_asset(parse_production(staged), assets)
    return (
        resolved.join(calendar_lookup, "date_key", "left")
        .withColumn("outcome", outcome)
        .drop("_in_calendar")
    )


def readings_missing_dim_date(
    staged: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return readings rejected only for a missing calendar date. Readings on known dates skip validation."""
    date_keys = F.broadcast(calendar.select("date_key"))
    unmatched = staged.join(
        date_keys,
        to_date_key(unvalidated_reading_date()) == F.col("date_key"),
        "left_anti",
    )
    return validate_production(unmatched, assets, calendar).filter(
        F.col("outcome") == MISSING_DIM_DATE
    )


def parse_downtime(staged: DataFrame) -> DataFrame:
    """Add ``start_dt`` and ``end_dt``, and normalize ``is_planned`` to Y or N."""
    return staged.withColumns(
        {
            "start_dt": try_timestamp(F.col("start_ts")),
            "end_dt": try_timestamp(F.col("end_ts")),
            "is_planned": planned_flag("is_planned"),
        }
    )


def validate_downtime(staged: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per staged incident and matching asset, with typed values and an ``outcome``.

    Open and zero-duration incidents are rejected. Dates are not checked against the calendar.
    """
    start, end = F.col("start_dt"), F.col("end_dt")
    outcome = first_match(
        {
            UNKNOWN_ASSET: F.col("asset_id").isNull(),
            BAD_TIMESTAMP: start.isNull() | end.isNull(),
            END_BEFORE_START: end <= start,
        },
        otherwise=ACCEPTED,
    )
    return (
        resolve_asset(parse_downtime(staged), assets)
        .withColumn("outcome", outcome)
        .withColumn("duration_hours", F.when(is_accepted(), duration_hours(start, end)))
    )


def production_fact_rows(validated: DataFrame) -> DataFrame:
    """Return accepted readings as fact rows with their source ``load_id``. Keys are not deduplicated."""
    return validated.filter(is_accepted()).select(*READING_COLUMNS)


def downtime_fact_rows(validated: DataFrame) -> DataFrame:
    """Return accepted incidents as fact rows with their source ``load_id``. Event ids are assigned later."""
    return validated.filter(is_accepted()).select(*INCIDENT_COLUMNS)
