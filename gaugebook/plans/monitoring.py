"""Feed and load monitoring: row counts, ingestion lag and data quality errors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.numbers import safe_divide
from gaugebook.functions.text import normalize_name
from gaugebook.functions.times import DAY_SECONDS, event_date, seconds_between
from gaugebook.operators.constraints import check_unique
from gaugebook.operators.merge import union_all
from gaugebook.operators.quantiles import exact_quantiles
from gaugebook.operators.spelling import fuzzy_match_names
from gaugebook.plans.rejects import extract_reject_code
from gaugebook.plans.validation import (
    is_accepted,
    deduplicate_assets_by_name,
    validate_downtime,
    validate_production,
)
from gaugebook.sources.scratch import materialize


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, row count and null count of every column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = F.array(
            *(F.count_if(F.col(column).isNull()) for column in df.columns)
        )
        counts = df.agg(F.count("*").alias("row_count"), null_counts.alias("nulls"))
        return counts.select(
            "row_count", F.posexplode("nulls").alias("index", "null_count")
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(df.columns)[F.col("index")].alias("column_name"),
            (F.col("index") + 1).alias("column_position"),
            "row_count",
            "null_count",
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def find_duplicate_asset_names(
    assets: DataFrame, incoming_assets: DataFrame
) -> DataFrame:
    """Find names shared by multiple stored or incoming assets, which would cause join fan-out in the loaders."""
    name_key = normalize_name("asset_name").alias("name_key")
    all_assets = assets.select(
        name_key, "asset_id", F.lit(True).alias("is_stored")
    ).unionByName(
        incoming_assets.select(name_key, "asset_id", F.lit(False).alias("is_stored"))
    )
    measures = F.count_distinct("asset_id").alias("assets"), F.count_if(
        "is_stored"
    ).alias("stored_assets")
    return check_unique(all_assets, "name_key", "asset_id", *measures)


def load_reconciliation(
    readings: DataFrame, incidents: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the count and share of staged rows per feed, load date and outcome, counting each row exactly once."""
    assets = deduplicate_assets_by_name(assets)
    feeds = {
        "production": validate_production(readings, assets, calendar),
        "downtime": validate_downtime(incidents, assets),
    }
    outcomes = union_all(
        df.select(
            F.lit(feed).alias("feed"),
            event_date("load_dtm").alias("load_date"),
            "outcome",
        )
        for feed, df in feeds.items()
    )
    day_total = F.sum("staged_rows").over(Window.partitionBy("feed", "load_date"))
    counts = outcomes.groupBy("feed", "load_date", "outcome").agg(
        F.count("*").alias("staged_rows")
    )
    return counts.withColumn("row_share", safe_divide(F.col("staged_rows"), day_total))


def late_arrival_profile(
    staged: DataFrame,
    assets: DataFrame,
    calendar: DataFrame,
    late_after_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Summarize the ingestion lag of accepted readings per load date and source, with exact percentiles."""
    keys = ["load_date", "source"]
    lag_counts = materialize(
        validate_production(staged, deduplicate_assets_by_name(assets), calendar)
        .filter(is_accepted())
        .groupBy(
            event_date("load_dtm").alias("load_date"),
            F.struct("source_system").alias("source"),
            seconds_between(F.col("prod_dt"), F.col("load_dtm")).alias("lag"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(event_date("prod_dt")).alias("oldest_prod_date"),
        )
    )
    totals = lag_counts.groupBy(*keys).agg(
        F.sum("rows").alias("readings"),
        F.sum(
            F.when(F.col("lag") > late_after_seconds, F.col("rows")).otherwise(0)
        ).alias("late_readings"),
        F.min("oldest_prod_date").alias("oldest_prod_date"),
    )
    percentiles = {"median_lag_seconds": 50, "p95_lag_seconds": 95}
    return totals.join(
        exact_quantiles(lag_counts, keys, "lag", "rows", percentiles), keys
    ).select(
        "load_date",
        "source.source_system",
        "readings",
        "late_readings",
        *percentiles,
        "oldest_prod_date"
    )


def error_log_summary(error_log: DataFrame) -> DataFrame:
    """Count total and duplicate log entries per day, process and reject code.

    An entry is a duplicate if an earlier one has the same content, so the duplicate count is the total
    minus the first occurrences.
    """
    keys = ["log_date", "process_name", "err_code"]
    entries = error_log.withColumn("log_date", event_date("err_dtm"))
    reject_code = extract_reject_code(F.col("err_msg"))
    unique_counts = (
        entries.groupBy("process_name", "record_key", "err_msg", "row_payload")
        .agg(F.min_by("log_date", "err_id").alias("log_date"))
        .withColumn("err_code", reject_code)
        .groupBy(*keys)
        .agg(F.count("*").alias("firsts"))
    )
    totals = (
        entries.withColumn("err_code", reject_code)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("record_key").alias("record_keys"),
        )
    )
    duplicate_count = F.col("entries") - F.zeroifnull("firsts")
    return totals.join(unique_counts, keys, "left").select(
        *totals.columns, duplicate_count.alias("repeated_entries")
    )


def unknown_asset_suggestions(
    staged: Sequence[DataFrame], assets: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return staged names that match no asset, with their row count and closest fuzzy match, if any."""
    name_key = normalize_name("asset_name").alias("name_key")
    known_assets = assets.select(name_key, "asset_id")
    unmatched = materialize(
        union_all(df.select(name_key) for df in staged)
        .groupBy("name_key")
        .agg(F.count("*").alias("staged_rows"))
        .join(known_assets, "name_key", "left")
        .filter(F.col("asset_id").isNull())
        .drop("asset_id")
    ).filter(F.col("name_key") != "")
    suggestions = fuzzy_match_names(
        unmatched, known_assets, "name_key", "asset_id", max_edits
    )
    return unmatched.join(
        suggestions.withColumnRenamed("asset_id", "suggested_asset_id"),
        "name_key",
        "left",
    )
