"""Wall-clock downtime metrics.

The daily KPIs sum incident hours as reported. These plans count each second once, even when incidents
overlap. Incident intervals are half-open: [start, end).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import normalize_or_null
from gaugebook.functions.times import (
    DAY_SECONDS,
    epoch_seconds,
    from_epoch_days,
    from_epoch_seconds,
    period_number,
)
from gaugebook.operators.intervals import (
    covered_seconds_by_day,
    interval_length,
    merge_intervals,
)
from gaugebook.operators.running import with_running_aggregates, sum_before
from gaugebook.schema import KPI_DAILY
from gaugebook.sources.scratch import materialize


def is_unplanned() -> Column:
    """Return a predicate that matches unplanned incidents."""
    return F.col("is_planned") == "N"


def normalized_reason() -> Column:
    """Return the trimmed, case-normalized reason code, defaulting to UNSPECIFIED."""
    return F.coalesce(normalize_or_null("reason_code"), F.lit("UNSPECIFIED"))


def incident_intervals(incidents: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert incidents of positive duration to epoch-second intervals, keeping ``asset_id`` and ``extra_cols``."""
    return incidents.filter(F.col("end_dt") > F.col("start_dt")).select(
        "asset_id",
        *extra_cols,
        epoch_seconds("start_dt").alias("start"),
        epoch_seconds("end_dt").alias("end"),
    )


def outage_intervals(incidents: DataFrame) -> DataFrame:
    """Return each asset's disjoint downtime intervals, with the incident count as ``weight``."""
    return merge_intervals(incident_intervals(incidents), ["asset_id"], F.lit(1))


def merge_overlapping_downtime(incidents: DataFrame) -> DataFrame:
    """Merge each asset's overlapping or adjacent incidents into one row per outage."""
    return outage_intervals(incidents).select(
        "asset_id",
        from_epoch_seconds(F.col("start")).alias("outage_start"),
        from_epoch_seconds(F.col("end")).alias("outage_end"),
        interval_length().alias("outage_seconds"),
        F.col("weight").alias("incidents"),
    )


def down_seconds_by_day(incidents: DataFrame) -> DataFrame:
    """Compute ``down_seconds`` for each asset and epoch ``day`` with downtime."""
    return covered_seconds_by_day(
        incident_intervals(incidents), ["asset_id"], {"down_seconds": F.lit(True)}
    )


def calendar_day_uptime(incidents: DataFrame) -> DataFrame:
    """Compute total and unplanned downtime seconds and uptime percentage (0-100) per asset and day with downtime."""
    conditions = {"down_seconds": F.lit(True), "unplanned_seconds": is_unplanned()}
    uptime = (
        (DAY_SECONDS - F.col("down_seconds")).cast("decimal(5,0)") * 100 / DAY_SECONDS
    )
    return covered_seconds_by_day(
        incident_intervals(incidents, "is_planned"), ["asset_id"], conditions
    ).select(
        "asset_id",
        from_epoch_days(F.col("day")).alias("down_date"),
        *conditions,
        uptime.cast(KPI_DAILY.column("uptime_pct").type).alias("uptime_pct"),
    )


def field_peak_outages(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each field's peak number of concurrent outages, when it first occurred and its total duration."""
    second, delta = F.col("second"), F.col("change")
    endpoints = F.stack(
        F.lit(2), F.col("start"), F.lit(1), F.col("end"), F.lit(-1)
    ).alias("second", "change")
    deltas = materialize(
        outage_intervals(incidents)
        .join(assets, "asset_id")
        .select("field_id", endpoints)
        .groupBy("field_id", second)
        .agg(F.sum(delta).alias("change"))
        .filter(delta != 0)
        .withColumn("day", period_number(second, DAY_SECONDS))
    )
    cumulative = with_running_aggregates(
        deltas, ["field_id"], "day", ["second"], {"down_before": sum_before(delta)}
    )
    # A peak always starts with an increase and ends with a decrease, so its duration is sum(ends) - sum(starts).
    upper_level = F.col("down_before") + F.greatest(delta, F.lit(0))
    signed_time = F.when(delta < 0, second).otherwise(-second).cast("decimal(20,0)")
    concurrency_levels = cumulative.groupBy(
        "field_id", upper_level.alias("peak_assets_down")
    ).agg(
        from_epoch_seconds(F.min(second)).alias("first_peak_dt"),
        F.sum(signed_time).alias("seconds"),
    )
    max_level = F.max(F.struct("peak_assets_down", "first_peak_dt", "seconds"))
    peaks = concurrency_levels.groupBy("field_id").agg(max_level.alias("peak"))
    asset_counts = assets.groupBy("field_id").agg(F.count("*").alias("field_assets"))
    return peaks.join(asset_counts, "field_id").select(
        "field_id",
        "field_assets",
        "peak.peak_assets_down",
        "peak.first_peak_dt",
        F.col("peak.seconds").cast("bigint").alias("seconds_at_peak"),
    )
