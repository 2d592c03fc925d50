"""Per-asset production time series at regular intervals.

Readings are pre-aggregated by hour or day before any window is applied, so an asset's window partition
grows with the length of its history rather than its reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.numbers import safe_divide, volume_sum
from gaugebook.functions.times import (
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_days,
    from_epoch_seconds,
    period_number,
)
from gaugebook.operators.intervals import expand_range
from gaugebook.plans.kpi import daily_production_series
from gaugebook.schema import TOTAL_TYPE, VOLUMES


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample readings to one row per asset and clock hour.

    A reading covers the time since the previous one, so each hour's volumes are distributed evenly over
    that hour and any gap immediately before it.
    """
    hour, span = F.col("hour"), F.col("span")
    by_asset = Window.partitionBy("asset_id").orderBy(hour)
    hourly_totals = (
        readings.groupBy(
            "asset_id",
            period_number(epoch_seconds("prod_dt"), HOUR_SECONDS).alias("hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            *(volume_sum(volume).cast("double").alias(volume) for volume in VOLUMES),
        )
        .withColumn("span", F.coalesce(hour - F.lag(hour).over(by_asset), F.lit(1)))
    )
    return expand_range(hourly_totals, "grid_hour", hour - span + 1, hour).select(
        "asset_id",
        from_epoch_seconds(F.col("grid_hour") * HOUR_SECONDS).alias("hour_start"),
        F.when(F.col("grid_hour") == hour, F.col("readings"))
        .otherwise(0)
        .alias("readings"),
        *((F.col(volume) / span).alias(volume) for volume in VOLUMES),
    )


def fill_missing_days(readings: DataFrame) -> DataFrame:
    """Return each asset's daily volumes, filling missing days between readings by linear interpolation."""
    day = F.col("day")
    by_asset = Window.partitionBy("asset_id").orderBy(day)
    observed = (
        daily_production_series(readings)
        .select("asset_id", day, *(F.col(volume).cast("double") for volume in VOLUMES))
        .withColumns(
            {f"next_{name}": F.lead(name).over(by_asset) for name in ("day", *VOLUMES)}
        )
    )
    is_estimated = F.col("grid_day") != day
    fraction = (F.col("grid_day") - day) / (F.col("next_day") - day)

    def interpolate(volume: str) -> Column:
        value = F.col(volume)
        next_value = F.col(f"next_{volume}")
        return F.when(is_estimated, value + (next_value - value) * fraction).otherwise(
            value
        )

    return expand_range(
        observed, "grid_day", day, F.coalesce(F.col("next_day") - 1, day)
    ).select(
        "asset_id",
        from_epoch_days(F.col("grid_day")).alias("prod_date"),
        *(interpolate(volume).alias(volume) for volume in VOLUMES),
        is_estimated.alias("is_estimated"),
    )


def rolling_production(readings: DataFrame) -> DataFrame:
    """Return daily oil with its rolling mean over seven calendar days, day-over-day change and running total."""
    oil = F.col("oil_bbl")
    by_asset = Window.partitionBy("asset_id").orderBy("day")
    trailing_7d = by_asset.rangeBetween(-6, 0)
    change = F.when(
        F.lag("day").over(by_asset) == F.col("day") - 1, oil - F.lag(oil).over(by_asset)
    )
    return daily_production_series(readings).select(
        "asset_id",
        "prod_date",
        oil.cast(TOTAL_TYPE),
        safe_divide(F.sum(oil).over(trailing_7d), F.count("*").over(trailing_7d)).alias(
            "oil_avg_7d"
        ),
        change.cast(TOTAL_TYPE).alias("oil_change"),
        F.sum(oil).over(by_asset).cast(TOTAL_TYPE).alias("oil_cumulative"),
    )
