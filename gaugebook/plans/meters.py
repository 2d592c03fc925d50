"""Detect meter faults that pass validation: reporting gaps, stuck values and spikes.

The data is skewed: one facility can send a third of all readings, so no plan here sorts all of an asset's
readings in one task. Windows over readings are partitioned by asset and day, which the fact table's key
limits to 86,400 rows. Results are then combined across days using a few rows per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of
from gaugebook.functions.numbers import from_hundredths, safe_divide, to_hundredths
from gaugebook.functions.times import (
    HOUR_SECONDS,
    epoch_seconds,
    from_date_key,
    from_epoch_seconds,
)
from gaugebook.operators.merge import join_summary
from gaugebook.operators.quantiles import exact_quantiles
from gaugebook.schema import PRODUCTS, VOLUMES, VOLUME_TYPE
from gaugebook.sources.scratch import materialize


def find_reading_gaps(readings: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Find gaps longer than both one hour and ``tolerance`` times the asset's median reporting interval."""
    second, interval = F.col("second"), F.col("step")
    by_day = Window.partitionBy("asset_id", "date_key").orderBy(second)
    intervals = readings.select(
        "asset_id", "date_key", epoch_seconds("prod_dt").alias("second")
    ).withColumns(
        {
            "step": second - F.lag(second).over(by_day),
            "ends_day": F.lead(second).over(by_day).isNull(),
        }
    )
    # Aggregate short intervals into counts, leaving at most 3,600 rows per asset plus 25 for each day.
    keep_time = interval.isNull() | (interval > HOUR_SECONDS) | F.col("ends_day")
    counts = intervals.groupBy(
        "asset_id", interval, F.when(keep_time, second).alias("second")
    ).agg(F.count("*").alias("times"))

    by_asset = Window.partitionBy("asset_id")
    cross_day_interval = second - F.lag(second).over(by_asset.orderBy(second))
    in_upper_half = F.sum("times").over(by_asset.orderBy(interval)) * 2 >= F.sum(
        "times"
    ).over(by_asset)
    return (
        counts.withColumn("step", F.coalesce(interval, cross_day_interval))
        .filter(interval.isNotNull())
        .withColumn("upper_step", F.when(in_upper_half, interval))
        .withColumn("usual_seconds", F.min("upper_step").over(by_asset))
        .filter(
            (interval > HOUR_SECONDS) & (interval > tolerance * F.col("usual_seconds"))
        )
        .select(
            "asset_id",
            from_epoch_seconds(second - interval).alias("gap_start"),
            from_epoch_seconds(second).alias("gap_end"),
            interval.alias("gap_seconds"),
            "usual_seconds",
        )
    )


def find_incomplete_reporting_days(
    readings: DataFrame, min_percent: int = 90
) -> DataFrame:
    """Find days on which an asset sent less than ``min_percent`` of its median daily reading count.

    The KPIs sum only the readings received, so a drop in production on these days may just be missing data.
    """
    count = F.col("readings")
    median_count = F.col("usual_readings")
    by_asset = Window.partitionBy("asset_id")
    in_upper_half = F.count("*").over(by_asset.orderBy(count)) * 2 >= F.count("*").over(
        by_asset
    )
    return (
        readings.groupBy("asset_id", "date_key")
        .agg(F.count("*").alias("readings"))
        .withColumn("upper_count", F.when(in_upper_half, count))
        .withColumn("usual_readings", F.min("upper_count").over(by_asset))
        .filter(count * 100 < median_count * min_percent)
        .select(
            "asset_id",
            from_date_key("date_key").alias("prod_date"),
            count,
            median_count,
        )
        .withColumn("completeness", safe_divide(count, median_count))
    )


def find_stuck_meter_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with identical volumes, excluding all-zero runs."""
    volumes = F.col("volumes")
    at_day_boundary = F.col("starts_day") | F.col("ends_day")
    daily_runs = _runs_within_days(readings).filter(
        at_day_boundary | (F.col("readings") >= min_readings)
    )
    # Only a day's first and last runs can extend into other days. The rest stay partitioned by day.
    daily_runs = daily_runs.withColumn(
        "own_day", F.when(~at_day_boundary, F.col("date_key"))
    )
    run_window = Window.partitionBy("asset_id", "own_day").orderBy("run_start")
    is_continuation = F.col("starts_day") & volumes.eqNullSafe(
        F.lag(volumes).over(run_window)
    )
    return (
        daily_runs.withColumn("continues", is_continuation)
        .withColumn("run_no", F.count_if(~F.col("continues")).over(run_window))
        .select("*", "volumes.*")
        .groupBy("asset_id", "own_day", "run_no", *VOLUMES)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & any_of(F.col(volume) != 0 for volume in VOLUMES)
        )
        .select("asset_id", "run_start", "run_end", "readings", *VOLUMES)
    )


def _runs_within_days(readings: DataFrame) -> DataFrame:
    """Find runs of identical volumes within each day, keeping single-reading runs only at day boundaries."""
    volumes = F.col("volumes")
    prev_volumes = F.col("previous")
    next_volumes = F.col("following")
    by_day = Window.partitionBy("asset_id", "date_key").orderBy("prod_dt")
    is_run_start = ~volumes.eqNullSafe(prev_volumes)
    is_run_end = ~volumes.eqNullSafe(next_volumes)
    position = F.struct("place", "prod_dt")
    return (
        readings.select(
            "asset_id", "date_key", "prod_dt", F.struct(*VOLUMES).alias("volumes")
        )
        .withColumn("place", F.row_number().over(by_day))
        .withColumns(
            {
                "previous": F.lag(volumes).over(by_day),
                "following": F.lead(volumes).over(by_day),
            }
        )
        .filter(
            (is_run_start != is_run_end) | prev_volumes.isNull() | next_volumes.isNull()
        )
        .withColumn(
            "first",
            F.when(is_run_start, position).otherwise(F.lag(position).over(by_day)),
        )
        .filter(is_run_end)
        .select(
            "asset_id",
            "date_key",
            volumes,
            F.col("first.prod_dt").alias("run_start"),
            F.col("prod_dt").alias("run_end"),
            (F.col("place") - F.col("first.place") + 1).alias("readings"),
            (F.col("first.place") == 1).alias("starts_day"),
            next_volumes.isNull().alias("ends_day"),
        )
    )


def find_production_anomalies(readings: DataFrame, max_mads: int = 6) -> DataFrame:
    """Find positive volumes more than ``max_mads`` median absolute deviations (MADs) from the asset's median.

    Medians are robust to the spikes being detected. An asset with a near-constant volume has a MAD of
    zero and reports no anomalies.
    """
    stats = _volume_median_and_mad(readings).filter(F.col("median_deviation") > 0)
    asset_stats = stats.groupBy("asset_id").agg(
        *(
            F.max(F.when(F.col("product_no") == product_no, F.col(stat))).alias(
                f"{product}_{stat}"
            )
            for product_no, product in enumerate(PRODUCTS)
            for stat in ("median_volume", "median_deviation")
        )
    )
    conditions, anomalies = [], []
    for product, name in PRODUCTS.items():
        volume = F.col(name)
        median = F.col(f"{product}_median_volume")
        mad = F.col(f"{product}_median_deviation")
        low, high = f"{product}_low", f"{product}_high"
        asset_stats = asset_stats.withColumns(
            {low: median - max_mads * mad, high: median + max_mads * mad}
        )
        conditions.append((volume > 0) & ~volume.between(F.col(low), F.col(high)))
        anomaly = F.struct(
            F.lit(product).alias("product"),
            volume.alias("volume"),
            median.alias("median_volume"),
            mad.alias("median_deviation"),
        )
        anomalies.append(F.when(conditions[-1], anomaly))
    # Materialize the thresholds so Spark knows their size and shuffles the readings only if necessary.
    flagged = readings.join(materialize(asset_stats), "asset_id").filter(
        any_of(conditions)
    )
    return flagged.select(
        "asset_id", "prod_dt", F.inline(F.array_compact(F.array(*anomalies)))
    )


def _volume_median_and_mad(readings: DataFrame) -> DataFrame:
    """Compute the exact median and MAD of positive volumes per asset and product, using value counts."""
    keys = ["asset_id", "product_no"]
    counts = materialize(
        readings.select(
            "asset_id", F.posexplode(F.array(*VOLUMES)).alias("product_no", "volume")
        )
        .filter(F.col("volume") > 0)
        .groupBy(*keys, "volume")
        .agg(F.count("*").alias("times"))
        .select(*keys, to_hundredths(F.col("volume")).alias("value"), "times")
    )
    medians = materialize(
        exact_quantiles(counts, keys, "value", "times", {"median": 50})
    )
    deviations = join_summary(counts, medians, keys).withColumn(
        "value", F.abs(F.col("value") - F.col("median"))
    )
    return (
        exact_quantiles(deviations, keys, "value", "times", {"deviation": 50})
        .join(medians, keys)
        .select(
            *keys,
            from_hundredths(F.col("median"), VOLUME_TYPE).alias("median_volume"),
            from_hundredths(F.col("deviation"), VOLUME_TYPE).alias("median_deviation"),
        )
    )
