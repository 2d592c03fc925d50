"""Portfolio production reports: rollups by field, operator and basin, and well comparisons.

Readings are pre-aggregated per asset and period before any dimension join or window, so an asset that
reports every second contributes no more rows than one that reports daily.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import first_match
from gaugebook.functions.numbers import (
    exact_sum,
    from_hundredths,
    has_positive_volume,
    safe_divide,
    rounded_mean,
    sum_or_zero,
    to_hundredths,
    volume_sum,
)
from gaugebook.functions.times import event_date, from_date_key, to_date_key
from gaugebook.operators.quantiles import exact_quantiles
from gaugebook.plans.kpi import daily_production
from gaugebook.schema import TOTAL_TYPE, VOLUMES
from gaugebook.sources.scratch import materialize


def wells(assets: DataFrame) -> DataFrame:
    """Return the ID, field and start date of every well, regardless of status."""
    return assets.filter(F.col("asset_type") == "WELL").select(
        "asset_id", "field_id", "start_date"
    )


def monthly_production(readings: DataFrame) -> DataFrame:
    """Compute exact volume totals per asset and ``month_start``."""
    first_of_month = (F.col("date_key") - F.col("date_key") % 100 + 1).alias(
        "first_key"
    )
    totals = readings.groupBy("asset_id", first_of_month).agg(*map(volume_sum, VOLUMES))
    return totals.select(
        "asset_id", from_date_key("first_key").alias("month_start"), *VOLUMES
    )


def monthly_production_rollup(
    readings: DataFrame, assets: DataFrame, fields: DataFrame
) -> DataFrame:
    """Roll up monthly volumes and reporting asset counts to each ``row_scope``: FIELD, OPERATOR and ALL."""
    levels = ["month_start", "operator_name", "field_id"]
    scope = first_match(
        {
            "FIELD": F.grouping("field_id") == 0,
            "OPERATOR": F.grouping("operator_name") == 0,
        },
        "ALL",
    )
    return (
        monthly_production(readings)
        .join(assets.join(fields, "field_id"), "asset_id")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            scope.alias("row_scope"),
            F.count("*").alias("assets"),
            *(exact_sum(name).alias(name) for name in VOLUMES),
        )
        .select(
            "month_start", "row_scope", "operator_name", "field_id", "assets", *VOLUMES
        )
    )


def top_wells_by_field(
    readings: DataFrame, assets: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` oil wells per field and month, with their share of oil from its producing wells."""
    keys = ["month_start", "field_id"]
    producing = (
        monthly_production(readings)
        .filter(F.col("oil_bbl") > 0)
        .join(wells(assets), "asset_id")
    )
    # Aggregate totals separately from the ranking so Spark can apply the top-N limit before the shuffle.
    totals = producing.groupBy(*keys).agg(F.sum("oil_bbl").alias("field_oil"))
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("oil_bbl"), "asset_id")
    )
    top_wells = producing.withColumn("well_rank", rank).filter(
        F.col("well_rank") <= top_n
    )
    return top_wells.join(totals, keys).select(
        *keys,
        "well_rank",
        "asset_id",
        F.col("oil_bbl").cast(TOTAL_TYPE),
        safe_divide(F.col("oil_bbl"), F.col("field_oil")).alias("field_share"),
    )


def well_fluid_ratios(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each well's monthly water cut and gas-oil ratio, plus the previous calendar month's water cut."""
    oil, gas, water = map(F.col, VOLUMES)
    by_asset = Window.partitionBy("asset_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(by_asset) == F.add_months(
        "month_start", -1
    )
    return (
        monthly_production(readings)
        .join(wells(assets), "asset_id")
        .withColumns(
            {
                "water_cut": safe_divide(water, oil + water),
                "gas_oil_ratio": safe_divide(gas, oil),
            }
        )
        .select("asset_id", "month_start", "water_cut", "gas_oil_ratio")
        .withColumn(
            "previous_water_cut",
            F.when(is_consecutive_month, F.lag("water_cut").over(by_asset)),
        )
    )


def well_type_curves(
    readings: DataFrame, assets: DataFrame, fields: DataFrame
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of wells' daily oil rates per basin and well age.

    Age is in full years since the well's ``start_date``. A well's rate at each age is its mean daily oil over
    days with positive oil volume. Wells without a start date and days before the start date are excluded.
    """
    keys = ["region", "years_in_service"]
    date_key_diff = F.col("date_key") - to_date_key("start_date")
    # Wrap the basin in a struct to make the join key null-safe, so fields without a basin form their own curve.
    basin_wells = wells(assets).join(
        fields.select("field_id", F.struct("basin").alias("region")), "field_id"
    )
    rates = materialize(
        daily_production(readings)
        .join(basin_wells, "asset_id")
        .filter((F.col("oil_bbl") > 0) & (date_key_diff >= 0))
        .groupBy(
            "asset_id",
            "region",
            F.floor(date_key_diff / 10_000).alias("years_in_service"),
        )
        .agg(
            to_hundredths(
                rounded_mean(F.sum("oil_bbl"), F.count("*"), TOTAL_TYPE)
            ).alias("rate")
        )
        .groupBy(*keys, "rate")
        .agg(F.count("*").alias("wells"))
    )
    percentiles = {"low_oil_bbl": 10, "median_oil_bbl": 50, "high_oil_bbl": 90}
    well_counts = rates.groupBy(*keys).agg(F.sum("wells").alias("wells"))
    return well_counts.join(
        exact_quantiles(rates, keys, "rate", "wells", percentiles), keys
    ).select(
        "region.basin",
        "years_in_service",
        "wells",
        *(from_hundredths(F.col(name), TOTAL_TYPE).alias(name) for name in percentiles),
    )


def weekly_oil_bridge(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Break down each field's week-over-week oil change by assets that started, stopped, gained or lost output.

    The week's oil equals previous + started + gained - stopped - lost. Weeks start on Monday and are
    compared only if the fact table's date range fully covers both.
    """
    week = F.col("week_start")
    oil = F.col("oil")
    prev_oil = F.col("previous")
    monday = F.trunc(from_date_key("date_key"), "week")
    first_date = _boundary_date(readings, F.min)
    last_date = _boundary_date(readings, F.max)
    # Emit each day's oil twice: as the current value for its week and the previous value for the next week.
    both_weeks = F.stack(
        F.lit(2),
        monday,
        "oil_bbl",
        F.lit(None),
        F.date_add(monday, 7),
        F.lit(None),
        "oil_bbl",
    )
    components = {
        "previous_oil_bbl": prev_oil,
        "started_bbl": F.when(prev_oil == 0, oil),
        "stopped_bbl": F.when(oil == 0, prev_oil),
        "gained_bbl": F.when(
            (prev_oil != 0) & (oil != 0) & (oil > prev_oil), oil - prev_oil
        ),
        "lost_bbl": F.when(
            (prev_oil != 0) & (oil != 0) & (oil < prev_oil), prev_oil - oil
        ),
        "oil_bbl": oil,
    }
    return (
        daily_production(readings)
        .select("asset_id", both_weeks.alias("week_start", "oil", "previous"))
        .filter(
            (F.date_sub(week, 7) >= first_date) & (F.date_add(week, 6) <= last_date)
        )
        .groupBy("asset_id", week)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ("oil", "previous")))
        .join(assets, "asset_id")
        .groupBy("field_id", week)
        .agg(*(sum_or_zero(value).alias(name) for name, value in components.items()))
    )


def _boundary_date(readings: DataFrame, agg_func: Callable[[str], Column]) -> Column:
    """Return the earliest or latest reading date as a scalar subquery."""
    return (
        readings.agg(agg_func("date_key").alias("key"))
        .select(from_date_key("key"))
        .scalar()
    )


def find_asset_status_mismatches(
    readings: DataFrame, assets: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Find assets whose status contradicts their production in the last ``lookback_days`` days of data."""
    activity = readings.groupBy("asset_id").agg(
        F.max(F.when(has_positive_volume(), F.col("prod_dt"))).alias(
            "last_productive_dt"
        )
    )
    latest_date = _boundary_date(readings, F.max)
    is_producing = F.coalesce(
        F.datediff(latest_date, event_date("last_productive_dt")) < lookback_days,
        F.lit(False),
    )
    mismatch_type = first_match(
        {
            "ACTIVE_BUT_IDLE": (F.col("status") == "ACTIVE") & ~F.col("produces"),
            "INACTIVE_BUT_PRODUCING": (F.col("status") == "INACTIVE")
            & F.col("produces"),
        }
    )
    return (
        assets.join(activity, "asset_id", "left")
        .withColumn("produces", is_producing)
        .select(
            "asset_id",
            "asset_name",
            mismatch_type.alias("finding"),
            "last_productive_dt",
        )
        .filter(F.col("finding").isNotNull())
    )
