"""Decline curves, reserves and short-term forecasts for oil wells.

Each fit is a grouped aggregation over daily totals, so all wells are fitted in parallel inside the JVM.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import first_match
from gaugebook.functions.numbers import safe_divide
from gaugebook.functions.times import (
    DAY_SECONDS,
    date_literal,
    from_epoch_days,
    time_literal,
)
from gaugebook.plans.kpi import daily_production_series
from gaugebook.plans.outages import down_seconds_by_day
from gaugebook.plans.portfolio import wells
from gaugebook.schema import TOTAL_TYPE
from gaugebook.sources.scratch import materialize

MIN_DAYS = 14
YEAR_DAYS = 365.25

# Range of the Arps exponent in hundredths, from near-exponential to near-harmonic decline.
LOWEST_B, HIGHEST_B = 1, 99
COARSE_B_STEP = 7

# A daily rate is valid if uptime meets this minimum and the rate is within this factor of the rolling weekly median.
MIN_UPTIME = 0.5
OUTLIER_FACTOR = 1.5

# The forecast level is the median of the latest LEVEL_DAYS days with an uptime of at least STABLE_UPTIME.
LEVEL_DAYS = 9
STABLE_UPTIME = 0.8


def decline_curve_fit(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit an exponential decline curve per well by least squares on the log of positive daily oil volumes."""
    log_oil = F.log("oil_bbl")
    fits = (
        daily_production_series(readings)
        .filter(F.col("oil_bbl") > 0)
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("days_used"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.avg("day").alias("mean_day"),
            F.avg(log_oil).alias("mean_log"),
            F.regr_slope(log_oil, "day").alias("slope"),
        )
        .filter(F.col("days_used") >= MIN_DAYS)
    )

    def predict_rate(day):
        return F.exp(F.col("mean_log") + F.col("slope") * (day - F.col("mean_day")))

    return fits.join(wells(assets), "asset_id").select(
        "asset_id",
        from_epoch_days(F.col("first_day")).alias("first_date"),
        "days_used",
        predict_rate(F.col("first_day")).alias("initial_rate"),
        F.exp("slope").alias("daily_factor"),
        predict_rate(F.col("last_day") + 30).alias("rate_in_30_days"),
    )


def _well_days(
    readings: DataFrame, incidents: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return the oil volume and uptime fraction for each well and day with readings."""
    return (
        daily_production_series(readings)
        .join(wells(assets), "asset_id")
        .join(down_seconds_by_day(incidents), ["asset_id", "day"], "left")
        .select(
            "asset_id",
            "day",
            "oil_bbl",
            (1 - F.zeroifnull("down_seconds") / DAY_SECONDS).alias("uptime"),
        )
    )


def remaining_reserves(
    readings: DataFrame,
    incidents: DataFrame,
    assets: DataFrame,
    economic_limit_bbl: float = 1.0,
    min_annual_decline: float = 0.05,
    max_years: float = 30.0,
    idle_days: int = 14,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate each well's remaining oil reserves using the hyperbolic decline model of Arps (1945).

    Every well that has ever produced oil is evaluated as of the same date, by default the latest on which any well
    reported. Its ``status`` is one of:

    - STOPPED: no oil for ``idle_days``. Producing reserves are zero regardless of past production.
    - TOO_FEW_DAYS: fewer than 14 valid days, so no curve is fitted and the reserves are null.
    - PRODUCING: the curve falls from ``current_rate`` to the economic limit, both in barrels per day, at the nominal
      ``annual_decline``, which slows according to ``b_factor``. ``fit_error`` is the typical relative error.

    Three flags mark curves determined by an assumption rather than the data. ``decline_floored`` means the history
    was too flat, so ``min_annual_decline`` replaced ``fitted_decline``. ``life_capped`` means the curve was truncated
    at ``max_years``. ``b_at_limit`` means the best exponent was at a bound of its range, as is usual for a short history.
    """
    daily = _well_days(readings, incidents, assets)
    daily = materialize(
        daily.filter(F.col("day") <= F.unix_date(date_literal(as_of)))
        if as_of
        else daily
    )
    as_of_day = (
        F.unix_date(date_literal(as_of))
        if as_of
        else F.lit(daily.agg(F.max("day")).first()[0]).cast("bigint")
    )
    producers = (
        daily.filter(F.col("oil_bbl") > 0)
        .groupBy("asset_id")
        .agg(F.max("day").alias("last_oil_day"))
    )
    is_stopped = as_of_day - F.col("last_oil_day") >= idle_days
    status = first_match(
        {"STOPPED": is_stopped, "PRODUCING": F.col("curve").isNotNull()}, "TOO_FEW_DAYS"
    )

    rate = F.col("current_rate")
    b = F.col("b_factor")
    fitted_decline = F.col("fitted_decline")
    is_floored = fitted_decline < min_annual_decline
    annual_decline = F.when(is_floored, min_annual_decline).otherwise(fitted_decline)
    daily_decline = annual_decline / YEAR_DAYS
    days_to_limit = (
        F.pow(F.greatest(rate / economic_limit_bbl, F.lit(1.0)), b) - 1
    ) / (b * daily_decline)
    is_capped = days_to_limit > max_years * YEAR_DAYS
    remaining_days = F.when(is_capped, max_years * YEAR_DAYS).otherwise(days_to_limit)
    remaining_oil = (
        rate
        / ((1 - b) * daily_decline)
        * (1 - F.pow(1 + b * daily_decline * remaining_days, 1 - 1 / b))
    )
    return (
        producers.join(
            _fit_hyperbolas(materialize(_clean_daily_rates(daily)), as_of_day),
            "asset_id",
            "left",
        )
        .withColumns({"status": status, "curve": F.when(~is_stopped, F.col("curve"))})
        .select("asset_id", "last_oil_day", "status", "curve.*")
        .withColumns(
            {
                "as_of_date": from_epoch_days(as_of_day),
                "last_oil_date": from_epoch_days(F.col("last_oil_day")),
                "annual_decline": annual_decline,
                "remaining_days": F.when(is_stopped, 0.0).otherwise(remaining_days),
                "remaining_oil_bbl": F.when(is_stopped, 0.0).otherwise(remaining_oil),
                "decline_floored": is_floored,
                "life_capped": is_capped,
                "b_at_limit": b.isin(LOWEST_B / 100, HIGHEST_B / 100),
            }
        )
        .drop("last_oil_day")
    )


def _clean_daily_rates(daily: DataFrame) -> DataFrame:
    """Return uptime-adjusted daily rates, excluding days distorted by outages, data gaps or meter spikes."""
    week_window = Window.partitionBy("asset_id").orderBy("day").rowsBetween(-3, 3)
    median_rate = F.sort_array("week")[F.floor(F.size("week") / 2).cast("int")]
    return (
        daily.filter((F.col("oil_bbl") > 0) & (F.col("uptime") >= MIN_UPTIME))
        .select(
            "asset_id",
            "day",
            safe_divide(F.col("oil_bbl"), F.col("uptime")).alias("rate"),
        )
        .withColumn("week", F.collect_list("rate").over(week_window))
        .filter(
            (F.col("rate") / median_rate).between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR)
        )
    )


def _fit_hyperbolas(rates: DataFrame, as_of_day: Column) -> DataFrame:
    """Fit each well's ``curve`` with a coarse grid search over the exponent, then refine it in steps of 0.01."""
    coarse = _best_hyperbolas(
        rates,
        as_of_day,
        F.sequence(F.lit(LOWEST_B), F.lit(HIGHEST_B), F.lit(COARSE_B_STEP)),
    )
    joined = rates.join(
        coarse.select(
            "asset_id", F.round(F.col("curve.b_factor") * 100).alias("rough")
        ),
        "asset_id",
    )
    lower_bound = F.greatest(
        F.col("rough").cast("int") - COARSE_B_STEP + 1, F.lit(LOWEST_B)
    )
    upper_bound = F.least(
        F.col("rough").cast("int") + COARSE_B_STEP - 1, F.lit(HIGHEST_B)
    )
    return _best_hyperbolas(joined, as_of_day, F.sequence(lower_bound, upper_bound))


def _best_hyperbolas(
    rates: DataFrame, as_of_day: Column, b_hundredths: Column
) -> DataFrame:
    """Run one regression per candidate b, since rate^-b is linear in time, and keep each well's best fit."""
    b = F.col("b_factor")
    linearized_rate = F.pow("rate", -b)
    fits = (
        rates.withColumn("hundredths", F.explode(b_hundredths))
        .withColumn("b_factor", F.col("hundredths") / 100)
        .groupBy("asset_id", b)
        .agg(
            F.count("*").alias("days_used"),
            F.avg("day").alias("mean_day"),
            F.avg(F.log("rate")).alias("mean_log"),
            F.avg(linearized_rate).alias("mean"),
            F.var_pop(linearized_rate).alias("variance"),
            F.covar_pop(linearized_rate, "day").alias("covariance"),
            F.greatest(F.regr_slope(linearized_rate, "day"), F.lit(0.0)).alias("slope"),
        )
        .filter(F.col("days_used") >= MIN_DAYS)
    )
    fitted_value = F.col("mean") + F.col("slope") * (as_of_day - F.col("mean_day"))
    rmse = F.sqrt(
        F.greatest(F.col("variance") - F.col("slope") * F.col("covariance"), F.lit(0.0))
    )
    curve = F.struct(
        # The Box-Cox scaling puts the residuals of every b on the scale of ln(rate).
        (rmse * F.exp(b * F.col("mean_log")) / b).alias("fit_error"),
        b,
        "days_used",
        F.pow(fitted_value, -1 / b).alias("current_rate"),
        (F.col("slope") / (b * fitted_value) * YEAR_DAYS).alias("fitted_decline"),
    )
    return fits.groupBy("asset_id").agg(F.min(curve).alias("curve"))


def forecast_daily_oil(
    readings: DataFrame,
    incidents: DataFrame,
    assets: DataFrame,
    first_date: date,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast each well's daily oil production starting on ``first_date``, using only earlier data.

    The forecast is the median of the well's latest stable days, extrapolated at its fitted decline rate.
    The output also includes the well's historical mean as a baseline and actual production, where available.
    """
    oil, offset = F.col("oil_bbl"), F.col("offset")
    is_past = offset < 0
    first_day = F.unix_date(date_literal(first_date))
    daily = (
        _well_days(
            readings,
            incidents.filter(F.col("start_dt") < time_literal(first_date)),
            assets,
        )
        .withColumn("offset", F.col("day") - first_day)
        .filter(offset < horizon_days)
    )
    is_stable = F.col("uptime") >= STABLE_UPTIME
    rank_window = Window.partitionBy("asset_id").orderBy(
        F.desc(is_past), F.desc(is_stable), F.desc(offset)
    )
    in_level_sample = is_past & (F.col("preference") <= LEVEL_DAYS)
    trend = F.regr_slope(F.when(is_past & is_stable, F.log(oil)), offset)
    models = (
        daily.withColumn("preference", F.row_number().over(rank_window))
        .groupBy("asset_id")
        .agg(
            F.count_if(is_past).alias("past_days"),
            F.sum(F.when(is_past, oil)).alias("past_oil"),
            F.greatest(F.median(F.when(in_level_sample, oil)), F.lit(0.0)).alias(
                "level"
            ),
            F.avg(F.when(in_level_sample, offset)).alias("level_offset"),
            F.least(trend, F.lit(0.0)).alias("slope"),
            F.map_from_entries(
                F.collect_list(F.when(~is_past, F.struct(offset, oil)))
            ).alias("actuals"),
        )
        .filter(F.col("past_days") >= MIN_DAYS)
    )
    return models.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "asset_id",
        from_epoch_days(first_day + offset).alias("forecast_date"),
        (
            F.col("level") * F.exp(F.col("slope") * (offset - F.col("level_offset")))
        ).alias("predicted_oil"),
        safe_divide(F.col("past_oil"), F.col("past_days")).alias("baseline_oil"),
        F.try_element_at("actuals", offset.cast("bigint"))
        .cast(TOTAL_TYPE)
        .alias("actual_oil"),
    )
