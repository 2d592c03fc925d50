"""Downtime impact analysis: readings during and around incidents, deferred production and deferred revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of
from gaugebook.functions.numbers import exact_sum, has_positive_volume, safe_divide
from gaugebook.functions.times import (
    DAY_SECONDS,
    from_date_key,
    from_epoch_days,
    seconds_between,
)
from gaugebook.operators.intervals import (
    interval_length,
    split_intervals,
    trim_overlaps,
)
from gaugebook.operators.merge import join_summary
from gaugebook.operators.running import (
    aggregate_as_of,
    max_before,
    min_following,
    with_running_aggregates,
    sum_before,
)
from gaugebook.plans.kpi import ASSET_DAY_KEY, daily_downtime, daily_production_series
from gaugebook.plans.outages import (
    down_seconds_by_day,
    incident_intervals,
    normalized_reason,
)
from gaugebook.schema import PRODUCTS, TOTAL_TYPE, VOLUMES
from gaugebook.sources.scratch import materialize

# The products that have a price.
REVENUE_PRODUCTS = ("oil", "gas")


def downtime_without_production(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return downtime that starts on a day without readings. It appears in the downtime view but not in the KPIs."""
    reported = (
        readings.select(*ASSET_DAY_KEY).distinct().withColumn("reported", F.lit(True))
    )
    unmatched = (
        daily_downtime(incidents)
        .join(reported, ASSET_DAY_KEY, "left")
        .filter(F.col("reported").isNull())
    )
    return unmatched.select(
        "asset_id",
        from_date_key("date_key").alias("event_date"),
        "incidents",
        F.col("downtime_hours").cast(TOTAL_TYPE),
    )


def _incident_bounds(incidents: DataFrame) -> DataFrame:
    """Unpivot each incident into a start row and an end row (``is_end``), with the timestamp as ``prod_dt``."""
    bounds = F.stack(
        F.lit(2), F.lit(False), F.col("start_dt"), F.lit(True), F.col("end_dt")
    )
    return incidents.select("event_id", "asset_id", bounds.alias("is_end", "prod_dt"))


def production_during_downtime(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the asset's reading counts and volumes during each incident (start inclusive, end exclusive).

    These are the asset's running totals at the end minus those at the start, so the cost does not depend
    on incident duration or overlap.
    """
    counts = {
        "readings": F.lit(1),
        "productive_readings": has_positive_volume().cast("int"),
    }
    measures = readings.select("asset_id", "prod_dt", *VOLUMES).withColumns(counts)
    bounds = _incident_bounds(
        incidents.withColumn("end_dt", F.greatest("start_dt", "end_dt"))
    )
    aggregates = {name: sum_before(name) for name in (*counts, *VOLUMES)}
    totals = aggregate_as_of(bounds, measures, ["asset_id"], "prod_dt", aggregates)
    signed_totals = {
        name: F.when(F.col("is_end"), F.col(name)).otherwise(-F.col(name))
        for name in aggregates
    }
    return (
        join_summary(bounds, totals, ["asset_id", "prod_dt"])
        .groupBy("event_id", "asset_id")
        .agg(
            *(F.sum(signed_totals[name]).alias(name) for name in counts),
            *(exact_sum(signed_totals[name]).alias(name) for name in VOLUMES),
        )
    )


def readings_around_incidents(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the last productive reading before each incident and the first at or after its end, with no time limit."""
    reading = F.struct("prod_dt", "oil_bbl", "gas_mcf").alias("reading")
    productive = readings.filter(has_positive_volume()).select(
        "asset_id", "prod_dt", reading
    )
    bounds = _incident_bounds(incidents)
    aggregates = {"before": max_before("reading"), "after": min_following("reading")}
    nearest = aggregate_as_of(bounds, productive, ["asset_id"], "prod_dt", aggregates)
    start_cols = {
        "before_dt": F.col("before.prod_dt"),
        "oil_before": F.col("before.oil_bbl"),
        "gas_before": F.col("before.gas_mcf"),
    }
    end_cols = {
        "after_dt": F.col("after.prod_dt"),
        "oil_after": F.col("after.oil_bbl"),
        "gas_after": F.col("after.gas_mcf"),
        "restart_seconds": seconds_between(F.col("prod_dt"), F.col("after.prod_dt")),
    }
    return (
        join_summary(bounds, nearest, ["asset_id", "prod_dt"])
        .groupBy("event_id", "asset_id")
        .agg(
            *(
                F.max(F.when(~F.col("is_end"), value)).alias(name)
                for name, value in start_cols.items()
            ),
            *(
                F.max(F.when(F.col("is_end"), value)).alias(name)
                for name, value in end_cols.items()
            ),
        )
    )


def deferred_oil(
    incidents: DataFrame, readings: DataFrame, lookback_days: int = 14
) -> DataFrame:
    """Estimate deferred oil for each day with downtime, using the asset's mean rate on recent downtime-free days."""
    return _with_baselines(
        down_seconds_by_day(incidents), readings, lookback_days
    ).select(
        "asset_id",
        from_epoch_days(F.col("day")).alias("down_date"),
        "down_seconds",
        "baseline_days",
        "baseline_oil",
        (F.col("baseline_oil") * F.col("down_seconds") / DAY_SECONDS).alias(
            "deferred_oil_bbl"
        ),
    )


def deferred_oil_by_reason(
    incidents: DataFrame, readings: DataFrame, lookback_days: int = 14
) -> DataFrame:
    """Aggregate `deferred_oil` by month and reason, to rank causes by barrels rather than by hours as the dashboard does.

    Overlapping downtime is attributed to the incident that started first, so the reasons sum to the total
    loss. ``unvalued_seconds`` is downtime on days without a baseline, which contributes no oil.
    """
    seconds = F.col("seconds")
    baseline = F.col("baseline_oil")
    intervals = incident_intervals(
        incidents.withColumn("reason", normalized_reason()), "reason"
    )
    return (
        _attribute_daily_downtime(intervals, readings, lookback_days)
        .groupBy(
            F.trunc(from_epoch_days(F.col("day")), "month").alias("month_start"),
            "reason",
        )
        .agg(
            F.sum(seconds).alias("down_seconds"),
            F.sum(F.when(baseline.isNull(), seconds).otherwise(0)).alias(
                "unvalued_seconds"
            ),
            F.sum(F.zeroifnull(baseline) * seconds / DAY_SECONDS).alias(
                "deferred_oil_bbl"
            ),
        )
    )


def deferred_revenue(
    incidents: DataFrame,
    readings: DataFrame,
    assets: DataFrame,
    fields: DataFrame,
    quotes: DataFrame,
    lookback_days: int = 14,
) -> DataFrame:
    """Estimate deferred oil and gas by operator and reason, and their value at each day's prices.

    Losses are estimated as in `deferred_oil`. Overlapping downtime is attributed to the incident that started first;
    the lowest id wins ties. ``unvalued_seconds`` lack a baseline or a price; any known volume or revenue still counts.
    """
    seconds = F.col("seconds")
    intervals = incident_intervals(
        incidents.withColumn("reason", normalized_reason()), "reason", "event_id"
    )
    operators = assets.join(fields, "field_id").select("asset_id", "operator_name")
    losses = materialize(
        _attribute_daily_downtime(intervals, readings, lookback_days, F.col("event_id"))
        .join(operators, "asset_id")
        .groupBy("operator_name", "reason", "day")
        .agg(
            F.sum(seconds).alias("seconds"),
            F.sum(F.when(F.col("baseline_oil").isNull(), seconds).otherwise(0)).alias(
                "without_baseline"
            ),
            *(
                F.sum(F.col(f"baseline_{product}") * seconds / DAY_SECONDS).alias(
                    product
                )
                for product in REVENUE_PRODUCTS
            ),
        )
    )
    is_price_missing = any_of(
        F.col(f"{product}_price").isNull() for product in REVENUE_PRODUCTS
    )
    revenues = {
        f"{product}_revenue": F.col(product) * F.col(f"{product}_price")
        for product in REVENUE_PRODUCTS
    }
    metrics = {
        f"deferred_{PRODUCTS[product]}": F.col(product) for product in REVENUE_PRODUCTS
    } | revenues
    return (
        losses.join(_prices_as_of(losses.select("day"), quotes), "day")
        .groupBy("operator_name", "reason")
        .agg(
            F.sum(seconds).alias("down_seconds"),
            F.sum(
                F.when(is_price_missing, seconds).otherwise(F.col("without_baseline"))
            ).alias("unvalued_seconds"),
            *(
                F.zeroifnull(F.sum(value)).alias(name)
                for name, value in metrics.items()
            ),
        )
    )


def _prices_as_of(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Forward-fill each product's price to each epoch ``day``, using the latest quote when a day has several."""
    price_cols = [f"{product}_price" for product in REVENUE_PRODUCTS]

    def latest_quote(price_col: str) -> Column:
        return F.max(
            F.when(F.col(price_col).isNotNull(), F.struct("day", "price_id", price_col))
        ).alias(price_col)

    timeline = (
        quotes.withColumn("day", F.unix_date("price_date"))
        .unionByName(days, allowMissingColumns=True)
        .groupBy("day")
        .agg(*map(latest_quote, price_cols))
        .withColumns({"market": F.lit(1), "block": F.floor(F.col("day") / 1000)})
    )
    with_previous = with_running_aggregates(
        timeline,
        ["market"],
        "block",
        ["day"],
        {f"last_{name}": max_before(name) for name in price_cols},
    )
    return with_previous.select(
        "day",
        *(F.coalesce(name, f"last_{name}")[name].alias(name) for name in price_cols),
    )


def _attribute_daily_downtime(
    intervals: DataFrame,
    readings: DataFrame,
    lookback_days: int,
    tiebreaker: Column | None = None,
) -> DataFrame:
    """Return the downtime ``seconds`` attributed to each asset, day and reason, with that day's baselines."""
    attributed = materialize(
        split_intervals(
            trim_overlaps(intervals, ["asset_id"], "reason", tiebreaker),
            "day",
            DAY_SECONDS,
        )
        .groupBy("asset_id", "day", "reason")
        .agg(F.sum(interval_length()).alias("seconds"))
    )
    downtime_days = attributed.groupBy("asset_id", "day").agg(
        F.sum("seconds").alias("down_seconds")
    )
    return attributed.join(
        _with_baselines(downtime_days, readings, lookback_days), ["asset_id", "day"]
    )


def _with_baselines(
    downtime_days: DataFrame, readings: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the day count, mean oil and mean gas over the lookback days on which the asset had readings and no downtime."""
    lookback_window = (
        Window.partitionBy("asset_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    baseline_volumes = {
        product: F.when(F.col("down_seconds").isNull(), F.col(PRODUCTS[product]))
        for product in REVENUE_PRODUCTS
    }
    day_count = F.count(baseline_volumes["oil"]).over(lookback_window)
    means = (
        safe_divide(F.sum(volume).over(lookback_window), day_count).alias(
            f"baseline_{name}"
        )
        for name, volume in baseline_volumes.items()
    )
    return (
        daily_production_series(readings)
        .join(downtime_days, ["asset_id", "day"], "full")
        .select(*downtime_days.columns, day_count.alias("baseline_days"), *means)
        .filter(F.col("down_seconds").isNotNull())
    )
