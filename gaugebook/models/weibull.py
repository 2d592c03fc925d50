"""Weibull model of time between failures. A shape above 1 indicates wear-out; below 1, clustered failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    period_number,
)
from gaugebook.operators.merge import join_summary, union_all
from gaugebook.operators.running import max_before, with_running_aggregates
from gaugebook.plans.outages import is_unplanned
from gaugebook.sources.scratch import materialize

GROUP_KEYS = ["field_id", "asset_type"]

# Relative step size at which Newton's method stops. The remaining error is on the order of its square.
CONVERGENCE_TOLERANCE = 1e-7


def failure_interval_weibull(
    incidents: DataFrame, assets: DataFrame, min_intervals: int = 20
) -> DataFrame:
    """Fit a Weibull distribution to the hours between unplanned incident starts, per field and asset type.

    The maximum-likelihood equation is solved by Newton's method from a method-of-moments estimate. Each iteration
    is one aggregation over the exact intervals of all unconverged groups, so a group can be of any size.
    Convergence takes about five iterations.
    """
    intervals = materialize(
        _failure_intervals(incidents)
        .join(assets, "asset_id")
        .select(*GROUP_KEYS, "seconds", "times")
    )
    groups = (
        intervals.groupBy(*GROUP_KEYS)
        .agg(
            F.sum("times").alias("intervals"),
            F.min("seconds").alias("shortest"),
            F.max("seconds").alias("longest"),
        )
        .filter(
            (F.col("intervals") >= min_intervals)
            & (F.col("shortest") < F.col("longest"))
        )
    )
    mean, mean_square = (
        F.sum(F.col("times") * _depth() ** power) / F.sum("times") for power in (1, 2)
    )
    moment_estimate = (
        F.sqrt(6 * F.greatest(mean_square - mean * mean, F.lit(0.0))) / F.pi()
    )
    initial_guess = F.when(
        (moment_estimate > 0) & (moment_estimate < mean), moment_estimate
    ).otherwise(mean / 2)
    unconverged = (
        join_summary(intervals, groups, GROUP_KEYS)
        .groupBy(*GROUP_KEYS, "intervals", "longest")
        .agg(
            mean.alias("mean_depth"),
            F.lit(0.0).alias("low"),
            (2 * mean).alias("high"),
            initial_guess.alias("spread"),
        )
    )
    converged = []
    while not converged or not unconverged.isEmpty():
        estimates = materialize(_newton_step(intervals, unconverged))
        converged.append(estimates.filter("is_solved"))
        unconverged = estimates.filter(~F.col("is_solved")).select(*unconverged.columns)
    return union_all(converged).select(
        *GROUP_KEYS, "intervals", (1 / F.col("spread")).alias("shape"), "scale_hours"
    )


def _depth() -> Column:
    """Return ln(longest / interval), the only per-interval input to the likelihood. Its powers do not overflow."""
    return F.log1p((F.col("longest") - F.col("seconds")) / F.col("seconds"))


def _newton_step(intervals: DataFrame, estimates: DataFrame) -> DataFrame:
    """Step each group's ``spread`` (1 / shape) towards the root bracketed by ``low`` and ``high``.

    At the root, the spread equals the mean depth minus the mean depth weighted by exp(-depth / spread), with depth
    as in `_depth`. A step that would pass the bracket's midpoint falls back to bisection, preventing oscillation.
    """
    spread = F.col("spread")
    low = F.col("low")
    high = F.col("high")
    weight = F.col("times") * F.exp(-_depth() / spread)
    weighted_sums = (
        F.sum(weight * _depth() ** power).alias(f"sum{power}") for power in range(3)
    )
    weighted_mean = F.col("sum1") / F.col("sum0")
    residual = spread + weighted_mean - F.col("mean_depth")
    candidate = spread - residual / (
        1 + (F.col("sum2") / F.col("sum0") - weighted_mean**2) / spread**2
    )
    log_mean_weight = F.log(F.col("sum0") / F.col("intervals")) - weighted_mean * (
        1 / candidate - 1 / spread
    )
    has_converged = (
        F.least(F.abs(candidate - spread), high - low) <= CONVERGENCE_TOLERANCE * spread
    )
    is_safe_step = has_converged | (F.abs(candidate - spread) <= (high - low) / 2)
    return (
        join_summary(intervals, estimates, GROUP_KEYS)
        .groupBy(*estimates.columns)
        .agg(*weighted_sums)
        .withColumn("low", F.when(residual < 0, spread).otherwise(low))
        .withColumn("high", F.when(residual < 0, high).otherwise(spread))
        .withColumns(
            {
                "is_solved": has_converged,
                "scale_hours": F.exp(log_mean_weight * candidate)
                * F.col("longest")
                / HOUR_SECONDS,
                "spread": F.when(is_safe_step, candidate).otherwise((low + high) / 2),
            }
        )
    )


def _failure_intervals(incidents: DataFrame) -> DataFrame:
    """Count occurrences (``times``) of each gap (``seconds``) between an asset's consecutive distinct failure times."""
    starts = (
        incidents.filter(is_unplanned())
        .select("asset_id", epoch_seconds("start_dt").alias("start"))
        .distinct()
        .withColumn("day", period_number(F.col("start"), DAY_SECONDS))
    )
    lagged = with_running_aggregates(
        starts, ["asset_id"], "day", ["start"], {"previous": max_before("start")}
    )
    gap_seconds = (F.col("start") - F.col("previous")).alias("seconds")
    return (
        lagged.dropna()
        .groupBy("asset_id", gap_seconds)
        .agg(F.count("*").alias("times"))
    )
