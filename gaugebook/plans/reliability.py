"""Equipment reliability metrics: failure frequency, downtime causes and maintenance effectiveness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import safe_divide, sum_or_zero
from gaugebook.functions.times import HOUR_SECONDS, from_epoch_seconds
from gaugebook.operators.intervals import interval_length, merge_intervals
from gaugebook.operators.merge import join_summary
from gaugebook.operators.running import (
    aggregate_as_of,
    with_running_aggregates,
    sum_before,
    with_range_blocks,
)
from gaugebook.plans.outages import (
    incident_intervals,
    is_unplanned,
    outage_intervals,
    normalized_reason,
)
from gaugebook.sources.scratch import materialize


def asset_reliability(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each asset's unplanned outage count, mean time to repair and mean time between failures."""
    failures = F.col("failures")
    down_seconds = F.col("down")
    outage_stats = (
        outage_intervals(incidents.filter(is_unplanned()))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("failures"),
            F.sum(interval_length()).alias("down"),
            (F.max("end") - F.min("start")).alias("span"),
        )
    )
    return assets.join(outage_stats, "asset_id", "left").select(
        "asset_id",
        F.zeroifnull(failures).alias("failures"),
        safe_divide(down_seconds, failures * HOUR_SECONDS).alias("mttr_hours"),
        safe_divide(F.col("span") - down_seconds, (failures - 1) * HOUR_SECONDS).alias(
            "mtbf_hours"
        ),
    )


def downtime_pareto(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Rank unplanned downtime causes per asset type by descending hours, with their cumulative share.

    Reason codes are free text and there are only three asset types, so the ranking uses range blocks
    to avoid limiting parallelism to three tasks.
    """
    hours = F.col("downtime_hours")
    causes = (
        incidents.filter(is_unplanned())
        .groupBy("asset_id", "reason_code")
        .agg(
            F.count("*").alias("incidents"),
            F.sum("duration_hours").alias("downtime_hours"),
        )
        .join(assets, "asset_id")
        .groupBy("asset_type", normalized_reason().alias("reason"))
        .agg(
            F.sum("incidents").alias("incidents"),
            sum_or_zero(hours).alias("downtime_hours"),
        )
        .withColumn("worst_first", -hours)
    )
    keys = ["asset_type"]
    order_by = ["worst_first", "reason"]
    blocks = with_range_blocks(causes, keys, order_by, "block")
    running_aggs = {
        "causes_ahead": sum_before(F.lit(1)),
        "hours_ahead": sum_before(hours),
    }
    totals = blocks.groupBy(*keys).agg(F.sum(hours).alias("type_hours"))
    return join_summary(
        with_running_aggregates(blocks, keys, "block", order_by, running_aggs),
        totals,
        keys,
    ).select(
        "asset_type",
        "reason",
        "incidents",
        hours,
        (F.col("causes_ahead") + 1).cast("int").alias("reason_rank"),
        safe_divide(F.col("hours_ahead") + hours, F.col("type_hours")).alias(
            "cumulative_share"
        ),
    )


def chronic_failures(
    incidents: DataFrame, min_failures: int = 3, max_gap_hours: int = 72
) -> DataFrame:
    """Find clusters of repeat failures per asset and reason, which suggest that repairs missed the root cause.

    Each failure in a cluster starts at most ``max_gap_hours`` after the earlier ones have ended. Incidents
    with the same start time count as one failure, so duplicates do not affect the result.
    """
    keys = ["asset_id", "reason"]
    unplanned = incidents.filter(is_unplanned()).withColumn(
        "reason", normalized_reason()
    )
    failures = (
        incident_intervals(unplanned, "reason")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
    clusters = merge_intervals(failures, keys, F.lit(1), max_gap_hours * HOUR_SECONDS)
    return clusters.filter(F.col("weight") >= min_failures).select(
        *keys,
        from_epoch_seconds(F.col("start")).alias("first_start"),
        from_epoch_seconds(F.col("end")).alias("last_end"),
        F.col("weight").alias("failures"),
    )


def maintenance_effect(
    incidents: DataFrame, assets: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count failures starting within ``window_days`` before and after planned stops, per asset type and stop reason.

    A ``failure_ratio`` below 1 means that assets fail less often after this type of maintenance. A stop is
    included only if both of its windows lie within the recorded history. Counts are differences of the
    asset's cumulative failure count, which avoids a range join between stops and failures.
    """
    start = F.col("start_dt")
    end = F.col("end_dt")
    window = F.make_dt_interval(F.lit(window_days))
    bounds = {
        "opening": start - window,
        "stop": start,
        "restart": end,
        "closing": end + window,
    }
    earliest = incidents.agg(F.min(start)).scalar()
    latest = incidents.agg(F.max(start)).scalar()
    endpoints = materialize(
        incidents.filter((F.col("is_planned") == "Y") & (end > start))
        .select(
            "asset_id",
            normalized_reason().alias("reason"),
            *(time.alias(name) for name, time in bounds.items()),
        )
        .filter((F.col("opening") >= earliest) & (F.col("closing") <= latest))
        .distinct()
        .unpivot(["asset_id", "reason"], list(bounds), "mark", "moment")
    )
    failures = incidents.filter(is_unplanned()).select(
        "asset_id", start.alias("moment"), F.lit(1).alias("failure")
    )
    counts = aggregate_as_of(
        endpoints,
        failures.distinct(),
        ["asset_id"],
        "moment",
        {"so_far": sum_before("failure")},
    )

    def count_failures_before(bound: str) -> Column:
        return F.sum(F.when(F.col("mark") == bound, F.col("so_far")))

    return (
        join_summary(endpoints, counts, ["asset_id", "moment"])
        .join(assets, "asset_id")
        .groupBy("asset_type", "reason")
        .agg(
            F.count_if(F.col("mark") == "stop").alias("stops"),
            (count_failures_before("stop") - count_failures_before("opening")).alias(
                "failures_before"
            ),
            (count_failures_before("closing") - count_failures_before("restart")).alias(
                "failures_after"
            ),
        )
        .withColumn(
            "failure_ratio",
            safe_divide(F.col("failures_after"), F.col("failures_before")),
        )
    )
