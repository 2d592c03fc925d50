"""Operators for time intervals, represented as ``start`` and ``end`` columns in epoch seconds."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.times import DAY_SECONDS, HOUR_SECONDS, period_number
from gaugebook.operators.merge import BROADCAST_ROWS
from gaugebook.operators.running import max_before, with_running_aggregates

MAX_ARRAY_LENGTH = 4_096


def interval_length() -> Column:
    """Return an interval's duration in seconds."""
    return F.col("end") - F.col("start")


def expand_range(
    rows: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` through ``last``, in chunks to bound array size."""
    chunks = rows.withColumn(
        "_chunk", F.explode(F.sequence(first, last, F.lit(MAX_ARRAY_LENGTH)))
    )
    chunk_end = F.least(last, F.col("_chunk") + (MAX_ARRAY_LENGTH - 1))
    return chunks.withColumn(
        output_col, F.explode(F.sequence("_chunk", chunk_end))
    ).drop("_chunk")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], weight: Column, max_gap: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent or are at most ``max_gap`` seconds apart.

    Returns the keys, ``start``, ``end`` and the summed ``weight``. Intervals with the same start are
    pre-aggregated, so a task sorts at most 86,400 rows per key and day.
    """
    starts = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.sum(weight).alias("weight")
    )
    is_new_interval = F.col("reach").isNull() | (
        F.col("start") > F.col("reach") + max_gap
    )
    flagged = _with_running_max_end(starts, keys).withColumn(
        "opening", F.when(is_new_interval, F.col("start"))
    )
    labeled = with_running_aggregates(
        flagged, keys, "day", ["start"], {"last_opening": max_before("opening")}
    )
    return labeled.groupBy(
        *keys, F.coalesce("opening", "last_opening").alias("start")
    ).agg(F.max("end").alias("end"), F.sum("weight").alias("weight"))


def trim_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    label: str,
    precedence: Column | None = None,
) -> DataFrame:
    """Trim each key's labeled intervals so that overlapping time is attributed to the one that started first.

    Ties on start go to the lowest ``precedence``; by default the longest interval, then the lowest label.
    """
    rank = (
        F.struct((-F.col("end")).alias("shortness"), label)
        if precedence is None
        else precedence
    )
    deduped = intervals.groupBy(*keys, "start", "end").agg(
        F.min(F.struct(rank.alias("rank"), label)).alias("winner")
    )
    trimmed = _with_running_max_end(deduped, keys, "winner").select(
        *keys,
        F.col("winner")[label].alias(label),
        F.greatest("start", "reach").alias("start"),
        "end",
    )
    return trimmed.filter(interval_length() > 0)


def _with_running_max_end(
    intervals: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Add each interval's start ``day`` and the maximum end of its key's preceding intervals (``reach``)."""
    with_day = intervals.withColumn("day", period_number(F.col("start"), DAY_SECONDS))
    return with_running_aggregates(
        with_day, keys, "day", ["start", *tie_breakers], {"reach": max_before("end")}
    )


def split_intervals(intervals: DataFrame, period_col: str, length: int) -> DataFrame:
    """Split non-empty intervals at the boundaries of ``length``-second periods, numbered in ``period_col``.

    Intervals are half-open, [start, end), so one that ends at midnight produces no row for the next day.
    """
    start = F.col("start")
    end = F.col("end")
    period = F.col(period_col)
    slices = expand_range(
        intervals,
        period_col,
        period_number(start, length),
        period_number(end - 1, length),
    )
    return slices.withColumns(
        {
            "start": F.greatest(start, period * length),
            "end": F.least(end, (period + 1) * length),
        }
    )


def clip_to_days(intervals: DataFrame, days: Collection[int]) -> DataFrame:
    """Clip non-empty intervals to the given epoch days, returning one row per interval and overlapping ``day``.

    Candidate days come from the interval's own range or from ``days``, whichever is shorter. The cost per
    interval is therefore bounded by the size of ``days``, however long the interval is.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    first_day = period_number(start, DAY_SECONDS)
    last_day = period_number(end - 1, DAY_SECONDS)
    # Pass the days as one string literal to avoid a JVM call per day when building the plan.
    target_days = F.array_remove(
        F.split(F.lit(",".join(map(str, days))), ","), ""
    ).cast("array<bigint>")
    candidates = F.when(
        last_day - first_day < len(days), F.sequence(first_day, last_day)
    ).otherwise(
        F.filter(
            target_days, lambda target_day: target_day.between(first_day, last_day)
        )
    )
    slices = intervals.withColumn("day", F.explode(candidates)).filter(
        F.array_contains(target_days, day)
    )
    day_start = day * DAY_SECONDS
    return slices.withColumns(
        {
            "start": F.greatest(start, day_start),
            "end": F.least(end, day_start + DAY_SECONDS),
        }
    )


def covered_seconds_by_day(
    intervals: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the seconds covered by any interval matching each named condition, per key and epoch ``day``.

    Splitting at midnight lets each day be processed independently, with at most 86,400 distinct starts.
    """
    group_keys = [*keys, "day"]
    preceding = (
        Window.partitionBy(*group_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_seconds = {
        name: F.col(name) - F.greatest("start", F.max(name).over(preceding))
        for name in conditions
    }
    return (
        split_intervals(intervals.withColumns(dict(conditions)), "day", DAY_SECONDS)
        .groupBy(*group_keys, "start")
        .agg(
            *(
                F.max(F.when(F.col(name), F.col("end"))).alias(name)
                for name in conditions
            )
        )
        .withColumns(added_seconds)
        .groupBy(*group_keys)
        .agg(*(F.sum(F.greatest(name, F.lit(0))).alias(name) for name in conditions))
    )


def count_hours(intervals: DataFrame) -> int:
    """Sum the number of clock hours that each non-empty interval overlaps, without exploding the intervals."""
    first_hour = period_number(F.col("start"), HOUR_SECONDS)
    last_hour = period_number(F.col("end") - 1, HOUR_SECONDS)
    return intervals.agg(F.sum(last_hour - first_hour + 1)).first()[0] or 0


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_time: Column,
    num_hours: int | None = None,
) -> DataFrame:
    """Range-join each point to every interval that has the same key and contains it.

    The join is binned by key and clock hour. This spreads a hot key across bins, and only an interval's first
    and last bins can contain non-matching points.

    Spark estimates the intervals' size before they are split by hour, so it could broadcast any number of slices.
    A sort-merge join is therefore forced unless ``num_hours``, from `count_hours`, is known to be small.
    """
    slices = split_intervals(intervals, "_hour", HOUR_SECONDS)
    if num_hours is None or num_hours > BROADCAST_ROWS:
        slices = slices.hint("merge")
    binned = points.withColumn("_second", point_time).withColumn(
        "_hour", period_number(F.col("_second"), HOUR_SECONDS)
    )
    return (
        binned.join(slices, [*keys, "_hour"])
        .filter(
            (F.col("start") <= F.col("_second")) & (F.col("_second") < F.col("end"))
        )
        .drop("_second", "_hour", "start", "end")
    )
