"""Detect sustained level shifts in an asset's production, such as from a workover or a permanent loss."""

from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import to_hundredths
from gaugebook.plans.kpi import daily_production_series


def production_level_shifts(
    readings: DataFrame, min_days: int = 5, min_ratio: float = 1.25
) -> DataFrame:
    """Split each asset's oil-producing days into segments of steady production using binary segmentation.

    A segment is split at the point that minimizes squared error, with at least ``min_days`` on each side,
    provided that one side's mean exceeds ``min_ratio`` times the other's. The search runs on one value
    per asset and day, regardless of reporting frequency.
    """
    history = F.sort_array(
        F.collect_list(
            F.struct("prod_date", to_hundredths(F.col("oil_bbl")).alias("oil"))
        )
    )
    dates = F.col("history.prod_date")
    start = F.col("start")
    stop = F.col("stop")
    return (
        daily_production_series(readings)
        .where(F.col("oil_bbl") > 0)
        .groupBy("asset_id")
        .agg(history.alias("history"))
        .select(
            "asset_id",
            "history",
            F.inline(_find_steady_segments(F.col("history.oil"), min_days, min_ratio)),
        )
        .select(
            "asset_id",
            dates[start].alias("first_date"),
            dates[stop - 1].alias("last_date"),
            (stop - start).cast("bigint").alias("days_used"),
            "mean_oil",
        )
    )


def _find_steady_segments(
    oil_hundredths: Column, min_days: int, min_ratio: float
) -> Column:
    """Return a series' segments as index ranges. Python's arbitrary-precision integers keep comparisons exact."""
    ratio_numerator, ratio_denominator = min_ratio.as_integer_ratio()

    def find_best_split(cumsum, start, stop):
        size = stop - start
        total = cumsum[stop] - cumsum[start]
        best_split, best_gain, best_weight = None, -1, 1
        for left in range(min_days, size - min_days + 1):
            # A split's reduction in squared error is proportional to gain / weight.
            gain = (size * (cumsum[start + left] - cumsum[start]) - left * total) ** 2
            weight = left * (size - left)
            if gain * best_weight > best_gain * weight:
                best_split = start + left
                best_gain = gain
                best_weight = weight
        return best_split

    def is_level_shift(cumsum, start, cut, stop):
        low, high = sorted(
            [
                (cumsum[cut] - cumsum[start]) * (stop - cut),
                (cumsum[stop] - cumsum[cut]) * (cut - start),
            ]
        )
        return high * ratio_denominator > low * ratio_numerator

    def find_segments(values):
        cumsum = list(accumulate(values.tolist(), initial=0))
        segments, stack = [], [(0, len(values))]
        while stack:
            start, stop = stack.pop()
            cut = find_best_split(cumsum, start, stop)
            if cut is not None and is_level_shift(cumsum, start, cut, stop):
                stack += [(cut, stop), (start, cut)]
            else:
                mean_oil = (cumsum[stop] - cumsum[start]) / (100 * (stop - start))
                segments.append({"start": start, "stop": stop, "mean_oil": mean_oil})
        return segments

    @F.pandas_udf("array<struct<start: int, stop: int, mean_oil: double>>")
    def split_series(series: pd.Series) -> pd.Series:
        return series.map(find_segments)

    return split_series(oil_hundredths)
