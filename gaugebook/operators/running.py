"""Running aggregates and previous/next value lookups for keys that are too large for one task.

A regular window sorts all rows of a key in a single task. Here each key is split into consecutive blocks.
Each block is scanned independently, then merged with the partial aggregates of the other blocks (one row each).
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugebook.functions.times import event_date
from gaugebook.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, or following rows if ``ahead``, whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a sum over preceding rows, which is zero if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Build a maximum over preceding rows. For a struct that starts with the sort key, this is the previous value."""
    return RunningAggregate(value, F.max, F.greatest)


def min_following(value: Column | str) -> RunningAggregate:
    """Build a minimum over following rows. For a struct that starts with the sort key, this is the next value."""
    return RunningAggregate(value, F.min, F.least, ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    selected_blocks: DataFrame | None = None,
) -> DataFrame:
    """Add one column per running aggregate, computed per key in ascending ``order_by`` order, excluding the current row.

    ``block_col`` must be non-decreasing in that order, and neither it nor the keys may be null. If
    ``selected_blocks`` (a DataFrame of keys and blocks) is given, only those blocks are sorted and returned.
    """
    block_keys = [*keys, block_col]
    partials = rows.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover = partials.select(
        *block_keys,
        *(
            agg.aggregate(name)
            .over(_exclusive_window(keys, [block_col], agg))
            .alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )
    if selected_blocks is not None:
        rows = rows.join(selected_blocks.distinct(), block_keys)
    merged = {
        name: agg.merge(
            F.col(f"_{name}"),
            agg.aggregate(agg.value).over(_exclusive_window(block_keys, order_by, agg)),
        )
        for name, agg in aggregates.items()
    }
    return (
        rows.join(carryover, block_keys)
        .withColumns(merged)
        .drop(*(f"_{name}" for name in aggregates))
    )


def _exclusive_window(
    partition_by: Sequence[str], order_by: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    """Build a window excluding the current row. Lookahead sorts descending, as shrinking frames are quadratic in Spark."""
    direction = F.desc if agg.ahead else F.asc
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_col: str
) -> DataFrame:
    """Add a block column for `with_running_aggregates` when the sort key has no natural bucket such as the day.

    Blocks are the partitions of a range shuffle. Spark resamples the partition boundaries for each job, so the
    result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            block_col, F.spark_partition_id()
        )
    )


def aggregate_as_of(
    query_times: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Evaluate running aggregates over a time series at ``query_times``, returning one row per distinct key and time.

    Rows strictly before a query time count as preceding, and rows at that time as following. Query times are
    unioned with the rows and sorted within each day, which avoids a range join.
    """
    query_times = query_times.select(*keys, time_col)
    timeline = (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(
            query_times.distinct().withColumn("_is_row", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("_day", event_date(time_col))
    )
    query_days = query_times.select(*keys, event_date(time_col).alias("_day"))
    aggregated = with_running_aggregates(
        timeline, keys, "_day", [time_col, "_is_row"], aggregates, query_days
    )
    return aggregated.filter(~F.col("_is_row")).select(*keys, time_col, *aggregates)
