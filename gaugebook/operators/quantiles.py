"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of
from gaugebook.functions.numbers import integer_divide


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each named percentile p per key by nearest rank: position ceil(p * n / 100) of n ascending values.

    ``counts`` holds the frequency (``weight_col``) of each integer value (``value_col``). Block totals identify
    the block of values containing each rank, and only that block is sorted. Keys must not be null; wrap a
    nullable key in a struct.
    """
    block_keys = [*keys, "_block"]
    # Values up to v fall into about sqrt(v) blocks of at most 2 * sqrt(v) values, which keeps both sorts small.
    counts = counts.withColumn(
        "_block", F.floor(F.signum(value_col) * F.sqrt(F.abs(value_col)))
    )
    key_window = Window.partitionBy(*keys)
    block_size = F.col("_size")
    blocks = (
        counts.groupBy(*block_keys)
        .agg(F.sum(weight_col).alias("_size"))
        .select(
            *block_keys,
            block_size,
            (F.sum(block_size).over(key_window.orderBy("_block")) - block_size).alias(
                "_before"
            ),
            F.sum(block_size).over(key_window).alias("_total"),
        )
    )
    ranks = {
        name: integer_divide(F.col("_total") * percent + 99, F.lit(100))
        for name, percent in percentiles.items()
    }
    offset = F.col("_before")
    target_blocks = blocks.filter(
        any_of(rank.between(offset + 1, offset + block_size) for rank in ranks.values())
    )
    cumulative_count = offset + F.sum(weight_col).over(
        Window.partitionBy(*block_keys).orderBy(value_col)
    )
    return (
        counts.join(target_blocks, block_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
