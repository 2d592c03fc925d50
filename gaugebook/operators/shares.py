"""Proportional integer allocation that preserves the total exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import integer_divide
from gaugebook.operators.merge import join_summary
from gaugebook.operators.running import (
    with_running_aggregates,
    sum_before,
    with_range_blocks,
)


def allocate_by_weight(
    rows: DataFrame,
    keys: Sequence[str],
    member_col: str,
    weight_col: str,
    amount_col: str,
) -> DataFrame:
    """Add each member's integer ``share`` of its key's amount, and the key's ``total_weight``.

    Weights must be positive integers, and all rows of a key must have the same amount. Shares truncated
    individually would not sum to the amount, so the cumulative share is truncated instead and each member gets
    its increment. The result is less than one unit away from the exact share.
    """
    blocks = with_range_blocks(rows, keys, [member_col], "_block")
    totals = blocks.groupBy(*keys).agg(F.sum(weight_col).alias("total_weight"))
    with_totals = join_summary(
        with_running_aggregates(
            blocks, keys, "_block", [member_col], {"_ahead": sum_before(weight_col)}
        ),
        totals,
        keys,
    )

    def cumulative_share(cumulative_weight: Column) -> Column:
        return integer_divide(
            cumulative_weight.cast("decimal(19,0)") * F.col(amount_col),
            F.col("total_weight"),
        )

    preceding_weight = F.col("_ahead")
    return with_totals.withColumn(
        "share",
        cumulative_share(preceding_weight + F.col(weight_col))
        - cumulative_share(preceding_weight),
    ).drop("_block", "_ahead")
