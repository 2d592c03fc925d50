"""Approximate aggregations using fixed-size sketches, for frequent queries that do not need exact results."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import (
    from_hundredths,
    has_positive_volume,
    to_hundredths,
)
from gaugebook.functions.text import normalize_name
from gaugebook.functions.times import from_date_key, month_start
from gaugebook.schema import PRODUCTS, VOLUME_TYPE, ColumnSpec, Table, id_column

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers take about 8 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes about 300 KB. A rank error of 0.1% corresponds to ten standard errors.
QUANTILE_SKETCH_SIZE = 12_000

MERGE_GROUPS = 256

DAILY_ASSET_SKETCHES = Table(
    "daily_asset_sketches",
    (
        id_column("date_key"),
        ColumnSpec("readings", "bigint"),
        ColumnSpec("assets", "binary"),
    ),
    key=("date_key",),
)


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no single task merges every partition's sketch."""
    return F.spark_partition_id() % MERGE_GROUPS


def approx_volume_quantiles(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate reading volume percentiles per product, asset type and month, within a rank error of 0.1%."""
    keys = ["asset_type", "month_start"]
    sketches = (
        F.kll_sketch_agg_bigint(
            to_hundredths(F.col(volume)), QUANTILE_SKETCH_SIZE
        ).alias(product)
        for product, volume in PRODUCTS.items()
    )
    estimates = (
        from_hundredths(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)), VOLUME_TYPE
        ).alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        readings.join(assets, "asset_id")
        .withColumns(
            {"month_start": month_start("prod_dt"), "merge_group": _merge_group()}
        )
        .groupBy(*keys, "merge_group")
        .agg(F.count("*").alias("readings"), *sketches)
        .unpivot([*keys, "readings"], list(PRODUCTS), "product", "sketch")
        .groupBy(*keys, "product")
        .agg(
            F.sum("readings").alias("readings"),
            F.kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .select(*keys, "product", "readings", *estimates)
    )


def daily_asset_sketches(readings: DataFrame) -> DataFrame:
    """Count readings with a positive volume per day and build a mergeable HLL sketch of their asset IDs."""
    return (
        readings.filter(has_positive_volume())
        .groupBy("date_key")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("asset_id", HLL_LG_CONFIG_K).alias("assets"),
        )
    )


def approx_producing_assets(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct count of producing assets per DAY, WEEK and MONTH using only the daily sketches."""
    day = from_date_key("date_key")
    period_starts = {
        "DAY": day,
        "WEEK": F.trunc(day, "week"),
        "MONTH": F.trunc(day, "month"),
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("assets"))
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["readings", "assets"], list(period_starts), "period_type", "period_start"
        )
        .groupBy("period_type", "period_start")
        .agg(F.sum("readings").alias("readings"), estimate.alias("producing_assets"))
    )


def approx_frequent_feed_names(
    staged: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find asset names in at least ``min_share`` of staged rows, using memory independent of name cardinality.

    The count error is less than ``min_share / 4`` times the total row count, so no name above ``min_share``
    is missed and none below ``min_share / 2`` is reported.
    """
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", normalize_name("asset_name"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    partial_aggs = sketch.alias("sketch"), F.count("*").alias("rows")
    return (
        staged.filter(F.trim("asset_name") != "")
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(*partial_aggs)
        # Spark needs at least one sketch to merge, so always include an empty one.
        .unionByName(staged.limit(0).agg(*partial_aggs), allowMissingColumns=True)
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(frequent_items.alias("name_key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
