"""Detect assets that repeatedly fail together, which suggests a shared power supply or flow line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import DAY_SECONDS, epoch_seconds, period_number
from gaugebook.operators.coincidences import TILE_NODES, repeated_coincidences
from gaugebook.operators.components import connected_components
from gaugebook.operators.merge import join_summary
from gaugebook.plans.outages import is_unplanned
from gaugebook.sources.scratch import materialize, materialized

# Failures coincide if they start at most this far apart. It divides a day evenly, so no bucket spans midnight.
BUCKET_SECONDS = 300
# A field's bucket is dense if it and its two neighbours total more failures than this. Its pairs are not enumerated.
DENSE_BUCKET_THRESHOLD = 64


def find_co_failure_groups(
    incidents: DataFrame,
    assets: DataFrame,
    tile_assets: int = TILE_NODES,
    crowd_failures: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each linked asset with its degree (``direct_links``) and its connected component.

    Two assets in a field are linked if their unplanned incidents coincide on two or more dates. Isolated failures
    are dropped first. Assets that never failed in a dense bucket have few neighbours, which are found by joining on
    field and bucket. Bitsets are used only for edges among the remaining assets, such as those hit by a blackout.
    """
    with materialized(_bucket_failures(incidents, assets)) as all_buckets:
        buckets = materialize(
            _with_neighbour_counts(all_buckets).filter(F.col("nearby") > 1)
        )
    dense_nodes = materialize(
        buckets.filter(F.col("nearby") > crowd_failures).select("node").distinct()
    )
    dense_node_buckets = buckets.join(dense_nodes, "node", "left_semi")
    dense_edges = repeated_coincidences(
        _coincidence_windows(dense_node_buckets),
        _failure_start_times(dense_node_buckets),
        "field_id",
        tile_assets,
    )
    edges = materialize(dense_edges.unionByName(_sparse_edges(buckets, dense_nodes)))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("direct_links"))
    components = connected_components(
        edges.select(F.col("node").alias("left"), F.explode("bridges").alias("right"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(components.join(degrees, "node"), groups, ["component"]).select(
        F.col("node").alias("asset_id"), "group_id", "group_size", "direct_links"
    )


def _bucket_failures(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each asset's first and last failure per time bucket. Failures in between cannot add any matches."""
    start_second = epoch_seconds("start_dt")
    return (
        incidents.filter(is_unplanned())
        .groupBy("asset_id", period_number(start_second, BUCKET_SECONDS).alias("slot"))
        .agg(F.min(start_second).alias("first"), F.max(start_second).alias("last"))
        .join(assets, "asset_id")
        .select("field_id", F.col("asset_id").alias("node"), "slot", "first", "last")
    )


def _with_neighbour_counts(buckets: DataFrame) -> DataFrame:
    """Add ``nearby``, the field's row count across the same and adjacent buckets, including the current row."""
    counts = buckets.groupBy("field_id", "slot").count()
    exploded = counts.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )
    neighbour_counts = exploded.groupBy("field_id", "slot").agg(
        F.sum("count").alias("nearby")
    )
    return join_summary(buckets, neighbour_counts, ["field_id", "slot"])


def _sparse_edges(buckets: DataFrame, dense_nodes: DataFrame) -> DataFrame:
    """Return edges with an endpoint outside ``dense_nodes``, in both directions, in the `repeated_coincidences` schema."""
    second = F.col("second")
    start = F.col("start")
    end = F.col("end")
    overlapping_buckets = F.sequence(
        period_number(start, BUCKET_SECONDS), period_number(end, BUCKET_SECONDS)
    )
    windows = _coincidence_windows(
        buckets.join(dense_nodes, "node", "left_anti")
    ).withColumn("slot", F.explode(overlapping_buckets))
    starts = (
        _failure_start_times(buckets)
        .withColumnRenamed("node", "partner")
        .withColumn("slot", period_number(second, BUCKET_SECONDS))
    )
    edges = (
        windows.join(starts, ["field_id", "slot"])
        .filter(second.between(start, end) & (F.col("node") != F.col("partner")))
        .groupBy("node", "partner")
        .agg((F.min("day") < F.max("day")).alias("on_two_dates"))
        .filter("on_two_dates")
        .join(
            dense_nodes.select(
                F.col("node").alias("partner"), F.col("node").alias("crowd_partner")
            ),
            "partner",
            "left",
        )
    )
    # Add the reverse edge only for dense partners; the join already produces it for the others.
    directed_edges = edges.select(
        F.stack(F.lit(2), "node", "partner", "crowd_partner", "node").alias(
            "node", "partner"
        )
    ).dropna()
    return directed_edges.select(
        "node", F.lit(1).alias("links"), F.array("partner").alias("bridges")
    )


def _failure_start_times(buckets: DataFrame) -> DataFrame:
    return buckets.select(
        "field_id",
        "node",
        F.explode(F.array_distinct(F.array("first", "last"))).alias("second"),
    )


def _coincidence_windows(buckets: DataFrame) -> DataFrame:
    """Return the windows in which another failure would coincide, split at midnight as the earlier start sets the date."""
    day = period_number(F.col("first"), DAY_SECONDS)
    start = F.col("first") - BUCKET_SECONDS
    midnight = day * DAY_SECONDS
    end = F.col("last") + BUCKET_SECONDS
    segments = F.stack(
        F.lit(2), day - 1, start, midnight - 1, day, F.greatest(start, midnight), end
    )
    return buckets.select(
        "field_id", "node", segments.alias("day", "start", "end")
    ).filter(F.col("start") <= F.col("end"))
