"""Operators for combining tables: unions, deduplication, upserts and lookup joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.session import get_shuffle_partitions

# Skew of fewer excess rows than this does not justify a shuffle to rebalance.
SKEW_TOLERANCE_ROWS = 10_000
# Maximum rows to broadcast: tens of megabytes, assuming a few fixed-width columns.
BROADCAST_ROWS = 500_000
# Maximum rows to sort in one task: a few hundred megabytes, assuming narrow rows.
SORTED_ROWS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def keep_latest(rows: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions rank as oldest.

    Spark also applies the rank limit before the shuffle, so heavily duplicated keys are reduced map-side.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(version) for version in version_cols)
    )
    return (
        rows.withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if ``count`` is within `BROADCAST_ROWS`. Otherwise the join shuffles."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


class PartitionStats(NamedTuple):
    """Row counts per period, and whether shuffling by key would produce a partition over twice the average size."""

    sizes: dict[int, int]
    has_hot_key: bool


def collect_partition_stats(
    rows: DataFrame, period_col: str, keys: Sequence[str]
) -> PartitionStats:
    """Count rows per period (day or month) and per hash partition of the keys, in one scan of just those columns."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashed = rows.select(
        period_col, F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).alias("task")
    )
    counts = (
        hashed.groupingSets([[period_col], ["task"]], period_col, "task")
        .count()
        .collect()
    )
    sizes = {period: size for period, partition, size in counts if partition is None}
    max_partition_size = max(
        (size for _, partition, size in counts if partition is not None), default=0
    )
    return PartitionStats(
        sizes,
        max_partition_size
        > 2 * sum(sizes.values()) / num_partitions + SKEW_TOLERANCE_ROWS,
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *version_cols: str,
    keep_newer: bool = False,
    count: int = 0,
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows in full (nulls included) and inserting the rest.

    ``version_cols`` resolve duplicate keys in the source. With ``keep_newer``, they also decide between source
    and target. The single shuffle leaves the output range-partitioned and sorted by key, ready to write. It
    sends all rows of a key to one partition, so deduplicate a source with a hot key using `keep_latest` first.
    Pass the combined row ``count`` of both sides to limit each partition to roughly `SORTED_ROWS` rows.
    """
    combined = target.withColumn("_is_new", F.lit(False)).unionByName(
        source.select(*target.columns).withColumn("_is_new", F.lit(True))
    )
    precedence = (
        (*version_cols, "_is_new") if keep_newer else ("_is_new", *version_cols)
    )
    num_partitions = math.ceil(count / SORTED_ROWS)
    exceeds_default = num_partitions > get_shuffle_partitions(combined.sparkSession)
    partitioned = (
        combined.repartitionByRange(num_partitions, *keys)
        if exceeds_default
        else combined.repartitionByRange(*keys)
    )
    return keep_latest(partitioned, keys, *precedence).drop("_is_new")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with one row per key, using a null-safe, skew-tolerant join.

    Spark splits a join's skewed partitions only if no upstream or downstream aggregation shares its partitioning.
    Joining on a struct of the keys prevents that sharing. The summary is still broadcast if it is small enough.
    """
    join_key = F.struct(*keys).alias("_keys")
    return (
        rows.select(join_key, "*")
        .join(summary.select(join_key, "*").drop(*keys), "_keys", how)
        .drop("_keys")
    )
