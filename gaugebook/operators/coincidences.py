"""Find nodes that repeatedly co-occur, without materializing a row per pair.

When a whole group co-occurs twice, nearly every pair in it is linked. These pairs are held only in bitsets
within a task. Each task emits a link count per node and just enough edges to preserve connectivity.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugebook.operators.merge import join_summary

# Groups are hash-partitioned into tiles of up to about this many nodes and points. A tile pair needs 4 MB of bitsets.
TILE_NODES = 4_096
TILE_POINTS = 2_000_000


def repeated_coincidences(
    windows: DataFrame, points: DataFrame, group: str, tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Link each ``node`` to the other nodes in its group whose points fall within its windows on two or more days.

    A window has a ``day`` and covers ``start`` to ``end`` inclusive. A point has a ``second``. The result has
    one row per node and tile in which it has neighbors: ``links`` is the neighbor count, and ``bridges`` lists a
    few nodes that connect it to all of them. The bridges yield the same connected components as the full edge set.

    Every pair of tiles in a group is cogrouped, so the group's rows are shuffled once per tile. Most groups have one.
    """
    tile_counts = _tile_counts(points, group, tile_nodes)

    def group_by_tile_pair(
        df: DataFrame, own_tile_col: str, other_tile_col: str
    ) -> GroupedData:
        own_tile = F.pmod(F.xxhash64("node"), "tiles")
        other_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        replicated = join_summary(df, tile_counts, [group]).select(
            *df.columns, own_tile, other_tile
        )
        # Re-alias every column to avoid ambiguous references when both sides derive from the same table.
        return replicated.toDF(*df.columns, own_tile_col, other_tile_col).groupBy(
            group, "window_tile", "point_tile"
        )

    cogrouped = group_by_tile_pair(windows, "window_tile", "point_tile").cogroup(
        group_by_tile_pair(points, "point_tile", "window_tile")
    )
    return cogrouped.applyInPandas(
        _make_tile_linker(), "node bigint, links bigint, bridges array<bigint>"
    )


def _tile_counts(points: DataFrame, group: str, tile_nodes: int) -> DataFrame:
    """Return the minimum number of ``tiles`` per group so that each fits in a task, regardless of cluster size."""
    sizes = points.groupBy(group).agg(
        F.count_distinct("node").alias("nodes"), F.count("*").alias("points")
    )
    required_tiles = F.greatest(
        F.col("nodes") / tile_nodes, F.col("points") / TILE_POINTS
    )
    return sizes.select(group, F.ceil(required_tiles).alias("tiles"))


def _make_tile_linker():
    """Build the cogroup UDF. It is nested so that it is pickled by value and executors need not import this package."""

    def prune_windows(windows, points):
        """Drop windows with no points, or only a single point from their own node. In small groups, most are dropped."""
        seconds = points["second"].to_numpy()
        first_idx = seconds.searchsorted(windows["start"])
        is_same_node = (
            points["node"].to_numpy().take(first_idx, mode="clip")
            == windows["node"].to_numpy()
        )
        return windows[
            seconds.searchsorted(windows["end"], "right") - first_idx > is_same_node
        ]

    def match_windows(starts, ends, seconds, neighbor_idx, num_words):
        """Return, for each window, a bitset of the nodes with a point in it. Windows must be non-empty."""
        in_range = slice(
            seconds.searchsorted(starts.min()),
            seconds.searchsorted(ends.max(), "right"),
        )
        timestamps, timestamp_idx = np.unique(seconds[in_range], return_inverse=True)
        bitsets = np.zeros((len(timestamps) + 1, 8 * num_words), np.uint8)
        byte, bit = np.divmod(neighbor_idx[in_range], 8)
        np.bitwise_or.at(bitsets, (timestamp_idx, byte), (128 >> bit).astype(np.uint8))
        bounds = np.column_stack(
            [timestamps.searchsorted(starts), timestamps.searchsorted(ends, "right")]
        )
        return np.bitwise_or.reduceat(bitsets.view(np.uint64), bounds.ravel())[::2]

    def find_repeated_matches(windows, node_idx, seconds, neighbor_idx):
        """Return, for each node with windows, a bitset of the nodes it co-occurs with on two or more days."""
        days, starts, ends = (
            windows[name].to_numpy() for name in ("day", "start", "end")
        )
        num_words = neighbor_idx.max() // 64 + 1
        seen_once, seen_twice = np.zeros((2, node_idx.max() + 1, num_words), np.uint64)
        for day_rows in np.split(
            np.arange(len(days)), np.flatnonzero(np.diff(days)) + 1
        ):
            active, idx = np.unique(node_idx[day_rows], return_inverse=True)
            seen = np.zeros((len(active), num_words), np.uint64)
            np.bitwise_or.at(
                seen,
                idx,
                match_windows(
                    starts[day_rows], ends[day_rows], seconds, neighbor_idx, num_words
                ),
            )
            seen_twice[active] |= seen_once[active] & seen
            seen_once[active] |= seen
        return seen_twice

    def summarize_links(nodes, neighbor_ids, adjacency):
        """Yield each node's link count and one bridge per existing component of its neighbors, merging those components."""
        labels = np.arange(len(neighbor_ids))
        for node, bitset in zip(nodes, adjacency):
            neighbors = np.flatnonzero(np.unpackbits(bitset.view(np.uint8)))
            neighbors = neighbors[neighbor_ids[neighbors] != node]
            roots = np.flatnonzero(np.bincount(labels[neighbors]))
            if len(roots) > 1:
                labels[np.isin(labels, roots)] = roots[0]
            if len(neighbors):
                yield node, len(neighbors), neighbor_ids[roots]

    def link_tiles(windows, points):
        if points.empty:
            return pd.DataFrame()
        points = points.sort_values("second")
        windows = prune_windows(windows, points).sort_values(["day", "start"])
        if windows.empty:
            return pd.DataFrame()
        nodes, node_idx = np.unique(windows["node"], return_inverse=True)
        neighbor_ids, neighbor_idx = np.unique(points["node"], return_inverse=True)
        adjacency = find_repeated_matches(
            windows, node_idx, points["second"].to_numpy(), neighbor_idx
        )
        return pd.DataFrame(
            summarize_links(nodes, neighbor_ids, adjacency),
            columns=["node", "links", "bridges"],
        )

    return link_tiles
