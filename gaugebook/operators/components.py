"""Connected components of a graph that is too large for one task."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.merge import join_summary
from gaugebook.sources.scratch import materialize

CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in the edge list (``left``, ``right``) with a representative node of its ``component``.

    Each iteration contracts every chunk of edges to one leader per local component. A node with different
    leaders in different chunks creates edges between them, which form the next iteration's graph. Leaders are
    chosen by a hash that is reseeded each iteration, so even a long chain converges in a logarithmic number
    of iterations. Co-locating related edges in one partition speeds up convergence.
    """
    contract = _make_chunk_contractor(chunk_edges)
    levels = []
    for seed in count():
        ranked = edges.select(
            "left",
            "right",
            F.xxhash64("left", F.lit(seed)),
            F.xxhash64("right", F.lit(seed)),
        )
        leaders = materialize(ranked.mapInArrow(contract, "node bigint, leader bigint"))
        mapping = leaders.groupBy("node").agg(
            F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("component")
        )
        levels.append(mapping)
        edges = materialize(
            join_summary(leaders, mapping, ["node"])
            .filter(F.col("leader") != F.col("component"))
            .select(F.col("component").alias("left"), F.col("leader").alias("right"))
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = join_summary(fine_labels, coarse_labels, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _make_chunk_contractor(chunk_edges: int):
    """Build the Arrow UDF. It is nested so that it is pickled by value and executors need not import this package."""

    def find_leaders(batches):
        left, right, left_rank, right_rank = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([left, right]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([left_rank, right_rank])[first_idx], kind="stable"
        )
        nodes, (src, dst) = nodes[rank_order], np.argsort(rank_order)[
            endpoints
        ].reshape(2, -1)
        leader = np.arange(len(nodes))
        while (leader[src] != leader[dst]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[src], leader[dst]),
                np.minimum(leader[src], leader[dst]),
            )
            while (leader[leader] != leader).any():
                leader = leader[leader]
        return pa.record_batch({"node": nodes, "leader": nodes[leader]})

    def contract_partition(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_edges:
                yield find_leaders(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield find_leaders(chunk)

    return contract_partition
