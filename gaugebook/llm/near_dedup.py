"""Near-duplicate detection using MinHash LSH buckets, star-shaped candidate edges and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match in a band share a
bucket. To avoid enumerating all pairs in a bucket, its members are compared with a centre node. Each node selects only
its most promising centre, so the first iteration verifies at most one edge per node.

A star misses pairs that are similar to each other but not to the centre. So while a bucket spans multiple connected
components, its outliers (members outside its largest component) are selected as additional centres, more in each
iteration, until none remain. On completion, any two nodes in a bucket are either connected or known not to match.
Pages generated from the same template would make this expensive, so buckets with many outliers are first pruned of
members that provably cannot match another component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm import minhash
from gaugebook.llm.joins import filter_kept_documents, row_identity, with_group_totals
from gaugebook.llm.texts import map_texts, uniform
from gaugebook.operators.components import connected_components
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialize, materialized

# Initial number of outliers per bucket selected as centres, and its growth factor per iteration.
INITIAL_CENTRES = 2
CENTRE_GROWTH = 512
# Number of centres sampled from a bucket's largest component in each iteration.
MAIN_CENTRES = 4
# Above this many outliers in a bucket, counting their shared shingles is cheaper than using them as centres.
MANY_STRAYS = 2_000
# Buckets are salted into groups of about this many members, so no single task processes a whole large bucket.
LANE_MEMBERS = 250
# Nodes per file when writing candidate, bucket or edge tables, which are usually small relative to the corpus.
NODES_PER_FILE = 50_000
# Approximate size of an outline (set size and parity bitmap), in the narrow rows used to measure the broadcast limit.
OUTLINE_ROWS = 5
# Number of edges that one task contracts at a time.
CHUNK_LINKS = 250_000


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking shingle sets with at least the given Jaccard ``similarity``.

    Returns ``doc_id``, the set size ``n_shingles``, the cluster's smallest id as ``component_id``, whether the row is
    ``kept``, and its ``identity``. There are no false positive edges, and an edge is missed with probability at most
    about `minhash.MAX_FALSE_NEGATIVE_RATE`. A text with no words matches nothing. Non-null ids take precedence over
    null ids. Duplicate rows get the same result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    sketch = map_texts(
        lambda texts: minhash.compute_sketches(texts, shingle_words, similarity),
        "text",
        minhash.SKETCH_TYPE,
    )
    sketches = docs.select(
        row_identity().alias("identity"), sketch.alias("sketch")
    ).select(F.monotonically_increasing_id().alias("row"), "identity", "sketch.*")
    with materialized(sketches) as rows, materialized(_with_nodes(rows)) as members:
        nodes = members.filter(F.col("row") == F.col("node"))
        labels = _link_nodes(
            docs,
            nodes,
            Fraction(similarity).limit_denominator(1_000_000),
            shingle_words,
        )
        labelled = _with_component(
            members.select("row", "node", "identity", "n_shingles"), labels
        )
        clustered = with_group_totals(
            labelled, ["component"], "row", {"keeper": F.min("identity")}
        )
        empty_docs = rows.filter(F.col("n_shingles") == 0).withColumn(
            "keeper", F.col("identity")
        )
        is_kept = (F.col("identity") == F.col("keeper")).alias("kept")
        columns = [
            "identity.doc_id",
            "n_shingles",
            F.col("keeper.doc_id").alias("component_id"),
            is_kept,
            "identity",
        ]
        return materialize(
            clustered.select(columns).unionByName(empty_docs.select(columns))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by `find_near_duplicates`."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, similarity, shingle_words)
    )


def _with_nodes(rows: DataFrame) -> DataFrame:
    """Drop rows without shingles and add ``node``, the smallest row id with the same shingle set."""
    return with_group_totals(
        rows.filter(F.col("n_shingles") > 0),
        ["set_digest"],
        "row",
        {"node": F.min("row")},
    )


def _link_nodes(
    docs: DataFrame, nodes: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one verified edge."""
    n_files = max(
        nodes.count() // NODES_PER_FILE,
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def checkpoint(rows: DataFrame) -> DataFrame:
        # Avoid `coalesce`: sorts and Python calls hold memory for every merged partition until the task ends.
        return materialize(rows.repartition(n_files))

    buckets = checkpoint(_shared_buckets(nodes))
    bucketed_nodes = broadcast_if_small(buckets.select("node"), buckets.count())
    candidates = checkpoint(
        nodes.select("node", "identity", "n_shingles", "parity").join(
            bucketed_nodes, "node", "semi"
        )
    )
    n_candidates = candidates.count()
    summaries = candidates.select(
        "node", F.struct("n_shingles", "parity").alias("outline")
    )
    summaries = broadcast_if_small(summaries, OUTLINE_ROWS * n_candidates)
    with materialized(
        _candidate_shingle_sets(docs, candidates, n_candidates, shingle_words)
    ) as shingle_sets:
        if shingle_sets.count() > n_candidates:
            shingle_sets = materialize(shingle_sets.dropDuplicates(["node"]))
        verified_edges = checkpoint(
            _confirmed(
                _best_centres(buckets, summaries, threshold), shingle_sets, threshold
            )
        )
        labels, pending, n_centres = (
            _components(verified_edges),
            buckets.select("bucket", "node"),
            INITIAL_CENTRES,
        )
        while True:
            members = _with_component(pending, labels)
            unresolved = checkpoint(_unresolved_buckets(members))
            n_unresolved, max_outliers = unresolved.agg(
                F.count("*"), F.max("strays")
            ).first()
            if not n_unresolved:
                return labels
            members = members.join(
                broadcast_if_small(unresolved, n_unresolved), "bucket"
            )
            members = materialize(
                members.withColumn("is_centre", _is_centre(n_centres)).join(
                    summaries, "node"
                )
            )
            candidate_edges = checkpoint(_further_stars(members, threshold))
            if not candidate_edges.isEmpty():
                verified_edges = verified_edges.unionByName(
                    checkpoint(_confirmed(candidate_edges, shingle_sets, threshold))
                )
                labels = _components(verified_edges)
            if max_outliers <= n_centres:
                return labels
            pending, n_centres = (
                members.filter(~F.col("is_centre")).select("bucket", "node"),
                n_centres * CENTRE_GROWTH,
            )
            if max_outliers > MANY_STRAYS:
                pending = checkpoint(
                    _prune_unlinkable_members(
                        _with_component(pending, labels),
                        summaries,
                        shingle_sets,
                        threshold,
                    )
                )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with multiple members, along with the bucket's initial ``centre``."""
    # Among sets with a common core, the smallest is the most similar to the others, so use it as the initial centre.
    jittered_size = F.col("n_shingles") + uniform("node")
    return with_group_totals(
        nodes.select(
            "node", jittered_size.alias("size"), F.explode("bands").alias("bucket")
        ),
        ["bucket"],
        "node",
        {"centre": F.min_by("node", "size"), "members": F.count("*")},
        having=F.col("members") > 1,
    ).select("bucket", "node", "centre")


def _candidate_shingle_sets(
    docs: DataFrame, candidates: DataFrame, n_candidates: int, shingle_words: int
) -> DataFrame:
    """Return the ``shingles`` of each candidate node, once per occurrence of the node's row in ``docs``.

    Recomputing these from the text is cheaper than storing the shingle sets of all documents.
    """

    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.tobytes() for hashes in minhash.shingle_sets(texts, shingle_words)],
            pa.binary(),
        )

    candidate_keys = broadcast_if_small(
        candidates.select("identity", "node"), n_candidates
    )
    texts = docs.select(row_identity().alias("identity"), "text").join(
        candidate_keys, "identity"
    )
    return texts.select(
        "node", map_texts(pack_shingle_sets, "text", "binary").alias("shingles")
    )


def _min_symmetric_difference() -> Column:
    """Return a lower bound on the size of the symmetric difference between an edge's two shingle sets."""
    parity = F.col("outline.parity")
    centre_parity = F.col("centre_outline.parity")
    return sum(
        F.bit_count(parity[i].bitwiseXOR(centre_parity[i]))
        for i in range(minhash.PARITY_WORDS)
    )


def _may_be_linked(threshold: Fraction) -> Column:
    """Return a predicate that is false only if set sizes or parity bitmaps prove an edge is below the threshold."""
    size = F.col("outline.n_shingles")
    centre_size = F.col("centre_outline.n_shingles")
    min_difference = F.greatest(_min_symmetric_difference(), F.abs(size - centre_size))
    numerator, denominator = threshold.as_integer_ratio()
    return min_difference * (denominator + numerator) <= (size + centre_size) * (
        denominator - numerator
    )


def _best_centres(
    buckets: DataFrame, summaries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a candidate edge from each ``node`` to the ``centre`` estimated to be most similar among its buckets."""
    star_edges = (
        buckets.filter(F.col("node") != F.col("centre"))
        .select("centre", "node")
        .distinct()
    )
    return (
        star_edges.join(summaries.toDF("centre", "centre_outline"), "centre")
        .join(summaries, "node")
        .filter(_may_be_linked(threshold))
        .groupBy("node")
        .agg(
            F.min_by("centre", F.struct(_min_symmetric_difference(), "centre")).alias(
                "centre"
            )
        )
    )


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    Each has its size (``members``), largest component (``main``) and number of outliers outside it (``strays``).
    """
    component_sizes = members.groupBy("bucket", "component").count()
    return (
        component_sizes.groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.max_by("component", "count").alias("main"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .filter(F.col("strays") > 0)
    )


def _is_centre(n_centres: int) -> Column:
    """Return a predicate that samples about ``n_centres`` of a bucket's outliers, or all if it has at most that many.

    If it has more, a few members of the largest component are sampled too. These absorb outliers with many matches in
    that component, which would emit an edge for every match if they became centres.
    """
    random_value = uniform("node", "bucket", F.lit(n_centres))
    n_outliers = F.col("strays")
    is_main_centre = (n_outliers > n_centres) & (
        random_value * (F.col("members") - n_outliers) < MAIN_CENTRES
    )
    return F.when(F.col("component") == F.col("main"), is_main_centre).otherwise(
        random_value * n_outliers < n_centres
    )


def _prune_unlinkable_members(
    members: DataFrame,
    summaries: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match their bucket's smallest set."""

    @F.arrow_udf("array<bigint>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(raw, np.int64) for raw in packed.to_pylist()],
            pa.list_(pa.int64()),
        )

    member_sets = shingle_sets.join(
        members.select("node", "component").distinct(), "node"
    )
    shingles = member_sets.select(
        "node", "component", F.explode(unpack("shingles")).alias("shingle")
    )
    spans_components = {"is_foreign": F.min("component") < F.max("component")}
    shared_counts = (
        with_group_totals(
            shingles, ["shingle"], "node", spans_components, F.col("is_foreign")
        )
        .groupBy("node")
        .count()
    )
    member_sizes = members.join(summaries.select("node", "outline.n_shingles"), "node")
    n_shared, (numerator, denominator) = F.col("count"), threshold.as_integer_ratio()
    return (
        with_group_totals(
            member_sizes, ["bucket"], "node", {"smallest": F.min("n_shingles")}
        )
        .join(shared_counts, "node")
        .filter(
            denominator * n_shared
            >= numerator
            * (F.col("n_shingles") + F.greatest("smallest", n_shared) - n_shared)
        )
        .select("bucket", "node")
    )


def _further_stars(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate edges from each centre to possible matches in other components, using a salted bucket join."""
    n_salts = F.ceil(F.col("members") / LANE_MEMBERS)
    centres = members.filter("is_centre").select(
        "bucket",
        F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1)).alias("lane"),
        F.col("node").alias("centre"),
        F.col("component").alias("centre_component"),
        F.col("outline").alias("centre_outline"),
    )
    is_canonical_pair = ~F.col("is_centre") | (F.col("centre") < F.col("node"))
    return (
        members.withColumn("lane", F.pmod(F.xxhash64("node"), n_salts))
        .join(centres, ["bucket", "lane"])
        .filter(
            (F.col("component") != F.col("centre_component"))
            & is_canonical_pair
            & _may_be_linked(threshold)
        )
        .select("centre", "node")
        .distinct()
    )


def _confirmed(
    edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep edges whose exact Jaccard similarity meets the threshold. Adaptive execution handles skewed centres."""
    numerator, denominator = threshold.as_integer_ratio()

    @F.arrow_udf("boolean")
    def meets_threshold(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        results = []
        for left, right in zip(left_sets, right_sets):
            merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
            n_shared = np.count_nonzero(merged[1:] == merged[:-1])
            results.append(
                denominator * n_shared >= numerator * (len(merged) - n_shared)
            )
        return pa.array(results, pa.bool_())

    pairs = edges.join(shingle_sets.toDF("centre", "centre_shingles"), "centre").join(
        shingle_sets, "node"
    )
    return pairs.filter(meets_threshold("centre_shingles", "shingles")).select(
        "centre", "node"
    )


def _components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, with a broadcast hint if the result is small enough."""
    n_edges = edges.count()
    n_partitions = n_edges // CHUNK_LINKS + 1
    labels = connected_components(edges.toDF("left", "right").repartition(n_partitions))
    return broadcast_if_small(
        materialize(labels.repartition(n_partitions)), 2 * n_edges
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
