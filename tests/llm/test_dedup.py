"""Test exact and near deduplication against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugebook.llm import joins, minhash, near_dedup
from gaugebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gaugebook.llm.near_dedup import find_near_duplicates
from gaugebook.operators import merge
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_document,
    create_documents_df,
    split_lowercase_words,
    random_text,
    collect_records,
)


def get_shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, threshold):
    shingles = [get_shingles(text) for text in texts]
    groups = [{doc_id} for doc_id in range(len(texts))]
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            for member in (merged_group := groups[left] | groups[right]):
                groups[member] = merged_group
    return [min(group) for group in groups]


def apply_random_edits(random, text, num_edits):
    words = text.split()
    for index in random.sample(range(len(words)), num_edits):
        words[index] = f"edit{random.randrange(10**9)}"
    return " ".join(words)


def test_exact_dedup_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\t\n b",
        "a\vb",
        " a b",
        "\r\na b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        None,
        "",
        " ",
    ]
    assert column(
        find_exact_duplicates(create_documents_df(spark, texts)), "keep_id"
    ) == [0, 0, 0, 3, 3, 5, 6, 7, 7, 9]


@pytest.mark.parametrize("broadcast_rows", [0, merge.BROADCAST_ROWS])
def test_exact_dedup_handles_hash_collisions(
    spark, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(merge, "BROADCAST_ROWS", broadcast_rows)
    random = Random(1)
    texts = [
        random.choice(
            ["hot", f"{random.randrange(150):03}", "x" * random.randrange(99)]
        )
        for _ in range(600)
    ]
    actual = collect_records(
        find_exact_duplicates(
            create_documents_df(spark, texts, 5), digest=F.length, salts=3
        )
    )
    assert [(row["keep_id"], row["group_size"]) for row in actual] == [
        (texts.index(t), texts.count(t)) for t in texts
    ]


def test_exact_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c d"),
        (None, "c  d"),
        (2, "e f"),
        (2, "e\tf"),
    ]
    deduplicated = collect_records(
        drop_exact_duplicates(
            create_documents_df(spark, [make_document(*row) for row in rows])
        )
    )
    counts = Counter((row["doc_id"], row["text"][0]) for row in deduplicated)
    assert counts == Counter([(1, "a"), (1, "b"), (2, "e"), (None, "c")])


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a b c d e",
        "A b c d e a b c d e f",
    ]
    assert [len(shingles) for shingles in minhash.shingle_sets(pa.array(texts), 5)] == [
        len(get_shingles(t)) for t in texts
    ]


@pytest.mark.parametrize("size", [6, 60, 3_000])
def test_densified_signatures_give_unbiased_jaccard_estimate(size):
    random = np.random.default_rng(2)
    pools = random.integers(0, 2**64, (150, size), np.uint64)
    left_sets, right_sets = (
        [np.sort(pool[part]) for pool in pools]
        for part in (slice(size // 3, None), slice(5 * size // 6))
    )
    assert (
        minhash.compute_signatures(left_sets) == minhash.compute_signatures(right_sets)
    ).mean() == pytest.approx(0.5, abs=0.015)
    hamming_distances = np.bitwise_count(
        minhash.parity_bitmaps(left_sets) ^ minhash.parity_bitmaps(right_sets)
    ).sum(axis=1)
    assert 0 < hamming_distances.max() <= size // 2


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (100, 85, 100, 84))
    ]
    texts += ["Few Words", "few\twords", "few words more", "", "", None]
    assert column(
        find_near_duplicates(create_documents_df(spark, texts), 0.85), "component_id"
    ) == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


@pytest.mark.parametrize(
    "threshold, as_if_large", [(Fraction(17, 20), False), (Fraction(4, 5), True)]
)
def test_near_dedup_matches_brute_force_when_buckets_are_not_star_graphs(
    spark, monkeypatch, threshold, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
        for name, value in {
            "CENTRE_GROWTH": 6,
            "MANY_STRAYS": 10,
            "LANE_MEMBERS": 10,
            "CHUNK_LINKS": 100,
        }.items():
            monkeypatch.setattr(near_dedup, name, value)
    random = Random(3)
    base_text, shared_prefix, chained_text = (
        random_text(random, 150) for _ in range(3)
    )
    texts = [
        apply_random_edits(random, base_text, random.choice([2, 2, 3, 4]))
        for _ in range(200)
    ]
    texts += [
        f"{shared_prefix} {random_text(random, random.randrange(10, 40))}"
        for _ in range(100)
    ]
    texts += [
        chained_text := apply_random_edits(random, chained_text, 2) for _ in range(40)
    ]
    texts += random.choices(texts, k=20)
    random.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, threshold)
    assert 20 < len(set(expected)) < 300
    assert (
        column(
            find_near_duplicates(create_documents_df(spark, texts), float(threshold)),
            "component_id",
        )
        == expected
    )


def test_large_near_duplicate_cluster_verifies_fewer_edges_than_documents(
    spark, monkeypatch
):
    original_confirmed = near_dedup._confirmed
    candidate_counts = []

    def spy_confirmed(edges_df, *args):
        candidate_counts.append(edges_df.count())
        return original_confirmed(edges_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    random = Random(4)
    base_text = random_text(random, 300)
    texts = [apply_random_edits(random, base_text, 1) for _ in range(3_000)]
    assert set(
        column(find_near_duplicates(create_documents_df(spark, texts)), "component_id")
    ) == {0}
    assert sum(candidate_counts) < len(texts)


def test_templated_pages_stay_distinct_without_all_pairs_comparison(spark, monkeypatch):
    original_further_stars = near_dedup._further_stars
    max_centre_counts = []

    def spy_further_stars(members_df, *args):
        max_centre_counts.append(
            members_df.filter("is_centre")
            .groupBy("bucket")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_further_stars(members_df, *args)

    monkeypatch.setattr(near_dedup, "_further_stars", spy_further_stars)
    random = Random(5)
    template = random_text(random, 100)
    texts = [f"{template} {random_text(random, 10, 10**9)}" for _ in range(6_000)]
    assert column(
        find_near_duplicates(create_documents_df(spark, texts), 0.85), "component_id"
    ) == list(range(len(texts)))
    assert len(max_centre_counts) == 1 and max_centre_counts[0] < 30


def test_near_dedup_fits_in_memory_with_hundreds_of_shuffle_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "300",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    random = Random(6)
    originals = [random_text(random, 60, 10**9) for _ in range(1_500)]
    texts = originals + [f"{text} more" for text in originals]
    assert column(
        find_near_duplicates(create_documents_df(spark, texts)), "component_id"
    ) == 2 * list(range(len(originals)))


def test_duplicate_rows_are_verified_only_once(spark, monkeypatch):
    original_confirmed = near_dedup._confirmed
    edge_counts = []

    def spy_confirmed(*args):
        edge_counts.append(original_confirmed(*args).count())
        return original_confirmed(*args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    text = random_text(Random(7), 60)
    rows = 20 * [make_document(1, text), make_document(2, f"{text} more")]
    assert column(
        find_near_duplicates(create_documents_df(spark, rows)), "component_id"
    ) == [1] * len(rows)
    assert edge_counts == [1]


def test_group_totals_distribute_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).withColumn("key", F.lit(0) * F.col("id"))
    totals_df = joins.with_group_totals(
        skewed_df, ["key"], "id", {"size": F.count("*")}
    )
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id(), "size").count().collect()
    )
    assert {row.size for row in partition_counts} == {30_000} and max(
        row["count"] for row in partition_counts
    ) < 8_000
