"""Tests for source mixing, compared with hand-calculated word budgets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugebook.llm import mixing
from gaugebook.llm.mixing import Recipe, mix_documents, plan_mix
from gaugebook.operators import merge
from tests.llm.corpus import (
    column,
    make_document,
    create_documents_df,
    random_text,
    collect_records,
    split_words,
)


def create_sized_sources_df(spark, sizes):
    return create_documents_df(
        spark,
        [
            make_document(n, "w " * size, source=name)
            for n, (name, size) in enumerate(sizes.items())
        ],
    )


@pytest.fixture
def rows():
    rng = Random(1)
    sources = rng.choices(["big", "mid", "small", None], [20, 6, 1, 3], k=500)
    return [
        make_document(n, f" {random_text(rng, rng.randrange(30))}\n", source=name)
        for n, name in enumerate(sources)
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = create_sized_sources_df(
        spark, {"B": 10, "a": 100, "～": 2_000, "😀": 0, None: 290}
    )
    assert column(plan_mix(docs_df, Recipe((5, 2, 1))), "target") == [
        30,
        300,
        1_200,
        0,
        870,
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = create_sized_sources_df(
        spark, {None: 30, "😀": 30, "～": 30, "a": 30, "B": 30}
    )
    assert column(plan_mix(docs_df, Recipe((5, 2, 1))), "taken") == [20, 50, 10, 20, 50]


def test_unweighted_sources_are_excluded_and_others_are_capped_at_max_epochs(spark):
    docs_df = create_sized_sources_df(spark, {None: 10, "unlisted": 20, "unwanted": 30})
    assert column(
        plan_mix(docs_df, Recipe({None: 1, "unwanted": 0}, max_epochs=2.55)), "taken"
    ) == [25, 0, 0]


def test_range_partitioned_plan_matches_sequential_scan_in_key_order(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(mixing, "RANGE_DOCUMENTS", 9)
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    docs_df = create_documents_df(spark, rows, 7)
    plan = collect_records(plan_mix(docs_df, Recipe((5, 2, 1), seed=5)))
    expected = Counter()
    sorted_rows = docs_df.orderBy(F.xxhash64(F.lit(5), "doc_id")).collect()
    for source, remaining in {
        row["source"]: round(row["target"]) for row in plan
    }.items():
        for row in [row for row in sorted_rows if row.source == source] * 3:
            expected[row.doc_id] += (
                n_words := min(remaining, len(split_words(row.text)))
            )
            remaining -= n_words
        assert remaining == 0
    assert {row["doc_id"]: row["taken"] for row in plan} == expected


def test_mixed_documents_match_planned_word_counts(spark, rows):
    rows += [
        make_document(500, "one two three four five six seven", source="repeats")
    ] * 300
    docs_df = create_documents_df(spark, rows)
    recipe = Recipe((2, 2, 3))
    word_counts = Counter()
    mixed = collect_records(mix_documents(docs_df, recipe))
    for row in mixed:
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
        assert rows[row["doc_id"]]["text"].startswith(row["text"]) and row[
            "n_chars"
        ] == len(row["text"])
    assert word_counts == Counter(
        dict(plan_mix(docs_df, recipe).groupBy("doc_id").sum("taken").collect())
    )
    assert (
        max(
            Counter(
                row["source"] for row in mixed if row != rows[row["doc_id"]]
            ).values()
        )
        == 1
    )
    assert (
        max(Counter(row["doc_id"] for row in mixed if row["doc_id"] < 500).values())
        == 3
        and word_counts[500] % 2_100
    )
