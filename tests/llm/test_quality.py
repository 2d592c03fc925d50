"""Tests for the quality rules and the false rejection bound on their cutoffs. The low-quality data is synthetic."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugebook.llm.binomial import lower_tail
from gaugebook.llm.quality import (
    RULES,
    apply_cutoffs,
    calibrate_cutoffs,
    quality_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    create_labels_df,
    collect_records,
    split_words,
)


def repeated_words(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )


def create_signals_df(spark, rows):
    """Create quality signals that pass the base rules from (stratum, symbol share) pairs."""
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, stratum string, x double",
    )
    signal_columns = dict.fromkeys(RULES, F.lit(0.0)) | {"symbol_share": F.col("x")}
    return df.withColumns(signal_columns | {"base_failed": F.lit(False)})


def test_repeated_word_count_matches_python_reference(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *("a " * n for n in range(7, 11))]
    texts += [
        " ".join(rng.choices(["a", "A", "a a"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    signals_df = quality_signals(create_documents_df(spark, texts), "lang")
    assert column(signals_df, "n_repeat_words") == list(map(repeated_words, texts))


def test_base_rules_are_exact_at_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            f"w{n}" for n in (*range(n_repeated + n_unique), *range(n_repeated))
        )

    texts = [make_text(0, 19), make_text(0, 20), make_text(15, 70), make_text(15, 69)]
    assert column(
        quality_signals(create_documents_df(spark, texts), "lang"), "base_failed"
    ) == [True, False, False, True]


def test_binomial_lower_tail_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 300),
        (1, 40),
        (5, 300),
        (21, 900),
        (480, 20_000),
        (500, 20_000),
    ]
    df = spark.createDataFrame([*cases, (9, 300)], "k long, n long")
    *actual, tail_above_mean = (
        row[0] for row in df.select(lower_tail(F.col("k"), F.col("n"), 0.025)).collect()
    )
    expected = [
        Fraction(sum(math.comb(n, j) * 39 ** (n - j) for j in range(k + 1)), 40**n)
        for k, n in cases
    ]
    assert (
        actual == pytest.approx(list(map(float, expected)), rel=1e-9)
        and tail_above_mean is None
    )


def test_false_rejection_bound_holds_per_stratum_when_classes_overlap(spark):
    rng = Random(2)
    widths = {f"s{n}": 0.3 + n / 50 for n in range(20)} | {None: 0.2}
    good_rows = [
        (stratum, width * rng.random())
        for stratum, width in widths.items()
        for _ in range(1_500)
    ]
    bad_rows = [
        (stratum, width * (0.8 + rng.random() / 2))
        for stratum, width in widths.items()
        for _ in range(1_500)
    ]
    labels_df = create_labels_df(
        spark, "quality", [1] * len(good_rows) + [0] * len(bad_rows)
    )
    cutoffs_df = calibrate_cutoffs(
        create_signals_df(spark, good_rows + bad_rows),
        labels_df,
        max_false_rejection=0.1 * len(RULES),
    )
    stratum_cutoffs = cutoffs_df.filter(
        "rule = 'symbol_share' AND NOT pooled"
    ).collect()
    false_rejection_rates = [
        1 - row.cutoff / widths[row.stratum] for row in stratum_cutoffs
    ]
    assert (
        len(false_rejection_rates) == len(widths)
        and 0.04 < min(false_rejection_rates)
        and max(false_rejection_rates) <= 0.1
    )


def test_small_stratum_falls_back_to_pooled_cutoffs_and_is_flagged(spark):
    rows = (
        [("prose", 0.0)] * 400
        + [("code", 0.3)] * 400
        + [("rare", 0.0)] * 5
        + [("prose", 0.2), ("code", 0.6)]
    )
    cutoffs_df = calibrate_cutoffs(
        create_signals_df(spark, rows),
        create_labels_df(spark, "quality", [1] * 805 + [0, 0]),
    )
    unseen_df = create_signals_df(
        spark,
        [("prose", 0.195), ("prose", 0.3), ("code", 0.3), ("rare", 0.3), (None, 0.7)],
    )
    assert [
        (row["kept"], row["guarantee"])
        for row in collect_records(apply_cutoffs(unseen_df, cutoffs_df))
    ] == [
        (True, "stratum"),
        (False, "stratum"),
        (True, "stratum"),
        (True, "pooled"),
        (False, "pooled"),
    ]
    assert column(
        apply_cutoffs(unseen_df, cutoffs_df.filter("NOT pooled")), "guarantee"
    )[3:] == ["none", "none"]
