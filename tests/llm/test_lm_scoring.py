"""Tests for language model scoring, compared with a reference model that uses exact counts."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from gaugebook.llm import frequency_filter, lm_scoring
from gaugebook.llm.lm_scoring import fit_ngram_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    split_lowercase_words,
    collect_records,
)

END_TOKEN = None


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    state = rng.randrange(400)
    return " ".join(
        f"W{(state := (7 * state + rng.randrange(3)) % 400)}" for _ in range(length)
    )


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, rng.randrange(200)) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(2)
    return [
        *EDGE_CASE_TEXTS,
        "never seen </s>",
        *(generate_markov_text(rng, 300).lower() for _ in range(30)),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_ngram_model(create_documents_df(spark, training), block_text_bytes=9_000)


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(1.8, 100_000) - 1
    errors = frequency_filter.read_levels(
        frequency_filter.build_block(keys, counts), keys
    ).astype(int)
    errors -= [int(count).bit_length() for count in counts]
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 150, 10_000])
def test_unigram_baseline_is_exact_for_any_broadcast_size(
    spark, model, training, texts, broadcast_tokens
):
    counts = Counter(
        token
        for text in training
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    actual = collect_records(
        score_texts(
            create_documents_df(spark, texts), model, broadcast_tokens=broadcast_tokens
        )
    )
    for text, row in zip(texts, actual, strict=True):
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), END_TOKEN]
        ]
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-12)


def test_scores_approximate_exact_count_model(spark, model, training, texts):
    bigram_counts = Counter(
        bigram
        for text in training
        for bigram in pairwise([END_TOKEN, *split_lowercase_words(text), END_TOKEN])
    )
    unigram_counts = Counter(token for _, token in bigram_counts.elements())

    def log_prob(history, token):
        prior = (
            lm_scoring.PRIOR_TOKENS + lm_scoring.PRIOR_SHARE * unigram_counts[history]
        )
        unigram_prob = (unigram_counts[token] + 1) / (
            unigram_counts.total() + len(unigram_counts) + 1
        )
        return math.log10(
            (bigram_counts[history, token] + prior * unigram_prob)
            / (unigram_counts[history] + prior)
        )

    expected = [
        sum(
            log_prob(*bigram)
            for bigram in pairwise([END_TOKEN, *split_lowercase_words(text), END_TOKEN])
        )
        for text in texts
    ]
    assert column(
        score_texts(create_documents_df(spark, texts), model), "score"
    ) == pytest.approx(expected, rel=0.03, abs=0.4)


def test_scores_are_unchanged_when_filter_is_too_large_to_broadcast(
    spark, model, texts, configure
):
    docs_df = create_documents_df(spark, texts)
    expected = collect_records(score_texts(docs_df, model))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    assert (
        model.n_blocks > 5
        and collect_records(score_texts(docs_df, model, broadcast_bytes=0)) == expected
    )


def test_reordering_words_lowers_score_but_not_unigram_baseline(spark, model):
    words = generate_markov_text(Random(4), 200).split()
    original, reordered = collect_records(
        score_texts(
            create_documents_df(spark, [" ".join(words), " ".join(sorted(words))]),
            model,
        )
    )
    assert original["base_score"] == pytest.approx(reordered["base_score"])
    assert original["score"] > original["base_score"] > reordered["score"]
