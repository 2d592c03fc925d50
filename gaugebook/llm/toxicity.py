"""Toxicity scoring with a factorization machine over hashed terms.

The model learns per-term weights and pairwise interactions, such as an insult combined with the mention of a group.
Features are binary and ignore term frequency and position, so one abusive sentence is not diluted by a long document.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from gaugebook.llm.joins import binary_labels
from gaugebook.llm.texts import (
    expand_words,
    find_sorted,
    hash_strings,
    is_run_start,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    split_words,
)
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialized

THRESHOLD = 0.7
# Minimum log-likelihood ratio for a term to be selected, as a multiple of the log of the number of examples.
MIN_EVIDENCE = 0.75


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted 64-bit term hashes and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as having no known terms."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    _to_sparse_rows(_extract_terms(texts, self.terms))
                )
            )

        return map_texts(predict_proba, text, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 1024,
    rank: int = 4,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by id hash. Spark counts their terms and selects the
    ``max_terms`` most significantly associated with toxicity; only that bounded matrix is collected. Conflicting
    labels resolve to toxic, and identical texts are deduplicated. Without labels every score is 0.5.
    """
    matched_labels = binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            F.xxhash64("text").alias("key"),
            "toxic",
            map_texts(_extract_terms, "text", "array<bigint>").alias("terms"),
        )
    )
    with materialized(sample) as examples:
        terms = _select_predictive_terms(examples, max_terms)

        @F.arrow_udf("array<int>")
        def to_feature_indices(hashes: pa.Array) -> pa.Array:
            return _lookup_known_terms(hashes, terms)

        features = F.sort_array(to_feature_indices("terms")).alias("features")
        matrix = examples.select("key", "toxic", features).toArrow().sort_by("key")
    rows = _to_sparse_rows(matrix["features"].combine_chunks())
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows, matrix["toxic"].to_numpy(), len(terms), rank, penalty
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above the threshold, else 0), without a shuffle."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> pa.ListArray:
    """Extract the distinct terms of each text: its lowercased runs of letters and digits.

    Terms are returned as hashes. If ``vocabulary`` is given, they are indices into it and unknown terms are dropped.
    """
    words = split_words(texts)
    terms = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " ")
    )
    hashes = hash_strings(terms.distinct).view(np.int64)
    word_terms = pa.ListArray.from_arrays(terms.starts, terms.codes)
    if vocabulary is None:
        return _distinct_per_list(expand_words(words, word_terms), hashes)
    indices = find_sorted(vocabulary, hashes)
    return _distinct_per_list(
        expand_words(
            words, _filter_list_elements(word_terms, indices[terms.codes] >= 0)
        ),
        indices,
    )


def _distinct_per_list(codes: pa.ListArray, values: np.ndarray) -> pa.ListArray:
    """Deduplicate the codes in each list and look up their values."""
    stride = len(values) + 1
    keys = np.sort(
        segment_ids(codes.offsets.to_numpy()) * stride + codes.flatten().to_numpy()
    )
    keys = keys[is_run_start(keys)]
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, np.arange(len(codes) + 1) * stride), values[keys % stride]
    )


def _filter_list_elements(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask)[_to_sparse_rows(lists).starts],
        lists.flatten().filter(mask),
    )


def _lookup_known_terms(hashes: pa.ListArray, vocabulary: np.ndarray) -> pa.ListArray:
    rows = _to_sparse_rows(hashes)
    indices = find_sorted(vocabulary, rows.features).astype(np.int32)
    return _filter_list_elements(
        pa.ListArray.from_arrays(rows.starts, indices), indices >= 0
    )


def _to_sparse_rows(lists: pa.ListArray) -> SparseRows:
    return SparseRows(
        lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic documents, using a likelihood-ratio test.

    Testing more terms produces more false positives, so the threshold grows with the number of examples.
    """
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        return np.zeros(0, np.int64)
    doc_freq = F.col("uses")
    toxic = F.col("toxic")
    prior = n_toxic / n_examples
    clean = doc_freq - toxic
    llr = toxic * F.log(toxic / (doc_freq * prior)) + F.zeroifnull(
        clean * F.log(clean / (doc_freq * (1 - prior)))
    )
    by_term = examples.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
    top_terms = (
        by_term.agg(F.count("*").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic > doc_freq * prior) & (llr >= MIN_EVIDENCE * math.log(n_examples))
        )
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))
