"""Language identification using a single bit-sliced Bloom filter of character n-grams.

Each filter cell is a bitmask with one bit per language. An n-gram sets its language's bit in a few cells, so ANDing
those cells returns all languages that contain it in a single lookup. The predicted language is the one that matches
the most n-grams in the text, after correcting for that language's false-positive rate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.texts import (
    Words,
    combine_hashes,
    map_texts,
    lengths_to_offsets,
    chunk_slices,
    sanitize_text,
    segment_ids,
    segment_sums,
    hash_to_slot,
    split_words,
    to_struct_array,
    sum_by_key,
    uniform,
)
from gaugebook.sources.scratch import materialized

UNDETERMINED = "und"
LONGEST_NGRAM = 4
PROBES = 3
CELLS_PER_NGRAM = 12
# With the default `min_frequency` of `fit_language_filter`, these cap the broadcast filter at 77 MB.
MAX_LANGUAGES = 512
# An n-gram more than this many times rarer in one language than in another is treated as quoted foreign text there.
QUOTATION_RATIO = 8


class LanguageFilter(NamedTuple):
    """Languages (most frequent first), filter cells (one bit per language) and per-language false-positive rates."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that contain each n-gram. False positives are possible."""
        return np.bitwise_and.reduce(
            [
                self.cells.take(idx, axis=0)
                for idx in _cell_indices(ngrams, len(self.cells))
            ]
        )


def fit_language_filter(
    docs: DataFrame, docs_per_language: int = 20_000, min_frequency: float = 1e-5
) -> LanguageFilter:
    """Fit a filter on the ``text`` and ``lang`` columns. Rows with a null language are ignored.

    A language with more than ``docs_per_language`` rows is downsampled to about that many by hashing the text. Its
    profile only keeps n-grams with a relative frequency of at least ``min_frequency``, so at most 1 / ``min_frequency``.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not doc_counts:
        return build_filter([], {})
    languages = [row.lang for row in doc_counts]
    indexed_df = labelled_df.select(
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
        "text",
    )
    sample_rate = F.lit([docs_per_language / row["count"] for row in doc_counts])[
        F.col("language").cast("int")
    ]
    sample_df = indexed_df.filter(uniform("text") < sample_rate)
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "language bigint, ngram bigint, count bigint"
    )
    with materialized(
        partial_counts_df.groupBy("ngram", "language").agg(
            F.sum("count").alias("count")
        )
    ) as counts_df:
        return build_filter(
            languages, _select_language_ngrams(counts_df, len(languages), min_frequency)
        )


def build_filter(
    languages: list[str], members: dict[int, np.ndarray]
) -> LanguageFilter:
    """Build a filter from ``members``, which maps an index into ``languages`` to that language's n-gram hashes."""
    n_cells = max(
        [1024, *(CELLS_PER_NGRAM * len(ngrams) for ngrams in members.values())]
    )
    cells = np.zeros((n_cells, (len(languages) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(languages))
    for lang_id, ngrams in members.items():
        byte_index = lang_id // 8
        bit = np.uint8(1 << lang_id % 8)
        for indices in _cell_indices(ngrams, n_cells):
            cells[indices, byte_index] |= bit
        fp_rates[lang_id] = (
            np.count_nonzero(cells[:, byte_index] & bit) / n_cells
        ) ** PROBES
    return LanguageFilter(languages, cells, fp_rates)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` (fraction of matching n-grams).

    Ties go to the language with more training rows. If a text has no letters or the model has no languages, the
    result is `UNDETERMINED` with a score of 0. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return _identify(LanguageFilter(*broadcast_model.value), texts)

    prediction = map_texts(predict_batch, "text", "lang_pred string, score double")
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _cell_indices(ngrams: np.ndarray, n_cells: int) -> Iterator[np.ndarray]:
    step = ngrams << np.uint64(32)
    return (
        hash_to_slot(ngrams + np.uint64(probe) * step, n_cells)
        for probe in range(PROBES)
    )


def _ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes and word ids of the distinct words' lowercase letter n-grams."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " "
    )
    letters = pc.ascii_trim_whitespace(letters)
    code_points = np.frombuffer(
        f" {' '.join(letters.to_numpy(zero_copy_only=False))} ".encode("utf-32-le"),
        np.uint32,
    )
    word_ids = segment_ids(lengths_to_offsets(pc.utf8_length(letters).to_numpy() + 1))
    is_letter = code_points != ord(" ")
    hashes = combine_hashes(np.zeros(len(code_points), np.uint64), code_points)
    is_valid = is_letter
    for length in range(1, LONGEST_NGRAM + 1):
        indices = np.flatnonzero(is_valid)
        yield hashes[indices], word_ids[indices]
        # An n-gram may start or end with a word-boundary space, but cannot contain an interior space.
        hashes = combine_hashes(hashes[:-1], code_points[length:])
        is_valid = (
            is_valid[:-1] & is_letter[length - 1 : -1]
            if length > 1
            else is_valid[:-1] | is_letter[1:]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            for chunk in chunk_slices(texts):
                words = split_words(texts[chunk])
                word_counts = np.bincount(words.codes, minlength=len(words.distinct))
                for hashes, word_ids in _ngrams(words):
                    ngrams, counts = sum_by_key(hashes, word_counts[word_ids])
                    columns = [
                        pa.repeat(lang_id, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, names=["language", "ngram", "count"])


def _select_language_ngrams(
    counts_df: DataFrame, n_languages: int, min_frequency: float
) -> dict[int, np.ndarray]:
    """Select the n-grams for each language's profile, excluding rare and quoted ones."""
    totals = dict(counts_df.groupBy("language").sum("count").collect())
    total = F.lit([float(totals.get(lang_id, 1)) for lang_id in range(n_languages)])[
        F.col("language").cast("int")
    ]
    frequent_df = counts_df.withColumn("share", F.col("count") / total).filter(
        F.col("share") >= min_frequency
    )
    selected_df = frequent_df.join(
        frequent_df.groupBy("ngram").agg(F.max("share").alias("top_share")), "ngram"
    ).filter(F.col("share") * QUOTATION_RATIO >= F.col("top_share"))
    profiles = (
        selected_df.groupBy("language")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    return {
        lang_id.as_py(): ngrams.values.to_numpy().view(np.uint64)
        for lang_id, ngrams in zip(profiles["language"], profiles["ngrams"])
    }


def _identify(model: LanguageFilter, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lookups = [(model.masks(hashes), word_ids) for hashes, word_ids in _ngrams(words)]
    masks, word_ids = (np.concatenate(parts) for parts in zip(*lookups))

    def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
        return segment_sums(
            np.bincount(ngram_word_ids, minlength=len(words.distinct))[words.codes],
            words.starts,
        )

    n_ngrams = np.maximum(count_per_text(word_ids), 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    predictions = np.full(len(texts), UNDETERMINED, object)
    best_scores = np.full(len(texts), -np.inf)
    for lang_id, (language, fp_rate) in enumerate(
        zip(model.languages, model.false_positive_rates)
    ):
        hits = count_per_text(
            word_ids[(masks[:, lang_id // 8] >> lang_id % 8 & 1).view(bool)]
        )
        scores = np.maximum((hits / n_ngrams - fp_rate) / (1 - fp_rate), 0)
        is_better = has_letter & (scores > best_scores)
        predictions[is_better], best_scores[is_better] = language, scores[is_better]
    return to_struct_array(
        lang_pred=pa.array(predictions, pa.string()), score=np.clip(best_scores, 0, 1)
    )
