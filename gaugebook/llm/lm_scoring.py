"""Language model scoring from the corpus's own n-gram counts, stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the start token. Every
unigram and bigram in the training texts is counted, without pruning. Given the approximate counts c returned by the
filter, the probability of token w following token h is

    P(w | h) = (c(h w) + m P(w)) / (c(h) + m),    P(w) = (c(w) + 1) / (N + V + 1),

where N is the number of training tokens, V is the vocabulary size, and m is `PRIOR_TOKENS` + `PRIOR_SHARE` * c(h).

The filter grows with the corpus and is broadcast if its measured size is within the limit. Otherwise it stays
partitioned into blocks, and each group of texts shuffles its distinct n-grams to those blocks for lookup. Both
strategies produce the same scores.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.frequency_filter import (
    block_ranges,
    build_block,
    level_to_count,
    read_levels,
)
from gaugebook.llm.texts import (
    combine_hashes,
    find_sorted,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    chunk_slices,
    sanitize_text,
    segment_sums,
    split_words,
    to_struct_array,
    sum_by_key,
)
from gaugebook.sources.scratch import materialize, materialized

PRIOR_TOKENS = 100
PRIOR_SHARE = 1.0
# Bytes of input text per filter block, which yields about a million n-grams.
BLOCK_TEXT_BYTES = 8 << 20
BROADCAST_FILTER_BYTES = 128 << 20
BROADCAST_TOKENS = 250_000

_END_TOKEN_HASH = np.uint64(0x8000000000000001)
_SCORES_TYPE = "n_tokens bigint, score double, n_common bigint, common_log_counts double, rare_tokens array<bigint>"
_BLOCK_TYPE = "block int, words binary, size bigint, vocabulary array<struct<token: bigint, count: bigint>>"
_COUNTS_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_BATCHES_PER_SUM = 16


class NgramModel(NamedTuple):
    """The filter's ``blocks`` (``block``, ``words``, ``size``) and the exact ``vocabulary`` (``token``, ``count``)."""

    blocks: DataFrame
    n_blocks: int
    filter_bytes: int
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int


def fit_ngram_model(
    docs: DataFrame, block_text_bytes: int = BLOCK_TEXT_BYTES
) -> NgramModel:
    """Fit the model on all texts, including duplicate rows. Tokens are identified by a 64-bit hash.

    Counts are pre-aggregated per chunk of text before the shuffle, so frequent n-grams do not skew any block.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    n_blocks = _text_bytes(texts) // block_text_bytes + 1
    counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, n_blocks),
        "block int, order int, counts binary",
    )
    blocks = materialize(
        counts.groupBy("block").applyInArrow(_aggregate_block, _BLOCK_TYPE)
    )
    vocabulary = blocks.select(F.inline("vocabulary"))
    n_tokens, n_distinct = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    filter_bytes = blocks.agg(F.zeroifnull(F.sum("size"))).first()[0]
    return NgramModel(
        blocks.drop("vocabulary"),
        n_blocks,
        filter_bytes,
        vocabulary,
        n_tokens,
        n_distinct,
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    broadcast_bytes: int = BROADCAST_FILTER_BYTES,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its text under the model.

    Also returns a baseline from exact counts: ``n_known``, the number of its tokens seen in training, and
    ``base_score``, the unigram score from P(w) alone. Up to ``broadcast_tokens`` of the most frequent tokens are
    broadcast, so only rare tokens need a join. A null or empty text is a single end token. An empty model gives every
    text a probability of 1.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    denominator = model.n_tokens + model.n_distinct + 1
    scorer = _Scorer(
        _broadcast_common_tokens(model.vocabulary, broadcast_tokens), denominator
    )
    score_fn = (
        _score_by_broadcast
        if model.filter_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    row_id = F.monotonically_increasing_id()
    with score_fn(texts, model, scorer) as scores, materialized(
        scores.withColumn("row", row_id)
    ) as scored:
        rare_token_stats = (
            scored.select("row", F.explode("rare_tokens").alias("token"))
            .join(model.vocabulary, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = F.col("common_log_counts") + F.zeroifnull("rare_log_counts")
        return materialize(
            scored.join(rare_token_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_common") + F.zeroifnull("n_rare_known")).alias("n_known"),
                (log_counts - F.col("n_tokens") * math.log10(denominator)).alias(
                    "base_score"
                ),
                "score",
            )
        )


class _Ngrams(NamedTuple):
    """The n-grams of a batch of texts.

    ``keys`` holds the sorted, distinct hashes. ``tokens``, ``histories`` and ``pairs`` hold one index into ``keys``
    per token, and ``starts`` holds each text's token offset.
    """

    keys: np.ndarray
    tokens: np.ndarray
    histories: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's token offset."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.starts[1:], len(words.distinct))
    return (
        np.append(hash_strings(words.distinct), _END_TOKEN_HASH),
        codes,
        words.starts + np.arange(len(words.starts)),
    )


def _ngrams(texts: pa.Array) -> _Ngrams:
    hashes, codes, offsets = _tokenize(texts)
    bigrams = combine_hashes(hashes[np.roll(codes, 1)], hashes[codes])
    keys, indices = np.unique(np.concatenate([hashes, bigrams]), return_inverse=True)
    return _Ngrams(
        keys,
        indices[codes],
        indices[np.roll(codes, 1)],
        indices[len(hashes) :],
        offsets,
    )


def _text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, counting 8 bytes for each end token."""
    return texts.agg(F.sum(F.octet_length("text").cast("long") + 8)).first()[0] or 0


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed `_COUNTS_DTYPE` records per text chunk, block and n-gram order."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            hashes, codes, _ = _tokenize(batch["text"][chunk])
            tokens = hashes[codes]
            for order, ngrams in (
                (1, tokens),
                (2, combine_hashes(np.roll(tokens, 1), tokens)),
            ):
                counts = np.rec.fromarrays(
                    np.unique(ngrams, return_counts=True), _COUNTS_DTYPE
                )
                blocks, ranges = zip(*block_ranges(counts["key"], n_blocks))
                yield pa.record_batch(
                    {
                        "block": pa.array(blocks, pa.int32()),
                        "order": pa.array([order] * len(blocks), pa.int32()),
                        "counts": [
                            counts[block_range].tobytes() for block_range in ranges
                        ],
                    }
                )


def _aggregate_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a block's counts incrementally, then yield its partition of the filter and the vocabulary."""
    totals = {
        order: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for order in (1, 2)
    }
    for batch_group in batched(batches, _BATCHES_PER_SUM):
        rows = pa.Table.from_batches(batch_group)
        for order, (keys, counts) in totals.items():
            partials = np.frombuffer(
                b"".join(
                    rows["counts"].filter(pc.equal(rows["order"], order)).to_pylist()
                ),
                _COUNTS_DTYPE,
            )
            totals[order] = sum_by_key(
                np.concatenate([keys, partials["key"]]),
                np.concatenate([counts, partials["count"]]),
            )
    filter_words = build_block(
        *(np.concatenate(arrays) for arrays in zip(*totals.values()))
    )
    vocabulary = to_struct_array(token=totals[1][0].view(np.int64), count=totals[1][1])
    yield pa.record_batch(
        {
            "block": pa.array([key[0].as_py()], pa.int32()),
            "words": [filter_words.tobytes()],
            "size": [filter_words.nbytes],
            "vocabulary": pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary),
        }
    )


def _broadcast_common_tokens(vocabulary: DataFrame, max_tokens: int) -> Broadcast:
    """Broadcast the sorted hashes and counts of the most frequent tokens.

    The cutoff is the lowest log-frequency bucket that keeps at most ``max_tokens`` tokens.
    """
    frequency_bucket = F.floor(F.log2("count") * 8)
    n_tokens, min_bucket = 0, math.inf
    for bucket, bucket_size in sorted(
        vocabulary.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (n_tokens := n_tokens + bucket_size) > max_tokens:
            break
        min_bucket = bucket
    common = vocabulary.filter(frequency_bucket >= min_bucket).toArrow()
    lookup_table = sum_by_key(
        common["token"].to_numpy().view(np.uint64), common["count"].to_numpy()
    )
    return vocabulary.sparkSession.sparkContext.broadcast(lookup_table)


class _Scorer(NamedTuple):
    """Computes a `_SCORES_TYPE` struct per text from a batch's n-grams and the frequency level of each key."""

    common_tokens: Broadcast
    denominator: int

    def __call__(self, ngrams: _Ngrams, levels: np.ndarray) -> pa.StructArray:
        token_levels = levels[ngrams.tokens]
        history_levels = levels[ngrams.histories]
        # A bigram cannot be more frequent than either of its tokens, so capping it removes many false positives.
        bigram_levels = np.minimum(
            levels[ngrams.pairs], np.minimum(token_levels, history_levels)
        )
        prior = PRIOR_TOKENS + PRIOR_SHARE * level_to_count(history_levels)
        probs = (
            level_to_count(bigram_levels)
            + prior * (level_to_count(token_levels) + 1) / self.denominator
        ) / (level_to_count(history_levels) + prior)

        common_hashes, counts = self.common_tokens.value
        indices = find_sorted(common_hashes, ngrams.keys)[ngrams.tokens]
        is_rare = indices < 0
        log_counts = np.zeros(len(indices))
        log_counts[~is_rare] = np.log10(counts[indices[~is_rare]] + 1)
        rare_tokens = ngrams.keys[ngrams.tokens[is_rare]].view(np.int64)
        return to_struct_array(
            n_tokens=np.diff(ngrams.starts),
            score=segment_sums(np.log10(np.minimum(probs, 1)), ngrams.starts),
            n_common=segment_sums(~is_rare, ngrams.starts),
            common_log_counts=segment_sums(log_counts, ngrams.starts),
            rare_tokens=pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[ngrams.starts], rare_tokens
            ),
        )


@contextmanager
def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, scorer: _Scorer
) -> Iterator[DataFrame]:
    block_sizes = dict(model.blocks.select("block", "size").collect())
    offsets = lengths_to_offsets(
        [block_sizes.get(block, 0) // 8 for block in range(model.n_blocks)]
    )
    filter_words = np.zeros(offsets[-1], np.uint64)
    for row in model.blocks.toLocalIterator():
        filter_words[offsets[row.block] : offsets[row.block + 1]] = np.frombuffer(
            row.words, np.uint64
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(filter_words)

    def score_chunk(chunk: pa.Array) -> pa.Array:
        ngrams = _ngrams(chunk)
        return scorer(ngrams, read_levels(broadcast_filter.value, ngrams.keys, offsets))

    try:
        yield texts.select(
            "doc_id", map_texts(score_chunk, "text", _SCORES_TYPE).alias("found")
        ).select("doc_id", "found.*")
    finally:
        broadcast_filter.unpersist()


@contextmanager
def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, scorer: _Scorer
) -> Iterator[DataFrame]:
    """Score texts by shuffling each group's distinct keys to the filter blocks.

    Each lookup returns one frequency level byte per key, in the same order as the keys.
    """
    n_blocks = model.n_blocks

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_id, rows in (
            pair for batch in batches for pair in zip(batch["group"], batch["rows"])
        ):
            keys = _ngrams(_deserialize_batch(rows)["text"]).keys
            blocks, ranges = zip(*block_ranges(keys, n_blocks))
            group_ids = pa.repeat(group_id, len(blocks))
            packed_keys = [keys[block_range].tobytes() for block_range in ranges]
            yield pa.record_batch(
                {
                    "block": pa.array(blocks, pa.int32()),
                    "group": group_ids,
                    "words": packed_keys,
                }
            )

    def score_group(group: pa.Table, lookup_results: pa.Table) -> pa.Table:
        rows = _deserialize_batch(group["rows"][0])
        levels = np.frombuffer(
            b"".join(lookup_results.sort_by("block")["levels"].to_pylist()), np.uint8
        )
        return pa.Table.from_struct_array(
            scorer(_ngrams(rows["text"]), levels)
        ).add_column(0, "doc_id", rows["doc_id"])

    serialized = texts.mapInArrow(_serialize_batches, "rows binary").withColumn(
        "group", F.monotonically_increasing_id()
    )
    with materialized(serialized) as groups:
        lookup_results = (
            groups.mapInArrow(
                build_lookup_requests, "block int, group bigint, words binary"
            )
            .unionByName(model.blocks.drop("size"), allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", "group")
            .mapInArrow(_lookup_levels, "block int, group bigint, levels binary")
        )
        result_schema = (
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_TYPE}"
        )
        yield groups.groupBy("group").cogroup(
            lookup_results.groupBy("group")
        ).applyInArrow(score_group, result_schema)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of rows into one compressed value, so the rows stay together without a shuffle."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch[chunk])
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _lookup_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the frequency levels of each request's keys.

    Input must be sorted so that each filter block, marked by a null group, directly precedes its lookup requests.
    """
    block_cache = {}
    for batch in batches:
        results = []
        for block, group_id, payload in zip(
            batch["block"].to_pylist(), batch["group"].to_pylist(), batch["words"]
        ):
            if group_id is None:
                block_cache = {block: payload.as_py()}
            else:
                filter_words, keys = (
                    np.frombuffer(raw, np.uint64)
                    for raw in (block_cache.get(block, b""), payload.as_py())
                )
                results.append(read_levels(filter_words, keys).tobytes())
        requests = batch.select(["block", "group"]).drop_null()
        yield requests.append_column("levels", pa.array(results, pa.binary()))
