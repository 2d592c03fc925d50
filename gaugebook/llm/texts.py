"""Utilities for splitting and hashing text in chunks of a few megabytes.

A word is a run of characters other than ASCII whitespace. Tasks hold only one chunk of their partition at a time,
and run expensive operations once per distinct word in that chunk.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2048
# Spark ends a batch with the row that crosses this limit, so most batches split into two full chunks.
BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few chunks, unless a size is already configured.

    Spark's default batch size is meant for short rows. With documents it uses several hundred megabytes of off-heap
    memory per executor, because both the JVM and the Python worker hold multiple copies of a batch.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1), so task retries give the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / (1 << 53)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``chunk_bytes`` unless a single text is longer."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``function`` to chunks of a text column in an Arrow UDF. All other columns stay in the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()
            for chunk in chunk_slices(texts):
                yield function(texts[chunk])

    return F.arrow_udf(map_chunks, result_type)(sanitize_text(text))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine arrays of equal length into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class Words(NamedTuple):
    """Dictionary-encoded words of several texts. The words of text i are ``distinct[codes[starts[i]:starts[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash a sequence by combining the hash of its prefix with the next element."""
    return splitmix64(
        left * np.uint64(0xD6E8FEB86659FD93) + np.asarray(right, np.uint64)
    )


def hash_to_slot(hashes: np.ndarray, n_slots: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to fewer than 2**32 slots. The mapping is monotonically non-decreasing."""
    return (
        (hashes >> np.uint64(32)) * np.asarray(n_slots, np.uint64) >> np.uint64(32)
    ).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def expand_words(words: Words, expansions: pa.ListArray) -> pa.ListArray:
    """Given one list per distinct word, concatenate the lists for the words of each text."""
    expanded = expansions.take(words.codes)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(words.starts), expanded.values
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
