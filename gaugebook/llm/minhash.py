"""Shingle sets and their sketches: one-permutation MinHash with optimal densification and LSH banding.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugebook.llm.texts import (
    combine_hashes,
    hash_strings,
    is_run_start,
    lengths_to_offsets,
    splitmix64,
    segment_ids,
    hash_to_slot,
    split_words,
    to_struct_array,
)

NUM_BINS = 256
# Maximum probability that a pair exactly at the threshold shares no band. It falls steeply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5
PARITY_WORDS = 16

SKETCH_TYPE = (
    "n_shingles bigint, set_digest binary, bands array<bigint>, parity array<bigint>"
)


def band_width(similarity: float) -> int:
    """Return the largest band width that satisfies `MAX_FALSE_NEGATIVE_RATE`, to minimize false positives."""
    valid_widths = (
        width
        for width in range(1, NUM_BINS + 1)
        if (1 - similarity**width) ** (NUM_BINS // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` ASCII-lowercased words as sorted 64-bit hashes.

    A text with fewer words yields a single shingle containing all of them. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.starts)
    # Zero-pad each text to complete a short text's shingle and keep shingles from crossing text boundaries.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * segment_ids(words.starts)] = (
        hash_strings(words.distinct)[words.codes]
    )
    shingles = padded[:-width]
    for shift in range(1, width):
        shingles = combine_hashes(shingles, padded[shift : shift - width])
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(padded_offsets, counts)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature of `NUM_BINS` values per set.

    Two signatures match in a bin with probability equal to the sets' Jaccard similarity. Each shingle is assigned to
    a bin by its hash, and each bin keeps its minimum hash. An empty bin is densified by probing other bins and copying
    the first filled one. The probe sequence is pseudorandom and specific to the bin, but the same for all sets.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    hashes = np.concatenate(sets)
    flat_indices = segment_ids(lengths_to_offsets(sizes)) * NUM_BINS + hash_to_slot(
        hashes, NUM_BINS
    )
    is_min = is_run_start(flat_indices)
    signatures = np.zeros(len(sets) * NUM_BINS, np.uint64)
    is_filled = np.zeros(len(sets) * NUM_BINS, bool)
    signatures[flat_indices[is_min]], is_filled[flat_indices[is_min]] = (
        hashes[is_min],
        True,
    )

    empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, NUM_BINS))
    bin_seeds = splitmix64(np.arange(NUM_BINS, dtype=np.uint64))
    for attempt in count():
        if not len(empty_indices):
            return signatures.reshape(-1, NUM_BINS)
        bins = empty_indices % NUM_BINS
        probe_indices = (
            empty_indices
            - bins
            + hash_to_slot(combine_hashes(bin_seeds, attempt), NUM_BINS)[bins]
        )
        is_hit = is_filled[probe_indices]
        signatures[empty_indices[is_hit]] = signatures[probe_indices[is_hit]]
        empty_indices = empty_indices[~is_hit]


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH bucket key per band of ``width`` bins. Each band has its own seed, so keys differ across bands."""
    n_bands = NUM_BINS // width
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for start, stop in pairwise(range(0, n_bands * width + 1, n_bands)):
        keys = combine_hashes(keys, signatures[:, start:stop])
    return keys


def parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return a parity bitmap per set, in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. This safely prunes most dissimilar pairs without fetching their sets.
    """
    n_bits = 64 * PARITY_WORDS
    set_ids = segment_ids(lengths_to_offsets([len(hashes) for hashes in sets]))
    flat_indices = set_ids * n_bits + (
        np.concatenate(sets) & np.uint64(n_bits - 1)
    ).view(np.int64)
    parity_bits = (np.bincount(flat_indices, minlength=len(sets) * n_bits) & 1).astype(
        np.uint8
    )
    return np.packbits(parity_bits).view(np.uint64).reshape(-1, PARITY_WORDS)


def compute_sketches(
    texts: pa.Array, shingle_words: int, similarity: float
) -> pa.StructArray:
    """Return a `SKETCH_TYPE` struct per text, with the fields needed for candidate generation."""
    sets = shingle_sets(texts, shingle_words)
    return to_struct_array(
        n_shingles=pa.array([len(hashes) for hashes in sets], pa.int64()),
        set_digest=pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets], pa.binary()
        ),
        bands=_to_list_array(
            band_keys(compute_signatures(sets), band_width(similarity))
        ),
        parity=_to_list_array(parity_bitmaps(sets)),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
