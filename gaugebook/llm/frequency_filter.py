"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantised to its bit length, called its level. A key of level j is stored as j members of a Bloom
filter, and is looked up by probing successive levels until a probe misses. Levels are therefore never underestimated,
and the probability of an overestimate decays geometrically with the error. Neither keys nor counts are stored.

The filter is partitioned into blocks by key range, so each block is built, and can be probed, by a single task. All
bits of a probe lie in the same 64-bit word, so a probe costs one memory access.
"""

from collections.abc import Iterator

import numpy as np

from gaugebook.llm.texts import combine_hashes, is_run_start, hash_to_slot

# Together these give a false-positive rate of about 1 in 60 probes.
BITS_PER_MEMBER = 10
BITS_PER_PROBE = 5
MAX_LEVEL = 63


def count_to_level(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to their bit length: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def level_to_count(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    powers = 2.0 ** np.arange(MAX_LEVEL + 1)
    return np.sqrt(powers / 2 * (powers - 1))[levels]


def block_ranges(sorted_keys: np.ndarray, n_blocks: int) -> Iterator[tuple[int, slice]]:
    """Return the block id and slice of ``sorted_keys`` for each non-empty block."""
    block_ids = hash_to_slot(sorted_keys, n_blocks)
    starts = np.flatnonzero(is_run_start(block_ids))
    return zip(
        block_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(block_ids)])
    )


def build_block(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter block of 64-bit words, sized to fit the given distinct keys."""
    levels = count_to_level(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_MEMBER // 64 + 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, keys: np.ndarray, block_offsets: np.ndarray | None = None
) -> np.ndarray:
    """Look up each key's level in a single block, or in all blocks concatenated at ``block_offsets``."""
    block_offsets = (
        np.array([0, len(words)]) if block_offsets is None else block_offsets
    )
    block_ids = hash_to_slot(keys, len(block_offsets) - 1)
    starts = block_offsets[block_ids]
    sizes = np.diff(block_offsets)[block_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.flatnonzero(sizes)
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_indices):
            break
        word_indices, masks = _probe(keys[active_indices], level, sizes[active_indices])
        active_indices = active_indices[
            words[starts[active_indices] + word_indices] & masks == masks
        ]
        levels[active_indices] = level
    return levels


def _probe(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = combine_hashes(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return hash_to_slot(hashes, n_words), masks
