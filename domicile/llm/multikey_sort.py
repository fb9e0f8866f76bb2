"""Sort byte strings with multikey quicksort (Bentley and Sedgewick, 1997).

A *token* packs up to seven bytes of a string, followed by the number of valid bytes. Comparing
tokens as integers preserves lexicographic order and distinguishes end of string from a zero byte.
"""

import numpy as np

from domicile.llm.arrays import sliding_int64_view, sizes_to_offsets, concat_ranges

TOKEN_BYTES = 7

_PREFIX_MASKS = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(8)], np.uint64)
_BYTE_THRESHOLDS = np.array([1 << 8 * n for n in range(1, 8)], np.uint64)


def sort_strings(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:end]` lexicographically.

    Returns their indices in sorted order and the longest common prefix (LCP) array, which holds
    the number of leading bytes that each sorted string shares with its predecessor.
    """
    words = sliding_int64_view(data, ">u8")

    def get_tokens(indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        offsets = starts[indices] + depth
        valid_bytes = np.minimum(ends[indices] - offsets, TOKEN_BYTES)
        return words[offsets] & _PREFIX_MASKS[valid_bytes] | valid_bytes.astype(
            np.uint64
        )

    order = _quicksort(get_tokens, len(starts))
    lcp = _common_prefix_lengths(get_tokens, order)
    lcp[1:] = np.minimum(lcp[1:], (ends - starts)[order[:-1]])
    return order, lcp


def _quicksort(get_tokens, count: int) -> np.ndarray:
    """Sort by three-way partitioning. Only strings equal to the pivot advance to the next token.

    All partitions at one recursion level are split in a single vectorized pass. Each is tracked by
    its size, its start position in the result, and the depth of the tokens it compares.
    """
    order = np.empty(count, np.int64)
    indices = np.arange(count)
    keys = get_tokens(indices, 0)
    rng = np.random.default_rng(count)
    sizes = np.array([count])
    starts = np.array([0])
    depths = np.array([0])
    while len(indices):
        offsets = sizes_to_offsets(sizes)[:-1]
        pivots = keys[offsets + rng.integers(sizes)]
        pivot = np.repeat(pivots, sizes)
        masks = keys < pivot, keys > pivot, keys == pivot
        n_less, n_greater, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks
        )
        permutation = np.concatenate([np.flatnonzero(mask) for mask in masks])
        sizes = np.concatenate([n_less, n_greater, n_equal])
        starts = np.concatenate([starts, starts + n_less + n_equal, starts + n_less])
        depths = np.concatenate([depths, depths, depths + TOKEN_BYTES])

        needs_next_token = (n_equal > 1) & (pivots & 0xFF == TOKEN_BYTES)
        needs_split = np.concatenate([n_less > 1, n_greater > 1, needs_next_token])
        is_pending = np.repeat(needs_split, sizes)
        order[concat_ranges(starts[~needs_split], sizes[~needs_split])] = indices[
            permutation[~is_pending]
        ]
        indices = indices[permutation[is_pending]]
        keys = keys[permutation[is_pending]]
        next_depths = np.repeat(
            depths[2 * len(pivots) :][needs_next_token], n_equal[needs_next_token]
        )
        tail = slice(len(indices) - len(next_depths), None)
        keys[tail] = get_tokens(indices[tail], next_depths)
        sizes = sizes[needs_split]
        starts = starts[needs_split]
        depths = depths[needs_split]
    return order


def _common_prefix_lengths(get_tokens, order: np.ndarray) -> np.ndarray:
    """Return the LCP lengths of adjacent strings, including zero padding in their last tokens."""
    lcp = np.zeros(len(order), np.int64)
    positions = np.arange(1, len(order))
    depth = 0
    while len(positions):
        current_tokens = get_tokens(order[positions], depth)
        difference = current_tokens ^ get_tokens(order[positions - 1], depth)
        lcp[positions] += TOKEN_BYTES - np.searchsorted(
            _BYTE_THRESHOLDS, difference, "right"
        )
        positions = positions[
            (difference == 0) & (current_tokens & 0xFF == TOKEN_BYTES)
        ]
        depth += TOKEN_BYTES
    return lcp
