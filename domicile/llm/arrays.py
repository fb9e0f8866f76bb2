"""Task-local ragged arrays: flat values plus `offsets` (each row's start, then the total length)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunk_bounds(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, stop) chunks exceeding `chunk_size` by at most their last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // chunk_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_int64_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view whose element i is the 64-bit integer at byte i, zero-padded past the end."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=1)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute the MinHash signature of each row's hashes using `num_perm` fixed permutations.

    Returns one row of 32-bit values per set. An empty set gets 0xFFFFFFFF in every position.
    """
    seeds = splitmix64(np.arange(1, num_perm + 1))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    signatures = np.full((num_perm, len(offsets) - 1), 0xFFFFFFFF, np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    # Process in chunks that stay in the CPU cache across all permutations.
    for start, stop in iter_chunk_bounds(np.diff(offsets)[nonempty_rows], 1 << 16):
        rows = nonempty_rows[start:stop]
        chunk = hashes[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(np.uint32)
        row_starts = offsets[rows] - offsets[rows[0]]
        permuted = np.empty_like(chunk)
        for perm in range(num_perm):
            np.multiply(chunk, multipliers[perm], out=permuted)
            permuted += increments[perm]
            signatures[perm, rows] = np.minimum.reduceat(permuted, row_starts)
    return np.ascontiguousarray(signatures.T)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words split on ASCII whitespace. `codes` index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = tokens.offsets.to_numpy()
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
