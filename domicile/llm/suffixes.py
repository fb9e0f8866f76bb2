"""Sparse suffix array entries for exact detection of all repeated windows.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the position
whose next 16 bytes have the lowest hash. The anchor depends only on the window's content, so equal
windows have anchors at the same offset, and neighbouring windows usually share one. Only suffixes
that start at anchors are sorted. Each entry stores just the bytes of the windows with that anchor,
on both sides of it. With 200-byte windows, this gives about one suffix per 93 bytes and a total
size of about three times the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from domicile.llm.arrays import get_string_buffers, sliding_int64_view, sizes_to_offsets
from domicile.llm.multikey_sort import sort_strings

HASHED_BYTES = 16

# The byte range of a suffix entry in its document, and the number of bytes before its anchor.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("check", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("before", "<i4"),
    ]
)

_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Suffixes:
    places: np.ndarray
    texts: pa.LargeBinaryArray

    def __len__(self) -> int:
        return len(self.places)

    @classmethod
    def of(cls, pieces: pa.RecordBatch, window: int, prefix_len: int) -> "Suffixes":
        """Extract suffixes from up to 16 MB of pieces (`doc`, `check`, `start`, `piece`).

        At least `prefix_len` bytes of every window lie at or after its anchor.
        """
        data, offsets = get_string_buffers(pieces["piece"])
        data = data.tobytes()
        anchors = _find_anchors(data, window - prefix_len + 1)
        for end in offsets[1:].tolist():
            anchors[end - window + 1 : end] = -1
        run_bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        is_valid = anchors[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][is_valid]
        ends = run_bounds[1:][is_valid] + window - 1

        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        locations = np.empty(len(starts), LOCATION_DTYPE)
        for name in ("doc", "check", "start"):
            locations[name] = pieces[name].to_numpy()[piece_indices]
        locations["start"] += starts - offsets[piece_indices]
        locations["size"], locations["before"] = ends - starts, anchors[starts] - starts
        texts = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
        return cls(locations, pa.array(texts, pa.large_binary()))

    @classmethod
    def concat(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        locations = np.concatenate([part.places for part in parts])
        return cls(locations, pa.concat_arrays([part.texts for part in parts]))

    @classmethod
    def unpack(cls, places: bytes, texts: bytes) -> "Suffixes":
        byte_planes = np.frombuffer(zstandard.decompress(places), np.uint8).reshape(
            LOCATION_DTYPE.itemsize, -1
        )
        locations = np.frombuffer(byte_planes.T.tobytes(), LOCATION_DTYPE)
        buffers = map(
            pa.py_buffer,
            [sizes_to_offsets(locations["size"]), zstandard.decompress(texts)],
        )
        return cls(
            locations,
            pa.Array.from_buffers(pa.large_binary(), len(locations), [None, *buffers]),
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize locations and texts with zstd, as the shuffle codec compresses prose poorly."""
        byte_planes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        return zstandard.compress(byte_planes.tobytes()), zstandard.compress(
            get_string_buffers(self.texts)[0]
        )

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(self.places[indices], self.texts.take(indices))

    def leads(self, prefix_len: int) -> np.ndarray:
        """Return the first `prefix_len` bytes of each suffix as fixed-width strings."""
        data, offsets = get_string_buffers(self.texts)
        sliding_view = np.ndarray(
            max(len(data) - prefix_len + 1, 0), f"S{prefix_len}", data, strides=1
        )
        return sliding_view[offsets[:-1] + self.places["before"]]

    def without_copies(self) -> tuple["Suffixes", np.ndarray]:
        """Return the suffixes deduplicated by text, and the locations of all non-unique entries."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        return self.take(first_indices), self.places[counts[codes] > 1]

    def repeats(self, window: int, prefix_len: int) -> np.ndarray:
        """Return the locations of runs of windows that occur more than once in these suffixes.

        Two windows anchored at offset k are equal if their suffixes have a longest common prefix
        (LCP) of at least `window` - k, and the reversed bytes before the anchors have an LCP of at
        least k. Each condition defines an interval in one sort order, so a window is repeated if
        another window falls in both of its intervals.
        """
        data, offsets = get_string_buffers(self.texts)
        anchors = offsets[:-1] + self.places["before"]
        order, lcp = sort_strings(data.tobytes(), anchors, offsets[1:])
        max_lcp = _max_neighbour_lcp(lcp)
        shares_prefix = max_lcp >= prefix_len
        order = order[shares_prefix]
        lcp = lcp[shares_prefix]
        max_lcp = max_lcp[shares_prefix]

        reversed_strings = (
            data[::-1].tobytes(),
            len(data) - anchors[order],
            len(data) - offsets[order],
        )
        reverse_order, reverse_lcp = sort_strings(*reversed_strings)
        reverse_rank = np.argsort(reverse_order)
        max_reverse_lcp = _max_neighbour_lcp(reverse_lcp)[reverse_rank]

        is_repeated = np.zeros((window - prefix_len + 3, len(order)), bool)
        for offset in range(window - prefix_len + 1):
            candidates = np.flatnonzero(
                (max_reverse_lcp >= offset) & (max_lcp >= window - offset)
            )
            interval_keys = np.cumsum(lcp < window - offset)[candidates] << 32
            interval_keys |= np.cumsum(reverse_lcp < offset)[reverse_rank[candidates]]
            _, group_ids, counts = np.unique(
                interval_keys, return_inverse=True, return_counts=True
            )
            is_repeated[offset + 1, candidates] = counts[group_ids] > 1

        suffix_indices, edges = np.nonzero((is_repeated[1:] != is_repeated[:-1]).T)
        min_offsets = edges[::2]
        max_offsets = edges[1::2] - 1
        runs = self.places[order[suffix_indices[::2]]]
        runs["start"] += runs["before"] - max_offsets
        runs["size"] = max_offsets - min_offsets + window
        return runs


def _find_anchors(data: bytes, num_candidates: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each range of `num_candidates` positions."""
    words = sliding_int64_view(data, "<u8") * 0x9E3779B97F4A7C15
    words ^= words >> 32
    min_keys = (words[:-HASHED_BYTES] * 3 + words[8:-8]) * 0xBF58476D1CE4E5B9
    min_keys = min_keys & ~_POSITION_MASK | np.arange(len(min_keys), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    return (min_keys & _POSITION_MASK).astype(np.int32)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0))
