"""Word shingle sets, with MinHash LSH bands and odd sketches for approximate comparison."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from domicile.llm.arrays import (
    Words,
    minhash_signatures,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
    hash_strings,
)

NUM_PERMUTATIONS = 288
SKETCH_BITS = 512
# Each band takes one bit of a signed 64-bit mask.
MAX_BANDS = 63

# The probability that a pair exactly at the threshold shares no band, and the number of standard
# deviations by which its sketch distance may exceed the expected value. The false negative rate
# of both filters drops quickly as similarity increases.
BAND_MISS_RATE = 1e-6
SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded as collision-free `codes`."""

    codes: np.ndarray
    offsets: np.ndarray
    hash_of_code: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Pad non-empty texts shorter than a shingle with code 0, so they produce one shingle.
        padded_counts = np.where(
            word_counts > 0, np.maximum(word_counts, shingle_words), 0
        )
        text_offsets = sizes_to_offsets(padded_counts)
        shingle_counts = np.maximum(padded_counts - shingle_words + 1, 0)
        word_codes = np.zeros(text_offsets[-1], np.int64)
        word_codes[concat_ranges(text_offsets[:-1], word_counts)] = words.codes + 1
        word_hashes = np.append(np.uint64(0), hash_strings(words.distinct))

        shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
        codes = word_codes[shingle_starts]
        hashes = word_hashes
        for step in range(1, shingle_words):
            ngrams = pa.array(
                codes << 32 | word_codes[shingle_starts + step]
            ).dictionary_encode()
            codes = ngrams.indices.to_numpy().astype(np.int64)
            pairs = ngrams.dictionary.to_numpy()
            hashes = splitmix64(
                hashes[pairs >> 32] * 3 + word_hashes[pairs & 0xFFFFFFFF]
            )

        members = np.sort(
            offsets_to_row_indices(sizes_to_offsets(shingle_counts)) << 32 | codes
        )
        members = members[np.diff(members, prepend=-1) > 0]
        offsets = np.searchsorted(members, np.arange(len(texts) + 1) << 32)
        return cls(members & 0xFFFFFFFF, offsets, hashes)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def samples(self) -> np.ndarray:
        """Return each set's MinHash signature, rehashing each value with its permutation index."""
        signatures = minhash_signatures(
            self.hash_of_code[self.codes], self.offsets, NUM_PERMUTATIONS
        )
        return splitmix64(signatures + (np.arange(NUM_PERMUTATIONS) << 32))

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at `row` with each set in `other_rows`.

        The sets in `other_rows` must be non-empty.
        """
        is_member = np.zeros(len(self.hash_of_code), bool)
        is_member[self.codes[self.offsets[row] : self.offsets[row + 1]]] = True
        matches = is_member[
            self.codes[concat_ranges(self.offsets[other_rows], self.sizes[other_rows])]
        ]
        return np.add.reduceat(
            matches, sizes_to_offsets(self.sizes[other_rows])[:-1], dtype=np.int64
        )


def odd_sketches(signatures: np.ndarray) -> list[bytes]:
    """Build an odd sketch from each MinHash signature (Mitzenmacher, Pagh and Pham, 2014).

    Each signature value flips one bit. Values shared by two sets cancel in the XOR of their
    sketches, so its popcount reflects only differing values and is most accurate when few differ.
    """
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return [
        row.tobytes()
        for row in np.packbits(flip_counts.reshape(-1, SKETCH_BITS) & 1, axis=1)
    ]


def pairwise_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every pair of rows of 64-bit words."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in sketches.T:
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the high-recall candidate filters derived from it."""

    similarity: Fraction

    def __post_init__(self) -> None:
        if not 0.25 <= self.similarity <= 1:
            raise ValueError("similarity must be from 0.25 to 1")

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The (bands, rows per band) with the most rows per band that meets `BAND_MISS_RATE`."""
        shapes = (
            (min(NUM_PERMUTATIONS // rows, MAX_BANDS), rows)
            for rows in range(NUM_PERMUTATIONS, 0, -1)
        )
        p_match = float(self.similarity)
        return next(
            (b, rows)
            for b, rows in shapes
            if (1 - p_match**rows) ** b <= BAND_MISS_RATE
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        bands, rows = self.banding
        return (
            signatures[:, : bands * rows]
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    @cached_property
    def sketch_limit(self) -> float:
        """The maximum plausible Hamming distance between sketches of a pair at the threshold."""
        p_match = float(self.similarity)
        bits = SKETCH_BITS
        flips_mean = 2 * NUM_PERMUTATIONS * (1 - p_match)
        flips_variance = 4 * NUM_PERMUTATIONS * p_match * (1 - p_match)
        bit_bias = (1 - 2 / bits) ** flips_mean
        pair_bias = (1 - 4 / bits) ** flips_mean
        sketch_variance = (
            bits**2 * (pair_bias - bit_bias**2) + bits * (1 - pair_bias)
        ) / 4
        stddev = math.sqrt(max(sketch_variance, 0) + bit_bias**2 * flips_variance)
        return bits * (1 - bit_bias) / 2 + SKETCH_DEVIATIONS * (stddev + 1)
