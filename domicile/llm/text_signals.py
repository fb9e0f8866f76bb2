"""Inputs to the quality model: heuristic labeller votes and hashed text features."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from domicile.llm.arrays import Words, offsets_to_row_indices, splitmix64, hash_strings

FEATURE_BITS = 18
GOOD, ABSTAIN, JUNK = 1, 0, -1

# Labellers abstain on shorter texts, whose word fractions are too noisy.
MIN_VOTING_WORDS = 12

# Word-level patterns. The bitmask of the patterns that a word matches is its word shape.
WORD_PATTERNS = {
    "lettered": r"\pL",
    "plain": r"""^[("'“‘«¿¡]?\pL[\pL\pM'’-]*[.,;:!?]?[)"'”’»]?[.,;:]?$""",
    "short": r"^\pL{1,3}[.,]?$",
    "capitalized": r"^\p{Lu}",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "symbols": r"[#$%&*|~^<>{}\\]",
    "stacked": r"[!?#$%&*]{2}",
    "closing": r"[.!?。]$",
    "comma": r",$",
    "digits": r"\pN",
}


class TextSignals:
    """Quality signals for a batch of complete texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        self.counts = np.diff(self.words.offsets)
        self.owners = offsets_to_row_indices(self.words.offsets)
        shapes = np.zeros(len(self.words.distinct), np.uint16)
        for bit, pattern in enumerate(WORD_PATTERNS.values()):
            matches = pc.match_substring_regex(self.words.distinct, pattern)
            shapes |= matches.to_numpy(zero_copy_only=False).astype(np.uint16) << bit
        self.shapes = shapes[self.words.codes]

    def having(self, pattern_name: str) -> np.ndarray:
        return self.shapes & 1 << list(WORD_PATTERNS).index(pattern_name) > 0

    @cached_property
    def stutters(self) -> np.ndarray:
        """Whether each word equals the previous word in its text."""
        return np.diff(self.owners << 32 | self.words.codes, prepend=-1) == 0

    @cached_property
    def reused_words(self) -> np.ndarray:
        """Whether each word occurred earlier in its text."""
        return _duplicate_mask(self._own_words)

    @cached_property
    def reused_pairs(self) -> np.ndarray:
        """Whether each word ends a bigram that occurred earlier in its text."""
        return _duplicate_mask(
            _factorize(np.roll(self._own_words, 1) << 32 | self._own_words)
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per entry of `LABELLERS`."""
        votes = np.zeros((len(self.counts), len(LABELLERS)), np.int8)
        for column, labeller in zip(votes.T, LABELLERS.values()):
            match_counts = np.bincount(
                self.owners[labeller.marks(self)], minlength=len(self.counts)
            )
            column[:] = labeller.vote(match_counts / np.maximum(self.counts, 1))
        return votes * (self.counts >= MIN_VOTING_WORDS)[:, None]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashed features in CSR format, as (offsets, indices, values).

        Every word contributes three features: its lowercase form, shape and repetition type.
        Each value is the square root of the fraction of the text's words that have the feature.
        """
        word_hashes = hash_strings(pc.utf8_lower(self.words.distinct))[self.words.codes]
        repetition_codes = (
            (1 << len(WORD_PATTERNS)) + self.stutters + 2 * self.reused_pairs
        )
        feature_hashes = [
            word_hashes,
            splitmix64(self.shapes),
            splitmix64(repetition_codes),
        ]
        buckets = [
            (hashes >> 64 - FEATURE_BITS).astype(np.int64) for hashes in feature_hashes
        ]
        entries = np.concatenate(
            [self.owners << FEATURE_BITS | bucket for bucket in buckets]
        )
        entries, counts = np.unique(entries, return_counts=True)
        rows, indices = np.divmod(entries, 1 << FEATURE_BITS)
        offsets = np.searchsorted(rows, np.arange(len(self.counts) + 1))
        return offsets, indices, np.sqrt(counts / self.counts[rows])

    @cached_property
    def _own_words(self) -> np.ndarray:
        return _factorize(self.owners << 32 | self.words.codes)


@dataclass(frozen=True)
class Labeller:
    """A labelling function based on the fraction of words matched by `marks`.

    Votes `GOOD` inside the `good` range, `JUNK` outside the wider `tolerable` range, and abstains
    otherwise.
    """

    marks: Callable[[TextSignals], np.ndarray]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, fraction: np.ndarray) -> np.ndarray:
        is_good = (self.good[0] <= fraction) & (fraction <= self.good[1])
        is_junk = (fraction < self.tolerable[0]) | (self.tolerable[1] < fraction)
        return np.select([is_good, is_junk], [GOOD, JUNK], ABSTAIN)


# Heuristics for prose in languages with space-delimited words.
LABELLERS = {
    "words with letters": Labeller(
        lambda signals: signals.having("lettered"), (0.9, 1), (0.7, 1)
    ),
    "plain words": Labeller(
        lambda signals: signals.having("plain"), (0.8, 1), (0.6, 1)
    ),
    "function words": Labeller(
        lambda signals: signals.having("short"), (0.15, 0.7), (0.02, 0.95)
    ),
    "sentence ends": Labeller(
        lambda signals: signals.having("closing"), (0.02, 0.25), (0.002, 0.6)
    ),
    "shouting": Labeller(lambda signals: signals.having("shouted"), (0, 0.1), (0, 0.5)),
    "symbols": Labeller(lambda signals: signals.having("symbols"), (0, 0.05), (0, 0.2)),
    "stacked marks": Labeller(
        lambda signals: signals.having("stacked"), (0, 0.02), (0, 0.2)
    ),
    "stuttering": Labeller(lambda signals: signals.stutters, (0, 0.1), (0, 0.3)),
    "small vocabulary": Labeller(
        lambda signals: signals.reused_words, (0, 0.6), (0, 0.9)
    ),
    "repeated phrases": Labeller(
        lambda signals: signals.reused_pairs, (0, 0.3), (0, 0.6)
    ),
}


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _duplicate_mask(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
