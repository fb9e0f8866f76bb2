"""Tokenize texts with a word-level cache, so the tokenizer runs only once per distinct word."""

import os
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from domicile.llm.arrays import get_string_buffers, lists

# Cache size limit per Python worker. When exceeded, the least recently used half is evicted.
CACHE_BYTES = 48 << 20

_OTHER, _LETTER, _SPACE, _STOP, _SIGN = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _SIGN
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_CLASSES[list(b" \t\r\n")] = _SPACE
_BYTE_CLASSES[list(b".,;:!?")] = _STOP


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache(ABC):
    """Caching base class for tokenizers that never merge across `find_word_starts` boundaries.

    Broadcast an instance so that each Python worker reuses its cache across tasks.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle = np.zeros(0, np.int32)

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = get_string_buffers(texts)
        word_starts = find_word_starts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return lists(
            ids.offsets.to_numpy()[np.searchsorted(word_starts, offsets)], ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        batches = (
            new_words[i : i + 4096].to_numpy(False).tolist()
            for i in range(0, len(new_words), 4096)
        )
        encoded = [
            pa.array(self.encode_words(batch), self._ids.type) for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._idle = np.pad(self._idle + 1, (0, len(new_words)))
        self._idle[hits] = 0

        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            retained = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._idle = self._idle[retained]
        return token_ids


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in the UTF-8 texts, followed by the end offset.

    A word starts at the beginning of a text, where ASCII whitespace follows a non-whitespace
    character, and where sentence punctuation follows an ASCII letter. Each word therefore
    includes its leading whitespace.
    """
    byte_classes = _BYTE_CLASSES[data]
    maybe_space = byte_classes == _SPACE
    # These are the lead bytes of the two- and three-byte ranges that contain Unicode whitespace.
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    maybe_space |= data < 0x20
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (byte_classes[1:] == _SPACE) & ~maybe_space[:-1]
    is_start[1:-1] |= (byte_classes[1:] == _STOP) & (byte_classes[:-1] == _LETTER)
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def check_added_tokens(added_tokens: list[dict]) -> None:
    """Reject added tokens that could match in a full text but not in its individual words."""
    for token in added_tokens:
        may_split = any(
            _BYTE_CLASSES[byte] in (_SPACE, _STOP) for byte in token["content"].encode()
        )
        if may_split or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(
                f"the added token {token['content']!r} may reach across words"
            )
