"""Byte-level byte-pair encoding (BPE) and decoding, using a segment tree to select merges."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from domicile.llm.arrays import get_string_buffers, sizes_to_offsets
from domicile.llm.frames import text_or_empty, with_arrow_columns
from domicile.llm.word_cache import WordCache, check_added_tokens

Merges = dict[tuple[int, int], tuple[int, int]]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add `token_ids` by encoding each full text with the byte-level BPE JSON at `tokenizer_path`.

    Special tokens in the text map to their ids, but none are inserted. Null and empty texts yield
    no ids. `with_decoded` also adds the `decoded` column (see `decode`) in the same pass.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_path))

    def encode_batch(texts: pa.Array) -> tuple:
        ids = tokenizer_bc.value.encode(texts)
        return (ids, tokenizer_bc.value.decode(ids)) if with_decoded else (ids,)

    schema = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return with_arrow_columns(docs, encode_batch, schema, text_or_empty())


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_path))
    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return with_arrow_columns(
        df, lambda ids: (tokenizer_bc.value.decode(ids),), "decoded string", ids
    )


def merge_pairs(ids: list[int], merges: Merges) -> list[int]:
    """Apply `merges`, which maps id pairs to (rank, merged id), until no mergeable pair remains.

    Leaf i of a segment tree stores rank * size + i for the pair starting at symbol i, and each
    internal node stores the minimum of its children, so the root is the leftmost lowest-rank pair.
    A merge updates three leaves, each in O(log n) time, which keeps long words fast.
    """
    size = len(ids)
    if size < 2:
        return ids
    no_merge = (len(merges), -1)
    no_merge_priority = len(merges) * size
    ids = [*ids, -1]
    next_pos = [*range(1, size + 2)]
    prev_pos = [*range(-1, size)]
    tree = [no_merge_priority] * size
    tree += [
        merges.get(pair, no_merge)[0] * size + pos
        for pos, pair in enumerate(zip(ids, ids[1:]))
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(pos: int, rank: int) -> None:
        node, priority = size + pos, rank * size + pos
        while node and tree[node] != priority:
            tree[node] = priority
            if tree[node ^ 1] < priority:
                priority = tree[node ^ 1]
            node >>= 1

    while tree[1] < no_merge_priority:
        left = tree[1] % size
        right = next_pos[left]
        predecessor = prev_pos[left]
        successor = next_pos[left] = next_pos[right]
        prev_pos[successor] = left
        merged = ids[left] = merges[ids[left], ids[right]][1]
        ids[right] = -1
        update(right, no_merge[0])
        if predecessor >= 0:
            update(predecessor, merges.get((ids[predecessor], merged), no_merge)[0])
        update(left, merges.get((merged, ids[successor]), no_merge)[0])
    return [token for token in ids if token >= 0]


class ByteBpe(WordCache):
    """BPE vocabulary and merges loaded from a tokenizer file. Size is independent of the corpus."""

    def __init__(self, path: str) -> None:
        super().__init__()
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.merges: Merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ids = self.vocabulary[left], self.vocabulary[right]
            self.merges[ids] = rank, self.vocabulary[left + right]

        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokenization depends on the Unicode version, so delegate it to `tokenizers`.
        self._splitter = ByteLevel(add_prefix_space=False)
        id_to_bytes = {
            n: bytes(map(_SYMBOL_TO_BYTE.get, text))
            for text, n in self.vocabulary.items()
        }
        id_to_bytes |= {n: text.encode() for text, n in self.special.items()}
        # The last entry is an empty placeholder for unknown ids.
        self._content = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._encode_word(word) for word in words]

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1)
        unknown_id = len(self._content) - 1
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unknown_id))
        data, offsets = get_string_buffers(
            self._content.take(pc.if_else(in_range, flat_ids, unknown_id))
        )
        bounds = offsets[sizes_to_offsets(ids.value_lengths().to_numpy())].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._specials.split(word):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for symbols, _ in self._splitter.pre_tokenize_str(part):
                ids += merge_pairs([*map(self.vocabulary.get, symbols)], self.merges)
        return ids


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or not _SYMBOL_TO_BYTE.keys() <= model["vocab"].keys()
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    check_added_tokens(spec["added_tokens"])
