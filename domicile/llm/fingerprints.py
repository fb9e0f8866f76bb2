"""MinHash fingerprints of a text's Lempel-Ziv phrase set.

Texts that compress well together share many phrases, so the Jaccard similarity of their phrase
sets is a proxy for compression distance (Raff and Nicholas, 2017). A fingerprint is the MinHash
signature of that set. It needs no tokenization, so it works for any script, markup or code.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring

from domicile.llm.arrays import (
    minhash_signatures,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)
from domicile.llm.frames import text_or_empty, with_arrow_columns

SAMPLES, SAMPLE_BYTES = 128, 2


def with_fingerprints(
    rows: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a binary `fingerprint` of the full `text`, or one fingerprint per entry in `columns`.

    `columns` maps output names to text columns. Identical texts have identical fingerprints and
    are parsed only once per batch. Null text is treated as empty.
    """
    columns = columns or {"fingerprint": "text"}

    def fingerprint_batch(*texts: pa.Array) -> tuple:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        signatures = fingerprints(encoded.dictionary.to_pylist()).take(encoded.indices)
        return tuple(
            signatures[i : i + len(texts[0])]
            for i in range(0, len(signatures), len(texts[0]))
        )

    schema = ", ".join(f"`{name}` binary" for name in columns)
    return with_arrow_columns(
        rows, fingerprint_batch, schema, *map(text_or_empty, columns.values())
    )


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching MinHash samples in two fingerprints, from 0 to 1.

    This estimates the Jaccard similarity of the phrase sets with a standard error below 0.045.
    """

    def samples_match(pos: Column) -> Column:
        return substring(left, pos, SAMPLE_BYTES) == substring(right, pos, SAMPLE_BYTES)

    positions = sequence(lit(1), lit(SAMPLES * SAMPLE_BYTES), lit(SAMPLE_BYTES))
    return size(F.filter(positions, samples_match)) / SAMPLES


def extract_lz78_phrases(text: str) -> dict[str, None]:
    """Return the LZ78 phrases in order. Each is the shortest unseen prefix of the remaining text."""
    phrases, phrase = {}, ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrases


def fingerprints(texts: list[str]) -> pa.Array:
    hashes = [_hash_phrases(text) for text in texts]
    signatures = minhash_signatures(
        np.concatenate(hashes), sizes_to_offsets([*map(len, hashes)]), SAMPLES
    )
    return pa.array(
        [row.tobytes() for row in splitmix64(signatures).astype(f"<u{SAMPLE_BYTES}")]
    )


def _hash_phrases(text: str) -> np.ndarray:
    """Hash each phrase with a segmented sum over the text, since the phrases are contiguous."""
    sizes = np.fromiter(map(len, extract_lz78_phrases(text)), np.int64)
    positions = concat_ranges(np.ones_like(sizes), sizes)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")[: len(positions)]
    return splitmix64(
        np.add.reduceat(
            splitmix64(positions << 32 | code_points), sizes_to_offsets(sizes)[:-1]
        )
    )
