"""Exact similarity self-join for texts within an edit distance of two.

If a text is split into three segments, two edits leave at least one of them intact (Li et al.,
"Pass-Join", VLDB 2012). Each text is therefore *indexed* by its three segments, and *probes* for
the segments it could share with a text of the same length or up to two characters shorter. The
segments act as blocking keys: only texts in the same block are compared.

A common segment such as " street" would make a block's cost quadratic. Removing the shared segment
from every text in a block does not increase edit distances, so oversized blocks are split
recursively on the remaining characters. If all texts in a block share their first or last segment,
that sub-block contains every pair and the others are skipped. No candidate is ever dropped.

Every split multiplies a block's entries, so Spark shuffles only the top-level blocks, one per scope
and length, and splits only those too large for one task. All further splitting happens in memory
within a task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    make_valid_utf8,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from domicile.functions.logic import integer_divide
from domicile.operators.lineage import materialize

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1

# Blocks with more indexed texts than this are split further instead of compared pairwise.
BLOCK_TEXTS = 64

# Target number of characters per task. Larger blocks are split across tasks.
TASK_CHARACTERS = 1 << 22

# Batch sizes within a task, for probe texts and for pairwise comparisons.
PROBES_AT_ONCE = 1 << 14
PAIRS_AT_ONCE = 1 << 18

# Odd constant for multiplicative hashing that spreads values over all 64 bits.
_HASH_MULTIPLIER = 0x61C8864680B583EB


def find_similar_pairs(
    df: DataFrame,
    scope: Sequence[str],
    text: str,
    block_texts: int = BLOCK_TEXTS,
    task_characters: int = TASK_CHARACTERS,
) -> DataFrame:
    """Find pairs of distinct `text` values within `MAX_EDITS` edits that share the same `scope`.

    Rows with a null text or scope column are ignored. Returns the scope columns, `<text>_a` and
    `<text>_b` in code point order, and their edit `distance`.
    """
    texts = materialize(df.select(*scope, text).dropna().distinct(), "texts")
    keys = [f"scope_{i}" for i in range(len(scope))]
    entries = _block_by_length(texts.toDF(*keys, "text"), keys)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    results = []
    while True:
        blocks = materialize(
            _compute_block_sizes(entries, block_texts, task_characters), "blocks"
        )
        small_block_chars = when(~col("large"), col("characters"))
        any_large, num_chars = blocks.agg(
            bool_or("large"), F.sum(small_block_chars)
        ).first()
        num_tasks = max(num_partitions, (num_chars or 0) // task_characters)
        large_blocks = blocks.where("large")
        small_entries = (
            entries.join(broadcast(large_blocks), "block", "anti")
            if any_large
            else entries
        )
        results.append(
            _compare_within_blocks(
                small_entries.repartition(num_tasks, "block"), block_texts
            )
        )
        if not any_large:
            break
        large_entries = entries.join(
            broadcast(large_blocks.where("indexed")), "block", "semi"
        )
        entries = materialize(_split_blocks(large_entries).distinct(), "crowded-texts")

    # A pair occurs in only one top-level block, but may be duplicated across its sub-blocks.
    pairs, *sub_block_pairs = results
    if sub_block_pairs:
        pairs = pairs.union(reduce(DataFrame.union, sub_block_pairs).distinct())
    pairs = pairs.select(*[f"origin.{key}" for key in keys], "a", "b", "distance")
    return pairs.toDF(*scope, f"{text}_a", f"{text}_b", "distance")


def _block_by_length(texts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign each text to the block for its length, where it is `indexed`, and two shorter ones.

    `size` is the length of `rest` in a block's indexed entries and determines the segment bounds
    for the whole block. Other entries are `extra` characters longer. `origin` disambiguates block
    hash collisions.
    """
    length, size = F.length("rest"), col("size")
    candidate_lengths = sequence(greatest(length - MAX_EDITS, lit(0)), length)
    block_cols = {
        "origin": struct(*scope, size),
        "block": xxhash64(*scope, size),
        "extra": length - size,
        "indexed": length == size,
    }
    sanitized = texts.withColumn("rest", make_valid_utf8("text"))
    return sanitized.withColumn("size", explode(candidate_lengths)).withColumns(
        block_cols
    )


def _compute_block_sizes(
    entries: DataFrame, block_texts: int, task_characters: int
) -> DataFrame:
    """Count each block's `characters` and flag it as `large` if Spark must split it."""
    num_chars = F.sum(F.length("text"))
    is_splittable = (count("*") > block_texts) & (F.min("size") > MAX_EDITS)
    return entries.groupBy("block").agg(
        num_chars.alias("characters"),
        (is_splittable & (num_chars > task_characters)).alias("large"),
        bool_or("indexed").alias("indexed"),
    )


def _segment_span(segment: Column | int, shift: Column | int) -> tuple[Column, Column]:
    """Return a segment's 1-based position in `rest` and its width."""
    begin = integer_divide(segment * col("size"), SEGMENTS).cast("int")
    end = integer_divide((segment + 1) * col("size"), SEGMENTS).cast("int")
    return begin + shift + 1, end - begin


def _segment_struct(segment: int, shift: Column | int, is_needed: Column) -> Column:
    return struct(lit(segment).alias("segment"), when(is_needed, shift).alias("shift"))


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per segment and remove that segment from `rest`.

    An intact first or last segment is a prefix or suffix of the text. If neither is intact, each
    has one edit, which shifts the middle segment by at most one character relative to either end.
    """
    extra = col("extra")
    prefix_varies = col("heads_vary")
    suffix_varies = col("tails_vary")
    prefix = substring("rest", *_segment_span(0, 0))
    suffix = substring("rest", *_segment_span(2, extra))
    block_flags = entries.groupBy("block").agg(
        (F.min(prefix) != F.max(prefix)).alias("heads_vary"),
        (F.min(suffix) != F.max(suffix)).alias("tails_vary"),
    )
    middle = [
        _segment_struct(1, shift, prefix_varies & suffix_varies & (extra - shift <= 1))
        for shift in (-1, 0, 1)
    ]
    segments = array(
        _segment_struct(0, 0, ~prefix_varies | suffix_varies),
        *middle,
        _segment_struct(2, extra, prefix_varies),
    )
    position, width = _segment_span(col("segment"), col("shift"))
    sub_block_cols = {
        "block": xxhash64("block", "segment", substring("rest", position, width)),
        "rest": overlay("rest", lit(""), position, width),
        "size": col("size") - width,
        "indexed": col("indexed") & (col("shift") == 0),
    }
    exploded = entries.join(broadcast(block_flags), "block").select(
        "*", inline(segments)
    )
    return (
        exploded.where(isnotnull("shift"))
        .withColumns(sub_block_cols)
        .select(*entries.columns)
    )


def _compare_within_blocks(entries: DataFrame, block_texts: int) -> DataFrame:
    """Return each block's pairs, verified by edit distance. A block must not span partitions."""
    schema = entries.selectExpr(
        "origin", "text", "origin AS other_origin", "text AS other"
    ).schema
    pairs = (
        entries.mapInArrow(_make_candidate_search(block_texts), schema)
        .where("origin = other_origin")
        .select(
            "origin",
            least("text", "other").alias("a"),
            greatest("text", "other").alias("b"),
            levenshtein("text", "other", MAX_EDITS).alias("distance"),
        )
    )
    return pairs.where("distance > 0")


def _make_candidate_search(block_texts: int) -> Callable:
    """Build the `mapInArrow` function that yields a partition's distinct candidate pairs.

    The helpers are nested so they are pickled by value and run on executors without this package.
    """

    def compute_signatures(rest: np.ndarray) -> np.ndarray:
        """Return a parity bitmask over 64 character classes. An edit flips at most two bits."""
        return np.bitwise_xor.reduce(
            1 << (rest.astype(np.int64) * _HASH_MULTIPLIER >> 58 & 63), axis=1
        )

    def split_in_memory(entries: dict) -> Iterator[dict]:
        """NumPy version of `_split_blocks`, where `rest` is a padded matrix of code points."""
        block = entries["block"]
        rest = entries["rest"]
        extra = entries["extra"]
        bounds = np.arange(SEGMENTS + 1) * (rest.shape[1] - MAX_EDITS) // SEGMENTS
        windows = [
            sliding_window_view(rest, width, axis=1) for width in np.diff(bounds)
        ]
        all_idx = np.arange(len(block))
        representative = np.zeros(block.max() + 1, np.int64)
        representative[block] = all_idx
        prefix_varies, suffix_varies = (
            np.bincount(block, (segment != segment[representative[block]]).any(axis=1))[
                block
            ]
            > 0
            for segment in (windows[0][:, 0], windows[2][all_idx, bounds[2] + extra])
        )
        first = np.flatnonzero(~prefix_varies | suffix_varies)
        last = np.flatnonzero(prefix_varies)
        middle, shift_idx = np.nonzero(
            (prefix_varies & suffix_varies)[:, None]
            & (extra[:, None] - (-1, 0, 1) <= 1)
        )
        assignments = (
            (first, np.zeros_like(first)),
            (middle, shift_idx - 1),
            (last, extra[last]),
        )
        for (indices, shift), begin, window in zip(assignments, bounds, windows):
            sub_entries, width = take_rows(entries, indices), window.shape[2]
            block_keys = np.column_stack(
                [sub_entries["block"], window[indices, begin + shift]]
            )
            before_segment = np.arange(rest.shape[1] - width) < (begin + shift)[:, None]
            yield sub_entries | {
                "block": block_keys @ np.full(width + 1, _HASH_MULTIPLIER).cumprod(),
                "rest": np.where(
                    before_segment,
                    sub_entries["rest"][:, :-width],
                    sub_entries["rest"][:, width:],
                ),
                "indexed": sub_entries["indexed"] & (shift == 0),
            }

    def take_rows(entries: dict, indices: np.ndarray) -> dict:
        return {name: values.take(indices, axis=0) for name, values in entries.items()}

    def generate_pairs(entries: dict) -> Iterator[np.ndarray]:
        """Pair each probe with the earlier indexed texts in its block with a similar signature.

        Each pair is encoded as two row numbers packed into one 64-bit integer.
        """
        block = pd.factorize(entries["block"])[0]
        row = entries["row"]
        signatures = entries["letters"]
        index = np.flatnonzero(entries["indexed"])
        index = index[np.argsort(block[index])]
        counts = np.bincount(block[index], minlength=len(block))
        candidate_counts = counts[block]
        block_ends = counts.cumsum()[block]
        size = entries["rest"].shape[1] - MAX_EDITS
        needs_split = (candidate_counts > block_texts) & (size > MAX_EDITS)

        probes = np.flatnonzero(entries["probing"] & ~needs_split)
        for batch in np.array_split(
            probes, 1 + candidate_counts[probes].sum() // PAIRS_AT_ONCE
        ):
            repeats = candidate_counts[batch]
            probe = batch.repeat(repeats)
            candidate = index[
                np.arange(len(probe))
                + (block_ends[batch] - repeats.cumsum()).repeat(repeats)
            ]
            diff_bits = signatures[probe] ^ signatures[candidate]
            # Each iteration clears the lowest set bit.
            for _ in range(2 * MAX_EDITS):
                diff_bits &= diff_bits - 1
            candidate_rows = row[candidate[diff_bits == 0]]
            probe_rows = row[probe[diff_bits == 0]]
            yield (candidate_rows << 32 | probe_rows)[candidate_rows < probe_rows]

        needs_split &= np.bincount(block, entries["probing"])[block] > 0
        if needs_split.any():
            for sub_entries in split_in_memory(
                take_rows(entries | {"block": block}, np.flatnonzero(needs_split))
            ):
                yield from generate_pairs(sub_entries)

    def find_candidates(
        columns: dict, rows: np.ndarray, first_probe: int, width: int
    ) -> np.ndarray:
        """Return distinct candidate pairs among `rows`, probing with those from `first_probe` on."""
        entries = take_rows(columns, rows) | {
            "row": rows,
            "probing": rows >= first_probe,
        }
        rest = entries["rest"].astype(f"U{width}").view(np.uint32).reshape(-1, width)
        results = []
        for pairs in generate_pairs(
            entries | {"rest": rest, "letters": compute_signatures(rest)}
        ):
            results.append(pairs)
            if sum(map(len, results)) > 2 * len(results[0]) + PAIRS_AT_ONCE:
                results = [pd.unique(np.concatenate(results))]
        return pd.unique(np.concatenate(results))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        # Any two texts must have the same relative order in every block they share.
        sort_keys = [(name, "ascending") for name in ("size", "block", "extra", "text")]
        table = pa.Table.from_batches(input_batches).sort_by(sort_keys)
        columns = {
            name: table[name].to_numpy()
            for name in ("block", "rest", "extra", "indexed")
        }
        texts = table.select(["origin", "text"])
        block = columns["block"]
        size = table["size"]
        for begin, end in pairwise(
            [*np.unique(size, return_index=True)[1], len(table)]
        ):
            width = size[begin].as_py() + MAX_EDITS
            pair_bytes = 2 * texts[begin:end].nbytes // (end - begin)
            for first_probe in range(begin, end, PROBES_AT_ONCE):
                block_start = begin + np.searchsorted(
                    block[begin:end], block[first_probe]
                )
                rows = np.arange(block_start, min(first_probe + PROBES_AT_ONCE, end))
                rows = rows[columns["indexed"][rows] | (rows >= first_probe)]
                pairs = find_candidates(columns, rows, first_probe, width)
                for batch in np.array_split(
                    pairs, 1 + len(pairs) * pair_bytes // TASK_CHARACTERS
                ):
                    pair_cols = (
                        texts.take(batch >> 32).columns
                        + texts.take(batch & 0xFFFFFFFF).columns
                    )
                    pair_table = pa.table(
                        pair_cols, ["origin", "text", "other_origin", "other"]
                    )
                    yield from pair_table.to_batches()

    return search_partition
