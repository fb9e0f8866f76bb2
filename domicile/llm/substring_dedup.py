"""Exact substring deduplication using a distributed suffix array.

Suffixes are range-partitioned into buckets of roughly equal size, using splitters sampled from
their prefixes (the first `lead` bytes). One task sorts each bucket with multikey quicksort and
finds repeats in the sorted order. See `suffixes` for why a sparse suffix array finds every repeat
exactly.

Suffixes with the same prefix go to the same bucket, unless they would fill it. Such skewed groups
are salted across several buckets. To compare them across bucket boundaries, each bucket forwards
its distinct suffixes from those groups to the next pass, which sorts by a longer prefix. Once the
prefix is a whole window, a bucket forwards at most its first and last window, so the final pass
does not need to split any group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nvl,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from domicile.llm.arrays import splitmix64, iter_chunk_bounds
from domicile.llm.frames import ship_package, temp_column_names
from domicile.llm.suffixes import HASHED_BYTES, Suffixes
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import CheckpointFn, intermediates, materialize

# Bytes of input text per bucket. Sorting a bucket needs about 15 times this much memory.
BUCKET_BYTES = 8 << 20
# Splitters are collected and broadcast, so cap their total size and let buckets grow instead.
MAX_SPLITTER_BYTES = 16 << 20
SAMPLES_PER_BUCKET = 128

PIECE_BYTES = 1 << 17
MAX_BUFFERED_BYTES = 16 << 20

_SPAN_FIELDS = [
    ("doc", pa.int64()),
    ("check", pa.int32()),
    ("start", pa.int32()),
    ("size", pa.int32()),
]
# A row is a repeated span if `piece` is null, otherwise text still to be compared across buckets.
_MATCH_SCHEMA = pa.schema([*_SPAN_FIELDS, ("piece", pa.binary())])
# A row holds either serialized suffixes or a duplicate span already detected on the map side.
_SHUFFLE_SCHEMA = pa.schema(
    [
        *_SPAN_FIELDS,
        ("bucket", pa.int32()),
        ("places", pa.binary()),
        ("texts", pa.binary()),
    ]
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries and are computed on the original input. Adds columns:

    - `removed_spans`: the maximal removed spans, as (`start`, `end`) byte offsets, end exclusive;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, with U+FFFD where a removal split a character.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each
    other. Rows with a null or non-unique `doc_id` are each evaluated on their own text.
    """
    if not HASHED_BYTES <= min_bytes <= PIECE_BYTES:
        raise ValueError(f"min_bytes must be from {HASHED_BYTES} to {PIECE_BYTES}")
    ship_package(docs.sparkSession)
    doc_col, hash_col, data_col, spans_col = temp_column_names(
        docs, "doc", "check", "data", "found"
    )
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64(content))
    keyed = docs.withColumns(
        {doc_col: doc_key, hash_col: F.hash(content), data_col: content}
    )

    pieces = keyed.select(doc_col, hash_col, lit(0), data_col).toDF(
        "doc", "check", "start", "piece"
    )
    spans = _find_repeated_spans(
        pieces.where(length("piece") >= min_bytes), min_bytes, bucket_bytes
    )
    span = struct("start", (col("start") + col("size")).alias("end"))
    spans_by_doc = spans.groupBy("doc", "check").agg(
        _merge_overlapping_spans(collect_set(span))
    )

    joined = lookup_join(
        keyed, spans_by_doc.toDF(doc_col, hash_col, spans_col), [doc_col, hash_col]
    )
    removed_spans = coalesce(spans_col, array())
    kept_bytes = transform(
        array(data_col), lambda data: _remove_spans(data, removed_spans)
    )[0]
    result = joined.withColumns(
        {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    )
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return result.withColumn("kept_text", kept_text).drop(
        doc_col, hash_col, data_col, spans_col
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (`doc`, `check`, `start`, `size`) covering all repeats."""
    passes = [
        _SuffixSortPass(window, HASHED_BYTES),
        _SuffixSortPass(window, (HASHED_BYTES + window) // 2),
        _SuffixSortPass(window, window),
        _SuffixSortPass(window, window, deals_groups=False),
    ]
    spans = []
    for sort_pass in passes:
        matches = materialize(sort_pass.run(pieces, bucket_bytes), "repeats")
        spans.append(matches.where(isnull("piece")).drop("piece"))
        pieces = matches.where(isnotnull("piece")).drop("size")
        if pieces.isEmpty():
            break
    return reduce(DataFrame.union, spans)


@dataclass(frozen=True)
class _SuffixSortPass:
    """One distributed sort pass, range-partitioned by the first `lead` bytes of each suffix."""

    window: int
    lead: int
    deals_groups: bool = True

    def run(self, pieces: DataFrame, bucket_bytes: int) -> DataFrame:
        splitters = self._splitters(pieces, bucket_bytes)
        splitters_bc = pieces.sparkSession.sparkContext.broadcast(splitters)
        return (
            pieces.mapInArrow(
                lambda batches: self._send(batches, splitters_bc.value),
                from_arrow_schema(_SHUFFLE_SCHEMA),
            )
            .repartitionById(len(splitters) + 1, "bucket")
            .mapInArrow(
                lambda batches: self._sort(batches, splitters_bc.value),
                from_arrow_schema(_MATCH_SCHEMA),
            )
        )

    def _splitters(self, pieces: DataFrame, bucket_bytes: int) -> np.ndarray:
        """Compute bucket boundaries as quantiles of a prefix sample sorted in Spark.

        The boundaries affect only partitioning, not which repeats are found.
        """
        num_pieces, extra_windows = pieces.agg(
            count("*"), F.sum(length("piece") - self.window)
        ).first()
        estimated_suffixes = num_pieces + (extra_windows or 0) * _anchor_density(
            self.window, self.lead
        )
        num_buckets = math.ceil(
            estimated_suffixes
            / (bucket_bytes * _anchor_density(self.window, HASHED_BYTES))
        )
        parallelism = pieces.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(num_buckets, parallelism), MAX_SPLITTER_BYTES // self.lead
        )
        # Sample a few suffixes from each of many pieces to keep the samples independent.
        fraction = math.sqrt(
            min(1.0, num_buckets * SAMPLES_PER_BUCKET / max(estimated_suffixes, 1))
        )

        def sample_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(TaskContext.get().partitionId())
            sampled = (
                batch.filter(rng.random(len(batch)) < fraction)
                for batch in self._cut(batches)
            )
            for suffixes, _ in self._suffixes(sampled, MAX_BUFFERED_BYTES * fraction):
                prefixes = suffixes.leads(self.lead)[
                    rng.random(len(suffixes)) < fraction
                ]
                yield pa.record_batch(
                    {"lead": pa.array(prefixes.tolist(), pa.binary())}
                )

        with intermediates(pieces.sparkSession, "splitters") as checkpoint:
            splitters = _quantiles(
                checkpoint(pieces.mapInArrow(sample_prefixes, "lead binary")),
                num_buckets,
                checkpoint,
            )
        return np.sort(np.array(splitters, f"S{self.lead}"))

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield small batches, splitting long texts with overlap so each window is in one piece."""
        for batch in batches:
            sizes = pc.binary_length(batch["piece"]).to_numpy()
            for start, stop in iter_chunk_bounds(sizes, PIECE_BYTES):
                if sizes[stop - 1] <= PIECE_BYTES:
                    yield batch[start:stop]
                    continue
                yield batch[start : stop - 1]
                (oversized_row,) = batch[stop - 1 : stop].to_pylist()
                for offset in range(
                    0, len(oversized_row["piece"]) - self.window + 1, PIECE_BYTES
                ):
                    piece = oversized_row["piece"][
                        offset : offset + PIECE_BYTES + self.window - 1
                    ]
                    row = oversized_row | {
                        "start": oversized_row["start"] + offset,
                        "piece": piece,
                    }
                    yield pa.RecordBatch.from_pylist([row], batch.schema)

    def _suffixes(
        self, batches: Iterator[pa.RecordBatch], max_buffered_bytes: float
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield batches of deduplicated suffixes, each with the locations of its duplicates."""
        buffer, duplicates, buffered_bytes = [], [], 0

        def flush() -> tuple[Suffixes, np.ndarray]:
            combined = Suffixes.concat(buffer)
            _release_buffers(buffer)
            distinct, new_duplicates = combined.without_copies()
            return distinct, np.concatenate(
                [*duplicates, _merge_adjacent_spans(new_duplicates)]
            )

        for batch in filter(len, batches):
            distinct, batch_duplicates = Suffixes.of(
                batch, self.window, self.lead
            ).without_copies()
            buffer.append(distinct)
            duplicates.append(_merge_adjacent_spans(batch_duplicates))
            buffered_bytes += distinct.texts.nbytes + duplicates[-1].nbytes
            if buffered_bytes >= max_buffered_bytes:
                yield flush()
                duplicates, buffered_bytes = [], 0
        if buffer:
            yield flush()

    def _buckets(
        self, suffixes: Suffixes, splitters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first bucket and the number of buckets assigned to each suffix's prefix."""
        prefixes = suffixes.leads(self.lead)
        first_bucket = np.searchsorted(splitters, prefixes)
        num_equal_splitters = (
            np.searchsorted(splitters, prefixes, "right") - first_bucket
        )
        return first_bucket, np.where(
            self.deals_groups & (num_equal_splitters > 1), num_equal_splitters + 1, 1
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for suffixes, duplicates in self._suffixes(
            self._cut(batches), MAX_BUFFERED_BYTES
        ):
            yield _build_span_batch(
                _SHUFFLE_SCHEMA,
                duplicates,
                bucket=_draw(duplicates) % (len(splitters) + 1),
            )
            first_bucket, num_buckets = self._buckets(suffixes, splitters)
            bucket_ids = first_bucket + _draw(suffixes.places) % num_buckets
            order = np.argsort(bucket_ids, kind="stable")
            distinct_ids, starts = np.unique(bucket_ids[order], return_index=True)
            locations, texts = zip(
                *(
                    suffixes.take(indices).pack()
                    for indices in np.split(order, starts[1:])
                )
            )
            yield _build_span_batch(
                _SHUFFLE_SCHEMA,
                None,
                bucket=distinct_ids,
                places=locations,
                texts=texts,
            )

    def _sort(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            is_packed = pc.is_valid(batch["texts"])
            duplicates = batch.filter(pc.invert(is_packed))
            yield _build_span_batch(
                _MATCH_SCHEMA,
                None,
                **{name: duplicates[name] for name, _ in _SPAN_FIELDS},
            )
            blocks = batch.select(["places", "texts"]).filter(is_packed)
            parts += [Suffixes.unpack(**block) for block in blocks.to_pylist()]
        if parts:
            suffixes = Suffixes.concat(parts)
            _release_buffers(parts)
            yield _build_span_batch(
                _MATCH_SCHEMA, suffixes.repeats(self.window, self.lead)
            )
            _, num_buckets = self._buckets(suffixes, splitters)
            skewed, _ = suffixes.take(np.flatnonzero(num_buckets > 1)).without_copies()
            yield _build_span_batch(_MATCH_SCHEMA, skewed.places, piece=skewed.texts)


def _quantiles(
    sample: DataFrame, num_buckets: int, checkpoint: CheckpointFn
) -> list[bytes]:
    """Return up to `num_buckets - 1` values of `lead` that split the sample into equal ranges."""
    position_cols = {"task": spark_partition_id(), "id": monotonically_increasing_id()}
    ordered = checkpoint(sample.orderBy("lead").withColumns(position_cols))
    partition_stats = ordered.groupBy("task").agg(
        count("*").alias("size"), F.max("id").alias("last")
    )
    running_total = F.sum("size").over(Window.partitionBy(lit(0)).orderBy("task"))
    rank_offsets = partition_stats.select(
        "task", (running_total - 1 - col("last")).alias("shift")
    )
    rank = col("id") + col("shift")
    step = math.ceil(sample.count() / num_buckets) or 1
    boundaries = ordered.join(rank_offsets, "task").where(
        (rank > 0) & (rank % step == 0)
    )
    return boundaries.select("lead").toArrow()["lead"].to_pylist()


def _release_buffers(parts: list[Suffixes]) -> None:
    """Clear `parts` and release their memory.

    Arrow's allocator would otherwise retain it in addition to that of the concatenated array.
    """
    parts.clear()
    pa.default_memory_pool().release_unused()


def _anchor_density(window: int, lead: int) -> float:
    """Return the expected ratio of distinct anchors to windows."""
    return 2 / (window - lead + 2)


def _draw(places: np.ndarray) -> np.ndarray:
    """Return a pseudorandom salt for each location that is deterministic across task retries."""
    return (splitmix64(places["doc"] * 1_000_003 + places["start"]) >> 1).astype(
        np.int64
    )


def _merge_adjacent_spans(places: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it starts within it or immediately after it."""
    starts = places["start"]
    ends = places["start"] + places["size"]
    doc_keys = places[["doc", "check"]]
    can_merge = (
        (doc_keys[1:] == doc_keys[:-1])
        & (starts[1:] >= starts[:-1])
        & (starts[1:] <= ends[:-1])
    )
    first_indices = np.flatnonzero(np.append(True, ~can_merge)[: len(places)])
    merged = places[first_indices]
    merged["size"] = np.maximum.reduceat(ends, first_indices) - merged["start"]
    return merged


def _build_span_batch(
    schema: pa.Schema, places: np.ndarray | None, /, **columns
) -> pa.RecordBatch:
    """Build a batch from the spans in `places` and extra `columns`. Missing fields are null."""
    if places is not None:
        columns |= {name: places[name] for name, _ in _SPAN_FIELDS}
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [pa.array(columns.get(f.name, nulls), f.type) for f in schema], schema
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into maximal spans.

    With starts and ends sorted separately, there is a gap wherever `ends[i] < starts[i + 1]`.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: nvl(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: nvl(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return transform(array(bounds), merge_bounds)[0]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` without the bytes covered by `spans`, which must be sorted."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "").cast("binary")
