"""Store a corpus as a single stream of token ids in compressed, random-access binary files.

A token folder contains shard files under `shards/` and a Parquet table `manifest` that lists each
shard with its offset in the stream. Every task attempt writes to unique file names, and the
manifest is committed last, so output from failed or duplicate attempts is never read.
Shard layout (little-endian):

    blocks      concatenated token ids of complete documents, see `patched_blocks`
    index       int64 byte offset of each block, plus the end offset of the last block
    documents   per document: int64 doc_id, one-byte flag (1 if doc_id is null), int64 token count
    footer      int64 block count, int64 document count, and the magic bytes "PFORIDS1"
"""

import json
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from domicile.llm.arrays import sizes_to_offsets, iter_chunk_bounds
from domicile.llm.frames import SLICE_BYTES, ship_package, text_or_empty
from domicile.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from domicile.llm.word_cache import WordCache, check_added_tokens
from domicile.operators.lineage import intermediates
from domicile.sources import files

MAGIC = b"PFORIDS1"
TOKENS_PER_READ = 1 << 20

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 95,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each text with the JSON tokenizer at `tokenizer_path` and write a new token folder.

    `end_id` is appended to each document, so a null or empty text yields only that id. Documents
    are sorted by ascending `doc_id`, nulls first. Rows with duplicate ids are all written, ordered
    by text hash. Other columns are ignored, and empty input produces a folder with no shards.
    Each block's bit width is chosen to fit `percentile` percent of its ids. A shard is closed
    shortly after it reaches `shard_tokens` tokens.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_path))
    shards_uri = files.qualify_path(spark, files.join(folder, "shards"))

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in iter_chunk_bounds(sizes, 2 * SLICE_BYTES):
                doc_ids, texts = batch[start:stop].columns
                token_ids = encoder.value.encode(texts)
                documents = np.empty(len(token_ids), _DOCUMENT_DTYPE)
                documents["doc_id"], documents["is_null"] = (
                    doc_ids.fill_null(0),
                    doc_ids.is_null(),
                )
                documents["n_tokens"] = np.diff(token_ids.offsets) + 1
                flat_ids = token_ids.values.to_numpy().view(np.uint32)
                yield documents, np.insert(flat_ids, token_ids.offsets[1:], end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_chunk in enumerate(chunks):
            name = f"{partition_id:08d}-{shard_index:05d}-{uuid.uuid4().hex}.pfor"
            fs, shards_dir = _resolve_file_system(shards_uri)
            fs.create_dir(shards_dir)
            with fs.open_output_stream(files.join(shards_dir, name)) as stream:
                count = _write_shard(
                    stream, chain([first_chunk], chunks), percentile, shard_tokens
                )
            yield pa.record_batch({"shard": [name], "n_tokens": [count]})

    text_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # The input partition id lets duplicate rows, whose order is irrelevant, be split across tasks.
    tiebreakers = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    sorted_df = (
        text_df.withColumns(tiebreakers)
        .orderBy("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    with intermediates(spark, "shards") as checkpoint:
        shards = checkpoint(
            sorted_df.mapInArrow(write_partition, "shard string, n_tokens long")
        )
        _with_start_offsets(shards).write.parquet(files.join(folder, "manifest"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one (`doc_id`, `start`, `tokens`) row per document.

    `start` is the document's token offset in the stream. `tokens` holds its ids, including the end
    id, as little-endian unsigned 32-bit integers that can be read with `numpy.frombuffer`.
    """
    ship_package(spark)
    shards_uri = files.qualify_path(spark, files.join(folder, "shards"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_dir = _resolve_file_system(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(files.join(shards_dir, entry["shard"])) as file:
                yield from ShardReader(file).batches(entry["start"])

    manifest = spark.read.parquet(files.join(folder, "manifest"))
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return shards.mapInArrow(read_partition, "doc_id long, start long, tokens binary")


class ShardReader:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        end = file.size() - _FOOTER_DTYPE.itemsize
        if (
            end < 0
            or (footer := self._read(end, 1, _FOOTER_DTYPE)[0])["magic"] != MAGIC
        ):
            raise ValueError("the file is not a whole token shard")
        table_offset = end - footer["documents"] * _DOCUMENT_DTYPE.itemsize
        self._index = table_offset - 8 * (footer["blocks"] + 1)
        self.documents = self._read(table_offset, footer["documents"], _DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop), reading only the blocks needed."""
        first = start // BLOCK_VALUES
        last = -(-stop // BLOCK_VALUES)
        index = self._read(self._index + 8 * first, last - first + 1, np.dtype("<i8"))
        data = self._file.read_at(index[-1] - index[0], index[0])
        base_offset = first * BLOCK_VALUES
        return decode_blocks(data, index[:-1] - index[0])[
            start - base_offset : stop - base_offset
        ]

    def batches(self, shard_offset: int) -> Iterator[pa.RecordBatch]:
        offsets = sizes_to_offsets(self.documents["n_tokens"])
        for start, stop in iter_chunk_bounds(
            self.documents["n_tokens"], TOKENS_PER_READ
        ):
            docs = self.documents[start:stop]
            bounds = offsets[start : stop + 1]
            buffers = (4 * (bounds - bounds[0])).astype(np.int32), self.ids(
                bounds[0], bounds[-1]
            )
            tokens = pa.Array.from_buffers(
                pa.binary(), len(docs), [None, *map(pa.py_buffer, buffers)]
            )
            doc_ids = pa.array(docs["doc_id"].copy(), mask=docs["is_null"].copy())
            columns = {
                "doc_id": doc_ids,
                "start": shard_offset + bounds[:-1],
                "tokens": tokens,
            }
            yield pa.record_batch(columns)

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)


def _write_shard(
    stream: pa.NativeFile,
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    percentile: float,
    shard_tokens: int,
) -> int:
    """Write (documents, ids) chunks until the shard is full, and return its token count."""
    tables = []
    sizes = []
    pending = np.zeros(0, np.uint32)
    token_count = 0

    def flush(token_ids: np.ndarray) -> None:
        data, block_sizes = encode_blocks(token_ids, percentile)
        stream.write(data)
        sizes.append(block_sizes)

    for documents, token_ids in chunks:
        tables.append(documents)
        token_count += len(token_ids)
        pending = np.concatenate([pending, token_ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_VALUES * BLOCK_VALUES]
        )
        flush(full_blocks)
        if token_count >= shard_tokens:
            break
    flush(pending)
    index = sizes_to_offsets(np.concatenate(sizes)).astype("<i8")
    table = np.concatenate(tables)
    footer = np.array((len(index) - 1, len(table), MAGIC), _FOOTER_DTYPE)
    stream.write(index.tobytes() + table.tobytes() + footer.tobytes())
    return token_count


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add `start`, each shard's token offset. The global window has only one small row per file."""
    window = Window.partitionBy(lit(0)).orderBy("shard")
    return shards.withColumn("start", F.sum("n_tokens").over(window) - col("n_tokens"))


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class LibraryEncoder(WordCache):
    """Caching wrapper for a `tokenizers` tokenizer that splits on whitespace and punctuation."""

    _PROBE = "The  quick fox, it's 42.\n\nJumps:over\tthe (lazy)  dog!? Yes; été.  "

    def __init__(self, path: str) -> None:
        super().__init__()
        spec = Path(path).read_text(encoding="utf-8")
        check_added_tokens(json.loads(spec)["added_tokens"])
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self.encode(pa.array([self._PROBE])).to_pylist() != self.encode_words(
            [self._PROBE]
        ):
            raise ValueError(
                "the tokenizer does not encode words apart from each other"
            )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode
        return [encode(word, add_special_tokens=False).ids for word in words]
