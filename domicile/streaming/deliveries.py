"""Helpers for reading tables as file streams and passing each micro-batch to a writer.

No job here sets a watermark, because late rows must never be dropped. State therefore grows
with the number of keys and should be kept in the RocksDB state store.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.stored import MicroBatch
from domicile.sources.tables import Table

MicroBatchWriter = Callable[[DataFrame, MicroBatch], None]

_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With `every_seconds`, the query runs at that interval until stopped; otherwise it processes the
    available data and stops. `files_per_delivery` limits the number of files per micro-batch.
    """

    every_seconds: int | None = None
    files_per_delivery: int = 1_000


def read_stream(
    spark: SparkSession, table: Table, path: str, pace: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's declared schema."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches the file.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = files.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(table.schema)
    return reader.option("maxFilesPerTrigger", pace.files_per_delivery).parquet(path)


def deduplicate_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Rows with the same key are assumed to be exact duplicates.

    On a stream, `dropDuplicates` does no partial aggregation before its shuffle, so a heavily
    duplicated row would cause skew. Each Arrow batch is therefore deduplicated map-side first.
    An aggregation would combine map-side, but Spark cannot chain aggregations in update mode.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )


def upsert_into(
    table: BucketedTable,
    key_columns: Sequence[str],
    stream_df: DataFrame,
    checkpoint: str,
    resolve_conflicts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a stream writer that upserts each micro-batch's changed rows into `table`.

    `resolve_conflicts` receives the incoming rows plus the existing rows for their keys, and returns
    one row per key. When it is given, `stream_df` needs no aggregation, so the stream is stateless.
    """

    def upsert_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        table.upsert(batch_df, key_columns, delivery=micro_batch)

    def merge_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        # Make each task sort a single partition. This only affects the stream's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", False
        )
        if not table.exists():
            upsert_batch(resolve_conflicts(batch_df), micro_batch)
            return
        # `upsert` computes the same distinct keys, so it reuses this cache.
        keys_df = batch_df.select(*key_columns).distinct().persist()
        try:
            target_df = table.near(keys_df)
            join_condition = [
                target_df[name].eqNullSafe(keys_df[name]) for name in key_columns
            ]
            existing_df = target_df.join(keys_df, join_condition, "semi").select(
                *batch_df.columns
            )
            table.upsert(
                resolve_conflicts(batch_df.union(existing_df)),
                key_columns,
                clear=batch_df,
                delivery=micro_batch,
            )
        finally:
            keys_df.unpersist()

    return for_each_micro_batch(
        stream_df,
        merge_batch if resolve_conflicts else upsert_batch,
        checkpoint,
        cache=not resolve_conflicts,
    )


def for_each_micro_batch(
    stream_df: DataFrame,
    write_batch: MicroBatchWriter,
    checkpoint: str,
    cache: bool = True,
) -> DataStreamWriter:
    """Return a stream writer that calls `write_batch` with each micro-batch's new or updated rows.

    The rows are cached first. This lets `write_batch` reuse them, and commits every partition's
    state even when `write_batch` skips a replayed batch. Disable `cache` only for stateless streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not cache:
            write_batch(batch_df, MicroBatch(stream_id, batch_id))
            return
        # Spark 4.1 cannot cache a micro-batch that has a sort order; this coalesce only clears it.
        cached_df = batch_df.coalesce(_UNLIMITED).persist()
        try:
            cached_df.count()
            write_batch(cached_df, MicroBatch(stream_id, batch_id))
        finally:
            cached_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def run(spark: SparkSession, pace: TriggerConfig, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all terminate. If one fails, stop the others."""
    interval = pace.every_seconds
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
