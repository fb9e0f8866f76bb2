"""Sync the keyed target table up to the source's current SCN."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from domicile.operators.batches import DEFAULT_BATCH_SIZE, Batches
from domicile.operators.merge import deduplicate_by_key, update_matched, upsert
from domicile.plans.sync.images import MeasureTransforms, get_latest_pairs, read_images
from domicile.sources.changes import open_source
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import SYNC_TARGET

VALUE_COLUMNS = ["column1", "column2"]


def get_last_processed_scn(target: DataFrame) -> int | None:
    """Return the maximum `processed_scn` written by previous runs."""
    return target.agg(F.max("processed_scn")).first()[0]


def get_latest_batch_values(images: DataFrame, batches: Batches) -> DataFrame:
    """Return each key's final values, as if every batch's pairs were merged in order.

    Alerts and cases are paired only within a batch. Since nothing is inserted, the last batch with
    a pair for a key determines its values, so all batches can be applied at once.
    """
    pairs = get_latest_pairs(batches.assign(images), "batch_start_scn").drop("scn")
    return deduplicate_by_key(pairs, ["key_col"], order=["batch_start_scn"]).drop(
        "batch_start_scn"
    )


def compute_processed_scn(batches: Batches) -> Column:
    """Return the end SCN of the batch containing a row's `scn`, or its existing `processed_scn`."""
    batch_end = when(batches.covers("scn"), batches.end_of(batches.start_for("scn")))
    return coalesce(batch_end, "processed_scn")


def merge_batches(target: DataFrame, images: DataFrame, batches: Batches) -> DataFrame:
    """Update matched target rows with the latest values for their keys."""
    updates = get_latest_batch_values(images, batches)
    return update_matched(target, updates, ["key_col"], VALUE_COLUMNS).drop("action")


def update_processed_scn(target: DataFrame, batches: Batches) -> DataFrame:
    """Set `processed_scn` on every row that the batches cover, whether or not it was updated."""
    return target.withColumn("processed_scn", compute_processed_scn(batches))


def sync_target(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    initial: str | None = None,
    resume: bool = True,
    batch_size: int = DEFAULT_BATCH_SIZE,
    start_scn: int = 0,
    batches_per_commit: int | None = None,
    processing: MeasureTransforms = MeasureTransforms(),
) -> DataFrame:
    """Update the stored target from alerts and cases, batch by batch, up to the high-water mark.

    `source` is a data directory or a JDBC URL. `initial` is a Parquet table that seeds `target` if
    it has no data yet. With `resume`, batches up to the target's maximum `processed_scn` are
    skipped. Values and `processed_scn` are committed together: once, or after every
    `batches_per_commit` batches so that a long backfill keeps its progress.
    """
    change_source = open_source(spark, source, batch_size)
    table = StoredTable(spark, target, initial)
    batches = Batches(
        change_source.high_water_mark(), batch_size, start_scn, overlapping=True
    )
    if resume:
        batches = batches.ending_above(get_last_processed_scn(table.read()))
    for group in batches.in_groups(batches_per_commit):
        images = read_images(change_source, group.span, processing)
        table.replace(
            update_processed_scn(merge_batches(table.read(), images, group), group)
        )
    return table.read()


def sync_catalog_table(
    spark: SparkSession,
    *,
    source: str,
    table: str,
    resume: bool = True,
    batch_size: int = DEFAULT_BATCH_SIZE,
    start_scn: int = 0,
    processing: MeasureTransforms = MeasureTransforms(),
) -> None:
    """Sync like `sync_target`, using one MERGE into a table that supports it, such as a Delta table."""
    change_source = open_source(spark, source, batch_size)
    batches = Batches(
        change_source.high_water_mark(), batch_size, start_scn, overlapping=True
    )
    if resume:
        batches = batches.ending_above(get_last_processed_scn(spark.table(table)))
    updates = get_latest_batch_values(
        read_images(change_source, batches.span, processing), batches
    )
    scn_assignment = {"processed_scn": compute_processed_scn(batches)}
    (
        updates.withColumnsRenamed({name: f"new_{name}" for name in updates.columns})
        .mergeInto(table, col("key_col") == col("new_key_col"))
        .whenMatched()
        .update({name: col(f"new_{name}") for name in VALUE_COLUMNS} | scn_assignment)
        .whenNotMatchedBySource(batches.covers("scn"))
        .update(scn_assignment)
        .merge()
    )


def alert_case_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all batches from SCN 0 and return the target."""
    target = work_folder(spark, "sync-target")
    initial = SYNC_TARGET.path(data_dir)
    return sync_target(
        spark, source=data_dir, target=target, initial=initial, resume=False
    )


def alert_case_sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the batches ending after the maximum `processed_scn` and return the target."""
    target = work_folder(spark, "sync-target")
    initial = SYNC_TARGET.path(data_dir)
    return sync_target(spark, source=data_dir, target=target, initial=initial)


def upsert_target(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    initial: str | None = None,
    processing: MeasureTransforms = MeasureTransforms(),
) -> DataFrame:
    """Upsert the latest alert and case values for each key, regardless of batch boundaries.

    Returns the new target with the `action` taken on each row.
    """
    change_source = open_source(spark, source)
    table = StoredTable(spark, target, initial)
    max_scn = change_source.high_water_mark()
    pairs = get_latest_pairs(read_images(change_source, (0, max_scn), processing))
    merged = upsert(
        table.read(or_empty=SYNC_TARGET.schema),
        pairs.withColumn("processed_scn", lit(max_scn).cast("long")),
        ["key_col"],
        [*VALUE_COLUMNS, "processed_scn"],
    )
    return table.replace(merged, hidden=["action"])


def alert_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync without batch boundaries, inserting missing keys, and return the target."""
    target = work_folder(spark, "sync-target")
    initial = SYNC_TARGET.path(data_dir)
    return upsert_target(spark, source=data_dir, target=target, initial=initial)
