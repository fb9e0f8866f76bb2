"""The stages of the sync, each as a standalone read-only query."""

from pyspark.sql import DataFrame, SparkSession

from domicile.operators.batches import Batches
from domicile.plans.sync.diagnostics import build_batch_pairs, open_batched_source
from domicile.plans.sync.images import process_alerts, process_cases, read_images
from domicile.plans.sync.target import merge_batches, update_processed_scn
from domicile.sources.changes import ChangeSource
from domicile.sources.stored import read_table
from domicile.sources.tables import ALERTS, CASES, SYNC_TARGET


def opened_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target table by path, as it is before the sync."""
    return read_table(spark, table=SYNC_TARGET.path(data_dir))


def processed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alert images with their derived measure."""
    return process_alerts(ALERTS.load(spark, data_dir))


def processed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all case images with their derived measure."""
    return process_cases(CASES.load(spark, data_dir))


def alerts_in_overlapping_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert image with its batch bounds. Images on a shared boundary appear twice."""
    return _assign_alerts_to_batches(*open_batched_source(spark, data_dir))


def alerts_in_disjoint_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert image with the bounds of the single disjoint batch that contains it."""
    return _assign_alerts_to_batches(
        *open_batched_source(spark, data_dir, overlapping=False)
    )


def disjoint_batch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert-case pairs that the sync would produce with non-overlapping batches."""
    source, batches = open_batched_source(spark, data_dir, overlapping=False)
    return build_batch_pairs(
        source.read(ALERTS, batches.span), source.read(CASES, batches.span), batches
    )


def merged_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target with the values from a full sync, leaving `processed_scn` unchanged."""
    source, batches = open_batched_source(spark, data_dir)
    images = read_images(source, batches.span)
    return merge_batches(SYNC_TARGET.load(spark, data_dir), images, batches)


def stamped_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target with the `processed_scn` from a full sync, leaving values unchanged."""
    _, batches = open_batched_source(spark, data_dir)
    return update_processed_scn(SYNC_TARGET.load(spark, data_dir), batches)


def _assign_alerts_to_batches(source: ChangeSource, batches: Batches) -> DataFrame:
    batch_end = batches.end_of("batch_start_scn").alias("batch_end_scn")
    batched = batches.assign(source.read(ALERTS, batches.span))
    return batched.select("batch_start_scn", batch_end, "alert_id", "scn")
