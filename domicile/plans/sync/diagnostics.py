"""Diagnostics for the batched sync: joined pairs, missed pairs and source-target reconciliation.

Only `build_batch_pairs` joins alerts to cases. The other checks count each side and multiply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from domicile.functions.logic import first_matching_label, sum_if
from domicile.operators.batches import Batches
from domicile.operators.joins import many_to_many_join
from domicile.plans.sync.images import (
    JOIN_KEY,
    is_alert,
    process_alerts,
    process_cases,
    read_images,
)
from domicile.sources.changes import FileSource
from domicile.sources.tables import ALERTS, CASES, SYNC_TARGET

BATCH_COLUMN = "batch_start_scn"


def open_batched_source(
    spark: SparkSession, data_dir: str, overlapping: bool = True
) -> tuple[FileSource, Batches]:
    """Return a file source for `data_dir` and the batches that a full sync would run."""
    source = FileSource(spark, data_dir)
    return source, Batches(source.high_water_mark(), overlapping=overlapping)


def build_batch_pairs(
    alerts: DataFrame, cases: DataFrame, batches: Batches
) -> DataFrame:
    """Join every processed alert to every processed case with the same join key and batch."""
    alert_side = batches.assign(process_alerts(alerts)).select(
        BATCH_COLUMN,
        JOIN_KEY,
        "alert_id",
        col("scn").alias("alert_scn"),
        "processed_column_alert",
    )
    case_side = batches.assign(process_cases(cases)).select(
        BATCH_COLUMN,
        JOIN_KEY,
        "case_id",
        col("scn").alias("case_scn"),
        "processed_column_case",
    )
    join_inputs = [side.filter(isnotnull(JOIN_KEY)) for side in (alert_side, case_side)]
    image_columns = ["alert_id", "alert_scn", "case_id", "case_scn"]
    return many_to_many_join(*join_inputs, [BATCH_COLUMN, JOIN_KEY]).select(
        BATCH_COLUMN,
        JOIN_KEY,
        *image_columns,
        "processed_column_alert",
        "processed_column_case"
    )


def alert_case_batch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed alerts joined to processed cases within each batch."""
    source, batches = open_batched_source(spark, data_dir)
    return build_batch_pairs(
        source.read(ALERTS, batches.span), source.read(CASES, batches.span), batches
    )


def find_merge_conflicts(
    images: DataFrame, target: DataFrame, batches: Batches
) -> DataFrame:
    """Find target keys that match multiple distinct combinations of source values in one batch."""
    alert, case = is_alert(), ~is_alert()
    keyed = (
        batches.assign(images)
        .withColumnRenamed(JOIN_KEY, "key_col")
        .filter(isnotnull("key_col"))
    )
    source_counts = (
        keyed.groupBy(BATCH_COLUMN, "key_col", "object_name", "processed_value")
        .count()
        .groupBy(BATCH_COLUMN, "key_col")
        .agg(
            (sum_if(alert, "count") * sum_if(case, "count")).alias("source_rows"),
            (count_if(alert) * count_if(case)).alias("distinct_values"),
        )
    )
    target_counts = target.groupBy("key_col").agg(count("*").alias("target_rows"))
    conflicts = source_counts.filter("distinct_values > 1").join(
        target_counts, "key_col"
    )
    return conflicts.select(*source_counts.columns, "target_rows")


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target keys that one batch would update with more than one set of values."""
    source, batches = open_batched_source(spark, data_dir)
    target = SYNC_TARGET.load(spark, data_dir)
    return find_merge_conflicts(read_images(source, batches.span), target, batches)


def missed_pairs(images: DataFrame, batches: Batches) -> DataFrame:
    """Count, per key, the pairs of distinct alert and case images that never share a batch.

    An image on the boundary of overlapping batches is duplicated into the earlier batch. A pair of
    such duplicates also matches in the later batch, so it is subtracted to avoid double counting.
    """
    alert, case = is_alert(), ~is_alert()
    is_duplicate = col(BATCH_COLUMN) != batches.start_for("scn")
    distinct_images = (
        images.filter(isnotnull(JOIN_KEY)).drop("processed_value").distinct()
    )
    pair_count = count_if(alert) * count_if(case)
    duplicate_pair_count = count_if(alert & is_duplicate) * count_if(
        case & is_duplicate
    )
    per_batch = (
        batches.assign(distinct_images)
        .groupBy(JOIN_KEY, BATCH_COLUMN)
        .agg(
            count_if(alert & ~is_duplicate).alias("alerts"),
            count_if(case & ~is_duplicate).alias("cases"),
            (pair_count - duplicate_pair_count).alias("met"),
        )
    )
    return (
        per_batch.groupBy(JOIN_KEY)
        .agg(
            (F.sum("alerts") * F.sum("cases")).alias("total_pairs"),
            F.sum("met").alias("met_pairs"),
        )
        .withColumn("missed_pairs", col("total_pairs") - col("met_pairs"))
        .withColumn("never_synced", col("met_pairs") == 0)
        .filter("missed_pairs > 0")
    )


def cross_batch_missed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per key, the alert-case pairs that the per-batch join misses."""
    source, batches = open_batched_source(spark, data_dir)
    return missed_pairs(read_images(source, batches.span), batches)


def count_synced_keys_by_batch_size(
    images: DataFrame, max_scn: int, sizes: Sequence[int]
) -> DataFrame:
    """Count, per batch size, the keys with both an alert and a case that a full sync updates.

    The images are read once and assigned to batches for all sizes in a single pass.
    """

    def build_batch_labels(size: int) -> Column:
        starts = Batches(max_scn, size, overlapping=True).starts_for("scn")
        return struct(
            lit(size).cast("long").alias("batch_size"), starts.alias("starts")
        )

    pairable = bool_or("has_alert") & bool_or("has_case")
    return (
        images.filter(isnotnull(JOIN_KEY))
        .select(JOIN_KEY, "object_name", inline(array(*map(build_batch_labels, sizes))))
        .withColumn(BATCH_COLUMN, explode("starts"))
        .groupBy("batch_size", JOIN_KEY, BATCH_COLUMN)
        .agg(
            bool_or(is_alert()).alias("has_alert"),
            bool_or(~is_alert()).alias("has_case"),
        )
        .groupBy("batch_size", JOIN_KEY)
        .agg(
            pairable.alias("pairable"),
            expr("bool_or(has_alert AND has_case)").alias("synced"),
        )
        .filter("pairable")
        .groupBy("batch_size")
        .agg(count("*").alias("source_keys"), count_if("synced").alias("synced_keys"))
    )


def batch_size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sync's key coverage at smaller, default and larger batch sizes."""
    source, batches = open_batched_source(spark, data_dir)
    sizes = [batches.size // 10, batches.size, batches.size * 10]
    return count_synced_keys_by_batch_size(
        read_images(source, batches.span), batches.high, sizes
    )


def reconcile_target(images: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each source or target key as missing, orphan, stale or current.

    A source key must have both an alert and a case. A key with multiple target rows is compared
    using their minimum `processed_scn`.
    """
    has_alert_and_case = bool_or(is_alert()) & bool_or(~is_alert())
    source_keys = (
        images.groupBy(col(JOIN_KEY).alias("key_col"))
        .agg(when(has_alert_and_case, F.max("scn")).alias("source_scn"))
        .filter(isnotnull("key_col") & isnotnull("source_scn"))
    )
    all_processed = count("processed_scn") == count("*")
    target_keys = (
        target.filter(isnotnull("key_col"))
        .groupBy("key_col")
        .agg(
            count("*").alias("target_rows"),
            when(all_processed, F.min("processed_scn")).alias("processed_scn"),
        )
    )
    statuses = {
        "missing": col("target_rows") == 0,
        "orphan": isnull("source_scn"),
        "current": col("processed_scn") >= col("source_scn"),
    }
    keys = source_keys.join(target_keys, "key_col", "full").fillna({"target_rows": 0})
    return keys.withColumn("status", first_matching_label(statuses, "stale"))


def sync_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which target keys are missing, orphaned, stale or current."""
    source = FileSource(spark, data_dir)
    images = read_images(source, (0, source.high_water_mark()))
    return reconcile_target(images, SYNC_TARGET.load(spark, data_dir))
