"""Extract row images into a landing table or a replica, and compute ranges for parallel reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    element_at,
    max_by,
    percentile_approx,
    struct,
)

from domicile.functions.logic import integer_divide
from domicile.functions.search import long_array, search_sorted
from domicile.operators.batches import DEFAULT_BATCH_SIZE
from domicile.operators.lineage import intermediates
from domicile.plans.sync.images import is_alert, read_images
from domicile.plans.sync.target import get_last_processed_scn
from domicile.sources.buckets import BucketedTable
from domicile.sources.changes import FileSource, open_source
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS, SYNC_TARGET

ALERT_IMAGE_COLUMNS = ALERTS.columns[1:]


def land_new_images(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    landing: str,
    initial: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Append alert and case images newer than the target's maximum `processed_scn` to `landing`.

    The landing table is partitioned by source object. Images that it already contains are neither
    appended nor returned.
    """
    change_source = open_source(spark, source, batch_size)
    last_scn = get_last_processed_scn(StoredTable(spark, target, initial).read())
    min_scn = 0 if last_scn is None else last_scn + 1
    images = read_images(
        change_source, (min_scn, change_source.high_water_mark())
    ).distinct()
    batched = images.withColumn(
        "batch_no", integer_divide(col("scn") - min_scn, batch_size + 1)
    )
    table = StoredTable(spark, landing)
    key_columns = ["object_name", "record_id", "scn"]
    existing = table.read(or_empty=batched.schema).filter(col("scn") >= min_scn)
    new_images = batched.join(existing, key_columns, "anti").select(*batched.columns)
    return table.append(new_images, partition_by=["object_name"])


def scn_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alert and case images that the sync has not processed yet."""
    return land_new_images(
        spark,
        source=data_dir,
        target=work_folder(spark, "sync-target"),
        landing=work_folder(spark, "landing"),
        initial=SYNC_TARGET.path(data_dir),
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merge partial alert states from disjoint SCN ranges into one state per alert."""
    combined = states.groupBy("alert_id").agg(
        max_by(struct(*ALERT_IMAGE_COLUMNS), "scn").alias("image"),
        F.min("first_scn").alias("first_scn"),
        F.sum("image_count").alias("image_count"),
    )
    return combined.select("alert_id", "image.*", "first_scn", "image_count")


def alert_states(alerts: DataFrame) -> DataFrame:
    """Return each alert's latest image, first SCN and image count.

    Counting uses only the two key columns, so each task shuffles just one full row per alert.
    """
    latest = alerts.groupBy("alert_id").agg(
        max_by(struct(*ALERT_IMAGE_COLUMNS), "scn").alias("image")
    )
    counts = alerts.groupBy("alert_id").agg(
        F.min("scn").alias("first_scn"), count_distinct("scn").alias("image_count")
    )
    return latest.select("alert_id", "image.*").join(counts, "alert_id")


def replicate_alerts(
    spark: SparkSession, *, source: str, replica: str, up_to_scn: int | None = None
) -> DataFrame:
    """Sync a one-row-per-alert replica up to the high-water mark, or to `up_to_scn` if lower.

    Only SCNs after the last applied one are read, and only the affected buckets are written. The
    new `applied_scn` is committed with the data.
    """
    change_source = open_source(spark, source)
    table = BucketedTable(spark, replica, ["alert_id"])
    applied_scn = table.progress("applied_scn")
    max_scn = change_source.high_water_mark()
    max_scn = max_scn if up_to_scn is None else min(max_scn, up_to_scn)
    min_scn = 0 if applied_scn is None else max(applied_scn + 1, 0)
    if table.exists() and min_scn > max_scn:
        return table.read()
    states = alert_states(change_source.read(ALERTS, (min_scn, max_scn)))
    with intermediates(spark, "alert-states") as materialize:
        if table.exists():
            incoming = materialize(states)
            existing = table.near(incoming).join(incoming, "alert_id", "semi")
            states = materialize(combine_states(existing.unionByName(incoming)))
        table.upsert(states, ["alert_id"], progress={"applied_scn": max_scn})
    return table.read()


def alert_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert replica with an initial load of half the SCN range and an upsert of the rest."""
    replica = work_folder(spark, "alert-replica")
    midpoint_scn = FileSource(spark, data_dir).high_water_mark() // 2
    replicate_alerts(spark, source=data_dir, replica=replica, up_to_scn=midpoint_scn)
    return replicate_alerts(spark, source=data_dir, replica=replica)


def balance_ranges(images: DataFrame, max_scn: int, num_ranges: int = 64) -> DataFrame:
    """Split SCNs 0 to `max_scn` into at most `num_ranges` ranges with roughly equal row counts.

    Split points are approximate quantiles; row counts are exact. A commit is never split, so a
    range may exceed its target size by one commit, plus 2% of that size in approximation error.
    """
    percentiles = [range_no / num_ranges for range_no in range(1, num_ranges + 1)]
    quantiles = images.agg(
        percentile_approx("scn", percentiles, accuracy=100 * num_ranges)
    ).first()[0]
    splits = sorted({scn for scn in (quantiles or [])[:-1] if scn < max_scn})
    starts = long_array([0, *(split + 1 for split in splits)])
    range_no = col("id").cast("int")
    ranges = images.sparkSession.range(1, len(splits) + 2, numPartitions=1).select(
        range_no.alias("range_no"),
        element_at(starts, range_no).alias("start_scn"),
        element_at(long_array([*splits, max_scn]), range_no).alias("end_scn"),
    )
    counts = images.groupBy(
        search_sorted(starts, len(splits) + 1, col("scn")).alias("range_no")
    ).agg(
        count_if(is_alert()).alias("alert_rows"),
        count_if(~is_alert()).alias("case_rows"),
    )
    return (
        ranges.filter("start_scn <= end_scn").join(counts, "range_no", "left").fillna(0)
    )


def balanced_scn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCN ranges with roughly equal row counts for a parallel extract."""
    source = FileSource(spark, data_dir)
    max_scn = source.high_water_mark()
    return balance_ranges(read_images(source, (0, max_scn)), max_scn)
