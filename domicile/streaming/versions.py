"""Detect address changes in a stream of customer versions.

A late version can fall anywhere in a customer's history, so all versions must be retained. They
are stored in a table because per-customer streaming state would put the entire history of a hot
key, such as a house account, in one state row. Each micro-batch reads only its customers' buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from domicile.functions.logic import any_column_differs
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join
from domicile.operators.timelines import with_previous
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.files import work_folder
from domicile.sources.stored import MicroBatch
from domicile.sources.tables import ADDRESS_LINES, VERSIONS
from domicile.streaming.deliveries import (
    TriggerConfig,
    for_each_micro_batch,
    read_stream,
    run,
)

ORDER_COLUMNS = ["record_start_ts", *ADDRESS_LINES]
CHANGE_KEY = ["customer_id", "record_start_ts"]


def detect_line_changes(versions: DataFrame) -> DataFrame:
    """Return versions where an address line changed, with the prior street and mailing line 1."""
    lagged_df = with_previous(versions, ["customer_id"], ORDER_COLUMNS, ADDRESS_LINES)
    return lagged_df.filter(any_column_differs(ADDRESS_LINES)).select(
        "customer_id",
        *ORDER_COLUMNS,
        col("previous.street_address_1").alias("prev_street_address_1"),
        col("previous.mailing_address_1").alias("prev_mailing_address_1"),
    )


def get_versions_to_reprocess(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored versions needed to recompute changes after `batch_df` is added.

    Versions starting at or after a customer's earliest new version are flagged for reprocessing
    in the `again` column. The preceding version is included only as a baseline for comparison,
    and older versions are excluded.
    """
    min_start_df = batch_df.groupBy("customer_id").agg(
        F.min("record_start_ts").alias("since")
    )
    matched_df = lookup_join(history_df, min_start_df, ["customer_id"], "inner")
    matched_df = matched_df.select(
        *history_df.columns, (col("record_start_ts") >= col("since")).alias("again")
    )
    baseline_df = last_per_key(
        matched_df.filter("NOT again"), ["customer_id"], [*ORDER_COLUMNS, "again"]
    )
    return matched_df.filter("again").unionByName(baseline_df)


def track_address_changes(
    spark: SparkSession,
    *,
    versions: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain a table of address changes, retracting any that a late version invalidates."""
    stream_df = filter_dated_versions(
        read_stream(spark, VERSIONS, versions, pace)
    ).select("customer_id", *ORDER_COLUMNS)
    history_table = BucketedTable(
        spark, files.join(checkpoint, "seen"), ["customer_id"]
    )
    output_table = BucketedTable(spark, output, ["customer_id"])

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        context_df = get_versions_to_reprocess(
            history_table.near(batch_df, or_empty=stream_df.schema), batch_df
        ).persist()
        try:
            changes_df = detect_line_changes(
                context_df.drop("again").unionByName(batch_df)
            )
            affected_df = context_df.filter("again").drop("again").unionByName(batch_df)
            output_table.upsert(
                changes_df, CHANGE_KEY, clear=affected_df, delivery=batch
            )
        finally:
            context_df.unpersist()
        history_table.add(batch_df, delivery=batch)

    run(
        spark,
        pace,
        for_each_micro_batch(stream_df, write_batch, files.join(checkpoint, "stream")),
    )
    return (
        output_table.read()
        if output_table.exists()
        else detect_line_changes(history_table.read(or_empty=stream_df.schema))
    )


def stream_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream of versions and return the detected address changes."""
    return track_address_changes(
        spark,
        versions=VERSIONS.path(data_dir),
        output=work_folder(spark, "address-changes"),
        checkpoint=work_folder(spark, "stream"),
    )
