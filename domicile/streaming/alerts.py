"""Streaming jobs that process alert and case CDC row images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
)

from domicile.functions.logic import integer_divide
from domicile.functions.times import hours_interval, timestamp_literal, whole_seconds
from domicile.operators.batches import DEFAULT_BATCH_SIZE
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import intermediates
from domicile.operators.merge import UPDATED, update_matched
from domicile.plans.sync.images import JOIN_KEY, get_latest_pairs, union_images
from domicile.plans.sync.target import VALUE_COLUMNS
from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.files import work_folder
from domicile.sources.stored import MicroBatch, StoredTable
from domicile.sources.tables import ALERTS, CASES, SYNC_TARGET
from domicile.streaming.deliveries import (
    TriggerConfig,
    deduplicate_rows,
    for_each_micro_batch,
    read_stream,
    run,
    upsert_into,
)

PAIRING_WINDOW_HOURS = 72


def sync_target_continuously(
    spark: SparkSession,
    *,
    alerts: str,
    cases: str,
    target: str,
    checkpoint: str,
    initial: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the target table whenever the latest alert or case for a key changes.

    The state holds one alert and one case per key, and each micro-batch reads and writes only the
    buckets of the affected keys.
    """
    table = BucketedTable(spark, target, ["key_col"], initial)
    pairs = get_latest_pairs(
        union_images(*_read_alert_and_case_streams(spark, alerts, cases, pace))
    )

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        source_df = batch_df.withColumnRenamed("scn", "processed_scn")
        merged_df = update_matched(
            table.near(batch_df),
            source_df,
            ["key_col"],
            [*VALUE_COLUMNS, "processed_scn"],
        )
        updated_df = merged_df.filter(col("action") == UPDATED).drop("action")
        table.upsert(updated_df, ["key_col"], clear=batch_df, delivery=micro_batch)

    run(spark, pace, for_each_micro_batch(pairs, write_batch, checkpoint))
    return table.read()


def stream_alert_case_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available alerts and cases and return the synced target table."""
    return sync_target_continuously(
        spark,
        alerts=ALERTS.path(data_dir),
        cases=CASES.path(data_dir),
        target=work_folder(spark, "sync-target"),
        checkpoint=work_folder(spark, "stream"),
        initial=SYNC_TARGET.path(data_dir),
    )


def get_opening_events(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the deduplicated union of NEW alerts and OPENED cases, for batch or streaming input."""

    def select_events(df: DataFrame, kind: str, status: str) -> DataFrame:
        filtered_df = df.filter(
            (col(f"{kind}_status") == status) & isnotnull("changed_ts")
        )
        record_id = col(f"{kind}_id").alias("record_id")
        return filtered_df.select(
            lit(kind).alias("kind"), record_id, "scn", JOIN_KEY, "changed_ts"
        )

    events = select_events(alerts, "alert", "NEW").union(
        select_events(cases, "case", "OPENED")
    )
    return deduplicate_rows(events, ["kind", "record_id", "scn"])


def match_cases(
    alert_events: DataFrame, case_events: DataFrame, within_hours: int, how: str
) -> DataFrame:
    """Join alerts to the cases with the same join key opened up to `within_hours` later.

    The range join uses time bins of that length. An alert is compared only with cases in its own
    bin and the next, so a hot key is never joined against its entire history.
    """

    def get_time_bin() -> Column:
        return floor(whole_seconds("changed_ts") / (3600 * within_hours))

    alerts = alert_events.filter("kind = 'alert'").withColumn("slot", get_time_bin())
    cases = case_events.filter("kind = 'case'").select(
        JOIN_KEY,
        explode(array(get_time_bin(), get_time_bin() - 1)).alias("slot"),
        col("record_id").alias("case_id"),
        col("scn").alias("case_scn"),
        col("changed_ts").alias("opened_ts"),
    )
    raised_ts = col("changed_ts")
    in_window = col("opened_ts").between(
        raised_ts, raised_ts + hours_interval(within_hours)
    )
    return lookup_join(alerts, cases, [JOIN_KEY, "slot"], how, where=in_window).drop(
        "slot"
    )


def filter_to_pairing_window(
    prior_events: DataFrame, new_events: DataFrame, within_hours: int
) -> DataFrame:
    """Filter prior events to the pairing window around `new_events`, allowing file skipping."""
    margin = hours_interval(within_hours)
    bounds = F.min("changed_ts") - margin, F.max("changed_ts") + margin
    start_ts, end_ts = new_events.agg(
        *[bound.cast("string") for bound in bounds]
    ).first()
    return prior_events.filter(
        col("changed_ts").between(
            timestamp_literal(start_ts), timestamp_literal(end_ts)
        )
    )


def get_changed_pairs(
    prior_events: DataFrame, new_events: DataFrame, within_hours: int
) -> DataFrame:
    """Return all pairs for alerts that are new or have a new case, or a single row if unmatched."""
    affected_alerts = match_cases(prior_events, new_events, within_hours, "semi")
    joined_df = match_cases(
        affected_alerts.unionByName(new_events),
        prior_events.union(new_events),
        within_hours,
        "left",
    )
    return joined_df.select(
        col("record_id").alias("alert_id"),
        col("scn").alias("alert_scn"),
        JOIN_KEY,
        col("changed_ts").alias("raised_ts"),
        "case_id",
        "case_scn",
        "opened_ts",
    )


def pair_alerts_with_cases(
    spark: SparkSession,
    *,
    alerts: str,
    cases: str,
    output: str,
    checkpoint: str,
    within_hours: int = PAIRING_WINDOW_HOURS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of new alerts left-joined to the cases opened for them.

    A stream-stream outer join would need a watermark, which drops late rows and withholds the last
    unmatched alerts. Instead, each alert is written immediately and replaced when a case arrives.
    """
    events = get_opening_events(
        *_read_alert_and_case_streams(spark, alerts, cases, pace)
    )
    history_table = StoredTable(spark, files.join(checkpoint, "seen"))
    table = BucketedTable(spark, output, [col("raised_ts").cast("date")])

    def write_batch(new_events: DataFrame, micro_batch: MicroBatch) -> None:
        prior_events = filter_to_pairing_window(
            history_table.read(or_empty=events.schema), new_events, within_hours
        )
        pairs = get_changed_pairs(prior_events, new_events, within_hours)
        with intermediates(spark, "pairs") as materialize:
            table.upsert(
                materialize(pairs),
                ["alert_id", "alert_scn", "raised_ts"],
                delivery=micro_batch,
            )
        history_table.append(new_events, delivery=micro_batch)

    run(
        spark,
        pace,
        for_each_micro_batch(events, write_batch, files.join(checkpoint, "stream")),
    )
    if table.exists():
        return table.read()
    empty_df = history_table.read(or_empty=events.schema)
    return get_changed_pairs(empty_df, empty_df, within_hours)


def stream_alert_case_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available input and return new alerts with the cases opened within three days."""
    return pair_alerts_with_cases(
        spark,
        alerts=ALERTS.path(data_dir),
        cases=CASES.path(data_dir),
        output=work_folder(spark, "alert-case-pairs"),
        checkpoint=work_folder(spark, "stream"),
    )


def batch_figures(images: DataFrame, batch_size: int) -> DataFrame:
    """Compute row count, distinct image count and SCN range per object and non-overlapping batch.

    Streaming does not support distinct counts, so the input is unioned with a flagged,
    deduplicated copy of itself.
    """
    valid_df = images.filter("scn >= 0").drop("processed_value")
    distinct_df = deduplicate_rows(valid_df, ["object_name", "record_id", "scn"])
    start_scn = integer_divide("scn", batch_size + 1) * (batch_size + 1)
    is_first = col("is_first")
    metrics = (
        valid_df.withColumn("is_first", lit(False))
        .unionByName(distinct_df.withColumn("is_first", lit(True)))
        .groupBy("object_name", start_scn.alias("batch_start_scn"))
        .agg(
            count_if(~is_first).alias("row_count"),
            count_if(is_first).alias("image_count"),
            count_if(is_first & isnull(JOIN_KEY)).alias("keyless_count"),
            F.min("scn").alias("min_scn"),
            F.max("scn").alias("max_scn"),
        )
    )
    end_scn = (col("batch_start_scn") + batch_size).alias("batch_end_scn")
    return metrics.select(*metrics.columns[:2], end_scn, *metrics.columns[2:])


def audit_batches_continuously(
    spark: SparkSession,
    *,
    alerts: str,
    cases: str,
    output: str,
    checkpoint: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-batch audit metrics, handling late, out-of-order and duplicate row images."""
    metrics = batch_figures(
        union_images(*_read_alert_and_case_streams(spark, alerts, cases, pace)),
        batch_size,
    )
    table = BucketedTable(spark, output, ["object_name"])
    run(
        spark,
        pace,
        upsert_into(table, ["object_name", "batch_start_scn"], metrics, checkpoint),
    )
    return table.read(or_empty=metrics.schema)


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available alerts and cases and return the per-batch audit metrics for each."""
    return audit_batches_continuously(
        spark,
        alerts=ALERTS.path(data_dir),
        cases=CASES.path(data_dir),
        output=work_folder(spark, "batch-figures"),
        checkpoint=work_folder(spark, "stream"),
    )


def _read_alert_and_case_streams(
    spark: SparkSession, alerts: str, cases: str, pace: TriggerConfig
) -> list[DataFrame]:
    return [
        read_stream(spark, ALERTS, alerts, pace),
        read_stream(spark, CASES, cases, pace),
    ]
