"""Correlate alert row images with other database commits by system change number (SCN)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, struct

from domicile.functions.logic import any_column_differs
from domicile.functions.times import whole_seconds
from domicile.operators.as_of import as_of_join, step_lookup
from domicile.operators.timelines import with_previous
from domicile.plans.sync.images import JOIN_KEY, process_alerts, process_cases
from domicile.sources.tables import ALERTS, CASES, SCN_MARKS

LATE_AFTER_SECONDS = 48 * 3600


def with_case_state(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Join each distinct alert image to its join key's latest case image at or before its SCN."""
    images_df = process_alerts(alerts).select(
        "alert_id", "scn", JOIN_KEY, "processed_column_alert"
    )
    case_state = struct("scn", "case_id", "case_status", "processed_column_case")
    case_states_df = process_cases(cases).withColumn("case", case_state)
    return as_of_join(
        images_df, case_states_df, [JOIN_KEY], "scn", "case", distinct=True
    ).select(
        "alert_id",
        col("scn").alias("alert_scn"),
        JOIN_KEY,
        "processed_column_alert",
        "case.case_id",
        col("case.scn").alias("case_scn"),
        "case.case_status",
        "case.processed_column_case",
    )


def alert_case_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert image with the state of its case as of that SCN."""
    return with_case_state(ALERTS.load(spark, data_dir), CASES.load(spark, data_dir))


def status_transitions(alerts: DataFrame) -> DataFrame:
    """Derive a change log from row images, with one row per commit that changed an alert's status.

    An alert's first image is not a transition. Changes to or from null are included.
    """
    order = ["scn", "alert_status", "changed_ts"]
    lagged_df = with_previous(alerts, ["alert_id"], order, ["scn", "alert_status"])
    return lagged_df.filter(
        any_column_differs(["alert_status"], null_safe=True)
    ).select(
        "alert_id",
        "scn",
        "changed_ts",
        col("previous.scn").alias("previous_scn"),
        col("previous.alert_status").alias("old_status"),
        col("alert_status").alias("new_status"),
    )


def alert_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert status transition with the old and new status."""
    return status_transitions(ALERTS.load(spark, data_dir))


def capture_delays(
    alerts: DataFrame,
    scn_marks: DataFrame,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Aggregate, by change date, each image's delay until the first reading at or above its SCN.

    Negating both SCNs and timestamps turns this forward search into an as-of lookup.
    """
    images_df = alerts.filter(isnotnull("changed_ts")).select(
        "alert_id", "scn", "changed_ts"
    )
    negated_readings_df = scn_marks.select(
        (-col("current_scn")).alias("minus_scn"),
        (-whole_seconds("read_ts")).alias("minus_read"),
    )
    negated_images_df = images_df.distinct().withColumn("minus_scn", -col("scn"))
    delay = -col("minus_read") - whole_seconds("changed_ts")
    return (
        step_lookup(negated_images_df, negated_readings_df, "minus_scn", "minus_read")
        .select(
            col("changed_ts").cast("date").alias("change_date"), delay.alias("delay")
        )
        .groupBy("change_date")
        .agg(
            count("*").alias("image_count"),
            count_if(isnull("delay")).alias("pending_count"),
            count_if(col("delay") > late_after_seconds).alias("late_count"),
            F.max("delay").alias("max_delay_seconds"),
            avg("delay").alias("mean_delay_seconds"),
        )
    )


def alert_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the delay before alert changes become visible to the sync."""
    return capture_delays(ALERTS.load(spark, data_dir), SCN_MARKS.load(spark, data_dir))
