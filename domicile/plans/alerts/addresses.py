"""Correlate alerts with customer address history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, stack, struct, when

from domicile.functions.logic import any_column_differs
from domicile.functions.text import lower_trim
from domicile.functions.times import hours_interval, in_force
from domicile.operators.as_of import as_of_join
from domicile.operators.extremes import first_per_key
from domicile.operators.lineage import materialize
from domicile.operators.timelines import (
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    least,
    total,
    with_previous,
)
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources.tables import ALERTS, VERSION_PERIOD, VERSIONS


def with_address_at_alert_time(alerts: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each alert to the latest customer version as of the alert's first row image.

    `in_force` is false if that version had already ended, and null if no version had started.
    """
    address_columns = ["street_address_1", "street_country_code", "mailing_address_1"]
    images_df = alerts.withColumnRenamed("changed_ts", "raised_ts")
    raised_alerts_df = first_per_key(
        images_df, ["alert_id"], ["scn", "customer_id", "raised_ts"]
    ).drop("scn")
    states_df = versions.withColumns(
        {
            "raised_ts": col("record_start_ts"),
            "version": struct(*VERSION_PERIOD, *address_columns),
        }
    )
    is_in_force = in_force(
        "version.record_start_ts", "version.record_end_ts", col("raised_ts")
    )
    return as_of_join(
        raised_alerts_df,
        states_df,
        ["customer_id"],
        "raised_ts",
        "version",
        like=images_df,
    ).select(
        *raised_alerts_df.columns,
        *[f"version.{name}" for name in ("record_start_ts", *address_columns)],
        is_in_force.alias("in_force"),
    )


def alert_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the customer's address as of the time it was raised."""
    return with_address_at_alert_time(
        ALERTS.load(spark, data_dir), VERSIONS.load(spark, data_dir)
    )


def get_move_timestamps(versions: DataFrame) -> DataFrame:
    """Return each customer's distinct street line change timestamps, ignoring case and padding."""
    lines_df = filter_dated_versions(versions).select(
        "customer_id",
        col("record_start_ts").alias("changed_ts"),
        lower_trim("street_address_1").alias("line"),
    )
    order = ["changed_ts", "line"]
    lagged_df = with_previous(
        lines_df.filter("line != ''"), ["customer_id"], order, ["line"]
    )
    return (
        lagged_df.filter(any_column_differs(["line"]))
        .select("customer_id", "changed_ts")
        .distinct()
    )


def count_alerts_after_changes(
    changes: DataFrame, alerts: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count the customer's alerts raised in `[changed_ts, changed_ts + window_days)` per change.

    Avoids a range join, because a high-volume account has many changes and alerts every month.
    Instead, both window bounds are unioned with the alerts and a reverse cumulative sum is taken:
    a window's alert count is the sum at its start minus the sum at its end.
    """
    first_image = F.min(struct("scn", "customer_id", "changed_ts"))
    raised_alerts_df = alerts.groupBy("alert_id").agg(
        first_image["customer_id"].alias("customer_id"),
        first_image["changed_ts"].alias("time"),
        F.max(col("alert_status").eqNullSafe("ESCALATED").cast("int")).alias(
            "escalated"
        ),
    )
    window_start = col("changed_ts")
    window_end = col("changed_ts") + hours_interval(24 * window_days)
    window_bounds = stack(lit(2), window_start, lit(1), window_end, lit(-1)).alias(
        "time", "sign"
    )
    events_df = changes.select("*", window_bounds).unionByName(
        raised_alerts_df.drop("alert_id").dropna(), allowMissingColumns=True
    )
    is_alert = col("is_alert")

    def aggregate_subsequent_alerts(timeline: Timeline, df: DataFrame) -> DataFrame:
        cumulative_df = timeline.accumulate(
            df,
            CUMULATIVE_FRAME,
            backward=True,
            alerts=total(is_alert.cast("int") * col(COPIES_COLUMN)),
            escalations=total(coalesce("escalated", lit(0)) * col(COPIES_COLUMN)),
            next_alert=least(when(is_alert, col("time"))),
        )
        return cumulative_df.filter(~is_alert)

    events_df = materialize(
        events_df.withColumn("is_alert", isnull("sign")), "alert-events"
    )
    return (
        apply_over_timelines(
            events_df,
            ["customer_id"],
            ["time", "is_alert"],
            aggregate_subsequent_alerts,
        )
        .groupBy("customer_id", "changed_ts")
        .agg(
            F.sum(col("sign") * col("alerts")).alias("alert_count"),
            F.sum(col("sign") * col("escalations")).alias("escalated_count"),
            F.min("next_alert").alias("first_alert_ts"),
        )
        .filter("alert_count > 0")
    )


def alerts_after_address_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street address changes that were followed by alerts within 30 days."""
    changes_df = get_move_timestamps(VERSIONS.load(spark, data_dir))
    return count_alerts_after_changes(changes_df, ALERTS.load(spark, data_dir))
