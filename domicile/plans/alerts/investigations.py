"""Investigation outcomes derived from alert and case row images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from domicile.functions.logic import first_matching_label
from domicile.plans.sync.images import JOIN_KEY
from domicile.sources.changes import open_source
from domicile.sources.tables import ALERTS, CASES


def summarize_investigations(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per investigation, grouping alerts and cases by their latest join key.

    An investigation is open while any of its cases is neither closed nor reported. Only finished
    investigations have a `finished_ts` and `turnaround_days`, measured from the first alert raised.
    """
    is_alert = col("kind") == "alert"
    is_case = col("kind") == "case"
    status = col("status")
    case_count = count_if(is_case)
    all_cases_resolved = (
        count_if(is_case & status.isin("CLOSED", "REPORTED")) == case_count
    )
    outcome_conditions = {
        "no_case": case_count == 0,
        "open": ~all_cases_resolved,
        "reported": count_if(is_case & (status == "REPORTED")) > 0,
    }
    latest_df = (
        _get_latest_records(alerts, "alert")
        .union(_get_latest_records(cases, "case"))
        .filter(isnotnull(JOIN_KEY))
    )
    summary_df = latest_df.groupBy(JOIN_KEY).agg(
        count_if(is_alert).alias("alert_count"),
        case_count.alias("case_count"),
        count_if(is_alert & (status == "ESCALATED")).alias("escalated_alerts"),
        F.min(when(is_alert, col("first_ts"))).alias("raised_ts"),
        F.min(when(is_case, col("first_ts"))).alias("opened_ts"),
        first_matching_label(outcome_conditions, "closed").alias("outcome"),
        when(all_cases_resolved, F.max(when(is_case, col("changed_ts")))).alias(
            "finished_ts"
        ),
    )
    turnaround_days = datediff(
        *[col(name).cast("date") for name in ("finished_ts", "raised_ts")]
    )
    return summary_df.withColumn("turnaround_days", turnaround_days)


def investigation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investigation's counts, outcome and duration as of the high-water mark."""
    source = open_source(spark, data_dir)
    scn_range = (0, source.high_water_mark())
    return summarize_investigations(
        source.read(ALERTS, scn_range), source.read(CASES, scn_range)
    )


def _get_latest_records(images: DataFrame, entity_type: str) -> DataFrame:
    """Return the latest join key, status and timestamp, and the first timestamp, per entity."""
    state = struct(JOIN_KEY, col(f"{entity_type}_status").alias("status"), "changed_ts")
    latest_df = images.groupBy(f"{entity_type}_id").agg(
        max_by(state, "scn").alias("latest"),
        min_by("changed_ts", "scn").alias("first_ts"),
    )
    return latest_df.select(lit(entity_type).alias("kind"), "latest.*", "first_ts")
