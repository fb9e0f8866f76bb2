"""Alert and case row images, their derived measures, and a common schema for both."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct, when

from domicile.sources.changes import ChangeSource, ScnRange
from domicile.sources.tables import ALERTS, CASES, Table

ALERT_OBJECT, CASE_OBJECT = "ALERTS", "CASES"

# Identifies the investigation that links alerts and cases.
JOIN_KEY = "common_key_column"

Transform = Callable[[DataFrame], DataFrame]


def process_alerts(alerts: DataFrame) -> DataFrame:
    """Add `processed_column_alert`, twice the amount, as a long to avoid overflow."""
    amount = col("original_column_alert").cast("long")
    return alerts.withColumn("processed_column_alert", amount * 2)


def process_cases(cases: DataFrame) -> DataFrame:
    """Add `processed_column_case`, the score plus 10, as a long to avoid overflow."""
    score = col("original_column_case").cast("long")
    return cases.withColumn("processed_column_case", score + 10)


class SourceObject(NamedTuple):
    """A source table processed in batches, whose `transform` adds the integer column `measure`."""

    name: str
    table: Table
    transform: Transform
    measure: str


SOURCE_OBJECTS = {
    ALERT_OBJECT: SourceObject(
        ALERT_OBJECT, ALERTS, process_alerts, "processed_column_alert"
    ),
    CASE_OBJECT: SourceObject(
        CASE_OBJECT, CASES, process_cases, "processed_column_case"
    ),
}


def source_object(wanted: str | SourceObject) -> SourceObject:
    """Look up a name in `SOURCE_OBJECTS`, or return a given `SourceObject` unchanged."""
    return SOURCE_OBJECTS[wanted] if isinstance(wanted, str) else wanted


class MeasureTransforms(NamedTuple):
    """The transforms that derive the two measures. Override them to sync different values."""

    alerts: Transform = process_alerts
    cases: Transform = process_cases


def union_images(
    alerts: DataFrame,
    cases: DataFrame,
    processing: MeasureTransforms = MeasureTransforms(),
) -> DataFrame:
    """Union both tables as `object_name`, `record_id`, `scn`, the join key and `processed_value`.

    Grouping the result by key compares both sides in one aggregation with a map-side combine,
    whereas a join would first produce the cross product of a hot key's alerts and cases.
    """

    def to_common_schema(
        df: DataFrame, object_name: str, id_column: str, value_column: str
    ) -> DataFrame:
        return df.select(
            lit(object_name).alias("object_name"),
            col(id_column).alias("record_id"),
            "scn",
            JOIN_KEY,
            col(value_column).alias("processed_value"),
        )

    alerts = processing.alerts(alerts)
    cases = processing.cases(cases)
    return to_common_schema(
        alerts, ALERT_OBJECT, "alert_id", "processed_column_alert"
    ).unionByName(
        to_common_schema(cases, CASE_OBJECT, "case_id", "processed_column_case")
    )


def read_images(
    source: ChangeSource,
    scn_range: ScnRange,
    processing: MeasureTransforms = MeasureTransforms(),
) -> DataFrame:
    """Read and union the alert and case images in one SCN range."""
    return union_images(
        source.read(ALERTS, scn_range), source.read(CASES, scn_range), processing
    )


def is_alert() -> Column:
    return col("object_name") == ALERT_OBJECT


def get_latest_pairs(images: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest alert and latest case for each key that has both, ready to merge.

    The output has `key_col`, any extra `group_columns`, the two measures as `column1` and
    `column2`, and the higher of the two SCNs as `scn`. Ties within a commit go to the highest ID.
    """
    image = struct("scn", "record_id", "processed_value")
    latest = (
        images.filter(isnotnull(JOIN_KEY))
        .groupBy(JOIN_KEY, *group_columns)
        .agg(
            F.max(when(is_alert(), image)).alias("alert"),
            F.max(when(~is_alert(), image)).alias("case"),
        )
    )
    return latest.filter(isnotnull("alert") & isnotnull("case")).select(
        col(JOIN_KEY).alias("key_col"),
        *group_columns,
        col("alert.processed_value").alias("column1"),
        col("case.processed_value").alias("column2"),
        greatest("alert.scn", "case.scn").alias("scn"),
    )
