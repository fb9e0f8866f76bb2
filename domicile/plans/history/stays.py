"""Compact the version history into stays at one address, and forward-fill missing address lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, nullif, struct, when

from domicile.functions.logic import any_column_differs
from domicile.functions.text import is_blank
from domicile.functions.times import open_end_timestamp
from domicile.operators.timelines import (
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    max_aggregate,
    total,
)
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources.tables import VERSION_PERIOD, VERSIONS


def compact_into_stays(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same street line and postal code into one stay.

    A gap in time does not end a stay, and returning to an earlier address starts a new one. An
    ongoing stay has a null `stay_end`.
    """
    address_columns = ["street_address_1", "street_postal_code"]
    is_new_stay = isnull("previous") | any_column_differs(
        address_columns, null_safe=True
    )
    last_end = F.max(struct(*VERSION_PERIOD))["record_end_ts"]

    def aggregate_stays(timeline: Timeline, df: DataFrame) -> DataFrame:
        lagged = timeline.previous(df, address_columns)
        numbered = timeline.accumulate(
            lagged, CUMULATIVE_FRAME, stay_no=total(is_new_stay.cast("int"))
        )
        return numbered.groupBy("customer_id", "stay_no", *address_columns).agg(
            F.min("record_start_ts").alias("stay_start"),
            nullif(last_end, open_end_timestamp()).alias("stay_end"),
            F.sum(COPIES_COLUMN).alias("version_count"),
        )

    order_by = [*VERSION_PERIOD, *address_columns]
    history = filter_dated_versions(versions).select("customer_id", *order_by)
    return apply_over_timelines(history, ["customer_id"], order_by, aggregate_stays)


def address_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history compacted into stays at one street address."""
    return compact_into_stays(VERSIONS.load(spark, data_dir))


def forward_fill_addresses(versions: DataFrame) -> DataFrame:
    """Forward-fill blank street and mailing lines, returning one row per customer and start time.

    Each line is returned with the start time of the version it was taken from.
    """
    start_column = "record_start_ts"

    def max_non_blank(column: str) -> Column:
        return F.max(when(~is_blank(column), col(column)))

    def with_timestamp(column: str) -> Column:
        return when(isnotnull(column), struct(start_column, col(column).alias("line")))

    def forward_fill(timeline: Timeline, df: DataFrame) -> DataFrame:
        lines_by_start = timeline.group_ties(df).agg(
            max_non_blank("street_address_1").alias("own_street"),
            max_non_blank("mailing_address_1").alias("own_mailing"),
        )
        street = max_aggregate(with_timestamp("own_street"))
        mailing = max_aggregate(with_timestamp("own_mailing"))
        return timeline.accumulate(
            lines_by_start, CUMULATIVE_FRAME, street=street, mailing=mailing
        )

    lines = filter_dated_versions(versions).select(
        "customer_id", start_column, "street_address_1", "mailing_address_1"
    )
    return apply_over_timelines(
        lines, ["customer_id"], [start_column], forward_fill
    ).select(
        "customer_id",
        start_column,
        col("street.line").alias("street_line"),
        col(f"street.{start_column}").alias("street_seen_ts"),
        col("mailing.line").alias("mailing_line"),
        col(f"mailing.{start_column}").alias("mailing_seen_ts"),
    )


def last_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions with missing address lines filled from the customer's last known values."""
    return forward_fill_addresses(VERSIONS.load(spark, data_dir))
