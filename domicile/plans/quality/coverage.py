"""Detect gaps and overlaps in address coverage. Period start and end dates are inclusive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lit,
    stack,
)

from domicile.functions.text import lower_trim
from domicile.operators.intervals import with_covered_until
from domicile.plans.history.periods import END, START, parse_period_dates
from domicile.sources.tables import PERIODS


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Keep periods with a customer ID, parseable dates and a start on or before the end."""
    return parse_period_dates(periods).filter(
        isnotnull("customer_id") & (col(START) <= col(END))
    )


def find_coverage_gaps(periods: DataFrame) -> DataFrame:
    """Find uncovered date ranges between each customer's first and last covered day."""
    spans = filter_valid_periods(periods).select("customer_id", START, END)
    candidate_gaps = with_covered_until(spans, ["customer_id"], START, END).select(
        "customer_id",
        date_add("covered_until", 1).alias("gap_start"),
        date_sub(START, 1).alias("gap_end"),
        (datediff(START, "covered_until") - 1).alias("gap_days"),
    )
    return candidate_gaps.filter("gap_days > 0")


def address_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a customer has no address on record."""
    return find_coverage_gaps(PERIODS.load(spark, data_dir))


def find_conflicting_spans(periods: DataFrame) -> DataFrame:
    """Find date ranges with two or more distinct addresses, and the peak address count in each.

    Each period is first trimmed to the days not covered by an earlier period at the same address,
    so active periods correspond to distinct addresses. The sweep line then runs over one row per
    customer and day, so the date range bounds the window partition size even for skewed keys.
    """
    address_periods = filter_valid_periods(periods).select(
        "customer_id", lower_trim("address1").alias("address"), START, END
    )
    keys = ["customer_id", "address"]
    with_coverage = with_covered_until(
        address_periods.filter("address != ''"), keys, START, END
    )
    trimmed_start = greatest(START, date_add("covered_until", 1))
    deltas = stack(lit(2), trimmed_start, lit(1), date_add(END, 1), lit(-1))
    daily_deltas = (
        with_coverage.filter(trimmed_start <= col(END))
        .select("customer_id", deltas.alias("day", "step"))
        .groupBy("customer_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    has_overlap = col("addresses") > 1
    had_overlap = col("addresses") - col("step") > 1
    return (
        daily_deltas.withColumn("addresses", F.sum("step").over(running_window))
        .filter(has_overlap | had_overlap)
        .withColumn("span_no", count_if(~had_overlap).over(running_window))
        .groupBy("customer_id", "span_no")
        .agg(
            F.min("day").alias("span_start"),
            date_sub(F.max("day"), 1).alias("span_end"),
            F.max("addresses").cast("int").alias("peak_addresses"),
        )
        .drop("span_no")
    )


def concurrent_address_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a customer has multiple concurrent addresses."""
    return find_conflicting_spans(PERIODS.load(spark, data_dir))
