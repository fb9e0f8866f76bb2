"""Monthly counts of customers and address changes."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    trunc,
    upper,
    when,
    year,
)

from domicile.functions.address_types import is_organization
from domicile.functions.logic import integer_divide, bit_mask
from domicile.plans.history.changes import filter_dated_versions, typed_address_changes
from domicile.sources.tables import VERSIONS

# Number of months packed into each 64-bit mask.
MONTHS_PER_MASK = 60


def count_customers_per_month(
    versions: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Compute exact customer and organization counts per country on the first of each month.

    The range includes the months containing `start_date` and `end_date`. Each version's months
    are encoded as a bit mask and OR-ed per customer, so the distinct count does not need a row per
    customer and month. Only the distinct masks are exploded into months.
    """
    first_month = start_date.year * 12 + start_date.month
    month_count = end_date.year * 12 + end_date.month - first_month + 1

    def ceil_month_index(column: str) -> Column:
        """Return the zero-based index of the first month that starts at or after `column`."""
        is_mid_month = col(column) > trunc(column, "month").cast("timestamp_ntz")
        return (
            year(column) * 12 + month(column) + is_mid_month.cast("int") - first_month
        )

    def build_mask_before(bound: str) -> Column:
        """Return the bit mask of the months in `block` whose index is less than `bound`."""
        offset = col(bound) - col("block") * MONTHS_PER_MASK
        return bit_mask(least(greatest(offset, lit(0)), lit(MONTHS_PER_MASK))) - 1

    country = upper(
        coalesce("street_country_code", "mailing_country_code", lit("UNKNOWN"))
    )
    spans = filter_dated_versions(versions).select(
        "customer_id",
        country.alias("country_code"),
        is_organization().alias("is_organization"),
        greatest(ceil_month_index("record_start_ts"), lit(0)).alias("since"),
        least(ceil_month_index("record_end_ts"), lit(month_count)).alias("until"),
    )
    blocks = sequence(
        integer_divide("since", MONTHS_PER_MASK),
        integer_divide(col("until") - 1, MONTHS_PER_MASK),
    )
    mask = build_mask_before("until") - build_mask_before("since")
    mask_counts = (
        spans.filter("since < until")
        .withColumn("block", explode(blocks))
        .groupBy("customer_id", "country_code", "block")
        .agg(
            bit_or(mask).alias("present"),
            bit_or(when(col("is_organization"), mask).otherwise(0)).alias(
                "as_organization"
            ),
        )
        .groupBy("country_code", "block", "present", "as_organization")
        .count()
    )
    month_index = (col("block") * MONTHS_PER_MASK + col("bit")).cast("int")
    month_start = add_months(lit(start_date.replace(day=1)), month_index)
    return (
        mask_counts.withColumn(
            "bit", explode(sequence(lit(0), lit(MONTHS_PER_MASK - 1)))
        )
        .filter(bit_get("present", "bit") == 1)
        .groupBy(month_start.alias("month_start"), "country_code")
        .agg(
            F.sum("count").alias("customer_count"),
            F.sum(bit_get("as_organization", "bit") * col("count")).alias(
                "organization_count"
            ),
        )
    )


def monthly_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts per country at each month start from February 2017 to January 2025."""
    start_date = datetime.date(2017, 2, 1)
    end_date = datetime.date(2025, 1, 1)
    return count_customers_per_month(
        VERSIONS.load(spark, data_dir), start_date, end_date
    )


def count_changes_per_month(versions: DataFrame) -> DataFrame:
    """Count address changes and distinct customers per month and type, with totals labeled ALL."""
    type_column = "address_type_code"
    return (
        typed_address_changes(filter_dated_versions(versions))
        .withColumn("month_start", trunc("record_start_ts", "month"))
        .groupingSets(
            [["month_start", type_column], ["month_start"]], "month_start", type_column
        )
        .agg(
            count("*").alias("change_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .fillna({type_column: "ALL"})
    )


def monthly_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address changes per month and address type."""
    return count_changes_per_month(VERSIONS.load(spark, data_dir))
