"""Merge three sources into one address history per customer; lower-priority sources fill gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lpad,
)

from domicile.functions.logic import any_column_differs
from domicile.functions.text import is_blank
from domicile.functions.times import (
    from_seconds,
    open_end_timestamp,
    strict_date,
    time_text,
    whole_seconds,
)
from domicile.operators.intervals import resolve_overlaps_by_priority
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.timelines import (
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    total,
)
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import PERIODS, REGISTER, VERSION_PERIOD, VERSIONS

ADDRESS_COLUMNS = ["address_line", "postal_code", "country_code"]
VALIDITY_COLUMNS = ["valid_from", "valid_to"]
NUMBER_DIGITS = 12

# Source columns that map to `ADDRESS_COLUMNS`, with sources in descending priority order.
SOURCE_ADDRESS_COLUMNS = {
    "versions": ("street_address_1", "street_postal_code", "street_country_code"),
    "register": ("address_line_1_text", "postal_code", "country_code"),
    "periods": ("address1", "pincode", "country_code"),
}

_DATE_COLUMNS = ("address_start_date", "address_end_date")
_SECONDS_PER_DAY = 86_400


def union_address_sources(
    versions: DataFrame, register: DataFrame, periods: DataFrame
) -> DataFrame:
    """Union the valid rows of all sources, with a `trust` priority and bounds in whole seconds."""

    def normalize_source(
        df: DataFrame, source: str, customer_id: Column, start: Column, end: Column
    ):
        return df.select(
            customer_id.alias("customer_id"),
            start.alias("start"),
            least(end, whole_seconds(open_end_timestamp())).alias("end"),
            lit(-list(SOURCE_ADDRESS_COLUMNS).index(source)).alias("trust"),
            lit(source).alias("source"),
            *[
                col(source_column).alias(name)
                for source_column, name in zip(
                    SOURCE_ADDRESS_COLUMNS[source], ADDRESS_COLUMNS
                )
            ],
        )

    id_string = col("customer_id").cast("string")
    padded_id = lpad(id_string, greatest(length(id_string), lit(NUMBER_DIGITS)), "0")
    first_day, last_day = (
        whole_seconds(strict_date(name).cast("timestamp_ntz")) for name in _DATE_COLUMNS
    )
    parseable_periods_df = periods.filter(
        isnull(_DATE_COLUMNS[1]) | last_day.isNotNull()
    )
    source_dfs = [
        normalize_source(
            versions,
            "versions",
            col("customer_id"),
            *map(whole_seconds, VERSION_PERIOD),
        ),
        normalize_source(
            register,
            "register",
            col("party_entity_number"),
            *map(whole_seconds, _DATE_COLUMNS),
        ),
        normalize_source(
            parseable_periods_df,
            "periods",
            padded_id,
            first_day,
            last_day + _SECONDS_PER_DAY,
        ),
    ]
    has_required_fields = isnotnull("customer_id") & ~is_blank("address_line")
    return reduce(DataFrame.union, source_dfs).filter(
        has_required_fields & (col("start") < col("end"))
    )


def consolidate_address_periods(intervals: DataFrame) -> DataFrame:
    """Resolve overlaps and merge contiguous intervals with the same source and address.

    Overlaps are resolved by highest source priority, then latest start, then greatest address.
    """
    value_columns = ["source", *ADDRESS_COLUMNS]
    candidates_df = intervals.withColumn("since", col("start"))
    resolved_df = resolve_overlaps_by_priority(
        candidates_df, "customer_id", ["trust", "since", *ADDRESS_COLUMNS, "source"]
    )
    extends_previous = equal_null("previous.end", "start") & ~any_column_differs(
        value_columns, null_safe=True
    )

    def merge_contiguous_intervals(timeline: Timeline, df: DataFrame) -> DataFrame:
        lagged_df = timeline.previous(df, ["end", *value_columns])
        numbered_df = timeline.accumulate(
            lagged_df, CUMULATIVE_FRAME, stretch=total((~extends_previous).cast("int"))
        )
        bounds = F.min("start").alias("start"), F.max("end").alias("end")
        return numbered_df.groupBy("customer_id", "stretch", *value_columns).agg(
            *bounds
        )

    order = ["start", "end", *value_columns]
    segments_df = materialize(resolved_df.select("customer_id", *order), "stretches")
    merged_df = apply_over_timelines(
        segments_df, ["customer_id"], order, merge_contiguous_intervals
    )
    validity_timestamps = [
        from_seconds(seconds).alias(name)
        for seconds, name in zip(order, VALIDITY_COLUMNS)
    ]
    return merged_df.select("customer_id", *validity_timestamps, *value_columns)


@releases_intermediates
def store_consolidated_timeline(
    spark: SparkSession, *, versions: str, register: str, periods: str, output: str
) -> DataFrame:
    """Write one non-overlapping address history per customer, merged from all three sources."""
    intervals_df = union_address_sources(
        VERSIONS.read(spark, versions),
        REGISTER.read(spark, register),
        PERIODS.read(spark, periods),
    )
    return StoredTable(spark, output).replace(consolidate_address_periods(intervals_df))


def consolidated_address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address history, using the highest-priority source for each period."""
    timeline_df = store_consolidated_timeline(
        spark,
        versions=VERSIONS.path(data_dir),
        register=REGISTER.path(data_dir),
        periods=PERIODS.path(data_dir),
        output=work_folder(spark, "address-timeline"),
    )
    return timeline_df.withColumns({name: time_text(name) for name in VALIDITY_COLUMNS})
