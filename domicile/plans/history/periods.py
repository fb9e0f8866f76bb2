"""Change detection across a customer's address periods.

Rows with a null customer ID are treated as a single history.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, date_add, inline, lit, struct

from domicile.functions.logic import any_column_differs
from domicile.functions.times import strict_date, time_text
from domicile.operators.timelines import Timeline, apply_over_timelines, with_previous
from domicile.sources.tables import PERIODS, VERSION_PERIOD, VERSIONS

START = "address_start_date"
END = "address_end_date"
PERIOD_FIELDS = [
    name for name in PERIODS.columns if name not in ("customer_id", START, END)
]
PERIOD_ORDER = [START, END, *PERIOD_FIELDS]

# Maps version columns, without their `street_` or `mailing_` prefix, to period fields.
SIDE_FIELDS = {
    "address_1": "address1",
    "address_2": "address2",
    "city_name": "area",
    "state_code": "state_code",
    "state_name": "state_name",
    "postal_code": "pincode",
    "country_code": "country_code",
    "country_name": "country_name",
}

# If the previous end date is missing or invalid, any start after this date counts as a gap.
EARLIEST_START = datetime.date(1970, 1, 1)


def parse_period_dates(periods: DataFrame) -> DataFrame:
    """Parse the start and end date strings. Invalid values become null."""
    return periods.withColumns({START: strict_date(START), END: strict_date(END)})


def with_previous_period(periods: DataFrame) -> DataFrame:
    """Parse the dates and add the preceding period as `previous`, preserving duplicate rows."""

    def add_previous(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.unfold(timeline.previous(df, PERIOD_ORDER))

    return apply_over_timelines(
        parse_period_dates(periods), ["customer_id"], PERIOD_ORDER, add_previous
    )


def changed_periods(
    periods: DataFrame,
    null_safe: bool = False,
    keys: Sequence[str] = ("customer_id",),
    bounds: Sequence[str] = (START, END),
    fields: Sequence[str] = tuple(PERIOD_FIELDS),
) -> DataFrame:
    """Return periods where any of `fields` differs from the previous period with the same `keys`.

    Periods are ordered by the `bounds` columns, which may be dates or timestamps; strings are
    parsed as `yyyy-MM-dd`. A change to or from null counts only when `null_safe` is set.
    """
    string_columns = [
        name for name, dtype in periods.select(*bounds).dtypes if dtype == "string"
    ]
    parsed = periods.withColumns({name: strict_date(name) for name in string_columns})
    lagged = with_previous(parsed, keys, [*bounds, *fields], fields)
    return lagged.filter(any_column_differs(fields, null_safe=null_safe)).select(
        *keys, *fields, *bounds
    )


def find_changed_periods(
    spark: SparkSession,
    *,
    periods: str,
    null_safe: bool = False,
    keys: Sequence[str] = ("customer_id",),
    bounds: Sequence[str] = (START, END),
    fields: Sequence[str] = tuple(PERIOD_FIELDS),
) -> DataFrame:
    """Find the periods in any Parquet table that differ from the previous period."""
    return changed_periods(spark.read.parquet(periods), null_safe, keys, bounds, fields)


def changed_address_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address periods that differ from the customer's previous period."""
    return find_changed_periods(spark, periods=PERIODS.path(data_dir))


def changed_addresses(versions: DataFrame) -> DataFrame:
    """Return the full street and mailing addresses that changed since the previous version."""

    def build_address_struct(prefix: str) -> Column:
        fields = [
            col(f"{prefix}_{suffix}").alias(name)
            for suffix, name in SIDE_FIELDS.items()
        ]
        return struct(lit(prefix).alias("address_side"), *fields)

    addresses = inline(
        array(build_address_struct("street"), build_address_struct("mailing"))
    )
    return changed_periods(
        versions.select("customer_id", addresses, *VERSION_PERIOD),
        keys=["customer_id", "address_side"],
        bounds=VERSION_PERIOD,
        fields=list(SIDE_FIELDS.values()),
    )


def changed_address_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of full street and mailing addresses, one row per address change."""
    changed = changed_addresses(VERSIONS.load(spark, data_dir))
    return changed.withColumns({name: time_text(name) for name in VERSION_PERIOD})


def changes_after_gap(periods: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return periods where the address changes after a coverage gap of at least one day.

    The second address line is ignored.
    """
    fields = [name for name in PERIOD_FIELDS if name != "address2"]
    order_by = [START, END, *fields]
    lagged = with_previous(
        parse_period_dates(periods), ["customer_id"], order_by, [END, *fields]
    )
    expected_start = coalesce(date_add(f"previous.{END}", 1), lit(EARLIEST_START))
    is_change_after_gap = (col(START) > expected_start) & any_column_differs(
        fields, null_safe=null_safe
    )
    return lagged.filter(is_change_after_gap).select("customer_id", *fields, START, END)


def find_changes_after_gap(
    spark: SparkSession, *, periods: str, null_safe: bool = False
) -> DataFrame:
    """Read a periods table and find address changes that follow a gap in coverage."""
    return changes_after_gap(PERIODS.read(spark, periods), null_safe)


def address_changes_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address changes that follow a gap in coverage."""
    return find_changes_after_gap(spark, periods=PERIODS.path(data_dir))
