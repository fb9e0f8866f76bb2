"""Validity periods and strict date parsing.

Timestamps have no time zone. These helpers avoid Spark functions that convert through the
session time zone, which would shift timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    isnull,
    lit,
    substring_index,
    when,
)

from domicile.functions.logic import ColumnOrName, to_column

# Sentinel end timestamp for an open-ended (current) period.
OPEN_END_TEXT = "5999-01-01 00:00:00"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp_literal(text: str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(text).cast("timestamp_ntz")


def open_end_timestamp() -> Column:
    return timestamp_literal(OPEN_END_TEXT)


def is_open(end: ColumnOrName = "record_end_ts") -> Column:
    """Check whether `end` is the open-end sentinel. Returns null if `end` is null."""
    return to_column(end) == open_end_timestamp()


def is_closed(end: ColumnOrName = "record_end_ts") -> Column:
    """Check that `end` is not the sentinel. Nulls propagate, so a filter drops null ends too."""
    return to_column(end) != open_end_timestamp()


def coalesce_open_end(end: ColumnOrName) -> Column:
    """Replace a null `end` with the open-end sentinel."""
    return coalesce(end, open_end_timestamp())


def in_force(start: ColumnOrName, end: ColumnOrName, as_of: Column) -> Column:
    """Check whether `as_of` falls in [start, end), treating a null `end` as unbounded."""
    return (to_column(start) <= as_of) & (isnull(end) | (to_column(end) > as_of))


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exactly `yyyy-MM-dd` format, returning null otherwise."""
    return when(
        to_column(text).rlike(rf"\A{_DATE_PATTERN}\z"), to_column(text).try_cast("date")
    )


def strict_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in exactly `yyyy-MM-dd HH:mm:ss` format, returning null otherwise."""
    well_formed = to_column(text).rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z")
    return when(well_formed, to_column(text).try_cast("timestamp_ntz"))


def time_text(time: ColumnOrName) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`. Any consumer can read this, unlike the raw sentinel timestamp."""
    return substring_index(to_column(time).cast("string"), ".", 1)


def whole_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds in wall-clock time."""
    elapsed = (to_column(time) - timestamp_literal("1970-01-01 00:00:00")).cast(
        "decimal(18, 6)"
    )
    return floor(elapsed).cast("long")


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of `whole_seconds`."""
    return timestamp_literal("1970-01-01 00:00:00") + to_column(seconds).cast(
        "interval second"
    )


def hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {int(hours)} HOURS")


def minutes_interval(minutes: int) -> Column:
    return expr(f"INTERVAL {int(minutes)} MINUTES")
