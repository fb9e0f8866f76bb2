"""Point-in-time address queries: current, as of given dates, or during a version."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, isnotnull, least, lit, when

from domicile.functions.address_types import line_for_code
from domicile.functions.logic import first_matching_label
from domicile.functions.times import (
    coalesce_open_end,
    in_force,
    timestamp_literal,
    is_open,
    time_text,
)
from domicile.operators.extremes import last_per_key
from domicile.operators.intervals import overlap_join
from domicile.operators.timelines import (
    UNBOUNDED_FRAME,
    Timeline,
    apply_over_timelines,
    max_aggregate,
)
from domicile.plans.history.changes import filter_dated_versions
from domicile.plans.history.typed import explode_addresses
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ADDRESS_FIELDS, REGISTER, VERSIONS

NEW_YEARS_DAYS = tuple(datetime.date(year, 1, 1) for year in range(2018, 2026))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's latest version by start time, breaking ties on the other columns."""
    valid_versions = versions.filter(isnotnull("customer_id"))
    order_by = [
        "record_start_ts",
        "record_end_ts",
        "customer_type_desc",
        *ADDRESS_FIELDS,
    ]
    return last_per_key(valid_versions, ["customer_id"], order_by)


def get_current_addresses(versions: DataFrame) -> DataFrame:
    """Return the full typed street and mailing addresses of each customer's latest open version."""
    fields = [
        "address_1",
        "address_2",
        "city_name",
        "state_code",
        "postal_code",
        "country_code",
    ]
    address_columns = [
        line_for_code("address_type_code", f"street_{field}", f"mailing_{field}").alias(
            field
        )
        for field in fields
    ]
    return explode_addresses(latest_versions(versions.filter(is_open()))).select(
        "customer_id",
        "address_type_code",
        "address_type",
        *address_columns,
        "record_start_ts",
    )


def store_current_addresses(
    spark: SparkSession, *, versions: str, output: str
) -> DataFrame:
    """Overwrite the table of current addresses."""
    return StoredTable(spark, output).replace(
        get_current_addresses(VERSIONS.read(spark, versions))
    )


def current_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current home, registered-office and mailing addresses."""
    output = work_folder(spark, "current-addresses")
    return store_current_addresses(
        spark, versions=VERSIONS.path(data_dir), output=output
    )


def snapshots(versions: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Return the addresses valid at the start of each date. If versions overlap, use the latest."""
    snapshot_ts = col("snapshot_date").cast("timestamp_ntz")
    candidates = (
        filter_dated_versions(versions)
        .withColumn(
            "snapshot_date", explode(lit(sorted(set(dates))).cast("array<date>"))
        )
        .filter(in_force("record_start_ts", "record_end_ts", snapshot_ts))
    )
    address_columns = [
        "street_address_1",
        "street_postal_code",
        "street_country_code",
        "mailing_address_1",
    ]
    return last_per_key(
        candidates,
        ["snapshot_date", "customer_id"],
        ["record_start_ts", *address_columns],
    )


def store_snapshots(
    spark: SparkSession,
    *,
    versions: str,
    output: str,
    dates: Sequence[datetime.date] = NEW_YEARS_DAYS,
) -> DataFrame:
    """Rebuild the address snapshots for the given dates, in a table partitioned by date."""
    table = StoredTable(spark, output)
    table.replace(
        snapshots(VERSIONS.read(spark, versions), dates), partition_by=["snapshot_date"]
    )
    return table.read()


def addresses_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's addresses at the start of each year from 2018 to 2025."""
    output = work_folder(spark, "snapshots")
    return store_snapshots(spark, versions=VERSIONS.path(data_dir), output=output)


def register_diff(register: DataFrame, old: str, new: str) -> DataFrame:
    """Return addresses valid at only one of two timestamps, with change kind and party status."""
    party_key = "party_entity_number"
    address_columns = ["address_line_1_text", "postal_code", "country_code"]
    period_columns = ("address_start_date", "address_end_date")
    flagged = register.filter(
        isnotnull(party_key) & isnotnull(period_columns[0])
    ).select(
        party_key,
        *address_columns,
        in_force(*period_columns, timestamp_literal(old)).alias("in_old"),
        in_force(*period_columns, timestamp_literal(new)).alias("in_new"),
    )

    def aggregate_flags(timeline: Timeline, df: DataFrame) -> DataFrame:
        addresses = timeline.group_ties(df).agg(
            F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")
        )
        return timeline.accumulate(
            addresses,
            UNBOUNDED_FRAME,
            had_any=max_aggregate("in_old"),
            has_any=max_aggregate("in_new"),
        )

    aggregated = apply_over_timelines(
        flagged.filter("in_old OR in_new"),
        [party_key],
        address_columns,
        aggregate_flags,
    )
    status = first_matching_label(
        {"new": ~col("had_any"), "gone": ~col("has_any")}, "continuing"
    )
    return aggregated.filter("in_old != in_new").select(
        party_key,
        *address_columns,
        first_matching_label({"added": col("in_new")}, "removed").alias("change_kind"),
        status.alias("party_status"),
    )


def address_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register addresses added or removed for each party during 2024."""
    register = REGISTER.load(spark, data_dir)
    return register_diff(register, old="2024-01-01 00:00:00", new="2025-01-01 00:00:00")


def join_register_in_time(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Left join versions to register rows with overlapping periods, adding the overlap interval.

    Rows without a join key or a positive-length period are dropped. A version that overlaps no
    register row is returned once, with nulls.
    """
    version_intervals = filter_dated_versions(versions).select(
        "customer_id",
        "record_start_ts",
        "street_address_1",
        coalesce_open_end("record_end_ts").alias("version_end"),
    )
    register_intervals = register.filter(isnotnull("party_entity_number")).select(
        col("party_entity_number").alias("customer_id"),
        col("address_line_1_text").alias("register_line"),
        col("address_start_date").alias("register_start"),
        coalesce_open_end("address_end_date").alias("register_end"),
    )
    joined = overlap_join(
        version_intervals.filter("record_start_ts < version_end"),
        register_intervals.filter("register_start < register_end"),
        "customer_id",
        ("record_start_ts", "version_end"),
        ("register_start", "register_end"),
    )
    is_matched = isnotnull("register_start")
    valid_from = when(is_matched, greatest("record_start_ts", "register_start"))
    valid_to = when(is_matched, least("version_end", "register_end"))
    return joined.select(
        "customer_id",
        "record_start_ts",
        "street_address_1",
        "register_line",
        time_text(valid_from).alias("valid_from"),
        time_text(valid_to).alias("valid_to"),
    )


def version_address_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each version to the register addresses that overlap its validity period."""
    return join_register_in_time(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )
