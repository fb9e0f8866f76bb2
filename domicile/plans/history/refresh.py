"""Incremental loads of closed versions into an append-only history table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, localtimestamp, struct

from domicile.functions.logic import first_matching_label
from domicile.functions.times import timestamp_literal, is_closed
from domicile.plans.history.feed import VERSION_ENTRY_COLUMNS
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import VERSIONS

ENTRY_COLUMNS = ["customer_id", *VERSION_ENTRY_COLUMNS]


def refresh_closed_versions(
    spark: SparkSession,
    *,
    versions: str,
    history: str,
    until: datetime.datetime | None = None,
) -> DataFrame:
    """Append the versions closed since the last load to the history table, and return them.

    With `until`, only versions that ended before it are loaded. Otherwise all are, and the
    latest end timestamp in the past becomes the cutoff. Versions can arrive arbitrarily late, so
    the cutoff does not filter the source: every entry that is not yet stored is appended.

    The entries, tagged with `load_no`, and the cutoff are committed atomically.
    """
    table = StoredTable(spark, history)
    end_ts = col("record_end_ts")
    previous_cutoff = table.progress("cut_off")
    in_scope = is_closed() & isnotnull("customer_id")
    if until:
        in_scope &= end_ts < timestamp_literal(str(until))

    closed = VERSIONS.read(spark, versions).filter(in_scope).select(*ENTRY_COLUMNS)
    existing = (
        table.read(or_empty=closed.schema).filter(in_scope).select(*ENTRY_COLUMNS)
    )
    load_cutoff = (
        until or closed.filter(end_ts <= localtimestamp()).agg(F.max(end_ts)).first()[0]
    )
    load_no = (table.progress("load_no") or 0) + 1
    return table.append(
        closed.distinct().subtract(existing).withColumn("load_no", lit(load_no)),
        progress={
            "cut_off": max(previous_cutoff or "", str(load_cutoff or "")),
            "load_no": load_no,
        },
    )


def summarize_load(history: DataFrame, load_no: int) -> DataFrame:
    """Summarize a load per customer: entry counts, action and the latest entry as of that load."""
    is_added = col("load_no") == load_no
    latest_entry = F.max(struct("record_end_ts", "record_start_ts", "street_address_1"))
    actions = {
        "inserted": col("entries_before") == 0,
        "kept": col("entries_added") == 0,
    }
    return (
        history.filter(col("load_no") <= load_no)
        .groupBy("customer_id")
        .agg(
            count_if(~is_added).alias("entries_before"),
            count_if(is_added).alias("entries_added"),
            latest_entry["record_end_ts"].alias("last_end_ts"),
            latest_entry["street_address_1"].alias("last_street"),
        )
        .withColumn("action", first_matching_label(actions, "updated"))
    )


def address_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load up to 2024-07-01, then run and summarize an incremental refresh."""
    paths = {
        "versions": VERSIONS.path(data_dir),
        "history": work_folder(spark, "closed-versions"),
    }
    refresh_closed_versions(spark, **paths, until=datetime.datetime(2024, 7, 1))
    refresh_closed_versions(spark, **paths)
    history = StoredTable(spark, paths["history"])
    return summarize_load(history.read(), history.progress("load_no"))
