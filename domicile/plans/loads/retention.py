"""Purge address history past its retention date, unless the customer is on hold for an alert."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from domicile.functions.logic import holds
from domicile.functions.times import timestamp_literal
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import intermediates
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS, REGISTER, VERSIONS

DEFAULT_CUT_OFF = datetime.datetime(2020, 1, 1)


def get_customers_on_hold(alerts: DataFrame) -> DataFrame:
    """Return the customers with an alert whose latest CDC image is not dismissed."""
    latest_df = last_per_key(
        alerts, ["alert_id"], ["scn", "customer_id", "alert_status"]
    )
    active_df = latest_df.filter(~col("alert_status").eqNullSafe("DISMISSED"))
    return active_df.select("customer_id").dropna().distinct()


def purge(
    df: DataFrame,
    customer_col: str,
    end_col: str,
    on_hold_df: DataFrame,
    cut_off: datetime.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the retained rows, and counts for each customer with a row ending before `cut_off`.

    Only the expired rows are shuffled with all their columns.
    """
    is_expired = holds(col(end_col) < timestamp_literal(str(cut_off)))
    exempt_df = lookup_join(
        df.filter(is_expired), on_hold_df.toDF(customer_col), [customer_col], "semi"
    )
    counts_df = df.groupBy(col(customer_col).alias("customer_id")).agg(
        count_if(is_expired).alias("expired_rows"), count("*").alias("all_rows")
    )
    hold_flags_df = on_hold_df.withColumn("held", lit(True))
    affected_df = counts_df.filter("expired_rows > 0").join(
        hold_flags_df, "customer_id", "left"
    )
    deleted_count = when(col("held"), 0).otherwise(col("expired_rows"))
    return df.filter(~is_expired).unionByName(exempt_df), affected_df.select(
        "customer_id",
        holds(col("held")).alias("held"),
        "expired_rows",
        deleted_count.alias("deleted_rows"),
        (col("all_rows") - deleted_count).alias("remaining_rows"),
    )


def purge_address_history(
    spark: SparkSession,
    *,
    versions: str,
    register: str,
    alerts: str,
    deletion_log: str,
    cut_off: datetime.datetime,
    initial_versions: str | None = None,
    initial_register: str | None = None,
) -> DataFrame:
    """Purge the stored versions and register, and return the counts of their latest purges.

    The log stores only counts, partitioned by table and purge number. It is written before the
    table, so no deletion goes unrecorded, and rewritten when an interrupted run is retried. A rerun
    with nothing to delete is a no-op. Old files remain in `<table>.staging`, which must be emptied
    to delete them permanently.
    """
    log_table = StoredTable(spark, deletion_log)
    is_latest_purge = lit(False)
    targets = [
        (VERSIONS.name, versions, initial_versions, "customer_id", "record_end_ts"),
        (
            REGISTER.name,
            register,
            initial_register,
            "party_entity_number",
            "address_end_date",
        ),
    ]
    with intermediates(spark, "purge") as materialize_temp:
        on_hold_df = materialize_temp(get_customers_on_hold(ALERTS.read(spark, alerts)))
        for table_name, path, initial_path, customer_col, end_col in targets:
            table = StoredTable(spark, path, initial_path)
            retained_df, counts_df = purge(
                table.read(), customer_col, end_col, on_hold_df, cut_off
            )
            counts_df, purge_no = (
                materialize_temp(counts_df),
                table.progress("purges") or 0,
            )
            if not purge_no or not counts_df.filter("deleted_rows > 0").isEmpty():
                purge_no += 1
                _log_purge_counts(log_table, counts_df, table_name, purge_no)
                table.replace(retained_df, progress={"purges": purge_no})
            is_latest_purge |= (col("table_name") == table_name) & (
                col("purge_no") == purge_no
            )
    return log_table.read().filter(is_latest_purge).drop("purge_no")


def address_history_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge pre-2020 history and return row counts and hold status per table and customer."""
    return purge_address_history(
        spark,
        versions=work_folder(spark, "versions"),
        register=work_folder(spark, "register"),
        alerts=ALERTS.path(data_dir),
        deletion_log=work_folder(spark, "deletion-log"),
        cut_off=DEFAULT_CUT_OFF,
        initial_versions=VERSIONS.path(data_dir),
        initial_register=REGISTER.path(data_dir),
    )


def _log_purge_counts(
    log_table: StoredTable, counts_df: DataFrame, table_name: str, purge_no: int
) -> None:
    partition_spec = {"table_name": table_name, "purge_no": purge_no}
    log_df = counts_df.select(
        *[lit(value).alias(name) for name, value in partition_spec.items()], "*"
    )
    partition_path = "/".join(
        f"{name}={value}" for name, value in partition_spec.items()
    )
    log_table.append(
        log_df, partition_by=list(partition_spec), replacing=[partition_path]
    )
