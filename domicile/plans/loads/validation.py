"""Parse date strings and quarantine the rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, size

from domicile.functions.logic import all_matching_labels, first_matching_label
from domicile.functions.text import is_blank, null_if_empty
from domicile.functions.times import OPEN_END_TEXT, strict_date, strict_time
from domicile.operators.lineage import materialize
from domicile.plans.history.periods import END, START, parse_period_dates
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ADDRESS_LINES, CUSTOMER_EXTRACT, PERIODS, VERSIONS


def validate_extract(extract: DataFrame) -> DataFrame:
    """Deduplicate the extract and add a `copies` count, parsed dates and a validation `status`.

    Empty strings are treated as null. The status is no_key, bad_begin, bad_end, reversed or ok.
    """
    normalized_df = extract.select(
        [null_if_empty(name).alias(name) for name in CUSTOMER_EXTRACT.columns]
    )
    parsed_dates = {
        "begin_date": strict_date("change_begin_date"),
        "end_date": strict_date("change_end_date"),
        "end_time": strict_time("record_end_ts"),
    }
    has_invalid_end_date = isnotnull("change_end_date") & isnull("end_date")
    has_invalid_end_time = isnotnull("record_end_ts") & isnull("end_time")
    error_conditions = {
        "no_key": isnull("party_number"),
        "bad_begin": isnull("begin_date"),
        "bad_end": has_invalid_end_date | has_invalid_end_time,
        "reversed": col("end_date") < col("begin_date"),
    }
    deduplicated_df = normalized_df.groupBy(*normalized_df.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated_df.withColumns(parsed_dates).withColumn(
        "status", first_matching_label(error_conditions, "ok")
    )


def load_customer_extract(
    spark: SparkSession, *, extract: str, output: str, quarantine: str
) -> DataFrame:
    """Load the all-string customer extract as typed versions, and quarantine its invalid rows.

    Returns every distinct row with its status.
    """
    validated_df = materialize(
        validate_extract(CUSTOMER_EXTRACT.read(spark, extract)), "checked-extract"
    )
    is_valid = col("status") == "ok"
    customer_columns = [
        col("party_number").alias("customer_id"),
        "customer_type_desc",
        *ADDRESS_LINES,
    ]
    versions = validated_df.filter(is_valid).select(
        *customer_columns,
        col("begin_date").alias("record_start_ts"),
        col("end_time").alias("record_end_ts"),
    )
    reason = col("status").alias("reason")
    rejected_df = validated_df.filter(~is_valid).select(
        *CUSTOMER_EXTRACT.columns, "copies", reason
    )
    StoredTable(spark, quarantine).replace(rejected_df)
    StoredTable(spark, output).replace(VERSIONS.conform(versions))
    is_open = col("record_end_ts").eqNullSafe(OPEN_END_TEXT).alias("is_open")
    return validated_df.select(
        *customer_columns, "begin_date", "end_date", is_open, "copies", "status"
    )


def customer_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer extract and return its distinct rows, typed and validated."""
    return load_customer_extract(
        spark,
        extract=CUSTOMER_EXTRACT.path(data_dir),
        output=work_folder(spark, "loaded-versions"),
        quarantine=work_folder(spark, "rejected-extract"),
    )


def add_broken_rules(periods: DataFrame) -> DataFrame:
    """Add `broken_rules`, which is empty for a valid period. A null end date is valid."""
    start, end = strict_date(START), strict_date(END)
    error_conditions = {
        "no_customer": isnull("customer_id"),
        "no_address": is_blank("address1"),
        "bad_start": start.isNull(),
        "bad_end": isnotnull(END) & end.isNull(),
        "reversed": end < start,
    }
    return periods.withColumn("broken_rules", all_matching_labels(error_conditions))


def validate_periods(
    spark: SparkSession, *, periods: str, output: str, quarantine: str
) -> DataFrame:
    """Write the valid address periods with typed dates. Quarantine and return the invalid ones."""
    validated_df = add_broken_rules(PERIODS.read(spark, periods))
    is_valid = size("broken_rules") == 0
    StoredTable(spark, output).replace(
        parse_period_dates(validated_df.filter(is_valid)).drop("broken_rules")
    )
    return StoredTable(spark, quarantine).replace(validated_df.filter(~is_valid))


def address_period_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the address periods and return one row per rule violation."""
    rejected_df = validate_periods(
        spark,
        periods=PERIODS.path(data_dir),
        output=work_folder(spark, "sound-periods"),
        quarantine=work_folder(spark, "rejected-periods"),
    )
    rule_name = explode("broken_rules").alias("rule_name")
    return rejected_df.select("customer_id", "address1", START, END, rule_name)
