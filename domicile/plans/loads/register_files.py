"""Load register records from CSV files.

Both jobs take `lines`: a Parquet table of numbered lines or, if `raw` is set, the raw CSV files.
Files are identified by name, and newer files have names that sort after older ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from domicile.functions.csv_records import parse_record
from domicile.functions.logic import first_matching_label
from domicile.functions.times import strict_time, time_text
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.merge import deduplicate_by_key, replace_matched
from domicile.sources.buckets import BucketedTable
from domicile.sources.csv_files import read_lines
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import CSV_LINES, REGISTER

LINEAGE_COLUMNS = ["file_name", "line_no"]
DATE_COLUMNS = ["address_start_date", "address_end_date"]
PERIOD_KEY = ["party_entity_number", "address_start_date"]


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every line after the header and add a validation `status`.

    The status is malformed, no_key, bad_date or ok. Valid lines have their fields as strings;
    invalid lines have null fields and keep their `line_text`.
    """
    start, end = (col(f"record.{name}") for name in DATE_COLUMNS)
    error_conditions = {
        "malformed": isnull("record"),
        "no_key": isnull("record.party_entity_number"),
        "bad_date": strict_time(start).isNull()
        | (end.isNotNull() & strict_time(end).isNull()),
    }
    return (
        lines.filter("line_no > 1")
        .withColumn("record", parse_record("line_text", REGISTER.columns))
        .withColumn("status", first_matching_label(error_conditions, "ok"))
        .withColumn("record", when(_is_ok(), col("record")))
        .withColumn("line_text", when(~_is_ok(), col("line_text")))
        .select(*LINEAGE_COLUMNS, "status", "record.*", "line_text")
    )


def register_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines in the register schema, with their source file and line number."""
    typed_df = validated_df.filter(_is_ok()).withColumns(
        {name: strict_time(name) for name in DATE_COLUMNS}
    )
    return typed_df.select(*REGISTER.columns, *LINEAGE_COLUMNS)


def ingest_register_files(
    spark: SparkSession, *, lines: str, output: str, quarantine: str, raw: bool = False
) -> DataFrame:
    """Ingest the valid lines of register CSV files into a table and quarantine the invalid ones.

    Reloading a file replaces the rows from its previous load. Returns every line's status.
    """
    validated_df = _validate_and_quarantine(spark, lines, quarantine, raw)
    _upsert_by_file(
        output, register_rows(validated_df), validated_df, hidden=LINEAGE_COLUMNS
    )
    return validated_df.drop("line_text")


def address_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the register CSV files and return every line, parsed or rejected."""
    return ingest_register_files(
        spark,
        lines=CSV_LINES.path(data_dir),
        output=work_folder(spark, "ingested-addresses"),
        quarantine=work_folder(spark, "rejected-lines"),
    )


@releases_intermediates
def merge_register_files(
    spark: SparkSession,
    *,
    lines: str,
    register: str,
    quarantine: str,
    initial: str | None = None,
    raw: bool = False,
) -> DataFrame:
    """Upsert address periods from CSV files into the stored register.

    The last valid line for each party and start date replaces all register rows with that key.
    Returns the updated register with the `action` taken on each row.
    """
    validated_df = _validate_and_quarantine(spark, lines, quarantine, raw)
    updates_df = deduplicate_by_key(
        register_rows(validated_df), PERIOD_KEY, order=LINEAGE_COLUMNS
    ).drop(*LINEAGE_COLUMNS)
    table = StoredTable(spark, register, initial)
    merged_df = replace_matched(
        table.read(or_empty=REGISTER.schema), updates_df, PERIOD_KEY
    )
    return table.replace(merged_df, hidden=["action"])


def address_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV files into the register and return the result."""
    merged_df = merge_register_files(
        spark,
        lines=CSV_LINES.path(data_dir),
        register=work_folder(spark, "register"),
        quarantine=work_folder(spark, "rejected-lines"),
        initial=REGISTER.path(data_dir),
    )
    return merged_df.withColumns({name: time_text(name) for name in DATE_COLUMNS})


def _validate_and_quarantine(
    spark: SparkSession, lines: str, quarantine: str, raw: bool
) -> DataFrame:
    lines_df = read_lines(spark, lines) if raw else CSV_LINES.read(spark, lines)
    validated_df = materialize(parse_and_validate_lines(lines_df), "checked-lines")
    reason = col("status").alias("reason")
    rejected_df = validated_df.filter(~_is_ok()).select(
        *LINEAGE_COLUMNS, "line_text", reason
    )
    _upsert_by_file(quarantine, rejected_df, validated_df, hidden=[])
    return validated_df


def _upsert_by_file(
    path: str, df: DataFrame, validated_df: DataFrame, hidden: list[str]
) -> None:
    table = BucketedTable(
        df.sparkSession, path, ["file_name"], clustered=True, hidden=hidden
    )
    table.upsert(df, ["file_name"], clear=validated_df)


def _is_ok() -> Column:
    return col("status") == "ok"
