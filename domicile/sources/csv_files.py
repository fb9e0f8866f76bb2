"""Write CSV files, and read them as string-typed records or raw numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, with all columns as strings and empty fields as null.

    Files whose quoted fields may contain line breaks are not splittable, so each is read by one task.
    Pass `multi_line=False` for large files that are known to have none. A header that differs
    from the first file's fails the read instead of misaligning columns.
    """
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files whose text round-trips through `read_csv`."""
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line_text), numbering each file's lines from 1.

    Lines in a large file are numbered within each block, then offset by the total line count of
    the preceding blocks.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )
    block_key = ["file_path", "block"]
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(*block_key)
        .count()
        .select(
            *block_key,
            coalesce(F.sum("count").over(preceding_blocks), lit(0)).alias("offset")
        )
    )
    block_line_no = row_number().over(
        Window.partitionBy(*block_key).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn("in_block", block_line_no)
        .join(offsets, block_key)
        .select(
            "file_name", (col("offset") + col("in_block")).alias("line_no"), "line_text"
        )
    )
