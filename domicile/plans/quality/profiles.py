"""Profile the source tables to assess data quality before loading."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    trim,
    upper,
    xxhash64,
    year,
)

from domicile.functions.logic import sum_if
from domicile.functions.text import lower_trim, is_ascii
from domicile.sources.tables import ALERTS, CASES, REGISTER, VERSIONS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The frequent-items sketch tracks this many values, which keeps its error near 0.1% of the rows.
TRACKED_VALUES = 2_000


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts of null, blank, padded, non-ASCII and distinct values per string column.

    The table is scanned once, and each distinct value is checked once regardless of its frequency.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    values = df.select(*string_columns).unpivot(
        [], string_columns, "column_name", "value"
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    value, trimmed = col("value"), trim("value")
    return (
        values.groupBy("column_name", "value")
        .count()
        .union(placeholder_rows)
        .groupBy(lower("column_name").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            sum_if(trimmed == "", "count").alias("blank_count"),
            sum_if((trimmed != "") & (trimmed != value), "count").alias("padded_count"),
            sum_if(~is_ascii(value), "count").alias("non_ascii_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def party_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the version table and the register."""
    tables = (VERSIONS, REGISTER)
    return _union_table_results(
        {t.name: profile_text_columns(t.load(spark, data_dir)) for t in tables}
    )


def find_frequent_values(
    df: DataFrame, key: str, min_share: float = 0.0075
) -> DataFrame:
    """Find values of `key` whose estimated share of the rows is at least `min_share`.

    A fixed-size sketch finds them in one pass, without shuffling a row per value.
    """
    num_candidates = lit(min(int(2 / min_share), TRACKED_VALUES))
    top_k = call_function("approx_top_k", col(key), num_candidates, lit(TRACKED_VALUES))
    return (
        df.agg(top_k.alias("top"), count("*").alias("table_rows"))
        .select(inline("top"), "table_rows")
        .filter(isnotnull("item") & (col("count") >= min_share * col("table_rows")))
        .select(
            col("item").cast("string").alias("key_value"),
            col("count").alias("approx_rows"),
            "table_rows",
        )
    )


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skewed join keys: all with at least 1% of a table's rows, and none below 0.5%."""
    join_keys = (
        (VERSIONS, "customer_id"),
        (REGISTER, "party_entity_number"),
        (ALERTS, "common_key_column"),
        (CASES, "common_key_column"),
    )
    return _union_table_results(
        {
            t.name: find_frequent_values(t.load(spark, data_dir), key)
            for t, key in join_keys
        }
    )


def estimate_distinct_counts(versions: DataFrame) -> DataFrame:
    """Estimate distinct customers and street addresses per country and year, including totals.

    HyperLogLog sketches are built once per country and year, then merged for the totals. Total
    rows have nulls in the rolled-up columns.
    """
    street_columns = ["street_country_code", "street_postal_code", "street_address_1"]
    country = upper("street_country_code")
    address_hash = xxhash64(
        country, "street_postal_code", lower_trim("street_address_1")
    )
    sketches = (
        versions.dropna(subset=["customer_id", "record_start_ts", *street_columns])
        .groupBy(
            country.alias("country_code"), year("record_start_ts").alias("start_year")
        )
        .agg(
            count("*").alias("versions"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("customers"),
            hll_sketch_agg(address_hash, SKETCH_BITS).alias("addresses"),
        )
    )
    return sketches.cube("country_code", "start_year").agg(
        F.sum("versions").alias("version_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct counts of customers and street addresses per country and year."""
    return estimate_distinct_counts(VERSIONS.load(spark, data_dir))


def _union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
