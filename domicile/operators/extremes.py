"""Select the first or last row per key.

These use aggregations rather than ranking windows, so each input partition shuffles at most one
row per key and hot keys add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `keys` and `columns` of the last row per key, ordered by `columns`, nulls first."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with the same columns and ordering as `last_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mode of `value_col` per key (smallest on ties), ignoring null keys and values."""
    counts = df.select(*keys, value_col).dropna().groupBy(*keys, value_col).count()
    ranked = counts.withColumn("_rarity", -col("count"))
    return first_per_key(ranked, keys, ["_rarity", value_col]).drop("_rarity")
