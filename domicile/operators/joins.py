"""Skew-aware equi-joins that salt hot keys to spread them across tasks.

Join key columns must have the same names on both sides, and null keys never match. Without hot
keys these are plain joins. No broadcast hints are used, so Spark broadcasts a side only when it
knows that side is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, DatetimeType, NumericType, StringType

from domicile.operators.skew import HotKeys, find_hot_keys

_SALTABLE_JOIN_TYPES = ("left", "inner", "semi", "anti")
_HASHABLE_TYPES = (NumericType, StringType, BinaryType, DatetimeType)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    Hot keys are detected by sampling `df` unless `hot` is given. Pass it when `df` is expensive to
    compute and a cheaper table has the same hot keys. `where` is an additional join condition.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, got {how!r}")
    hot = find_hot_keys(df, on) if hot is None else hot
    df, lookup_df, salt_cols = _salt_hot_keys(df, lookup_df, hot, "_salt")
    if where is None:
        return df.join(lookup_df, [*on, *salt_cols], how).drop(*salt_cols)
    aliases = {name: f"_matched_{name}" for name in (*on, *salt_cols)}
    key_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), [*key_conditions, where], how
    )
    return joined.drop(*salt_cols, *aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Many-to-many inner join. Keys hot on both sides are spread over all salt combinations."""
    hot_left = find_hot_keys(left, on)
    hot_right = find_hot_keys(right, on)
    left, right, left_salt_cols = _salt_hot_keys(left, right, hot_left, "_left_salt")
    right, left, right_salt_cols = _salt_hot_keys(right, left, hot_right, "_right_salt")
    salt_cols = [*left_salt_cols, *right_salt_cols]
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def _salt_hot_keys(
    skewed: DataFrame, other: DataFrame, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in `skewed` and replicate the matching rows of `other` for every salt.

    Returns both sides and the columns to add to the join key.
    """
    if not hot:
        return skewed, other, []
    while salt_col in map(str.lower, [*skewed.columns, *other.columns]):
        salt_col += "_"
    hashable_cols = [
        f"`{field.name}`"
        for field in skewed.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    salted = skewed.withColumn(salt_col, hot.salt(hashable_cols))
    return salted, other.withColumn(salt_col, hot.every_salt()), [salt_col]
