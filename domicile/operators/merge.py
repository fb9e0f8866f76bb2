"""MERGE for table formats without native support. Operations return the target's new state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def deduplicate_by_key(
    source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `source` for a merge, keeping the last row per key when sorted by `order`.

    Without `order`, conflicting rows for a key fail the job, as in SQL MERGE. Rows with a null
    key can never match and are dropped.
    """
    non_null = source.dropna(subset=list(keys))
    value_cols = [name for name in source.columns if name not in (*keys, *order)]
    if order:
        return last_per_key(non_null, keys, [*order, *value_cols]).select(
            *source.columns
        )
    min_row = F.min(struct(*value_cols))
    max_row = F.max(struct(*value_cols))
    error_message = concat(
        lit("conflicting source rows for key "), to_json(struct(*keys))
    )
    unique_row = when(min_row == max_row, max_row).otherwise(raise_error(error_message))
    deduplicated = (
        non_null.groupBy(*keys).agg(unique_row.alias("_row")).select(*keys, "_row.*")
    )
    return deduplicated.select(*source.columns)


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` in matching target rows with the `source` values, including nulls.

    `source` must have one row per key. No target rows are added or removed. An added `action`
    column marks each row as updated or kept.
    """
    joined = lookup_join(
        target, source.select(*keys, struct(*columns).alias("_new")), keys
    )
    matched = isnotnull("_new")
    updates = {
        name: when(matched, col(f"_new.{name}")).otherwise(col(name))
        for name in columns
    }
    action = when(matched, UPDATED).otherwise(KEPT)
    return joined.withColumns(updates).select(*target.columns, action.alias("action"))


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply `update_matched` and insert the source rows whose key is not in the target."""
    unmatched = source.join(target.select(*keys).distinct(), list(keys), "anti")
    inserted = unmatched.select(*target.columns, lit(INSERTED).alias("action"))
    return update_matched(target, source, keys, columns).unionByName(inserted)


def delete_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the target rows whose key is in `source`, which must have one row per key."""
    return lookup_join(target, source.select(*keys), keys, "anti").select(
        *target.columns
    )


def replace_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `upsert`, but replace all target rows for a key with the single source row."""
    unchanged = delete_matched(target, source, keys).withColumn("action", lit(KEPT))
    existing_keys = target.select(*keys).distinct().withColumn("action", lit(UPDATED))
    incoming = source.join(existing_keys, list(keys), "left").fillna(
        {"action": INSERTED}
    )
    return unchanged.unionByName(incoming).select(*target.columns, "action")
