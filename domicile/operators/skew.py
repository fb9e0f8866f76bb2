"""Detection of hot keys, which have too many rows for a single task.

A house account or a default value may make up a third of a table. Adaptive query execution splits
skewed keys in some joins, but never in a window or in a join directly before or after an
aggregation on the same key. Operators therefore sample their input first and split hot keys into
slices. Sampling only affects partitioning, never the results.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from domicile.functions.search import long_array, search_sorted

MIN_SLICE_ROWS_SETTING = "spark.domicile.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Each slice is a fraction of a shuffle partition, so a few can safely hash to the same one.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 7

# Slice boundaries are collected and embedded in the query plan. Slices are enlarged as needed to
# keep the boundaries within this size.
MAX_CUT_BYTES = 16 << 20

_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys`, stored as a mapping from key hash to number of slices.

    Slice size scales with the table, so the total number of slices never far exceeds `MAX_SLICES`.
    Any table with one row per hot key or per slice is therefore small enough to broadcast.
    """

    keys: StructType
    slices: dict[int, int]
    slice_rows: int

    def __bool__(self) -> bool:
        return bool(self.slices)

    def is_hot(self) -> Column:
        """Return whether a row's key is hot. The result is never null, even for null keys.

        Built as a single SQL string, so it takes one JVM call regardless of the number of keys.
        """
        return expr(
            f"{self._fingerprint()} IN ({', '.join(f'{key}L' for key in self.slices)})"
        )

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, or 1 if the key is not hot."""
        hashes, counts = zip(*sorted(self.slices.items()))
        index = search_sorted(
            long_array(hashes), len(hashes), expr(self._fingerprint()), strict=True
        )
        return when(
            self.is_hot(), get(long_array(counts), index).cast("int")
        ).otherwise(1)

    def salt(self, columns: Sequence[str]) -> Column:
        """Return a slice number for each row, evenly distributed within a hot key.

        The hash includes the input partition ID so that exact duplicates are spread out too.
        Unlike a random salt, it is deterministic across task retries.
        """
        salt_value = pmod(xxhash64(spark_partition_id(), *columns), self.slice_count())
        return when(self.is_hot(), salt_value.cast("int")).otherwise(0)

    def every_salt(self) -> Column:
        """Return a generator expression that replicates a row once per slice of its key."""
        return explode(sequence(lit(0), self.slice_count() - 1))

    def _fingerprint(self) -> str:
        """Return SQL that hashes a row's key, cast so that hashes match across type widths."""
        casts = [
            f"try_cast(`{key.name}` AS {key.dataType.simpleString()})"
            for key in self.keys
        ]
        return f"xxhash64({', '.join(casts)})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample `df` to find keys with more than two slices' worth of rows. Runs one Spark job."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    top_counts = (
        df.select(xxhash64(*keys).alias("fingerprint"))
        .sample(fraction, SAMPLE_SEED)
        .rollup("fingerprint")
        .count()
        .filter(col("count") > 2 * min_rows * fraction)
        .orderBy(desc("count"))
        .limit(max_slices)
        .collect()
    )
    estimated_sizes = {
        fingerprint: count / fraction for fingerprint, count in top_counts
    }
    table_rows = estimated_sizes.pop(None, 0)
    slice_rows = max(min_rows, math.ceil(table_rows / max_slices))
    slices = {
        fingerprint: math.ceil(size / slice_rows)
        for fingerprint, size in estimated_sizes.items()
        if size > 2 * slice_rows
    }
    if slices:
        log.info(
            "%d hot values of %s get %d slices", len(slices), keys, sum(slices.values())
        )
    return HotKeys(df.select(*keys).schema, slices, slice_rows)


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundary rows for the hot keys, each the upper bound of a slice.

    `rows` is a literal array, so every stage and retry uses the same boundaries. `repeated` is
    true if a boundary occurs more than once, meaning that row's duplicates alone fill a slice.
    """

    columns: Sequence[str]
    rows: Column
    count: int
    repeated: bool

    def slice_number(self) -> Column:
        return search_sorted(self.rows, self.count, struct(*self.columns), strict=True)

    def row_before(self, slice_col: str) -> Column:
        """Return the previous slice's boundary row, which may belong to a different key."""
        return get(self.rows, col(slice_col) - 1)


def find_slice_boundaries(
    df: DataFrame, hot: HotKeys, order: Sequence[str]
) -> SliceBoundaries:
    """Compute range boundaries that split the hot keys into slices by `order`.

    Boundaries come from a fixed-size sample per slice, sorted by Spark. Each slice gets an equal
    share of the `MAX_CUT_BYTES` budget. A row that needs n shares is kept as a boundary with
    probability 1/n, so the expected total size stays within budget for rows of any width.
    """
    columns = [*hot.keys.fieldNames(), *order]
    schema = df.select(*columns).schema
    step = min(SAMPLES_PER_SLICE, hot.slice_rows)
    # Boundaries are serialized as JSON, so only rows that round-trip exactly are eligible.
    options = {
        "timestampNTZFormat": _MICROSECONDS,
        "timestampFormat": f"{_MICROSECONDS}XXX",
    }
    row = struct(*columns)
    row_json = to_json(row, options)
    eligible_row = when(from_json(row_json, schema, options) == row, row)
    budget_shares = ceil(
        octet_length(row_json) / (MAX_CUT_BYTES / sum(hot.slices.values()))
    )
    boundaries_json, count, distinct_count = (
        df.filter(hot.is_hot())
        .sample(step / hot.slice_rows, SAMPLE_SEED)
        .select(*columns)
        .orderBy(*columns)
        .withColumn("_number", monotonically_increasing_id())
        .filter(col("_number") % step == 0)
        .filter(xxhash64("_number") % budget_shares == 0)
        .agg(sort_array(collect_list(eligible_row)).alias("cuts"))
        .select(
            to_json("cuts", options), F.size("cuts"), F.size(array_distinct("cuts"))
        )
        .first()
    )
    boundaries = from_json(lit(boundaries_json), ArrayType(schema), options)
    return SliceBoundaries(columns, boundaries, count, repeated=distinct_count < count)
