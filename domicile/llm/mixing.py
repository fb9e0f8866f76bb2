"""Interleave sources to target weights with proportionate-fair scheduling (Baruah et al., 1996).

A mix is a sequence of slots, each holding one block of documents. For a source with weight w, block
j (zero-based) has release time floor(j / w) and exclusive deadline ceil((j + 1) / w). Assigning
each slot to the released block with the earliest deadline meets all deadlines, so in any prefix of
the mix each source differs from its exact share by less than one block.

When the weights are integer shares of a period, the schedule repeats with that period. One period
is computed in parallel as a lookup table, and each document's slot is derived from it
arithmetically.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    every,
    isnotnull,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from domicile.llm.fair_schedule import schedule
from domicile.llm.frames import temp_column_names
from domicile.operators.lineage import materialize

# Each source's shuffled rows are split into hash ranges (cells) that are ranked independently.
# The number of cells does not affect the result.
CELLS_PER_PARTITION = 4

Weights = Mapping[str | None, float] | DataFrame


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a mix of `source` values, weighted by document count.

    `weights` is either a DataFrame with one (`source`, `weight`) row per source, or a mapping. In a
    mapping, the weight for None is shared by all unlisted sources, including the null source.
    Sources with fewer than `block_rows` documents are excluded, and the rest keep their relative
    proportions. Documents are shuffled within each source using `seed`. Adds these columns:

    - `weight`: the source's share of the mix;
    - `block`, `release`, `deadline`, `slot`: the document's block index within its source and that
      block's schedule, where release <= slot < deadline;
    - `position`: its zero-based global position, contiguous within the mix;
    - `in_mix`: false from the first slot whose source is exhausted, as documents are not repeated.

    Documents from a source with no weight get `in_mix` false and nulls in the other columns.
    Duplicate rows are adjacent within their source. If the period has more slots than there are
    documents, unreachable blocks have only `weight`, `block` and `in_mix` populated.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    pool_col, rank_col, metadata_col, entry_col = temp_column_names(
        docs, "pool", "rank", "own", "entry"
    )
    pooled_df, weights_df = _with_pool_key(docs, weights, pool_col)
    sizes_df = (
        pooled_df.groupBy(col(pool_col).alias("pool"))
        .count()
        .filter(col("count") >= block_rows)
    )
    metadata_df, schedule_df, slots_per_cycle = _build_source_schedule(
        sizes_df.join(weights_df.filter("weight > 0"), "pool")
    )

    def get_turn_index(block: Column) -> Column:
        block_in_cycle = coalesce(block % col(metadata_col)["lap_blocks"], block)
        return (
            block_in_cycle * col(metadata_col)["members"] + col(metadata_col)["member"]
        )

    def join_schedule(df: DataFrame, block: Column) -> DataFrame:
        join_condition = (col(entry_col)["tier"] == col(metadata_col)["tier"]) & (
            col(entry_col)["turn"] == get_turn_index(block)
        )
        return df.join(
            schedule_df.select(struct("*").alias(entry_col)), join_condition, "left"
        )

    def get_absolute_slot(field: str, block: Column) -> Column:
        cycles = zeroifnull(_integer_divide(block, col(metadata_col)["lap_blocks"]))
        return cycles * slots_per_cycle + col(entry_col)[field]

    metadata_df = metadata_df.select(
        col("pool").alias(pool_col),
        struct(metadata_df.drop("pool").columns).alias(metadata_col),
    )
    first_incomplete_block = _integer_divide(col(metadata_col)["count"], block_rows)
    (end_slot,) = (
        join_schedule(metadata_df, first_incomplete_block)
        .agg(F.min(get_absolute_slot("slot", first_incomplete_block)))
        .first()
    )

    ranked_df = _with_shuffled_rank(pooled_df, pool_col, rank_col, seed, metadata_df)
    block = _integer_divide(col(rank_col), block_rows)
    slot = get_absolute_slot("slot", block)
    columns = {
        "weight": col(metadata_col)["part"],
        "block": when(isnotnull(metadata_col), block),
        "release": get_absolute_slot("release", block),
        "deadline": get_absolute_slot("deadline", block),
        "slot": slot,
        "position": slot * block_rows + col(rank_col) % block_rows,
        "in_mix": coalesce(slot < (end_slot or 0), lit(False)),
    }
    return (
        join_schedule(ranked_df, block)
        .withColumns(columns)
        .drop(pool_col, rank_col, metadata_col, entry_col)
    )


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return each `source` with its document count as `weight`, downweighting large sources.

    A source whose size n exceeds the mean size m gets weight ceil(m * (n / m) ** `exponent`). The
    mean covers all sources, however many or small, including the null source.
    """
    counts_df = docs.groupBy(col("source").cast("string").alias("source")).count()
    sizes_df = materialize(counts_df, "source-sizes")
    n = col("count")
    mean = sizes_df.agg(avg(n)).first()[0] or 1.0
    return sizes_df.select(
        "source", least(n, ceil(mean * (n / mean) ** exponent)).alias("weight")
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly these ratios, treating floats as decimals."""
    fractions = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    shares = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*shares) or 1
    return [share // divisor for share in shares]


def _build_source_schedule(sources_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the sources with their weight tier metadata, the schedule, and its length in slots.

    Only distinct weights are collected to the driver. Integers that sum to n have fewer than
    sqrt(2 * n) distinct values.
    """
    spark = sources_df.sparkSession
    partitioned_df = sources_df.repartitionByRange("weight", "pool")
    sources_df = materialize(
        partitioned_df.withColumn("cell", spark_partition_id()), "sources"
    )
    tier_stats = sorted(
        sources_df.groupBy("weight").agg(count("*"), F.sum("count")).collect()
    )
    weights, member_counts, row_counts = (
        [tier[i] for tier in tier_stats] for i in range(3)
    )
    shares = to_integer_shares(weights)
    period = sum(share * size for share, size in zip(shares, member_counts))
    # With n documents in total, at least one source is exhausted within n + 1 slots.
    num_slots = min(period, sum(row_counts) + 1)
    columns = {
        "weight": pa.array(weights, "float64"),
        "tier": pa.array(range(len(shares)), "int64"),
        "members": pa.array(member_counts, "int64"),
        "part": pa.array([share / period for share in shares], "float64"),
        "lap_blocks": pa.array(
            [share if num_slots == period else None for share in shares], "int64"
        ),
    }
    tiers_df = broadcast(spark.createDataFrame(pa.table(columns)))
    metadata_df = materialize(
        _with_rank(sources_df, "weight", "cell", ["pool"], "member", tiers_df), "tiers"
    )
    return (
        metadata_df,
        materialize(schedule(spark, shares, member_counts, num_slots), "schedule"),
        num_slots,
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_pool_key(
    docs: DataFrame, weights: Weights, pool_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return `docs` with a non-null join key, and the matching (`pool`, `weight`) lookup table."""
    pool_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    pooled_df = docs.withColumn(pool_col, pool_key)
    source_weights_df = weights
    if isinstance(weights, Mapping):
        columns = [
            pa.array(list(weights), "str"),
            pa.array(map(float, weights.values()), "f8"),
        ]
        source_weights_df = docs.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
        (key_col,) = temp_column_names(docs, "name")
        keys_df = broadcast(source_weights_df.select(pool_key.alias(key_col)))
        joined_df = pooled_df.join(keys_df, col(pool_col) == col(key_col), "left")
        pooled_df = joined_df.withColumn(pool_col, coalesce(key_col, lit(""))).drop(
            key_col
        )
    pool_weights_df = source_weights_df.select(
        pool_key.alias("pool"), col("weight").cast("double")
    )
    is_valid = (count("*") == 1) & every(
        (col("weight") >= 0) & (col("weight") < math.inf)
    )
    if (
        not pool_weights_df.groupBy("pool")
        .agg(is_valid.alias("valid"))
        .filter("NOT valid")
        .isEmpty()
    ):
        raise ValueError(
            "a source can have only one weight, which must be finite and not negative"
        )
    return pooled_df, pool_weights_df


def _with_shuffled_rank(
    df: DataFrame, pool_col: str, rank_col: str, seed: int, metadata_df: DataFrame
) -> DataFrame:
    """Add a zero-based rank within each pool in seeded hash order, and join the pool's metadata."""
    hash_col, cell_col = temp_column_names(df, "draw", "cell")
    hashed_df = df.withColumn(hash_col, xxhash64("doc_id", "text", lit(seed)))
    num_cells = CELLS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed_df = hashed_df.withColumn(
        cell_col, shiftright(hash_col, 64 - num_cells.bit_length())
    )
    return _with_rank(
        hashed_df, pool_col, cell_col, [hash_col, "doc_id"], rank_col, metadata_df
    ).drop(hash_col)


def _with_rank(
    df: DataFrame,
    group_col: str,
    cell_col: str,
    order_cols: list[str],
    rank_col: str,
    metadata_df: DataFrame,
) -> DataFrame:
    """Add a zero-based rank within each group by `cell_col` and `order_cols`, and join metadata.

    Cells are ranked separately to avoid moving an entire group into one partition.
    """
    (offset_col,) = temp_column_names(df, "before")
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(cell_col)
    ) - col("count")
    offsets_df = (
        df.groupBy(group_col, cell_col)
        .count()
        .select(group_col, cell_col, preceding_count.alias(offset_col))
    )
    rank_in_cell = row_number().over(
        Window.partitionBy(group_col, cell_col).orderBy(*order_cols)
    )
    joined_df = df.join(
        offsets_df.join(metadata_df, group_col, "left"), [group_col, cell_col]
    )
    return joined_df.withColumn(rank_col, col(offset_col) + rank_in_cell - 1).drop(
        cell_col, offset_col
    )
