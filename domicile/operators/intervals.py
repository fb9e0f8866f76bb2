"""Interval operations: running coverage, overlap joins and priority-based overlap resolution."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from domicile.functions.logic import integer_divide, sum_if
from domicile.functions.search import long_array, search_sorted
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join, many_to_many_join
from domicile.operators.lineage import materialize
from domicile.operators.skew import find_hot_keys
from domicile.operators.timelines import (
    PRECEDING_FRAME,
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    max_aggregate,
    total,
)

# Keys with more right-side periods than this are bucketed into time cells before joining.
HOT_KEY_PERIOD_THRESHOLD = 128
STARTS_PER_CELL = 8

# Each Arrow UDF call processes one bucket: many keys, but only a fraction of a shuffle partition.
BUCKETS_PER_PARTITION = 8

# The (start, end) column names.
Period = tuple[str, str]


def with_covered_until(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add `covered_until`, the maximum end of the preceding periods with the same key.

    A period that starts after `covered_until` follows a gap, even if earlier periods nest or
    overlap. Exact duplicate rows may be collapsed into one.
    """

    def add_covered_until(timeline: Timeline, periods: DataFrame) -> DataFrame:
        return timeline.accumulate(
            periods, PRECEDING_FRAME, covered_until=max_aggregate(end)
        )

    return apply_over_timelines(df, keys, [start, end], add_covered_until).drop(
        COPIES_COLUMN
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: Period,
    right_period: Period,
    hot_key_threshold: int = HOT_KEY_PERIOD_THRESHOLD,
) -> DataFrame:
    """Left join on `key` and overlapping periods.

    Periods are half-open time intervals [start, end) with start < end. The two sides must not
    share any column name other than `key`.

    Most keys have few right-side periods, so each left row is compared with all of them. Hot keys
    are bucketed into time cells at exact quantiles of their start times, so the cost scales with
    the input and output size regardless of how the periods are distributed.
    """
    overlap = _periods_overlap(left_period, right_period)
    hot_keys = (
        right.groupBy(key).count().filter(col("count") > hot_key_threshold).select(key)
    )
    if hot_keys.isEmpty():
        return lookup_join(left, right, [key], where=overlap)
    hot_keys = materialize(hot_keys, "crowded-keys")
    cold_sides = [lookup_join(side, hot_keys, [key], "anti") for side in (left, right)]
    hot_sides = [
        materialize(lookup_join(side, hot_keys, [key], "semi"), "periods")
        for side in (left, right)
    ]
    pairs = candidate_pairs(*hot_sides, key, left_period, right_period).filter(overlap)
    join_keys = [key, *left_period]
    unmatched = lookup_join(
        hot_sides[0], pairs.select(*join_keys).distinct(), join_keys, "anti"
    )
    hot_joined = pairs.unionByName(unmatched, allowMissingColumns=True)
    return lookup_join(*cold_sides, [key], where=overlap).unionByName(hot_joined)


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: Period,
    right_period: Period,
) -> DataFrame:
    """Return each overlapping pair once, plus under 2 * `STARTS_PER_CELL` false positives per row.

    Two periods overlap if one starts within the other. Each side's start times are bucketed into
    cells, and a period from the other side is joined only to the starts in the cells it spans.
    """
    sides = [(left, left_period, "_left"), (right, right_period, "_right")]
    bounds = [
        df.select(key, posexplode(array(*period)).alias(name, "_time"))
        for df, period, name in sides
    ]

    def count_starts(timeline: Timeline, df: DataFrame) -> DataFrame:
        start_counts = [
            sum_if(col(name) == 0, COPIES_COLUMN).alias(name) for *_, name in sides
        ]
        running_totals = {f"{name}_so_far": total(name) for *_, name in sides}
        return timeline.accumulate(
            timeline.group_ties(df).agg(*start_counts),
            CUMULATIVE_FRAME,
            **running_totals,
        )

    times = bounds[0].unionByName(bounds[1], allowMissingColumns=True)
    ranks = materialize(
        apply_over_timelines(times, [key], ["_time"], count_starts), "ranks"
    )

    def join_starts_to_periods(point_side: tuple, period_side: tuple) -> DataFrame:
        (points, (point_col, _), name), (periods, (start, end), _) = (
            point_side,
            period_side,
        )
        quantiles_before = integer_divide(
            col(f"{name}_so_far") - col(name), STARTS_PER_CELL
        )
        # A time at which the running count crosses a quantile (e.g. many ties) gets its own cell.
        cell_id = quantiles_before + integer_divide(f"{name}_so_far", STARTS_PER_CELL)

        def with_cell(df: DataFrame, time_col: str, cell: Column) -> DataFrame:
            return lookup_join(
                df,
                ranks.select(key, col("_time").alias(time_col), cell),
                [key, time_col],
            )

        periods = with_cell(periods, start, cell_id.alias("_first"))
        periods = with_cell(periods, end, (2 * quantiles_before).alias("_last"))
        exploded = periods.withColumn("_cell", explode(sequence("_first", "_last")))
        join_inputs = [
            with_cell(points, point_col, cell_id.alias("_cell")),
            exploded.drop("_first", "_last"),
        ]
        joined = many_to_many_join(
            *[materialize(side, "cells") for side in join_inputs], [key, "_cell"]
        )
        return joined.drop("_cell")

    left_starts_later = col(left_period[0]) > col(right_period[0])
    return (
        join_starts_to_periods(*sides)
        .filter(left_starts_later)
        .unionByName(join_starts_to_periods(*sides[::-1]).filter(~left_starts_later))
    )


def resolve_overlaps_by_priority(
    df: DataFrame, key: str, priority: Sequence[str]
) -> DataFrame:
    """Trim each row to the intervals in which it has the highest `priority` for its key.

    `start` and `end` are integer columns defining [start, end), with start < end. Priorities are
    compared column by column, with nulls lowest. Output intervals never overlap, but one input row
    may yield several. Hot keys are split into time cells at quantiles of their start times, and
    each cell is resolved independently.
    """
    df = df.select(key, "start", "end", *priority)
    with_cells = df.withColumn("_cell", lit(0))
    hot = find_hot_keys(df, [key])
    if hot:
        clipped = _split_into_cells(df.filter(hot.is_hot()), sum(hot.slices.values()))
        # Many rows may span a whole cell; deduplicate so only the highest-priority one is shuffled.
        deduplicated = last_per_key(clipped, [key, "start", "end", "_cell"], priority)
        with_cells = with_cells.filter(~hot.is_hot()).unionByName(deduplicated)
    sort_keys = [(name, "ascending") for name in (key, "_cell", *priority)]

    def resolve_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys, null_placement="at_start").drop_columns("_lot")
        changes = [
            pc.not_equal(table[name][1:], table[name][:-1]) for name in (key, "_cell")
        ]
        group_ids = np.cumsum(np.append(0, pc.or_(*changes)))
        times, time_idx = np.unique([table["start"], table["end"]], return_inverse=True)
        points, point_idx = np.unique(
            group_ids << 32 | time_idx.reshape(2, -1), return_inverse=True
        )
        start_idx, end_idx = point_idx.reshape(2, -1)
        # Reverse sparse table: two blocks of 2 ** level elementary intervals cover each row, and
        # each level pushes its highest-priority rows down to the next.
        levels = np.frexp(end_idx - start_idx)[1] - 1
        best_row = np.full(len(points), -1)
        for level in range(levels.max(), -1, -1):
            size = 1 << level
            row_idx = np.flatnonzero(levels == level)
            best_row[size:] = np.maximum(best_row[size:], best_row[:-size])
            np.maximum.at(
                best_row,
                np.append(start_idx[row_idx], end_idx[row_idx] - size),
                np.tile(row_idx, 2),
            )
        edges = np.flatnonzero(np.diff(best_row, prepend=-1))
        run_rows = best_row[edges[:-1]]
        edge_times = times[points[edges] & 0xFFFFFFFF]
        selected = table.drop_columns("_cell").take(run_rows[run_rows >= 0])
        with_start = selected.set_column(1, "start", [edge_times[:-1][run_rows >= 0]])
        return with_start.set_column(2, "end", [edge_times[1:][run_rows >= 0]])

    num_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = with_cells.withColumn(
        "_lot", pmod(xxhash64(key, "_cell"), lit(num_buckets))
    )
    return bucketed.groupBy("_lot").applyInArrow(resolve_bucket, df.schema.toNullable())


def _split_into_cells(df: DataFrame, num_cells: int) -> DataFrame:
    """Explode each row into one row per `_cell` it overlaps, clipped to that cell's bounds."""
    probabilities = [i / num_cells for i in range(1, num_cells)]
    bounds = sorted(
        {
            int(bound)
            for bound in df.approxQuantile("start", probabilities, 0.1 / num_cells)
        }
    )
    bounds_array = long_array(bounds)
    cell = col("_cell")
    first, last = (
        search_sorted(bounds_array, len(bounds), time)
        for time in (col("start"), col("end") - 1)
    )
    start = greatest("start", get(bounds_array, cell - 1))
    end = least("end", get(bounds_array, cell))
    exploded = df.withColumn("_cell", explode(sequence(first, last)))
    return exploded.withColumns({"start": start, "end": end})


def _periods_overlap(first: Period, second: Period) -> Column:
    return (col(first[0]) < col(second[1])) & (col(second[0]) < col(first[1]))
