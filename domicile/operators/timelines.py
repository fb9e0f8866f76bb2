"""Skew-tolerant ordered window operations per key.

A job defines its logic over each key's ordered rows once, as a function of a `Timeline`.
`apply_over_timelines` runs that function with plain Spark windows for non-hot keys, and with
windows over consecutive slices of the sort order for hot keys. The state a slice needs from
preceding slices (their last row, sum or maximum) is aggregated into one small row per slice and
joined back, so the result is identical to that of a single window.

Rows are sorted ascending with nulls first, and null keys form one timeline.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    nvl,
    sequence,
    sort_array,
    struct,
    when,
)

from domicile.functions.logic import ColumnOrName, to_column
from domicile.operators.lineage import materialize
from domicile.operators.skew import (
    SliceBoundaries,
    HotKeys,
    find_slice_boundaries,
    find_hot_keys,
)

# Number of input rows that a row represents. Slicing cannot split exact duplicates, so a hot key's
# duplicates may have been collapsed into one row first.
COPIES_COLUMN = "copies"

# Window frames for `Timeline.accumulate`, relative to the current row.
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_KEY = "_key"
_SLICE = "_slice"
_CARRIED = "_carried"


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: `combine` merges two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        to_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(to_column(value), F.max, greatest)


def least(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(to_column(value), F.min, F.least)


class Timeline:
    """Window operations for keys whose rows fit in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)

    def previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a `previous` struct with the previous row's `columns`, or null on the first row."""
        return self._neighbour(df, columns, "previous", 1)

    def following(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a `following` struct with the next row's `columns`, or null on the last row."""
        return self._neighbour(df, columns, "following", -1)

    def accumulate(
        self,
        df: DataFrame,
        frame: tuple[int, int],
        backward: bool = False,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add a column for each aggregate over `frame`. `backward` reverses the sort order."""
        window = self._window(backward).rowsBetween(*frame)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicates, reusing the window shuffle."""
        return df.repartition(*self.keys).distinct()

    def group_ties(self, df: DataFrame) -> GroupedData:
        """Group rows by the key and sort columns, reusing the window shuffle."""
        return df.repartition(*self.keys).groupBy(*self.keys, *self.order)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table with at most one row per key, reusing the window shuffle."""
        return df.join(lookup_df, self.keys, how)

    def unfold(self, df: DataFrame) -> DataFrame:
        """Expand collapsed duplicates to one row per input row, with `copy_no` from 1 to `copies`.

        If a `previous` column exists, each duplicate after the first gets the preceding duplicate.
        """
        return df.withColumn("copy_no", lit(1).cast("long"))

    def gather(self, df: DataFrame, collect_expr: Column, name: str) -> DataFrame:
        """Aggregate to one row per key. `collect_expr` must collect rows in timeline order."""
        return df.groupBy(*self.keys).agg(collect_expr.alias(name))

    def _neighbour(
        self, df: DataFrame, columns: Sequence[str], name: str, lag: int
    ) -> DataFrame:
        return df.withColumn(name, F.lag(struct(*columns), lag).over(self._window()))

    def _window(self, backward: bool = False) -> WindowSpec:
        return _ordered_window(self.keys, self.order, backward)


class _SlicedTimeline(Timeline):
    """Window operations for hot keys, each range-partitioned into slices at sampled boundaries."""

    def __init__(
        self,
        order: Sequence[str],
        hot: HotKeys,
        boundaries: SliceBoundaries,
        source_df: DataFrame,
    ):
        super().__init__(hot.keys.fieldNames(), order)
        self._hot = hot
        self._cuts = boundaries
        self._whole = source_df
        self._folded = boundaries.repeated

    def accumulate(
        self,
        df: DataFrame,
        frame: tuple[int, int],
        backward: bool = False,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        df = self._sliced(df)
        cross_slice_window = _ordered_window([_KEY], [_SLICE], backward).rowsBetween(
            *(UNBOUNDED_FRAME if frame == UNBOUNDED_FRAME else PRECEDING_FRAME)
        )
        cross_slice_agg = struct(
            *[
                agg.aggregate(agg.aggregate(agg.value))
                .over(cross_slice_window)
                .alias(name)
                for name, agg in aggregates.items()
            ]
        )
        results = {name: col(f"{_CARRIED}.{name}") for name in aggregates}
        partial_df = df
        if frame != UNBOUNDED_FRAME:
            partial_df = super().accumulate(df, frame, backward, **aggregates)
            results = {
                name: agg.combine(col(name), results[name])
                for name, agg in aggregates.items()
            }
        return (
            _join_slice_aggregates(partial_df, df, cross_slice_agg)
            .withColumns(results)
            .drop(_CARRIED)
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        return _with_unit_count(df if self._folded else df.distinct())

    def group_ties(self, df: DataFrame) -> GroupedData:
        return df.groupBy(*self.keys, *self.order)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        hot_lookup_df = materialize(lookup_df.filter(self._hot.is_hot()), "hot-keys")
        return df.join(broadcast(hot_lookup_df), self.keys, how)

    def unfold(self, df: DataFrame) -> DataFrame:
        if not self._folded:
            return super().unfold(df)
        block_size = self._hot.slice_rows
        copy_count = col(COPIES_COLUMN)
        first_copy = col("_first_copy")
        block_starts = sequence(lit(1), copy_count, lit(block_size))
        blocks_df = df.withColumn("_first_copy", explode(block_starts))
        copy_no = explode(
            sequence(first_copy, F.least(first_copy + block_size - 1, copy_count))
        )
        expanded_df = blocks_df.repartition(
            *self.keys, *self.order, first_copy
        ).withColumn("copy_no", copy_no)
        if "previous" in df.columns:
            current_row = struct(*df.select("previous.*").columns)
            previous = when(col("copy_no") > 1, current_row).otherwise(col("previous"))
            expanded_df = expanded_df.withColumn("previous", previous)
        return expanded_df.drop("_first_copy")

    def gather(self, df: DataFrame, collect_expr: Column, name: str) -> DataFrame:
        per_slice_df = (
            self._sliced(df).groupBy(*self.keys, _SLICE).agg(collect_expr.alias(name))
        )
        sorted_slices = sort_array(collect_list(struct(_SLICE, name)))
        return per_slice_df.groupBy(*self.keys).agg(
            flatten(sorted_slices[name]).alias(name)
        )

    def _neighbour(
        self, df: DataFrame, columns: Sequence[str], name: str, lag: int
    ) -> DataFrame:
        has_boundary_rows = df is self._whole
        df = self._sliced(df)
        partial_df = super()._neighbour(df, columns, name, lag)
        if has_boundary_rows and lag > 0 and set(columns) <= set(self.order):
            return _fill_previous_at_boundaries(
                partial_df, self.keys, self._cuts, columns
            )
        boundary_row = (max_by if lag > 0 else min_by)(
            struct(*columns), struct(*self.order)
        )
        cross_slice_agg = F.lag(boundary_row, lag).over(
            _ordered_window([_KEY], [_SLICE])
        )
        return (
            _join_slice_aggregates(partial_df, df, cross_slice_agg)
            .withColumn(name, nvl(name, _CARRIED))
            .drop(_CARRIED)
        )

    def _window(self, backward: bool = False) -> WindowSpec:
        return _ordered_window([_KEY, _SLICE], self.order, backward)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if _SLICE in df.columns:
            return df
        return df.withColumns(
            {_KEY: struct(*self.keys), _SLICE: self._cuts.slice_number()}
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to each key's rows, sorted by `order`.

    `transform` receives an extra `copies` column and must weight by it or call `unfold` wherever
    duplicates matter. If `df` is expensive to compute, pass a cheaper DataFrame with the same keys
    as `like` to sample it instead.
    """
    hot = find_hot_keys(df if like is None else like, keys)
    if not hot:
        return transform(Timeline(keys, order), _with_unit_count(df))

    # Materialize the hot rows once, because every sliced operation reads them again.
    hot_df = materialize(df.filter(hot.is_hot()), "hot-rows")
    boundaries = find_slice_boundaries(hot_df, hot, order)
    counted_df = (
        _collapse_duplicates(hot_df)
        if boundaries.repeated
        else _with_unit_count(hot_df)
    )
    hot_result_df = transform(
        _SlicedTimeline(order, hot, boundaries, counted_df), counted_df
    )
    non_hot_result_df = transform(
        Timeline(keys, order), _with_unit_count(df.filter(~hot.is_hot()))
    )
    return non_hot_result_df.unionByName(hot_result_df.drop(_KEY, _SLICE))


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `keys`, `order` and a `previous` struct with the previous row's `columns`.

    `columns` must be a subset of `order`. This common case needs no cross-slice aggregation,
    because the row preceding a slice is its boundary row. Exact duplicates may be collapsed.
    """
    df = df.select(*keys, *order)
    hot = find_hot_keys(df, keys)
    if not hot:
        return Timeline(keys, order).previous(df, columns)
    boundaries = find_slice_boundaries(df, hot, order)
    df = df.distinct() if boundaries.repeated else df
    sliced_df = df.withColumn(_SLICE, when(hot.is_hot(), boundaries.slice_number()))
    partial_df = Timeline([*keys, _SLICE], order).previous(sliced_df, columns)
    return _fill_previous_at_boundaries(partial_df, keys, boundaries, columns).drop(
        _SLICE
    )


def _fill_previous_at_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    boundaries: SliceBoundaries,
    columns: Sequence[str],
) -> DataFrame:
    """Fill `previous` on the first row of each slice from the preceding boundary row."""

    def build_boundary_struct(names: Sequence[str]) -> Column:
        return struct(*[col(f"_cut.{name}").alias(name) for name in names])

    is_same_key = isnotnull("_cut") & (build_boundary_struct(keys) == struct(*keys))
    previous = coalesce("previous", when(is_same_key, build_boundary_struct(columns)))
    with_boundary_df = df.withColumn("_cut", boundaries.row_before(_SLICE))
    return with_boundary_df.withColumn("previous", previous).drop("_cut")


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn(COPIES_COLUMN, lit(1).cast("long"))


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES_COLUMN))


def _ordered_window(
    keys: Sequence[str], order: Sequence[str], backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*(map(desc, order) if backward else order))


def _join_slice_aggregates(
    partial_df: DataFrame, df: DataFrame, cross_slice_agg: Column
) -> DataFrame:
    """Join one aggregated row per slice to `partial_df`. `HotKeys` bounds the number of slices.

    The aggregates are materialized first; otherwise each step of a transform would double the
    size of the query plan.
    """
    per_slice_df = materialize(
        df.groupBy(_KEY, _SLICE).agg(cross_slice_agg.alias(_CARRIED)), "slices"
    )
    return partial_df.join(broadcast(per_slice_df), [_KEY, _SLICE], "left")
