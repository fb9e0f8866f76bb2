"""Compare timeline and nesting operators with plain Python, with and without hot-key slicing."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from domicile.operators.nesting import nest
from domicile.operators.timelines import (
    PRECEDING_FRAME,
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    apply_over_timelines,
    max_aggregate,
    least,
    total,
    with_previous,
)
from tests.support import to_multiset, make_df

SCHEMA = "key string, position int, value int"
SIZES = {"hot": 120, None: 60, "small": 3, "single": 1}
VALUES = {
    key: random.Random(size).choices(range(-50, 50), k=size)
    for key, size in SIZES.items()
}
ROWS = [(key, *entry) for key, values in VALUES.items() for entry in enumerate(values)]


def apply_along_timelines(spark, rows, transform):
    return apply_over_timelines(
        make_df(spark, SCHEMA, rows), ["key"], ["position"], transform
    )


def test_lag_and_lead_cross_slice_boundaries(any_spark):
    def transform(timeline, df):
        return timeline.following(timeline.previous(df, ["value"]), ["value"])

    expected = [
        (key, position, *neighbours)
        for key, values in VALUES.items()
        for position, neighbours in enumerate(zip([None, *values], [*values[1:], None]))
    ]
    result_df = apply_along_timelines(any_spark, ROWS, transform)
    actual_df = result_df.select("key", "position", "previous.value", "following.value")
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("copies", [1, 80])
def test_lag_at_slice_start_returns_boundary_row(skewed_spark, copies):
    df = make_df(skewed_spark, SCHEMA, ROWS + ROWS[50:51] * (copies - 1))
    lagged_df = with_previous(df, ["key"], ["position", "value"], ["position"])
    expected = [
        (key, position, position - 1 if position else None) for key, position, _ in ROWS
    ]
    assert to_multiset(
        lagged_df.select("key", "position", "previous.position")
    ) == to_multiset(expected)


def test_invalid_utf8_is_never_used_as_slice_boundary(skewed_spark):
    # Every line is deliberately corrupted with a byte that UTF-8 does not allow.
    line = expr("lpad(id, 3, '0') || CAST(X'FF' AS string)")
    df = skewed_spark.range(100).withColumns({"key": col("id") * 0, "line": line})
    lagged_df = with_previous(df, ["key"], ["line"], ["line"])
    assert lagged_df.filter("hex(previous.line) LIKE '%FF'").count() == 99


def test_lag_skips_slices_emptied_by_filter(skewed_spark):
    def transform(timeline, df):
        return timeline.previous(
            df.filter("key = 'hot' AND position IN (2, 110)"), ["position"]
        )

    result_df = apply_along_timelines(skewed_spark, ROWS, transform).select(
        "position", "previous.position"
    )
    assert to_multiset(result_df) == to_multiset([(2, None), (110, 2)])


def test_aggregates_over_each_window_frame(any_spark):
    def transform(timeline, df):
        df = timeline.accumulate(df, CUMULATIVE_FRAME, running=total("value"))
        df = timeline.accumulate(
            df, PRECEDING_FRAME, backward=True, later_low=least("value")
        )
        return timeline.accumulate(df, UNBOUNDED_FRAME, high=max_aggregate("value"))

    expected = [
        (
            key,
            position,
            running_total,
            min(values[position + 1 :], default=None),
            max(values),
        )
        for key, values in VALUES.items()
        for position, running_total in enumerate(accumulate(values))
    ]
    result_df = apply_along_timelines(any_spark, ROWS, transform)
    assert to_multiset(
        result_df.select("key", "position", "running", "later_low", "high")
    ) == to_multiset(expected)


def test_many_duplicates_expand_into_numbered_rows(any_spark):
    def transform(timeline, df):
        numbered_df = timeline.accumulate(
            timeline.previous(df, ["value"]), CUMULATIVE_FRAME, n=total(COPIES_COLUMN)
        )
        return timeline.unfold(numbered_df)

    result_df = apply_along_timelines(
        any_spark, [("hot", None, 7), *[("hot", 1, 8)] * 50, ("hot", 2, 9)], transform
    )
    row_number = col("n") - col(COPIES_COLUMN) + col("copy_no")
    assert to_multiset(result_df.select(row_number, "previous.value")) == to_multiset(
        enumerate([None, 7, *[8] * 50], 1)
    )


def test_few_duplicates_are_counted_or_dropped_without_preaggregation(skewed_spark):
    def count(timeline, df):
        return timeline.unfold(
            timeline.accumulate(df, UNBOUNDED_FRAME, n=total(COPIES_COLUMN))
        )

    def count_distinct(timeline, df):
        return count(timeline, timeline.distinct(df))

    rows = ROWS[:120] + ROWS[:120:10]
    assert to_multiset(
        apply_along_timelines(skewed_spark, rows, count).select("n")
    ) == {(132,): 132}
    assert to_multiset(
        apply_along_timelines(skewed_spark, rows, count_distinct).select("n")
    ) == {(120,): 120}


def test_nested_arrays_are_ordered(any_spark):
    nested_df = nest(
        make_df(any_spark, SCHEMA, ROWS[::-1]),
        "key",
        ["position"],
        ["value"],
        "entries",
    )
    assert to_multiset(nested_df.select("key", "entries.value")) == to_multiset(
        VALUES.items()
    )


def test_pagination_splits_repeated_entries_and_keeps_keys_without_entries(any_spark):
    repeat_counts = [0, 3, 17, 0, 1, *[2] * 40, 0]
    rows = [("hot", *entry) for entry in enumerate(repeat_counts)] + [("empty", 0, 0)]
    pages_df = nest(
        make_df(any_spark, SCHEMA, rows),
        "key",
        ["position"],
        ["position"],
        "entries",
        times="value",
        page_size=5,
    )
    entries = [
        position for position, count in enumerate(repeat_counts) for _ in range(count)
    ]
    expected = [
        ("hot", page + 1, 21, entries[5 * page : 5 * page + 5]) for page in range(21)
    ]
    result_df = pages_df.select("key", "page_no", "page_count", "entries.position")
    assert to_multiset(result_df) == to_multiset([*expected, ("empty", 1, 1, [])])


def test_rejects_zero_page_size(spark):
    with pytest.raises(ValueError, match="page_size"):
        nest(
            make_df(spark, SCHEMA, []),
            "key",
            ["position"],
            ["value"],
            "entries",
            page_size=0,
        )
