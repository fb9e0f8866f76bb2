"""Test salted, as-of and overlap joins against nested-loop reference implementations."""

import datetime
import random

import pytest

from domicile.operators import as_of
from domicile.operators.as_of import as_of_join, step_lookup
from domicile.operators.intervals import (
    candidate_pairs,
    overlap_join,
    resolve_overlaps_by_priority,
)
from domicile.operators.joins import lookup_join, many_to_many_join
from tests.support import OPEN_END_TS, to_multiset, make_df, time

SKEWED_LEFT_ROWS = (
    [(1, n % 20) for n in range(60)]
    + [(None, n) for n in range(30)]
    + [(2, 0), (3, None)]
)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join_with_long_and_int_keys(skewed_spark, how):
    df = make_df(skewed_spark, "key long, a int", SKEWED_LEFT_ROWS)
    lookup_df = make_df(
        skewed_spark, "key int, b int", [(1, 1), (1, 2), (2, 3), (None, 4), (9, 5)]
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    df = make_df(spark, "key int", [])
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df, ["key"], "full")


def test_many_to_many_join_emits_each_pair_once_with_skew_on_both_sides(skewed_spark):
    left, right = (
        make_df(skewed_spark, f"key int, {name} int", SKEWED_LEFT_ROWS) for name in "ab"
    )
    expected = [
        (key, a, b)
        for key, a in SKEWED_LEFT_ROWS
        for right_key, b in SKEWED_LEFT_ROWS
        if key and key == right_key
    ]
    assert to_multiset(many_to_many_join(left, right, ["key"])) == to_multiset(expected)


def test_as_of_join_returns_running_max_state(any_spark):
    states = [
        (1, 3, 30),
        (1, 3, 31),
        (1, 15, 150),
        (1, None, 999),
        (None, 0, 998),
        (3, 0, 997),
    ]

    def get_expected_state(key, as_of_time):
        if key is None or as_of_time is None:
            return None
        candidates = [
            s for k, t, s in states if k == key and t is not None and t <= as_of_time
        ]
        return max(candidates, default=None)

    joined = as_of_join(
        make_df(any_spark, "key int, at int", SKEWED_LEFT_ROWS),
        make_df(any_spark, "key int, at int, state int", states),
        ["key"],
        "at",
        "state",
    )
    assert to_multiset(joined) == to_multiset(
        [(*row, get_expected_state(*row)) for row in SKEWED_LEFT_ROWS]
    )


@pytest.mark.parametrize("literal_limit", [100, 2], ids=["searched", "shuffled"])
def test_step_lookup_returns_same_result_below_and_above_literal_limit(
    skewed_spark, monkeypatch, literal_limit
):
    monkeypatch.setattr(as_of, "MAX_LITERAL_STEPS", literal_limit)
    steps = [(5, 50), (10, 20), (20, 70), (20, 60)]
    result = step_lookup(
        skewed_spark.range(40),
        make_df(skewed_spark, "id long, value long", steps),
        "id",
        "value",
    )
    expected = [
        (n, max((v for start, v in steps if start <= n), default=None))
        for n in range(40)
    ]
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("crowded_periods", [1000, 8], ids=["by key", "by cell"])
def test_overlap_join_finds_every_overlap_once(spark, crowded_periods):
    rng = random.Random(5)

    def make_period(key):
        start = time("2024-01-01") + datetime.timedelta(hours=rng.randrange(300))
        return key, start, start + datetime.timedelta(hours=rng.choice([1, 1, 2, 9]))

    left = [make_period(key) for key in [1] * 80 + [2] * 10 + [3]] + [
        (1, time("2020-01-01"), OPEN_END_TS)
    ] * 2
    right = [make_period(key) for key in [1] * 60 + [2] * 5] + [
        (1, time("2024-01-12"), OPEN_END_TS)
    ] * 2
    expected = [
        (*a, *match)
        for a in left
        for match in [
            b[1:] for b in right if a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
        ]
        or [(None, None)]
    ]
    joined = overlap_join(
        make_df(spark, "key int, a0 timestamp_ntz, a1 timestamp_ntz", left),
        make_df(spark, "key int, b0 timestamp_ntz, b1 timestamp_ntz", right),
        "key",
        ("a0", "a1"),
        ("b0", "b1"),
        crowded_periods,
    )
    assert to_multiset(joined) == to_multiset(expected)


def test_outlier_start_time_does_not_cause_quadratic_join_on_hot_key(spark):
    def make_hourly_periods(columns, extra_rows):
        hours = [
            time("2020-01-01") + datetime.timedelta(hours=n) for n in range(40_001)
        ]
        rows = [(1, *period) for period in zip(hours, hours[1:])] + extra_rows
        return make_df(
            spark, "key int, {} timestamp_ntz, {} timestamp_ntz".format(*columns), rows
        )

    period_columns = ("a0", "a1"), ("b0", "b1")
    left = make_hourly_periods(period_columns[0], [])
    right = make_hourly_periods(
        period_columns[1], [(1, time("5998-01-01"), OPEN_END_TS)]
    )
    assert candidate_pairs(left, right, "key", *period_columns).count() < 8 * 40_000
    assert (
        overlap_join(left, right, "key", *period_columns).filter("a0 = b0").count()
        == 40_000
    )


def test_overlapping_intervals_resolve_to_highest_priority(any_spark):
    rng, rows = random.Random(7), []
    for key in [1] * 150 + [2] * 8 + [3]:
        start, rank = rng.randrange(-100, 400), rng.choice([None, *range(9)])
        rows.append((key, start, start + rng.choice([1, 2, 5, 70]), rank))

    def explode_intervals(intervals):
        return [
            (key, t, rank)
            for key, start, end, rank in intervals
            for t in range(start, end)
        ]

    sorted_rows = sorted(rows, key=lambda row: -1 if row[3] is None else row[3])
    expected = {
        (key, t): (key, t, rank) for key, t, rank in explode_intervals(sorted_rows)
    }
    df = make_df(any_spark, "key int, start long, end long, rank int", rows)
    result = resolve_overlaps_by_priority(df, "key", ["rank"]).collect()
    assert to_multiset(explode_intervals(result)) == to_multiset(expected.values())
