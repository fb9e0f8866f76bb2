import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domicile.operators.batches import Batches
from tests.support import to_multiset

BATCHES_STRATEGY = st.builds(
    Batches, st.integers(-1, 60), st.integers(1, 12), st.integers(0, 9), st.booleans()
)


def get_batch_bounds(batches):
    return [
        (start, min(start + batches.size, batches.high)) for start in batches.starts
    ]


@pytest.mark.parametrize(
    ("high", "overlapping", "disjoint"),
    [
        (0, [], [(0, 0)]),
        (10, [(0, 10)], [(0, 10)]),
        (11, [(0, 10), (10, 11)], [(0, 10), (11, 11)]),
        (25, [(0, 10), (10, 20), (20, 25)], [(0, 10), (11, 21), (22, 25)]),
    ],
)
def test_assigns_rows_to_batches_by_inclusive_bounds(
    spark, high, overlapping, disjoint
):
    numbers = spark.range(-2, 28, numPartitions=1)
    for overlap, expected in ((True, overlapping), (False, disjoint)):
        batches = Batches(high, 10, overlapping=overlap)
        assignments = [
            (scn, start) for start, end in expected for scn in range(start, end + 1)
        ]
        assert to_multiset(batches.to_frame(spark)) == to_multiset(expected)
        assert to_multiset(batches.assign(numbers, "id")) == to_multiset(assignments)


@settings(deadline=None)
@given(st.integers(-1, 60), st.integers(1, 12), st.integers(0, 9))
def test_disjoint_batches_cover_each_number_once(high, size, low):
    ranges = get_batch_bounds(Batches(high, size, low))
    assert [n for start, end in ranges for n in range(start, end + 1)] == [
        *range(low, high + 1)
    ]


@settings(deadline=None)
@given(BATCHES_STRATEGY, st.integers(-20, 70))
def test_restart_keeps_batches_ending_after_watermark(batches, watermark):
    assert get_batch_bounds(batches.ending_above(watermark)) == [
        b for b in get_batch_bounds(batches) if b[1] > watermark
    ]


@settings(deadline=None)
@given(BATCHES_STRATEGY, st.none() | st.integers(1, 5))
def test_grouping_preserves_batches(batches, count):
    assert [
        b for group in batches.in_groups(count) for b in get_batch_bounds(group)
    ] == get_batch_bounds(batches)


def test_batch_size_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Batches(10, 0)
