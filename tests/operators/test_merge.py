import pytest

from domicile.operators.merge import (
    deduplicate_by_key,
    replace_matched,
    update_matched,
    upsert,
)
from tests.support import to_multiset, make_df

SCHEMA = "key int, value string"
UNCHANGED_ROWS = [(3, "d", "kept"), (None, "e", "kept")]


@pytest.fixture
def target(spark):
    return make_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")])


@pytest.fixture
def source(spark):
    df = make_df(spark, SCHEMA, [(1, "x"), (1, "x"), (2, None), (9, "y"), (None, "z")])
    return deduplicate_by_key(df, ["key"])


def test_update_overwrites_with_nulls_and_inserts_nothing(target, source):
    updated = [(1, "x", "updated")] * 2 + [(2, None, "updated")]
    assert to_multiset(
        update_matched(target, source, ["key"], ["value"])
    ) == to_multiset(updated + UNCHANGED_ROWS)


def test_upsert_inserts_missing_keys(target, source):
    changed = [(1, "x", "updated")] * 2 + [(2, None, "updated"), (9, "y", "inserted")]
    assert to_multiset(upsert(target, source, ["key"], ["value"])) == to_multiset(
        changed + UNCHANGED_ROWS
    )


def test_replace_leaves_one_row_per_matched_key(target, source):
    changed = [(1, "x", "updated"), (2, None, "updated"), (9, "y", "inserted")]
    assert to_multiset(replace_matched(target, source, ["key"])) == to_multiset(
        changed + UNCHANGED_ROWS
    )


def test_deduplicating_conflicting_rows_requires_order_columns(spark):
    conflicting_df = make_df(
        spark, "key int, value string, scn int", [(1, "z", 1), (1, "a", 2)]
    )
    assert to_multiset(
        deduplicate_by_key(conflicting_df, ["key"], order=["scn"])
    ) == to_multiset([(1, "a", 2)])
    with pytest.raises(Exception, match="conflicting source rows"):
        deduplicate_by_key(conflicting_df, ["key"]).collect()
