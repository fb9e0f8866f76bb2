import random
from itertools import combinations

import pytest

from domicile.operators import similarity
from domicile.operators.lineage import materialize
from domicile.operators.similarity import find_similar_pairs
from tests.support import to_multiset, make_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block_texts", [1000, 3], ids=["one split", "crowded blocks"])
def test_finds_all_pairs_within_edit_distance_two(spark, block_texts):
    rng = random.Random(11)
    texts = {
        "".join(rng.choices("a\u00e9\U0001f3e0", k=rng.randrange(9)))
        for _ in range(300)
    }
    distances = [
        ("here", a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    ]
    rows = [("here", text) for text in texts] + [
        ("there", "aa"),
        (None, "a"),
        ("here", None),
    ] * 2
    lines_df = make_df(spark, "area string, text string", rows)
    pairs_df = find_similar_pairs(lines_df, ["area"], "text", block_texts)
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in distances if pair[3] <= 2
    )


def test_compares_long_texts_without_truncation(spark):
    body = "".join(random.Random(2).choices("abcdef ", k=2000))
    rows = [("here", text) for text in (f"1{body}x", f"2{body}", f"1{body}yyyy")]
    pairs_df = find_similar_pairs(
        make_df(spark, "area string, text string", rows), ["area"], "text"
    )
    assert to_multiset(pairs_df) == to_multiset([("here", f"1{body}x", f"2{body}", 2)])


def brute_force_pairs(texts):
    distances = [(a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)]
    return [pair for pair in distances if pair[2] <= 2]


def limit_stored_rows(monkeypatch, limit):
    """Fail as soon as the join has materialized more than `limit` rows in total."""
    row_counts = []

    def materialize_with_limit(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        assert sum(row_counts) <= limit
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", materialize_with_limit)


def test_dense_area_is_shuffled_once_and_not_rematerialized(spark, monkeypatch):
    # The street lines are synthetic.
    rng = random.Random(5)
    prefixes = {
        f"{rng.randrange(30)} {''.join(rng.choices('aklo', k=3))}" for _ in range(300)
    }
    limit_stored_rows(monkeypatch, 2 * len(prefixes))
    rows = [("here", f"{prefix} trade park") for prefix in prefixes]
    pairs_df = find_similar_pairs(
        make_df(spark, "area string, text string", rows), ["area"], "text"
    )
    assert (
        pairs_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert to_multiset(pairs_df) == to_multiset(
        ("here", f"{a} trade park", f"{b} trade park", distance)
        for a, b, distance in brute_force_pairs(prefixes)
    )


def test_oversized_blocks_yield_each_pair_once(spark):
    rng = random.Random(7)
    texts = {
        "".join(rng.choices("\0\u00e9\U0001f3e0", k=rng.randrange(9)))
        for _ in range(400)
    }
    rows = [(area, text) for area in ("here", "there") for text in texts]
    lines_df = make_df(spark, "area string, text string", rows)
    pairs_df = find_similar_pairs(
        lines_df, ["area"], "text", block_texts=3, task_characters=100
    )
    assert to_multiset(pairs_df) == to_multiset(
        (area, *p) for p in brute_force_pairs(texts) for area in ("here", "there")
    )


def test_small_batch_sizes_yield_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PROBES_AT_ONCE", 17)
    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 5)
    rng = random.Random(3)
    texts = {"".join(rng.choices("ab", k=rng.randrange(13))) for _ in range(400)}
    pairs_df = find_similar_pairs(
        make_df(spark, "text string", zip(texts)), [], "text", block_texts=2
    )
    assert to_multiset(pairs_df) == to_multiset(brute_force_pairs(texts))


@pytest.mark.parametrize(
    "repeats, task_characters",
    [(300, 1 << 22), (1, 100)],
    ids=["in a task", "across tasks"],
)
def test_common_suffix_does_not_multiply_blocks(
    spark, monkeypatch, repeats, task_characters
):
    numbers = [str(number) for number in range(100, 112)]
    suffix = " ring twice" * repeats
    limit_stored_rows(monkeypatch, 20 * len(numbers))
    lines_df = make_df(spark, "text string", [(number + suffix,) for number in numbers])
    pairs_df = find_similar_pairs(
        lines_df, [], "text", block_texts=3, task_characters=task_characters
    )
    assert to_multiset(pairs_df) == to_multiset(
        (a + suffix, b + suffix, distance)
        for a, b, distance in brute_force_pairs(numbers)
    )


def test_returns_no_pairs_without_comparable_texts(spark):
    pairs_df = find_similar_pairs(
        make_df(spark, "area string, line string", [(None, "a")]), ["area"], "line"
    )
    assert pairs_df.columns == ["area", "line_a", "line_b", "distance"]
    assert pairs_df.isEmpty()
