import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from domicile.llm import near_dedup
from domicile.llm.near_dedup import drop_near_duplicates, near_duplicates
from domicile.llm.queries import near_duplicate_groups
from domicile.llm.shingles import (
    ShingleSets,
    JaccardThreshold,
    odd_sketches,
    pairwise_hamming_distances,
)
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_rows,
    prose,
    save,
)
from tests.support import to_multiset


def brute_force(texts, width):
    """Return the expected (doc_id, n_shingles, component_id, kept) rows by pairwise comparison."""
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def assert_matches_brute_force(spark, texts, width):
    result = near_duplicates(documents(spark, texts), width)
    expected = brute_force(texts, width)
    assert to_multiset(
        result.select("doc_id", "n_shingles", "component_id", "kept")
    ) == to_multiset(expected)
    return expected


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    chain = [make_numbered_words(10 * n, 90 + 10 * n) for n in range(12)]
    below_threshold = [
        make_numbered_words(0, 89, "v"),
        make_numbered_words(10, 99, "v"),
    ]
    groups = [
        row[2]
        for row in assert_matches_brute_force(spark, [*chain, *below_threshold], 1)
    ]
    assert groups == [0] * 12 + [12, 13]


def test_handles_case_whitespace_and_short_texts(spark):
    texts = ["A b  C", "a\tB\nc ", "a b", "É", "é", "", " ", "x y", "x y", prose(1)]
    groups = [
        row[2]
        for row in assert_matches_brute_force(
            spark, [*texts, mutate_text(prose(1), 1, 0)], 5
        )
    ]
    assert groups == [0, 0, 2, 3, 4, 5, 6, 7, 8, 9, 9]


def test_finds_all_near_threshold_matches_across_tiles(skewed_spark):
    base = prose(2)
    variants = [mutate_text(base, 3 + n % 7, n) for n in range(150)]
    texts = [
        *variants,
        base,
        *[mutate_text(text, 1, 0) for text in variants[5::7]],
        *[prose(3)] * 80,
    ]
    with mock.patch.object(
        near_dedup, "TILE_SHINGLES", 16 * near_dedup.MIN_NODE_WEIGHT
    ):
        expected = assert_matches_brute_force(skewed_spark, texts, 2)
    assert 20 < sum(row[3] for row in expected) < 100


@pytest.mark.parametrize(("shift", "passing"), [(10, 300), (40, 0)])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(
    shift, passing
):
    threshold = JaccardThreshold(Fraction(4, 5))
    texts = [
        make_numbered_words(start, start + 90, f"p{pair}x")
        for pair in range(300)
        for start in (0, shift)
    ]
    sketches = odd_sketches(ShingleSets.of(pa.array(texts), 1).samples())
    distances = pairwise_hamming_distances(
        np.frombuffer(b"".join(sketches), np.uint64).reshape(600, -1)
    )
    assert sum(distances.diagonal(1)[::2] <= threshold.sketch_limit) == passing


def test_keeps_exactly_one_row_per_group(spark):
    text = prose(4)
    variant = mutate_text(prose(4), 1, 0)
    rows = [
        (3, text),
        (3, text),
        (3, variant),
        (None, text),
        (None, prose(5)),
        (None, prose(5)),
    ]
    docs = documents(spark, [*rows, (7, ""), (7, ""), (8, ""), (9, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(3,), (None,), (7,), (8,), (9,)]
    )


def test_near_duplicate_groups_matches_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        save(documents(spark, make_edge_case_rows()[:-1]), tmp_path),
    ):
        assert_agrees_with_sql(spark, near_duplicate_groups, data_dir)
