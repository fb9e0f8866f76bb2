import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domicile.llm import substring_dedup
from domicile.llm.arrays import sizes_to_offsets
from domicile.llm.frames import load
from domicile.llm.multikey_sort import sort_strings
from domicile.llm.queries import repeated_substrings
from domicile.llm.substring_dedup import remove_repeats
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import to_multiset


def brute_force(rows, window):
    """Yield the expected (doc_id, removed_spans, kept_bytes) by counting every sliding window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_hashes = [
        [hash(t[n : n + window]) for n in range(len(t) - window + 1)] for _, t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    for (doc_id, text), doc_hashes in zip(texts, window_hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for start in np.flatnonzero([counts[h] > 1 for h in doc_hashes]):
            duplicate_mask[start : start + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_brute_force(spark, rows, window=200, **options):
    result = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [(row.doc_id, row.removed_spans, bytes(row.kept_bytes)) for row in result]
    assert to_multiset(actual) == to_multiset(list(brute_force(rows, window)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 7])).map(b"".join))
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    offsets = sizes_to_offsets([len(string) for string in strings])
    order, prefix_lengths = sort_strings(b"".join(strings), offsets[:-1], offsets[1:])
    ordered = sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == ordered
    assert list(prefix_lengths[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


def test_minimum_repeat_length_is_200_bytes(spark):
    passage = prose(1, 80).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[-199:]}>",
        passage[-199:],
    ]
    result = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept_text for row in result] == ["<>", "[]", texts[2], texts[3]]


def test_handles_edge_case_rows_overlaps_and_matches_at_document_boundaries(spark):
    full_text = prose(2, 70)
    long_text = prose(26, 60_000)
    texts = [
        full_text,
        full_text[:150],
        full_text[150:300],
        "a" * 200,
        "b" * 201,
        "é" * 5000,
        "xy " * 900,
    ]
    texts += [
        prose(3) + prose(4) + prose(3),
        long_text[125_000:135_000],
        "\0" * 300 + "end",
    ]
    assert_matches_brute_force(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])


@pytest.mark.parametrize("window", [16, 41, 200])
def test_concatenated_random_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    base_text = "".join(random.Random(0).choices("ab", k=60 * window))

    def sample_passage():
        start = rng.randrange(len(base_text))
        return base_text[start : start + rng.randrange(2 * window)]

    texts = ["".join(sample_passage() for _ in range(4)) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, bucket_bytes=20 * window
    )


def test_frequent_passage_is_deduplicated_across_buckets(spark):
    passage = prose(5, 60)[:205]
    texts = [prose(n, 6) + passage[n % 3 :] + prose(-n, 6) for n in range(10, 310)]
    materialize_spy = mock.Mock(wraps=substring_dedup.materialize)
    with mock.patch.object(substring_dedup, "materialize", materialize_spy):
        assert_matches_brute_force(
            spark, list(enumerate([*texts, *[prose(6)] * 150])), bucket_bytes=4000
        )
    assert materialize_spy.call_count >= 3


def test_split_multibyte_character_is_replaced_in_text_but_not_in_bytes(spark):
    passage = prose(7, 60)
    result = remove_repeats(documents(spark, [passage + "é", passage + "è"])).collect()
    assert {(bytes(row.kept_bytes), row.kept_text) for row in result} == {
        (b"\xa9", "�"),
        (b"\xa8", "�"),
    }


def test_repeated_substrings_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), row in zip(brute_force(rows, 200), rows)
        for size in [len(row.text.encode())]
    ]
    assert to_multiset(repeated_substrings(spark, sample_dir)) == to_multiset(expected)
