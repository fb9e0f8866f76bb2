import pytest

from domicile.llm.fingerprints import (
    fingerprints,
    fingerprint_similarity,
    extract_lz78_phrases,
    with_fingerprints,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import to_multiset, make_df


def test_each_lz78_phrase_is_shortest_unseen_prefix():
    assert list(extract_lz78_phrases("abababaé")) == ["a", "b", "ab", "aba", "é"]
    assert list(extract_lz78_phrases("aaaa")) == ["a", "aa"]
    assert not extract_lz78_phrases("")


def test_similarity_approximates_jaccard_index_of_phrase_sets(spark):
    text = prose(1, 800)
    candidates = [
        text,
        text[:-40],
        text[:3000] + prose(2, 400),
        prose(3, 800),
        "0123456789" * 300,
        "",
    ]
    pairs_df = make_df(
        spark,
        "text string, other string",
        [(text, candidate) for candidate in candidates],
    )
    fingerprints_df = with_fingerprints(pairs_df, {"a": "text", "b": "other"})
    similarities = dict(
        fingerprints_df.select("other", fingerprint_similarity("a", "b")).collect()
    )
    for candidate in candidates:
        phrases_a = extract_lz78_phrases(text).keys()
        phrases_b = extract_lz78_phrases(candidate).keys()
        assert similarities[candidate] == pytest.approx(
            len(phrases_a & phrases_b) / len(phrases_a | phrases_b), abs=0.12
        )
    assert (similarities[text], similarities[""]) == (1, 0)


def test_fingerprint_is_independent_of_other_rows(spark):
    result = with_fingerprints(documents(spark, make_edge_case_rows())).select(
        "doc_id", "fingerprint"
    )
    expected = [
        (row[0], fingerprints([row[1] or ""])[0].as_py())
        for row in make_edge_case_rows()
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_suffix_of_long_text_affects_fingerprint():
    prefix = prose(4, 30_000)
    fingerprint_a, fingerprint_b = fingerprints(
        [prefix + prose(5, 5000), prefix + prose(6, 5000)]
    )
    assert fingerprint_a != fingerprint_b
