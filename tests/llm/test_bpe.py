import hashlib
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from domicile.llm import bpe, word_cache
from domicile.llm.frames import load
from domicile.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from domicile.llm.word_cache import get_tokenizer_path
from tests.llm.corpora import TRICKY_TEXT, documents, make_edge_case_rows, prose
from tests.support import to_multiset, make_df

PATH = get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    return bpe.ByteBpe(PATH)


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merges = {(1, 1): (1, 3), (1, 2): (0, 4), (3, 4): (2, 5)}
    assert bpe.merge_pairs([1, 1, 1], merges) == [3, 1]
    assert bpe.merge_pairs([1, 1, 2], merges) == [1, 4]
    assert bpe.merge_pairs([2, 1, 1, 1, 2], merges) == [2, 5]
    assert bpe.merge_pairs([], merges) == []


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TRICKY_TEXT, max_size=4))
def test_encoding_matches_reference_tokenizer_and_round_trips(library, own, texts):
    token_ids = own.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        get_reference_token_ids(library, text) for text in texts
    ]
    assert own.decode(token_ids) == texts


def test_cache_eviction_does_not_change_encoding(library, own):
    with mock.patch.object(word_cache, "CACHE_BYTES", 2000):
        for text in map(prose, [1, 2, 1, 3]):
            assert own.encode(pa.array([text])).to_pylist() == [
                get_reference_token_ids(library, text)
            ]


def test_edge_case_rows_and_very_long_word_round_trip(spark, library):
    rows = [*make_edge_case_rows(), (99, "ab" * 50_000), (100, " " * 20_000)]
    result = bpe.decode(bpe.encode(documents(spark, rows), PATH), PATH)
    expected = [
        (row[0], get_reference_token_ids(library, row[1]), row[1] or "") for row in rows
    ]
    assert to_multiset(result.select("doc_id", "token_ids", "decoded")) == to_multiset(
        expected
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = get_reference_token_ids(library, "😀 漢")[1:-1]
    rows = [(0, None), (1, []), (2, [64, None, -1, 10**9, 50256]), (3, truncated_ids)]
    result = bpe.decode(make_df(spark, "n int, token_ids array<int>", rows), PATH)
    expected = ["", "", "a<|endoftext|>", library.decode(truncated_ids)]
    assert [row.decoded for row in result.orderBy("n").collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(get_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query_matches_reference_on_sample_data(spark, sample_dir, library):
    def build_expected_row(row):
        token_ids = get_reference_token_ids(library, row.text)
        texts = ",".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        return (
            row.doc_id,
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = [
        build_expected_row(row)
        for row in load(spark, sample_dir, "documents").collect()
    ]
    assert to_multiset(bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
