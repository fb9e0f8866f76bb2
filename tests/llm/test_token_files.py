import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from domicile.llm.arrays import sizes_to_offsets
from domicile.llm.frames import load
from domicile.llm.patched_blocks import decode_blocks, encode_blocks
from domicile.llm.queries import WORD_TOKENIZER, token_file_index
from domicile.llm.token_files import (
    LibraryEncoder,
    ShardReader,
    read_tokens,
    write_tokens,
)
from domicile.llm.word_cache import get_tokenizer_path
from tests.llm.corpora import TRICKY_TEXT, documents, make_edge_case_rows, prose
from tests.support import to_multiset

PATH = get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(PATH)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(70, 80), max_size=300),
    st.sampled_from([0, 50, 90, 100]),
)
def test_block_encoding_round_trips(values, percentile):
    data, sizes = encode_blocks(np.array(values * 3, np.uint32), percentile)
    assert len(data) == sizes.sum()
    assert (
        list(decode_blocks(data, sizes_to_offsets(sizes)[:-1])[: 3 * len(values)])
        == values * 3
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.tile([1000, 1001, 1002, 1003], 32)
    values[7] = 1000 + (9 << 2) + 3
    data, _ = encode_blocks(values, 90)
    header = (1000).to_bytes(4, "little") + bytes([2, 1])
    exception = bytes([7, 9, 0, 0, 0])
    assert data == header + bytes([0b11_10_01_00] * 32) + exception


@settings(deadline=None, max_examples=300)
@given(text=TRICKY_TEXT)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)]


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(
    spark, at, ids_of
):
    write_tokens(
        documents(spark, make_edge_case_rows()), at("tokens"), PATH, end_id=2**32 - 1
    )
    rows = read_tokens(spark, at("tokens")).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.tokens, "<u4").tolist()) for row in rows]
    assert to_multiset(actual) == to_multiset(
        [(row[0], [*ids_of(row[1]), 2**32 - 1]) for row in make_edge_case_rows()]
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row.doc_id for row in rows[3:]
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]


def test_full_shards_roll_over_and_files_from_failed_tasks_are_ignored(
    spark, at, ids_of
):
    session = spark.newSession()
    text = prose(1, 20_000)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    write_tokens(
        documents(session, [text] * 70), at("tokens"), PATH, 1, shard_tokens=1000
    )
    shards = sorted(Path(at("tokens"), "shards").iterdir())
    shards[0].with_name("00000000-00000-lost.pfor").write_bytes(b"half a file")

    ids = [*ids_of(text), 1]
    starts = read_tokens(spark, at("tokens")).select("doc_id", "start")
    assert len(shards) > 1
    assert to_multiset(starts) == to_multiset([(n, n * len(ids)) for n in range(70)])
    with pa.OSFile(str(shards[0])) as file:
        assert (
            list(ShardReader(file).ids(len(ids) - 5, len(ids) + 300))
            == ids[-5:] + ids[:300]
        )
    with pytest.raises(ValueError, match="whole token shard"):
        ShardReader(pa.BufferReader(shards[0].read_bytes()[:-3]))
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [text]), at("tokens"), PATH, 1)


def test_token_file_index_matches_reference_on_sample_data(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in load(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*ids_of(row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(token_file_index(spark, sample_dir)) == to_multiset(expected)
