"""Contract tests for all operators: edge-case rows, empty tables and passthrough columns."""

import pytest
from pyspark.sql.functions import col, concat, create_map, lit, unhex

from domicile.llm import bpe, queries
from domicile.llm.fingerprints import with_fingerprints
from domicile.llm.line_dedup import drop_boilerplate
from domicile.llm.mixing import mix_sources, tempered_weights
from domicile.llm.near_dedup import near_duplicates
from domicile.llm.quality import fit_quality_model
from domicile.llm.substring_dedup import remove_repeats
from domicile.llm.url_filter import classify_pages
from domicile.llm.word_cache import get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, save
from tests.support import to_multiset, make_df

# Names that operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    """count node label line piece start key cell rules kind _computed _digest _doc
    _data _site _lines _pool _rank _known _salt""".split()
)


def judge(pages):
    schema = "verdict string, host string, path string"
    return classify_pages(
        pages, make_df(pages.sparkSession, schema, [("block", "a.test", "/")])
    )


OPERATORS = {
    "kept_bytes": remove_repeats,
    "token_ids": lambda docs: bpe.encode(
        docs, get_tokenizer_path(queries.BYTE_TOKENIZER)
    ),
    "component_id": near_duplicates,
    "slot": lambda docs: mix_sources(docs, tempered_weights(docs)),
    "kept_text": drop_boilerplate,
    "verdict": judge,
    "quality_score": lambda docs: fit_quality_model(docs).score(docs),
    "fingerprint": with_fingerprints,
}


@pytest.mark.parametrize("result_column", OPERATORS)
def test_operator_preserves_input_rows_and_columns(skewed_spark, result_column):
    extra_columns = {name: lit(name) for name in INTERNAL_COLUMN_NAMES} | {
        "url": concat(lit("http://"), "source"),
        "html": col("text"),
        "meta.data": create_map(lit("k"), col("doc_id")),
    }
    docs = documents(
        skewed_spark, [*make_edge_case_rows(), *[(30, "a hot row")] * 20]
    ).withColumns(extra_columns)
    result = OPERATORS[result_column](
        docs.withColumn(result_column.upper(), lit("stale"))
    )
    table = result.toArrow()
    assert to_multiset(table.select(docs.columns)) == to_multiset(docs)
    assert [name.lower() for name in table.column_names].count(result_column) == 1
    assert "stale" not in table[result_column].to_pylist()


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    encoded = bpe.encode(
        docs, get_tokenizer_path(queries.BYTE_TOKENIZER), with_decoded=True
    )
    assert encoded.select("decoded").first() == ("a�b",)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    save(make_df(spark, "page_id long, url string, html string", []), data_dir, "pages")
    save(
        make_df(spark, "vec_id long, embedding array<float>", []),
        data_dir,
        "embeddings",
    )
    return save(documents(spark, []), data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.bpe_round_trip,
        queries.near_duplicate_groups,
        queries.token_file_index,
        queries.source_mix,
        queries.texts_without_boilerplate,
        queries.url_verdicts,
        queries.quality_scores,
        queries.nearest_embeddings,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
