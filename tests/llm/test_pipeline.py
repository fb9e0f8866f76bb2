import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, prose, save

STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def test_pipeline_applies_all_stages(spark, tmp_path):
    rows = [(n, f"Home and contact.\n{prose(n)}", "large") for n in range(80)]
    rows += [(n, prose(n), "small") for n in range(100, 110)]
    rows += [
        (200, prose(100), "large"),
        (201, prose(101) + " Extra.", "small"),
        (202, None, None),
    ]
    # The uppercase rows are synthetic, deliberately corrupted test data.
    rows += [
        (n, prose(n).upper().replace(" ", "!!! "), "small") for n in range(300, 310)
    ]
    result = corpus_pipeline.run(
        spark, save(documents(spark, rows), tmp_path)
    ).collect()

    assert all(
        row.text == prose(row.doc_id) and row.n_chars == len(row.text) for row in result
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
    assert sorted(row.doc_id for row in result if row.source == "small") == list(
        range(100, 110)
    )
    assert 60 <= sum(row.source == "large" for row in result) < 70


@pytest.mark.parametrize("stage", STAGES)
def test_stage_preserves_clean_documents_and_extra_columns_with_edge_case_input(
    spark, stage
):
    extra_columns = [
        "accepted",
        "kept_text",
        "n_shingles",
        "position",
        "in_mix",
        "extra_0",
        "_digest",
    ]
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {name: lit("mine") for name in extra_columns}
    )
    result = stage(spark, docs, "unused")
    rows = result.collect()
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert len(result.columns) == len(docs.columns) or stage is STAGES[-1]
    assert {row[name] for row in rows for name in extra_columns} == {"mine"}
    assert {prose(n) for n in range(21, 26)} <= {row.text for row in rows}


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, save(documents(spark, []), tmp_path)).collect() == []
    )
