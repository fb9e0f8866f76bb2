"""Test that every job runs from the command line and writes plain Parquet."""

from pathlib import Path

import pytest

from domicile import llm
from domicile.cli import main
from domicile.llm.queries import BYTE_TOKENIZER
from domicile.llm.token_files import read_tokens
from domicile.llm.word_cache import get_tokenizer_path
from tests.llm.corpora import documents, prose

TOKENIZER = get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture
def run(spark):
    def run_job(name, **options):
        cli_args = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        main(["job", name, *cli_args, "--show=0"], spark, [llm])

    return run_job


@pytest.fixture
def paths(spark, at):
    """Write six documents with a shared heading, the last two identical, and return job paths."""
    texts = [f"Heading\n{prose(min(n, 4))}" for n in range(6)]
    documents(spark, texts).write.parquet(at("documents"))
    return {"documents": at("documents"), "output": at("output")}


@pytest.mark.parametrize(
    ("job", "options", "condition", "rows"),
    [
        ("remove_repeated_passages", {"min_bytes": 50}, "kept_text = ''", 2),
        ("remove_near_copies", {"similarity": 0.9}, "true", 5),
        ("remove_boilerplate", {}, "n_dropped_lines = 1", 6),
        ("score_quality", {}, "accepted", 6),
        ("fingerprint_documents", {}, "length(fingerprint) = 256", 6),
        ("mix_corpus", {"weights": '{"site": 1}', "block_rows": 4}, "true", 4),
        ("encode_documents", {"tokenizer": TOKENIZER}, "size(token_ids) > 100", 6),
    ],
)
def test_document_jobs(spark, run, paths, job, options, condition, rows):
    run(job, **paths, **options)
    assert spark.read.parquet(paths["output"]).filter(condition).count() == rows


def test_write_token_files_supports_byte_level_tokenizer(spark, run, paths):
    run("write_token_files", **paths, tokenizer=TOKENIZER, end_id=50256)
    assert read_tokens(spark, paths["output"]).count() == 6


def test_filter_urls_loads_rules_from_csv(spark, run, sample_dir, at):
    Path(at("rules.csv")).write_text("verdict,host,path\nblock,org,\n")
    run(
        "filter_urls",
        pages=f"{sample_dir}/pages.parquet",
        rules=at("rules.csv"),
        output=at("out"),
    )
    verdicts_df = (
        spark.read.parquet(at("out"))
        .selectExpr("host LIKE '%.org'", "verdict")
        .distinct()
    )
    assert (
        dict(verdicts_df.collect()) == {True: "block", False: "allow"}
        and verdicts_df.count() == 2
    )


def test_search_embeddings_uses_persisted_index(spark, run, sample_dir, at):
    embeddings_path = f"{sample_dir}/embeddings.parquet"
    run("index_embeddings", embeddings=embeddings_path, index=at("index"))
    run(
        "search_embeddings",
        index=at("index"),
        queries=embeddings_path,
        output=at("out"),
        k=2,
    )
    assert (
        spark.read.parquet(at("out")).count()
        == 2 * spark.read.parquet(embeddings_path).count()
    )
