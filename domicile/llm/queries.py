"""Queries that run each corpus operator on a full input table and return a compact report."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from domicile.llm import bpe, token_files, vector_search
from domicile.llm.frames import load
from domicile.llm.line_dedup import drop_boilerplate
from domicile.llm.mixing import mix_sources, tempered_weights
from domicile.llm.near_dedup import near_duplicates
from domicile.llm.quality import fit_quality_model
from domicile.llm.substring_dedup import remove_repeats
from domicile.llm.url_filter import ALLOW, BLOCK, classify_pages
from domicile.llm.word_cache import get_tokenizer_path
from domicile.sources import files

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Static URL filtering rules, as (verdict, host, path).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove all long repeated substrings and report removal statistics for each document."""
    cleaned = remove_repeats(load(spark, data_dir, "documents"), min_bytes)
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        (length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer or get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join("token_ids", ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset and checksum."""
    output_dir = files.work_folder(spark, "tokens")
    docs = load(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, tokenizer or get_tokenizer_path(WORD_TOKENIZER), end_id
    )
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id",
        "start",
        expr("length(tokens) div 4").alias("n_tokens"),
        crc32("tokens").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a fair mixture that downweights the largest sources."""
    docs = load(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(docs)).select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines that occur frequently in its source."""
    cleaned = drop_boilerplate(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "kept_text")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    clustered = near_duplicates(load(spark, data_dir, "documents"), shingle_words)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's link-based scores."""
    rules = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], ["verdict", "host", "path"])
    )
    classified = classify_pages(load(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels from the same corpus."""
    docs = load(spark, data_dir, "documents")
    return (
        fit_quality_model(docs)
        .score(docs)
        .select("doc_id", "quality_score", "accepted")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top-k other embeddings for each one whose id is a multiple of `query_every`."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize_vector("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, k)
