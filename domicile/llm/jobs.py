"""Jobs that read a Parquet table, apply a single operator and write the result."""

from pyspark.sql import DataFrame, SparkSession

from domicile.llm import bpe, token_files, vector_search
from domicile.llm.fingerprints import with_fingerprints
from domicile.llm.line_dedup import drop_boilerplate
from domicile.llm.mixing import mix_sources, tempered_weights
from domicile.llm.near_dedup import drop_near_duplicates
from domicile.llm.quality import fit_quality_model
from domicile.llm.substring_dedup import remove_repeats
from domicile.llm.url_filter import classify_pages
from domicile.operators.lineage import releases_intermediates
from domicile.sources.csv_files import read_csv
from domicile.sources.stored import StoredTable


@releases_intermediates
def remove_repeated_passages(
    spark: SparkSession, *, documents: str, output: str, min_bytes: int = 200
) -> DataFrame:
    """Write the documents with their duplicate spans and their deduplicated text."""
    cleaned_df = remove_repeats(spark.read.parquet(documents), min_bytes)
    return StoredTable(spark, output).replace(cleaned_df.drop("kept_bytes"))


@releases_intermediates
def remove_near_copies(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Write one document from each near-duplicate group."""
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, similarity
    )
    return StoredTable(spark, output).replace(deduplicated_df)


@releases_intermediates
def remove_boilerplate(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    host_column: str = "source",
    max_ratio: float = 0.02,
) -> DataFrame:
    """Write the documents with a `kept_text` column that omits their host's boilerplate lines."""
    cleaned_df = drop_boilerplate(spark.read.parquet(documents), host_column, max_ratio)
    return StoredTable(spark, output).replace(cleaned_df)


def score_quality(spark: SparkSession, *, documents: str, output: str) -> DataFrame:
    """Fit a quality classifier on the documents and write them with its predictions."""
    docs = spark.read.parquet(documents)
    return StoredTable(spark, output).replace(fit_quality_model(docs).score(docs))


@releases_intermediates
def filter_urls(
    spark: SparkSession, *, pages: str, rules: str, output: str, threshold: float = 0.5
) -> DataFrame:
    """Write the pages with their verdicts. `rules` is a CSV with verdict, host and path columns."""
    classified_df = classify_pages(
        spark.read.parquet(pages), read_csv(spark, rules), threshold
    )
    return StoredTable(spark, output).replace(classified_df)


def fingerprint_documents(
    spark: SparkSession, *, documents: str, output: str
) -> DataFrame:
    """Write the ID and phrase fingerprint of each document."""
    fingerprinted_df = with_fingerprints(spark.read.parquet(documents))
    return StoredTable(spark, output).replace(
        fingerprinted_df.select("doc_id", "fingerprint")
    )


@releases_intermediates
def mix_corpus(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    weights: dict[str, float] | None = None,
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Write a mix of the sources in training order. By default, large sources are downweighted."""
    docs = spark.read.parquet(documents)
    mixed_df = mix_sources(docs, weights or tempered_weights(docs), block_rows, seed)
    return StoredTable(spark, output).replace(
        mixed_df.filter("in_mix").orderBy("position")
    )


def encode_documents(
    spark: SparkSession, *, documents: str, output: str, tokenizer: str
) -> DataFrame:
    """Tokenize the documents with byte-level BPE and write them with their token IDs."""
    return StoredTable(spark, output).replace(
        bpe.encode(spark.read.parquet(documents), tokenizer)
    )


def write_token_files(
    spark: SparkSession, *, documents: str, output: str, tokenizer: str, end_id: int
) -> None:
    """Write the corpus to a new directory as a single token ID stream in compressed files."""
    token_files.write_tokens(spark.read.parquet(documents), output, tokenizer, end_id)


@releases_intermediates
def index_embeddings(spark: SparkSession, *, embeddings: str, index: str) -> None:
    """Build and write an M-tree index for a table with `vec_id` and `embedding` columns."""
    StoredTable(spark, index).replace(
        vector_search.build_index(_read_vectors(spark, embeddings))
    )


def search_embeddings(
    spark: SparkSession, *, index: str, queries: str, output: str, k: int = 5
) -> DataFrame:
    """Write each query's top-k inner product matches. `queries` has the indexed table's schema."""
    matches_df = vector_search.search(
        spark.read.parquet(index), _read_vectors(spark, queries), k
    )
    return StoredTable(spark, output).replace(matches_df)


def _read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn(
        "vector", vector_search.quantize_vector("embedding")
    )
