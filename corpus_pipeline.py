"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous one. All but the last preserve the input columns.
Edge cases are handled as documented by each operator; empty input yields empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from domicile.llm import bpe
from domicile.llm.frames import apply_preserving_columns, load
from domicile.llm.line_dedup import drop_boilerplate
from domicile.llm.mixing import mix_sources, tempered_weights
from domicile.llm.near_dedup import drop_near_duplicates
from domicile.llm.quality import fit_quality_model
from domicile.llm.queries import BYTE_TOKENIZER
from domicile.llm.word_cache import get_tokenizer_path
from domicile.operators.lineage import intermediates, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. Null and blank texts are dropped."""
    model = fit_quality_model(docs)
    return apply_preserving_columns(docs, lambda df: model.score(df).filter("accepted"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each source's boilerplate lines and update `n_chars`. A null text becomes empty.

    A document is dropped only if it consists entirely of boilerplate.
    """

    def clean(df: DataFrame) -> DataFrame:
        should_keep = (col("n_dropped_lines") == 0) | col("kept_text").rlike(r"\S")
        updates = {
            "text": col("kept_text"),
            "n_chars": length("kept_text").cast("long"),
        }
        return drop_boilerplate(df).filter(should_keep).withColumns(updates)

    return apply_preserving_columns(docs, clean)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their target weights and sort by mix position."""

    def interleave(df: DataFrame) -> DataFrame:
        return (
            mix_sources(df, tempered_weights(df)).filter("in_mix").orderBy("position")
        )

    return apply_preserving_columns(docs, interleave)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text)."""
    encoded_df = bpe.encode(docs, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True)
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": col("decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with intermediates(spark, "corpus") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
