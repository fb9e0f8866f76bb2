"""Predict party type from address text for customers whose addresses cannot be classified."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    regexp_replace,
    upper,
    xxhash64,
)

from domicile.functions.address_types import INDIVIDUAL, ORGANIZATION, party_type
from domicile.functions.logic import first_matching_label
from domicile.functions.text import lower_trim, words
from domicile.operators.learning import category_tokens, array_tokens, fit_and_score
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.plans.history.snapshots import latest_versions
from domicile.plans.models.reporting import report_model_metrics
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ADDRESS_LINES, VERSIONS

SCORE_COLUMN = "organization_score"


def build_address_tokens() -> Column:
    """Build feature tokens from address words (digits masked), country and address comparisons."""
    line_tokens = [
        array_tokens(line, words(regexp_replace(line, "[0-9]", "0")))
        for line in ADDRESS_LINES
    ]
    street_country = upper("street_country_code")
    return concat(
        *line_tokens,
        category_tokens("country", street_country),
        category_tokens(
            "mail_to_street",
            lower_trim("street_address_1") == lower_trim("mailing_address_1"),
        ),
        category_tokens("mail_abroad", street_country != upper("mailing_country_code")),
        category_tokens(
            "resident_abroad", street_country != upper("residence_country_code")
        ),
    )


def compute_party_type_scores(versions: DataFrame, folds: int = 2) -> DataFrame:
    """Score how likely each customer is to be an organization, using their latest addresses.

    Customers are hashed into `folds` folds. Each fold is scored by a model trained on the others
    to avoid label leakage.
    """
    examples = latest_versions(versions).select(
        "customer_id",
        party_type().alias("known_type"),
        build_address_tokens().alias("tokens"),
        pmod(xxhash64("customer_id"), lit(folds)).alias("fold"),
    )
    examples = materialize(examples, "party-examples")
    labeled = examples.withColumn("label", col("known_type") == ORGANIZATION).dropna()
    fold_filters = [col("fold") == fold for fold in range(folds)]
    scored = [
        fit_and_score(labeled.filter(~in_fold), examples.filter(in_fold), SCORE_COLUMN)
        for in_fold in fold_filters
    ]
    predicted = first_matching_label(
        {ORGANIZATION: col(SCORE_COLUMN) >= 0.5}, INDIVIDUAL
    )
    return reduce(DataFrame.union, scored).select(
        "customer_id", "known_type", SCORE_COLUMN, predicted.alias("predicted_type")
    )


@releases_intermediates
def score_party_types(
    spark: SparkSession, *, versions: str, output: str, report: str
) -> DataFrame:
    """Write a predicted party type for every customer and report out-of-fold metrics."""
    scored = StoredTable(spark, output).replace(
        compute_party_type_scores(VERSIONS.read(spark, versions))
    )
    report_model_metrics(
        scored, col("known_type") == ORGANIZATION, SCORE_COLUMN, report
    )
    return scored


def party_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being an organization from address features."""
    output = work_folder(spark, "party-types")
    report = work_folder(spark, "model-quality")
    return score_party_types(
        spark, versions=VERSIONS.path(data_dir), output=output, report=report
    )
