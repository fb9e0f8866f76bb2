"""Logistic regression on token features, with evaluation metrics.

Each example has a string array column `tokens` and a boolean `label`. Words, categories and
numeric thresholds are all encoded as tokens, so one small model works for every job, missing
values need no imputation, and identical examples collapse into one weighted row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    isnull,
    lit,
    split,
)

from domicile.functions.logic import ColumnOrName, all_matching_labels, to_column

# Feature hashing keeps the model size fixed without dropping any token.
HASHED_FEATURES = 1 << 16
MAX_ITERATIONS = 30

# L2 penalty, expressed as a number of examples. Tokens seen in fewer keep a weight near zero.
PRIOR_EXAMPLES = 10

SCORE_BINS = 10_000


def category_tokens(name: str, value: ColumnOrName) -> Column:
    """Encode a categorical value as tokens. Null is treated as its own category."""
    return array(concat_ws("=", lit(name), to_column(value).cast("string")))


def array_tokens(name: str, words: Column) -> Column:
    """Encode an array of words without spaces as tokens. A null array yields a single token."""
    prefixed = concat(lit(f"{name}="), array_join(words, f" {name}="))
    return split(coalesce(prefixed, lit(name)), " ")


def threshold_tokens(
    name: str, value: ColumnOrName, thresholds: Sequence[float]
) -> Column:
    """Encode a number as one token per threshold it meets, which allows nonlinear effects."""
    conditions = {
        f"{name}>={threshold}": to_column(value) >= threshold
        for threshold in thresholds
    }
    return all_matching_labels(conditions | {name: isnull(value)})


def fit_and_score(train_df: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
    """Fit on `train_df` and add the positive-class probability to `df` as `output_col`.

    If the training set is empty or has only one class, every row gets the smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_examples):
        return df.withColumn(output_col, lit((num_positives + 1) / (num_examples + 2)))

    weighted = train_df.groupBy("tokens", col("label").cast("double")).count()
    encoder = HashingTF(
        numFeatures=HASHED_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_EXAMPLES / 4 / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    ).fit(encoder.transform(weighted))
    scored = model.transform(encoder.transform(df))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


class EvaluationMetrics(NamedTuple):
    """Binary classification metrics. A metric is None if the rows needed for it are missing."""

    evaluated_rows: int
    positive_share: float | None
    mean_score: float | None
    area_under_roc: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        dtypes = ("long", "double", "double", "double")
        columns = [
            lit(v).cast(dtype).alias(n)
            for n, v, dtype in zip(self._fields, self, dtypes)
        ]
        return spark.range(1, numPartitions=1).select(*columns)


def evaluate(scored: DataFrame, label: Column, score_col: str) -> EvaluationMetrics:
    """Compute metrics from a histogram of `score_col`, skipping rows with a null boolean `label`."""
    bins = (
        scored.filter(label.isNotNull())
        .groupBy(floor(col(score_col) * SCORE_BINS))
        .agg(count_if(label), count_if(~label), F.sum(score_col))
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    num_rows = positives + negatives
    if not num_rows:
        return EvaluationMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return EvaluationMetrics(num_rows, positives / num_rows, score_sum / num_rows, auc)
