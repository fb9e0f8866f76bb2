"""Predict the escalation probability of new alerts from analysts' past verdicts."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    concat,
    isnotnull,
    max_by,
    min_by,
    struct,
    substring,
    when,
)

from domicile.functions.text import words
from domicile.functions.times import timestamp_literal
from domicile.operators.learning import (
    category_tokens,
    array_tokens,
    fit_and_score,
    threshold_tokens,
)
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.plans.models.reporting import report_model_metrics
from domicile.plans.sync.images import JOIN_KEY
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS

SCORE_COLUMN = "escalation_score"
ESCALATED, DISMISSED = "ESCALATED", "DISMISSED"


def alert_examples(alerts: DataFrame) -> DataFrame:
    """Build one example per alert.

    `raised_ts` and the feature tokens come from its first CDC image, the verdict from its latest.
    """
    input_cols = [
        "changed_ts",
        "scenario_code",
        "original_column_alert",
        JOIN_KEY,
        "narrative",
    ]
    latest_status = max_by("alert_status", "scn")
    alert_summary_df = alerts.groupBy("alert_id").agg(
        min_by(struct(*input_cols), "scn").alias("first"),
        when(latest_status.isin(ESCALATED, DISMISSED), latest_status).alias("verdict"),
    )
    dated_alerts_df = alert_summary_df.select("alert_id", "verdict", "first.*").filter(
        isnotnull("changed_ts")
    )
    return dated_alerts_df.select(
        "alert_id",
        col("changed_ts").alias("raised_ts"),
        "verdict",
        _build_feature_tokens().alias("tokens"),
    )


def _build_feature_tokens() -> Column:
    amount_thresholds = [0, *(2**power for power in range(6, 21))]
    return concat(
        category_tokens("scenario", "scenario_code"),
        threshold_tokens("amount", "original_column_alert", amount_thresholds),
        category_tokens("investigated", isnotnull(JOIN_KEY)),
        category_tokens(
            "night", substring(col("changed_ts").cast("string"), 12, 2) < "06"
        ),
        array_tokens("narrative", array_sort(array_distinct(words("narrative")))),
    )


def compute_escalation_scores(alerts: DataFrame, since: datetime.datetime) -> DataFrame:
    """Train on labeled alerts raised before `since`, and score all alerts raised from then on."""
    examples_df = materialize(alert_examples(alerts), "alert-examples")
    is_new = col("raised_ts") >= timestamp_literal(str(since))
    train_df = (
        examples_df.filter(~is_new)
        .withColumn("label", col("verdict") == ESCALATED)
        .dropna()
    )
    return fit_and_score(train_df, examples_df.filter(is_new), SCORE_COLUMN).drop(
        "tokens"
    )


@releases_intermediates
def score_alerts(
    spark: SparkSession,
    *,
    alerts: str,
    output: str,
    report: str,
    since: datetime.datetime = datetime.datetime(2025, 1, 1),
) -> DataFrame:
    """Write escalation scores for new alerts, and report metrics against the available verdicts."""
    scores_df = compute_escalation_scores(ALERTS.read(spark, alerts), since)
    stored_df = StoredTable(spark, output).replace(scores_df)
    report_model_metrics(stored_df, col("verdict") == ESCALATED, SCORE_COLUMN, report)
    return stored_df


def alert_escalation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the escalation probability of every alert raised from 2025 on."""
    output = work_folder(spark, "alert-scores")
    report = work_folder(spark, "model-quality")
    return score_alerts(
        spark, alerts=ALERTS.path(data_dir), output=output, report=report
    )
