"""Record evaluation metrics for each model run."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, localtimestamp

from domicile.operators.learning import evaluate
from domicile.sources.stored import StoredTable

log = logging.getLogger(__name__)


def report_model_metrics(
    scored: DataFrame, label: Column, score_column: str, report: str
) -> None:
    """Evaluate scores against `label`, log the metrics and append them to the `report` table."""
    spark = scored.sparkSession
    metrics = evaluate(scored, label, score_column)
    log.info("%s: %s", score_column, metrics)
    metrics_df = metrics.to_frame(spark).select(
        lit(score_column).alias("score_name"),
        localtimestamp().alias("evaluated_ts"),
        "*",
    )
    StoredTable(spark, report).append(metrics_df)
