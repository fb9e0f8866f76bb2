"""Predict which customers will move in a given year, to prioritize them for re-verification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    lit,
    make_date,
    when,
)

from domicile.operators.learning import category_tokens, fit_and_score, threshold_tokens
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.plans.history.periods import END, START
from domicile.plans.models.reporting import report_model_metrics
from domicile.plans.reports.moves import get_periods_with_address
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import PERIODS

SCORE_COLUMN = "move_score"


def build_yearly_examples(periods: DataFrame, years: range) -> DataFrame:
    """Build one example per known customer and year, labeled by whether they `moved` that year.

    Feature tokens are computed as of 1 January, using only start and end dates before that day.
    """
    year_start = make_date("year", lit(1), lit(1))
    has_started = col(START) < year_start
    addresses = (
        get_periods_with_address(periods)
        .withColumn("year", explode(lit(list(years))))
        .filter(F.year(START) <= col("year"))
        .groupBy("customer_id", "year", "address_line")
        .agg(
            F.min(START).alias("first_day"),
            F.max(when(has_started, col(START))).alias("last_start"),
            F.max(when(has_started & (col(END) < year_start), col(END))).alias(
                "last_end"
            ),
        )
    )
    age_days = when(col("first_day") < year_start, datediff(year_start, "first_day"))
    histories = addresses.groupBy("customer_id", "year").agg(
        count(age_days).alias("past_addresses"),
        bool_or(age_days.isNull()).alias("moved"),
        F.min(age_days).alias("days_settled"),
        F.max(age_days).alias("days_known"),
        count_if(age_days <= 730).alias("recent_addresses"),
        (F.max("last_end") >= F.max("last_start")).alias("lapsed"),
    )
    return histories.filter("past_addresses > 0").select(
        "customer_id",
        "year",
        "past_addresses",
        "moved",
        _build_history_tokens().alias("tokens"),
    )


def _build_history_tokens() -> Column:
    moves_per_year = (col("past_addresses") - 0.5) / (col("days_known") / 365 + 2)
    return concat(
        threshold_tokens(
            "pace",
            moves_per_year,
            [0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 1.2, 2, 4],
        ),
        threshold_tokens("addresses", "past_addresses", [2, 3, 5]),
        threshold_tokens("recent", "recent_addresses", [1, 2, 3]),
        threshold_tokens("settled", "days_settled", [180, 365, 730, 1460]),
        category_tokens("lapsed", "lapsed"),
    )


def move_scores(periods: DataFrame, year: int, training_years: int = 2) -> DataFrame:
    """Score customers known before `year` with a model trained on the preceding years."""
    years = range(year - training_years, year + 1)
    examples = materialize(build_yearly_examples(periods, years), "move-examples")
    training = examples.filter(col("year") < year).withColumn("label", col("moved"))
    scored = fit_and_score(training, examples.filter(col("year") == year), SCORE_COLUMN)
    return scored.select("customer_id", "past_addresses", "moved", SCORE_COLUMN)


@releases_intermediates
def score_moves(
    spark: SparkSession, *, periods: str, output: str, report: str, year: int = 2024
) -> DataFrame:
    """Write each customer's move probability for `year` and report metrics against actual moves."""
    scored = StoredTable(spark, output).replace(
        move_scores(PERIODS.read(spark, periods), year)
    )
    report_model_metrics(scored, col("moved"), SCORE_COLUMN, report)
    return scored


def move_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a new address in 2024 for each customer known before that year."""
    output = work_folder(spark, "move-scores")
    report = work_folder(spark, "model-quality")
    return score_moves(
        spark, periods=PERIODS.path(data_dir), output=output, report=report
    )
