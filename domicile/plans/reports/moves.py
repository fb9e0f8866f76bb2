"""Reports on customer moves, derived from address periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    unix_date,
    upper,
    when,
    year,
)

from domicile.functions.logic import any_column_differs
from domicile.functions.text import lower_trim
from domicile.functions.times import open_end_timestamp
from domicile.operators.timelines import Timeline, apply_over_timelines, with_previous
from domicile.plans.history.periods import END, START, parse_period_dates
from domicile.sources.tables import PERIODS

PERCENTILES = (25, 50, 75, 95)


def get_periods_with_address(periods: DataFrame) -> DataFrame:
    """Return periods with a customer ID, valid start and non-empty normalized `address_line`."""
    normalized = parse_period_dates(periods).withColumn(
        "address_line", lower_trim("address1")
    )
    return normalized.filter(
        f"customer_id IS NOT NULL AND {START} IS NOT NULL AND address_line != ''"
    )


def compute_migration_flows(periods: DataFrame) -> DataFrame:
    """Count yearly moves between states, with net moves and the share of the origin's outflow.

    The last two windows run over aggregated flows, with one row per year, origin and destination.
    """
    state_columns = ["country_code", "state_code"]
    normalized_codes = [upper(name).alias(name) for name in state_columns]
    locations = parse_period_dates(periods).select(
        "customer_id", START, *normalized_codes
    )
    flows = (
        with_previous(
            locations.dropna(), ["customer_id"], [START, *state_columns], state_columns
        )
        .filter(any_column_differs(state_columns))
        .groupBy(
            year(START).alias("move_year"),
            col("previous.country_code").alias("from_country"),
            col("previous.state_code").alias("from_state"),
            col("country_code").alias("to_country"),
            col("state_code").alias("to_state"),
        )
        .agg(count("*").alias("move_count"))
    )
    state_pair = array(
        array("from_country", "from_state"), array("to_country", "to_state")
    )
    pair_window = Window.partitionBy("move_year", sort_array(state_pair))
    origin_window = Window.partitionBy("move_year", "from_country", "from_state")
    move_count = col("move_count")
    return flows.withColumns(
        {
            "net_moves": 2 * move_count - F.sum(move_count).over(pair_window),
            "outflow_share": move_count / F.sum(move_count).over(origin_window),
        }
    )


def state_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly customer moves between states."""
    return compute_migration_flows(PERIODS.load(spark, data_dir))


def find_frequent_movers(
    periods: DataFrame, min_moves: int = 3, within_days: int = 365
) -> DataFrame:
    """Find customers who moved on at least `min_moves` days in a window of `within_days` days.

    `peak_date` is the first date on which the rolling count peaks. The window runs over one row
    per customer and day, so the date range bounds its partition size.
    """
    addresses = get_periods_with_address(periods).select(
        "customer_id", START, "address_line"
    )
    lagged = with_previous(
        addresses, ["customer_id"], [START, "address_line"], ["address_line"]
    )
    move_days = (
        lagged.filter(any_column_differs(["address_line"]))
        .select("customer_id", START)
        .distinct()
    )
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date(START))
        .rangeBetween(1 - within_days, Window.currentRow)
    )
    return (
        move_days.withColumn("moves", count("*").over(rolling_window))
        .groupBy("customer_id")
        .agg(
            F.max("moves").alias("peak_moves"),
            min_by(START, struct(-col("moves"), START)).alias("peak_date"),
            count("*").alias("total_moves"),
        )
        .filter(col("peak_moves") >= min_moves)
    )


def frequent_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers who changed address on three or more days within 365 days."""
    return find_frequent_movers(PERIODS.load(spark, data_dir))


def find_repeat_stays(periods: DataFrame) -> DataFrame:
    """Find stays at an address line and postal code where the customer has lived before.

    A customer starts at most one stay per address per day, so the date range bounds the window
    partition size.
    """
    address_key = ["address_line", "pincode"]

    def build_stays(timeline: Timeline, df: DataFrame) -> DataFrame:
        stay_starts = timeline.previous(df, address_key).filter(
            isnull("previous") | any_column_differs(address_key)
        )
        return timeline.following(stay_starts, [START])

    addresses = (
        get_periods_with_address(periods)
        .select("customer_id", START, *address_key)
        .dropna()
    )
    address_window = Window.partitionBy("customer_id", *address_key).orderBy(START)
    return (
        apply_over_timelines(
            addresses, ["customer_id"], [START, *address_key], build_stays
        )
        .select(
            "customer_id",
            *address_key,
            row_number().over(address_window).cast("long").alias("visit_no"),
            lag(f"following.{START}").over(address_window).alias("left_date"),
            col(START).alias("return_date"),
        )
        .filter("visit_no > 1")
        .withColumn("days_away", datediff("return_date", "left_date"))
    )


def returns_to_former_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report moves back to a previous address and how long the customer was away."""
    return find_repeat_stays(PERIODS.load(spark, data_dir))


def compute_tenure_percentiles(periods: DataFrame) -> DataFrame:
    """Compute duration percentiles of distinct closed periods per country.

    Durations are whole days, so their histogram is small and gives exact percentiles.
    """
    is_closed = (col(START) <= col(END)) & (
        col(END) != open_end_timestamp().cast("date")
    )
    histogram = (
        parse_period_dates(periods)
        .filter(is_closed)
        .distinct()
        .groupBy(
            coalesce(upper("country_code"), lit("UNKNOWN")).alias("country_code"),
            (datediff(END, START) + 1).alias("days"),
        )
        .count()
    )
    country_window = Window.partitionBy("country_code")
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("count").over(country_window.orderBy("days")),
            "periods": F.sum("count").over(country_window),
        }
    )
    meets_percentile = {
        p: 100 * col("up_to_here") >= p * col("periods") for p in PERCENTILES
    }
    return cumulative_counts.groupBy("country_code").agg(
        F.sum("count").alias("period_count"),
        F.max("days").alias("max_days"),
        *[
            F.min(when(meets_percentile[p], col("days"))).alias(f"p{p}_days")
            for p in PERCENTILES
        ],
    )


def address_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration percentiles of closed address periods for each country."""
    return compute_tenure_percentiles(PERIODS.load(spark, data_dir))
