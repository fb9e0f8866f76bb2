"""Find customers who share a street address, and detect near-duplicate addresses.

A *place* is a normalized address: an uppercase country code, an unmodified postal code, and a
non-empty lowercase address line with normalized whitespace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    upper,
)

from domicile.functions.address_types import is_organization
from domicile.functions.logic import any_column_differs
from domicile.functions.text import squeezed
from domicile.functions.times import is_open
from domicile.operators.graph import connected_groups, nearest_sources
from domicile.operators.lineage import intermediates
from domicile.operators.similarity import find_similar_pairs
from domicile.operators.timelines import with_previous
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources.tables import ALERTS, REGISTER, VERSIONS

PLACE_KEY = ["country_code", "postal_code", "address_line"]

# The country, postal code and address line columns for each address type.
STREET_PLACE_COLUMNS = ("street_country_code", "street_postal_code", "street_address_1")
MAILING_PLACE_COLUMNS = (
    "mailing_country_code",
    "mailing_postal_code",
    "mailing_address_1",
)
REGISTER_PLACE_COLUMNS = ("country_code", "postal_code", "address_line_1_text")


def with_place(
    df: DataFrame, address_cols: tuple[str, str, str] = STREET_PLACE_COLUMNS
) -> DataFrame:
    """Filter to rows with a complete address in `address_cols` and add the `PLACE_KEY` columns."""
    country_col, postal_code_col, _ = address_cols
    return with_partial_place(
        df.filter(isnotnull(country_col) & isnotnull(postal_code_col)), address_cols
    )


def with_partial_place(df: DataFrame, address_cols: tuple[str, str, str]) -> DataFrame:
    """Like `with_place`, but the country and the postal code may be null."""
    country_col, postal_code_col, line_col = address_cols
    place_exprs = (upper(country_col), col(postal_code_col), squeezed(line_col))
    return df.filter(col(line_col).rlike(r"\S")).withColumns(
        dict(zip(PLACE_KEY, place_exprs))
    )


def find_shared_places(versions: DataFrame) -> DataFrame:
    """Return the places where two or more customers have an open version."""
    return (
        with_place(versions.filter(is_open() & isnotnull("customer_id")))
        .groupBy(*PLACE_KEY, "customer_id")
        .agg(bool_or(is_organization()).alias("is_organization"))
        .groupBy(*PLACE_KEY)
        .agg(
            count("*").alias("customer_count"),
            count_if("is_organization").alias("organization_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter("customer_count > 1")
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street addresses shared by multiple current customers."""
    return find_shared_places(VERSIONS.load(spark, data_dir))


def find_joint_moves(versions: DataFrame) -> DataFrame:
    """Find moves by two or more customers with the same date, origin and destination."""
    with_previous_df = with_previous(
        with_place(filter_dated_versions(versions)),
        ["customer_id"],
        ["record_start_ts", *PLACE_KEY],
        PLACE_KEY,
    )
    return (
        with_previous_df.filter(any_column_differs(PLACE_KEY))
        .groupBy(
            col("record_start_ts").cast("date").alias("move_date"),
            *[col(f"previous.{name}").alias(f"from_{name}") for name in PLACE_KEY],
            *[col(name).alias(f"to_{name}") for name in PLACE_KEY],
        )
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter("customer_count > 1")
    )


def household_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves that customers made together, which distinguish households from neighbors."""
    return find_joint_moves(VERSIONS.load(spark, data_dir))


def assign_link_groups(versions: DataFrame) -> DataFrame:
    """Assign each customer to a connected component based on shared current or past places.

    A customer with no links forms a group of one.
    """
    with intermediates(versions.sparkSession, "residences") as materialize_temp:
        components_df = connected_groups(
            materialize_temp(_build_customer_place_edges(versions))
        )
    return (
        _get_distinct_customers(versions)
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def address_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked, directly or transitively, by a street address."""
    return assign_link_groups(VERSIONS.load(spark, data_dir))


def compute_alert_exposure(versions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return customers linked by shared places to one with an escalated alert, with hop counts."""
    escalated_df = _get_distinct_customers(
        alerts.filter(col("alert_status") == "ESCALATED")
    )
    source_nodes_df = escalated_df.join(
        _get_distinct_customers(versions), "customer_id", "semi"
    ).toDF("node")
    with intermediates(versions.sparkSession, "residences") as materialize_temp:
        reachable_df = nearest_sources(
            materialize_temp(_build_customer_place_edges(versions)), source_nodes_df
        )
    return reachable_df.toDF("customer_id", "hops", "nearest_source")


def alert_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-address hops from each customer to the nearest escalated customer."""
    return compute_alert_exposure(
        VERSIONS.load(spark, data_dir), ALERTS.load(spark, data_dir)
    )


def find_near_duplicate_places(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Find all address line pairs at edit distance 1 or 2 within a country and postal code."""
    street_places_df = with_place(versions)
    register_places_df = with_place(register, REGISTER_PLACE_COLUMNS)
    places_df = street_places_df.select(*PLACE_KEY).union(
        register_places_df.select(*PLACE_KEY)
    )
    return find_similar_pairs(
        places_df.withColumnRenamed("address_line", "line"), PLACE_KEY[:2], "line"
    )


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street lines in one postal area that are likely misspellings of the same address."""
    return find_near_duplicate_places(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )


def _get_distinct_customers(df: DataFrame) -> DataFrame:
    return df.select("customer_id").filter(isnotnull("customer_id")).distinct()


def _build_customer_place_edges(versions: DataFrame) -> DataFrame:
    """Return distinct edges from each customer (`node`) to its current and past places (`hub`)."""
    places_df = with_place(versions.filter(isnotnull("customer_id")))
    edges_df = places_df.select(
        col("customer_id").alias("node"), struct(*PLACE_KEY).alias("hub")
    )
    return edges_df.distinct()
