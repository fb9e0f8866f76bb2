"""Consistency checks between customers' open versions and the address register."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, lit, trim, upper

from domicile.functions.address_types import is_organization
from domicile.functions.logic import first_matching_label
from domicile.functions.text import normalize_alphanumeric, null_if_empty
from domicile.functions.times import coalesce_open_end, is_open
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join
from domicile.sources.tables import REGISTER, VERSIONS


def get_open_register_rows(register: DataFrame) -> DataFrame:
    """Return the open-ended register rows, keyed by `customer_id`."""
    current = register.filter(is_open(coalesce_open_end("address_end_date")))
    return current.withColumnRenamed("party_entity_number", "customer_id")


def reconcile_offices(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each organization's current street address line with its open register rows.

    Lines are equivalent if they match after alphanumeric normalization.
    """
    organizations = versions.filter(
        isnotnull("customer_id") & is_open() & is_organization()
    )
    offices = last_per_key(
        organizations, ["customer_id"], ["record_start_ts", "street_address_1"]
    )
    street_line = col("street_address_1")
    register_line = col("address_line_1_text")
    register_entries = get_open_register_rows(register).select(
        "customer_id", register_line
    )
    matches = (
        lookup_join(register_entries, offices, ["customer_id"], "inner")
        .groupBy("customer_id")
        .agg(
            count("*").alias("register_rows"),
            bool_or(street_line == register_line).alias("exact"),
            bool_or(
                normalize_alphanumeric(street_line)
                == normalize_alphanumeric(register_line)
            ).alias("equivalent"),
        )
    )
    statuses = {
        "not_registered": col("register_rows") == 0,
        "no_street": street_line.isNull(),
        "exact": col("exact"),
        "equivalent": col("equivalent"),
    }
    status = first_matching_label(statuses, "different").alias("status")
    compared = offices.join(matches, "customer_id", "left").fillna({"register_rows": 0})
    return compared.select("customer_id", street_line, "register_rows", status)


def registered_office_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each organization's street address matches the register."""
    return reconcile_offices(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )


def find_conflicting_countries(versions: DataFrame, register: DataFrame) -> DataFrame:
    """List each country and its source columns for current customers with multiple countries.

    The window runs after aggregation, over one row per customer and country.
    """
    version_roles = ["street", "mailing", "residence"]
    version_codes = versions.filter(is_open()).select(
        "customer_id",
        *[col(f"{role}_country_code").alias(role) for role in version_roles],
    )
    business_codes = get_open_register_rows(register).select(
        "customer_id", lit("business"), "org_country_of_business_code"
    )
    codes = version_codes.unpivot("customer_id", version_roles, "role", "code").union(
        business_codes
    )
    country = null_if_empty(trim(upper("code"))).alias("country_code")
    flags = [
        bool_or(col("role") == r).alias(f"in_{r}") for r in (*version_roles, "business")
    ]
    countries = (
        codes.dropna(subset="customer_id").groupBy("customer_id", country).agg(*flags)
    )

    customer_window = Window.partitionBy("customer_id")
    has_open_version = bool_or(expr("in_street OR in_mailing OR in_residence")).over(
        customer_window
    )
    return (
        countries.withColumn(
            "country_count", count("country_code").over(customer_window).cast("int")
        )
        .withColumn("is_current", has_open_version)
        .filter("is_current AND country_count > 1 AND country_code IS NOT NULL")
        .select("customer_id", "country_code", "country_count", *countries.columns[2:])
    )


def country_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current customers whose street, mailing, residence and business countries disagree."""
    return find_conflicting_countries(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )
