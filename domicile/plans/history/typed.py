"""Flat tables of typed addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull

from domicile.functions.address_types import (
    DEFAULT_ORGANIZATION_RULE,
    KIND_RULES,
    TYPED_ADDRESS_COLUMNS,
    KindRules,
    Rule,
    typed_address_array,
    code_for_kind,
    match_party_type,
)
from domicile.functions.times import is_closed
from domicile.operators.joins import many_to_many_join
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import NOTICES, REGISTER, VERSION_PERIOD, VERSIONS


def restrict_party_types(versions: DataFrame, spellings: Sequence[str]) -> DataFrame:
    """If `spellings` is given, treat party types without an exact match in it as unknown."""
    return versions.withColumn(
        "customer_type_desc", match_party_type("customer_type_desc", spellings)
    )


def classify_addresses(versions: DataFrame, rule: Rule) -> DataFrame:
    """Add the type code, label and line of the address that `rule` selects for each version."""
    return versions.withColumn("_address", rule.address()).select(
        *versions.columns, "_address.*"
    )


def explode_addresses(versions: DataFrame) -> DataFrame:
    """Return one typed row per street or mailing address of each individual and organization."""
    addresses = versions.select("*", inline(typed_address_array()))
    return addresses.filter(isnotnull("address_line_1_text"))


def join_register(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Inner join versions to register rows on customer ID, ignoring their validity periods.

    Unregistered customers are dropped, and m versions with n register rows produce m * n rows.
    Select the columns you need on both sides first; their names must not collide.
    """
    renamed_register = register.withColumnRenamed("party_entity_number", "customer_id")
    return many_to_many_join(versions, renamed_register, ["customer_id"])


def closed_typed_addresses(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Return the street and mailing addresses of every closed version, once per register row."""
    addresses = explode_addresses(versions.filter(is_closed()))
    return join_register(
        addresses.select("customer_id", *TYPED_ADDRESS_COLUMNS, *VERSION_PERIOD),
        register.select("party_entity_number"),
    )


def store_closed_addresses(
    spark: SparkSession,
    *,
    versions: str,
    register: str,
    output: str,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the typed addresses of all closed versions of registered customers."""
    customers = restrict_party_types(spark.read.parquet(versions), spellings)
    addresses = closed_typed_addresses(customers, spark.read.parquet(register))
    return StoredTable(spark, output).replace(addresses)


def closed_address_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street and mailing addresses of closed versions as separate typed rows."""
    return store_closed_addresses(
        spark,
        versions=VERSIONS.path(data_dir),
        register=REGISTER.path(data_dir),
        output=work_folder(spark, "closed-addresses"),
    )


def join_typed_addresses_to_register(
    versions: DataFrame, register: DataFrame, rule: Rule = DEFAULT_ORGANIZATION_RULE
) -> DataFrame:
    """Join each version's classified address to every register address line for the party."""
    register_lines = register.select(
        "party_entity_number",
        col("address_line_1_text").alias("register_line"),
        col("address_start_date").alias("register_start"),
    )
    classified = classify_addresses(versions, rule).select(
        "customer_id", "record_start_ts", *TYPED_ADDRESS_COLUMNS
    )
    return join_register(classified, register_lines).select(
        "customer_id",
        "record_start_ts",
        "register_line",
        "register_start",
        *TYPED_ADDRESS_COLUMNS,
    )


def derive_address_types(
    spark: SparkSession, *, versions: str, register: str, spellings: Sequence[str] = ()
) -> DataFrame:
    """Read versions and register with their declared schemas, then classify and join addresses."""
    customers = restrict_party_types(VERSIONS.read(spark, versions), spellings)
    return join_typed_addresses_to_register(customers, REGISTER.read(spark, register))


def derived_address_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed address per version and register row.

    Non-individual parties are treated as organizations.
    """
    return derive_address_types(
        spark, versions=VERSIONS.path(data_dir), register=REGISTER.path(data_dir)
    )


def assign_address_type_codes(
    spark: SparkSession,
    *,
    notices: str,
    rules: KindRules = KIND_RULES,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Assign each notice an address type code using (party type, address kind, code) rules."""
    return NOTICES.read(spark, notices).select(
        "notice_id",
        "party_name",
        "party_type",
        "address_kind",
        code_for_kind(match_party_type("party_type", spellings), rules=rules).alias(
            "address_type_code"
        ),
    )


def address_kind_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address type code of every notice."""
    return assign_address_type_codes(spark, notices=NOTICES.path(data_dir))
