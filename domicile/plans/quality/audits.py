"""Audit the classification rules, register join and version chains that history jobs rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from domicile.functions.address_types import (
    ANY_MAILING_RULE,
    DEFAULT_ORGANIZATION_RULE,
    STRICT_RULE,
)
from domicile.functions.logic import first_matching_label, holds
from domicile.functions.times import is_open
from domicile.operators.timelines import COPIES_COLUMN, Timeline, apply_over_timelines
from domicile.sources.tables import REGISTER, VERSION_PERIOD, VERSIONS

COMPARED_RULES = {
    "strict_code": STRICT_RULE,
    "any_mailing_code": ANY_MAILING_RULE,
    "default_org_code": DEFAULT_ORGANIZATION_RULE,
}


def compare_rules(versions: DataFrame) -> DataFrame:
    """Count rows and customers for each combination of codes assigned by the three rules.

    Counts are computed twice: matching party types case-insensitively, and matching only each
    rule's exact spelling.
    """
    any_case_codes = [rule.code().alias(name) for name, rule in COMPARED_RULES.items()]
    exact_codes = [
        rule.exact().code().alias(name) for name, rule in COMPARED_RULES.items()
    ]
    classifications = array(
        struct(lit("any_case").alias("matching"), *any_case_codes),
        struct(lit("exact").alias("matching"), *exact_codes),
    )
    return (
        versions.select("customer_id", inline(classifications))
        .groupBy("matching", *COMPARED_RULES)
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def address_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classification rules to show where they disagree."""
    return compare_rules(VERSIONS.load(spark, data_dir))


def audit_register_join(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Find join keys whose rows are dropped or fan out when joining versions to the register.

    Rows with a null join key are reported as a single group.
    """
    keys = versions.select(
        col("customer_id").alias("party_key"), lit(True).alias("is_version")
    )
    counts = (
        keys.union(register.select("party_entity_number", lit(False)))
        .groupBy("party_key")
        .agg(
            count_if("is_version").alias("version_rows"),
            count_if(~col("is_version")).alias("address_rows"),
        )
    )
    version_rows = col("version_rows")
    address_rows = col("address_rows")
    findings = {
        "null_key": isnull("party_key"),
        "no_address": address_rows == 0,
        "no_customer": version_rows == 0,
        "multiplied": address_rows > 1,
    }
    joined_rows = when(isnull("party_key"), 0).otherwise(version_rows * address_rows)
    audited = counts.withColumns(
        {"joined_rows": joined_rows, "finding": first_matching_label(findings)}
    )
    return audited.filter(isnotnull("finding"))


def party_address_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped rows and fan-out in the join between customers and the register."""
    return audit_register_join(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )


def audit_version_chains(versions: DataFrame) -> DataFrame:
    """Count duplicate, open and invalid periods, plus gaps and overlaps, for each customer.

    A period is invalid if it has a null bound or ends before it starts. Gaps and overlaps are
    counted between valid periods, so invalid ones sort first to keep the valid ones adjacent.
    """
    start, end = map(col, VERSION_PERIOD)
    previous_end = when(col("previous.usable"), col("previous.record_end_ts"))

    def compute_chain_stats(timeline: Timeline, df: DataFrame) -> DataFrame:
        periods = timeline.group_ties(df).agg(F.sum(COPIES_COLUMN).alias("rows"))
        return (
            timeline.previous(periods, ["usable", "record_end_ts"])
            .groupBy("customer_id")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum(col("rows") - 1).alias("repeated_periods"),
                count_if(is_open()).alias("open_periods"),
                count_if(~col("usable")).alias("bad_periods"),
                count_if(start > previous_end).alias("gap_count"),
                count_if(start < previous_end).alias("overlap_count"),
            )
        )

    keyed = versions.filter(isnotnull("customer_id"))
    periods = keyed.select(
        "customer_id", holds(start <= end).alias("usable"), *VERSION_PERIOD
    )
    counts = apply_over_timelines(
        periods, ["customer_id"], ["usable", *VERSION_PERIOD], compute_chain_stats
    )
    max_issue_count = greatest(
        "repeated_periods", "bad_periods", "gap_count", "overlap_count"
    )
    return counts.withColumn(
        "is_sound", (col("open_periods") <= 1) & (max_issue_count == 0)
    )


def version_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity issues in each customer's version chain."""
    return audit_version_chains(VERSIONS.load(spark, data_dir))
