"""Resolve customer numbers that belong to the same party and merge their address histories.

Two customer numbers belong to the same party if

- they are equal after trimming whitespace and restoring leading zeros, or
- they have the same name and have had the same complete address.

A name alone is not enough, because unrelated people share names; nor is an address, because
families and tenants share addresses. Matches are transitive.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    lpad,
    regexp_extract,
    struct,
)

from domicile.functions.logic import all_matching_labels
from domicile.functions.text import (
    normalize_alphanumeric,
    normalize_nfc,
    null_if_empty,
    words,
)
from domicile.operators.extremes import most_frequent
from domicile.operators.graph import connected_groups
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import materialize
from domicile.operators.timelines import (
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    total,
)
from domicile.plans.matching.parsing import with_address_parts
from domicile.plans.matching.places import (
    MAILING_PLACE_COLUMNS,
    PLACE_KEY,
    REGISTER_PLACE_COLUMNS,
    STREET_PLACE_COLUMNS,
    with_partial_place,
)
from domicile.sources.tables import APPLICATIONS, NOTICES, REGISTER, VERSIONS

CUSTOMER_NUMBER_DIGITS = 12


def normalize_customer_number(customer_col: str = "customer_id") -> Column:
    """Return the trimmed, zero-padded customer number, or null if its format is invalid."""
    digits = regexp_extract(
        customer_col, rf"\A\s*([0-9]{{1,{CUSTOMER_NUMBER_DIGITS}}})\s*\z", 1
    )
    return lpad(null_if_empty(digits), CUSTOMER_NUMBER_DIGITS, "0")


def get_all_customer_numbers(
    versions: DataFrame, register: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return the distinct non-null `customer_id` values across all three tables."""
    customer_ids_df = versions.select("customer_id").union(
        register.select("party_entity_number")
    )
    return customer_ids_df.union(notices.select("customer_id")).dropna().distinct()


def known_places(
    versions: DataFrame, register: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return all addresses per customer, including partial ones, with first and last seen times."""
    register = register.withColumnRenamed("party_entity_number", "customer_id")
    address_dfs = [
        with_partial_place(df, address_cols).select(
            "customer_id", *PLACE_KEY, col(start_col).alias("seen")
        )
        for df, address_cols, start_col in (
            (versions, STREET_PLACE_COLUMNS, "record_start_ts"),
            (versions, MAILING_PLACE_COLUMNS, "record_start_ts"),
            (register, REGISTER_PLACE_COLUMNS, "address_start_date"),
            (notices, PLACE_KEY, "effective_ts"),
        )
    ]
    return (
        reduce(DataFrame.union, address_dfs)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", *PLACE_KEY)
        .agg(
            F.min("seen").alias("first_seen_ts"),
            F.max("seen").alias("last_seen_ts"),
            count("*").alias("source_rows"),
        )
    )


def match_customer_numbers(
    customer_ids_df: DataFrame, places_df: DataFrame, notices: DataFrame
) -> DataFrame:
    """Map each customer number that matches another to a `party_id`, the party's lowest number.

    `matched_by` lists the match rules that link the number to the others. Name matching uses the
    most frequent name on each number's notices, ignoring case, punctuation and word order.
    """
    normalized_name = null_if_empty(
        array_join(array_sort(words(normalize_nfc("party_name"))), " ")
    )
    names_df = most_frequent(
        notices.withColumn("name", normalized_name), ["customer_id"], "name"
    )
    name_edges_df = lookup_join(
        places_df.dropna(subset=PLACE_KEY), names_df, ["customer_id"], "inner"
    ).select("customer_id", array(lit("name_and_address"), "name", *PLACE_KEY))
    number_edges_df = customer_ids_df.filter(
        normalize_customer_number().isNotNull()
    ).select("customer_id", array(lit("number"), normalize_customer_number()))
    edges_df = materialize(
        number_edges_df.union(name_edges_df).toDF("node", "hub"), "evidence"
    )
    shared_keys_df = edges_df.groupBy("hub").count().filter("count > 1")
    shared_edges_df = materialize(
        lookup_join(edges_df, shared_keys_df, ["hub"], "semi"), "shared-evidence"
    )

    match_flags = {
        rule: bool_or(col("hub")[0] == rule) for rule in ("number", "name_and_address")
    }
    match_rules_df = shared_edges_df.groupBy("node").agg(
        array_join(all_matching_labels(match_flags), ",").alias("matched_by")
    )
    matches_df = connected_groups(shared_edges_df).join(match_rules_df, "node")
    return matches_df.select(
        col("group_id").alias("party_id"),
        col("group_size").alias("party_numbers"),
        col("node").alias("customer_id"),
        "matched_by",
    )


def merge_address_histories(
    versions: DataFrame, register: DataFrame, notices: DataFrame
) -> DataFrame:
    """Build a single address history for each party with multiple customer numbers.

    Each distinct place is one history entry. Entries are ordered by `entry_no`, and their first
    and last seen times span all the party's numbers. An entry has one row per customer number that
    had the place. A customer number with no address gets one row with a null `entry_no`.
    """
    places_df = materialize(known_places(versions, register, notices), "known-places")
    customer_ids_df = get_all_customer_numbers(versions, register, notices)
    matches_df = materialize(
        match_customer_numbers(customer_ids_df, places_df, notices), "matches"
    )
    party_places_df = materialize(
        lookup_join(places_df, matches_df, ["customer_id"], "inner"), "matched-places"
    )

    def add_entry_numbers(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.accumulate(df, CUMULATIVE_FRAME, entry_no=total(COPIES_COLUMN))

    # Use a struct as the join key so that places with null fields still match.
    party_places_df = party_places_df.withColumn("place", struct(*PLACE_KEY))
    entry_key = ["party_id", "place"]
    timestamp_cols = ["first_seen_ts", "last_seen_ts"]
    entries_df = party_places_df.groupBy(*entry_key).agg(
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"),
    )
    order_cols = ["first_seen_ts", "place"]
    history_df = apply_over_timelines(
        entries_df, ["party_id"], order_cols, add_entry_numbers, like=party_places_df
    )
    no_address_df = matches_df.join(
        party_places_df.select("customer_id").distinct(), "customer_id", "anti"
    )
    merged_df = lookup_join(
        party_places_df.drop(*timestamp_cols), history_df, entry_key
    ).unionByName(no_address_df, allowMissingColumns=True)
    return merged_df.select(
        *matches_df.columns, "entry_no", *PLACE_KEY, *timestamp_cols, "source_rows"
    )


def party_number_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from customer numbers to parties, with the rules that matched."""
    tables = _load_party_tables(spark, data_dir)
    places_df = materialize(known_places(*tables), "known-places")
    return match_customer_numbers(
        get_all_customer_numbers(*tables), places_df, NOTICES.load(spark, data_dir)
    )


def duplicate_party_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the address histories of customer numbers that belong to the same party."""
    return merge_address_histories(*_load_party_tables(spark, data_dir))


def returning_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants with multiple customer numbers, matching by name and street or PO box."""
    applications = APPLICATIONS.load(spark, data_dir).filter(isnotnull("customer_id"))
    raw_addresses_df = applications.select("customer_id", *PLACE_KEY).distinct()
    parsed_df = with_address_parts(
        raw_addresses_df.withColumn("line", normalize_nfc("address_line")), "line"
    )
    house_number = lower("parts.house_number")
    street_name = normalize_alphanumeric("parts.street_name")
    normalized_line = coalesce(
        concat(house_number, lit(" "), street_name), "parts.box_number"
    )
    postal_area_columns = [
        null_if_empty(normalize_alphanumeric(name)) for name in PLACE_KEY[:2]
    ]
    places_df = (
        parsed_df.select("customer_id", *postal_area_columns, normalized_line)
        .toDF("customer_id", *PLACE_KEY)
        .distinct()
    )
    customer_ids_df = applications.select("customer_id").distinct()
    return match_customer_numbers(
        customer_ids_df, materialize(places_df, "applicant-places"), applications
    )


def _load_party_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [table.load(spark, data_dir) for table in (VERSIONS, REGISTER, NOTICES)]
