"""Intermediate steps of the history jobs, exposed as standalone queries.

Use them to inspect a job's intermediate results when debugging a customer's history. Timestamps
that may contain the open-ended sentinel are returned as strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from domicile.functions.address_types import (
    ANY_MAILING_RULE,
    DEFAULT_ORGANIZATION_RULE,
    KIND_RULES,
    STRICT_RULE,
    TYPED_ADDRESS_COLUMNS,
    Rule,
)
from domicile.functions.logic import any_column_differs
from domicile.functions.times import is_closed, time_text
from domicile.plans.history.changes import (
    flag_outgoing_addresses,
    flag_changed_versions,
)
from domicile.plans.history.feed import build_change_feed
from domicile.plans.history.nested import (
    HISTORY_ENTRY_COLUMNS,
    PAGE_SIZE,
    outgoing_addresses,
    with_address_period,
)
from domicile.plans.history.periods import (
    PERIOD_FIELDS,
    parse_period_dates,
    with_previous_period,
)
from domicile.plans.history.typed import (
    classify_addresses,
    explode_addresses,
    join_register,
)
from domicile.sources.tables import (
    CUSTOMER_EXTRACT,
    NOTICES,
    PERIODS,
    REGISTER,
    VERSION_PERIOD,
    VERSIONS,
)
from domicile.sources.topics import to_messages, to_records


def register_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the register using the schema stored in its Parquet files."""
    return _format_timestamps(spark.read.parquet(REGISTER.path(data_dir)))


def declared_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the versions using their declared schema."""
    return _format_timestamps(VERSIONS.load(spark, data_dir))


def closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that have ended."""
    return VERSIONS.load(spark, data_dir).filter(is_closed())


def versions_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each version to all its party's register rows, prefixing their columns with `addr_`."""
    column_mapping = {name: f"addr_{name}" for name in REGISTER.columns[1:]}
    register = REGISTER.load(spark, data_dir).withColumnsRenamed(column_mapping)
    return _format_timestamps(join_register(VERSIONS.load(spark, data_dir), register))


def strict_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify addresses, using UNKNOWN if the party is neither individual nor organization."""
    return _load_classified_addresses(spark, data_dir, STRICT_RULE)


def any_mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify addresses, falling back to the mailing address for any party type."""
    return _load_classified_addresses(spark, data_dir, ANY_MAILING_RULE)


def default_organization_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify addresses, treating every non-individual party as an organization."""
    return _load_classified_addresses(spark, data_dir, DEFAULT_ORGANIZATION_RULE)


def address_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's address as a single struct column."""
    address = DEFAULT_ORGANIZATION_RULE.address().alias("address")
    return VERSIONS.load(spark, data_dir).select(
        "customer_id", "record_start_ts", address
    )


def history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version as a typed address with start and end dates, before nesting."""
    entries = with_address_period(
        classify_addresses(VERSIONS.load(spark, data_dir), ANY_MAILING_RULE)
    )
    return _format_timestamps(entries.select("customer_id", *HISTORY_ENTRY_COLUMNS))


def typed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every version, open or closed, into separate street and mailing address rows."""
    addresses = explode_addresses(VERSIONS.load(spark, data_dir))
    return _format_timestamps(
        addresses.select("customer_id", *TYPED_ADDRESS_COLUMNS, *VERSION_PERIOD)
    )


def outgoing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct typed address differs from the next one of the same type."""
    return flag_outgoing_addresses(explode_addresses(VERSIONS.load(spark, data_dir)))


def outgoing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replaced addresses as one JSON record per customer and page."""
    return to_messages(outgoing_addresses(VERSIONS.load(spark, data_dir), PAGE_SIZE))


def changed_closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed versions in which an address line changed."""
    flagged = flag_changed_versions(VERSIONS.load(spark, data_dir))
    changed = flagged.filter("address_changed = 1 AND is_closed")
    return changed.drop("address_changed", "address_changed_null_safe", "is_closed")


def change_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change feed's paginated JSON messages from the tables without publishing them."""
    extract = CUSTOMER_EXTRACT.load(spark, data_dir)
    register = REGISTER.load(spark, data_dir)
    return build_change_feed(extract, register, page_size=PAGE_SIZE)


def change_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the change feed messages to the key and value bytes sent to the broker."""
    return to_records(change_feed_messages(spark, data_dir))


def dated_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address periods with their date strings parsed."""
    return parse_period_dates(PERIODS.load(spark, data_dir))


def periods_with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address period with the previous period's columns, prefixed with `prev_`."""
    previous_columns = [
        col(f"previous.{name}").alias(f"prev_{name}") for name in PERIODS.columns[1:]
    ]
    return with_previous_period(PERIODS.load(spark, data_dir)).select(
        *PERIODS.columns, *previous_columns
    )


def period_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag changes from the previous address period, using standard and null-safe comparison."""
    return with_previous_period(PERIODS.load(spark, data_dir)).select(
        *PERIODS.columns,
        any_column_differs(PERIOD_FIELDS).alias("address_changed"),
        any_column_differs(PERIOD_FIELDS, null_safe=True).alias(
            "address_changed_null_safe"
        ),
    )


def kind_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice classification rules with the number of notice rows matching each."""
    rules = spark.createDataFrame(
        KIND_RULES, "party_type string, address_kind string, address_type_code string"
    )
    notices = NOTICES.load(spark, data_dir).withColumn(
        "party_type", upper("party_type")
    )
    counts = notices.groupBy("party_type", "address_kind").agg(
        count("*").alias("notice_rows")
    )
    return rules.join(counts, ["party_type", "address_kind"], "left").fillna(
        {"notice_rows": 0}
    )


def _load_classified_addresses(
    spark: SparkSession, data_dir: str, rule: Rule
) -> DataFrame:
    classified = classify_addresses(VERSIONS.load(spark, data_dir), rule)
    return classified.select(
        "customer_id", "record_start_ts", "customer_type_desc", *TYPED_ADDRESS_COLUMNS
    )


def _format_timestamps(df: DataFrame) -> DataFrame:
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    return df.withColumns({name: time_text(name) for name in timestamp_columns})
