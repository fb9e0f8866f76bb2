"""Address histories aggregated into one array per customer.

Every transform and job here takes a `page_size`. Set it when an account's history may be too large
for a single row: the same entries are then split into numbered pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull, lit, when

from domicile.functions.address_types import (
    ANY_MAILING_RULE,
    COMMUNICATION,
    TYPED_ADDRESS_COLUMNS,
    Rule,
    typed_address_array,
    is_organization,
    label_for_code,
)
from domicile.functions.logic import any_of
from domicile.functions.times import is_closed, time_text
from domicile.operators.joins import many_to_many_join
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.nesting import nest, nest_in_timeline
from domicile.operators.skew import find_hot_keys
from domicile.operators.timelines import COPIES_COLUMN, Timeline, apply_over_timelines
from domicile.plans.history.changes import typed_address_changes
from domicile.plans.history.typed import classify_addresses, restrict_party_types
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import REGISTER, VERSION_PERIOD, VERSIONS
from domicile.sources.topics import to_messages, open_topic, to_records

ADDRESS_PERIOD_COLUMNS = ["address_start_date", "address_end_date"]
HISTORY_ENTRY_COLUMNS = [*TYPED_ADDRESS_COLUMNS, *ADDRESS_PERIOD_COLUMNS]

PAGE_SIZE = 500


def with_address_period(versions: DataFrame) -> DataFrame:
    """Add address start and end dates, copied from the version's validity period."""
    return versions.withColumns(
        dict(zip(ADDRESS_PERIOD_COLUMNS, map(col, VERSION_PERIOD)))
    )


def closed_histories(
    versions: DataFrame,
    register: DataFrame,
    rule: Rule = ANY_MAILING_RULE,
    page_size: int | None = None,
) -> DataFrame:
    """Collect each registered customer's closed versions into an array of typed addresses.

    Unclassified addresses are included. Each entry is repeated once per register row of the party.
    No other register data is needed, so only the row count is joined.
    """
    entries = with_address_period(
        classify_addresses(versions.filter(is_closed()), rule)
    )
    register_counts = register.groupBy(
        col("party_entity_number").alias("customer_id")
    ).count()

    def collect_history(timeline: Timeline, df: DataFrame) -> DataFrame:
        with_counts = timeline.join(df, register_counts)
        return nest_in_timeline(
            timeline,
            with_counts,
            HISTORY_ENTRY_COLUMNS,
            "address_history",
            times="count",
            page_size=page_size,
        )

    order_by = [
        "address_start_date",
        "address_type_code",
        "address_line_1_text",
        "address_end_date",
    ]
    valid_entries = entries.select("customer_id", *HISTORY_ENTRY_COLUMNS).filter(
        isnotnull("customer_id")
    )
    return apply_over_timelines(
        valid_entries, ["customer_id"], order_by, collect_history
    )


@releases_intermediates
def store_closed_histories(
    spark: SparkSession,
    *,
    versions: str,
    register: str,
    output: str,
    page_size: int | None = None,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the nested history of closed versions for every registered customer."""
    customers = restrict_party_types(VERSIONS.read(spark, versions), spellings)
    histories = closed_histories(
        customers, REGISTER.read(spark, register), page_size=page_size
    )
    return StoredTable(spark, output).replace(histories)


def closed_address_history(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> DataFrame:
    """Return one array of typed addresses per customer, covering all closed versions."""
    return store_closed_histories(
        spark,
        versions=VERSIONS.path(data_dir),
        register=REGISTER.path(data_dir),
        output=work_folder(spark, "closed-histories"),
        page_size=page_size,
    )


def closed_address_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of closed versions, paginated to support accounts of any size."""
    return closed_address_history(spark, data_dir, PAGE_SIZE)


def typed_histories(
    versions: DataFrame, register: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect every version's addresses per customer, with version and register row dates.

    An organization's registered office comes from the register, not the version. Registered
    customers without any typed address get an empty array.

    Non-skewed customers are joined and aggregated with a single shuffle of each table. Only
    customers that are hot keys in either table have their entries split across partitions.
    """
    version_columns = ["customer_type_desc", "street_address_1", "mailing_address_1"]
    offices = register.select(
        "party_entity_number", "address_line_1_text", *ADDRESS_PERIOD_COLUMNS
    )
    join_inputs = [
        versions.select("customer_id", *version_columns, *VERSION_PERIOD),
        offices.toDF("customer_id", "office", *ADDRESS_PERIOD_COLUMNS),
    ]
    time_columns = [*VERSION_PERIOD, *ADDRESS_PERIOD_COLUMNS]
    order_by = [
        time_columns[0],
        "address_type_code",
        "address_line_1_text",
        *time_columns[1:],
    ]
    nest_options = {
        "name": "address_history",
        "times": "listed",
        "page_size": page_size,
    }
    nest_options["fields"] = [*TYPED_ADDRESS_COLUMNS, *time_columns]

    def format_timestamps(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: time_text(name) for name in time_columns if name in df.columns}
        )

    hot_key_filters = [
        hot_keys.is_hot()
        for df in join_inputs
        if (hot_keys := find_hot_keys(df, ["customer_id"]))
    ]
    is_hot_key = any_of([lit(False), *hot_key_filters])
    left, right = (
        format_timestamps(df.filter(~is_hot_key).repartition("customer_id"))
        for df in join_inputs
    )
    entries = _build_typed_entries(left.join(right, "customer_id")).withColumn(
        COPIES_COLUMN, lit(1)
    )
    nested = nest_in_timeline(
        Timeline(["customer_id"], order_by), entries, **nest_options
    )
    if not hot_key_filters:
        return nested
    skewed_inputs = [
        materialize(format_timestamps(df.filter(is_hot_key)), "hot-rows")
        for df in join_inputs
    ]
    entries = _build_typed_entries(many_to_many_join(*skewed_inputs, ["customer_id"]))
    return nested.unionByName(nest(entries, "customer_id", order_by, **nest_options))


def _build_typed_entries(joined: DataFrame) -> DataFrame:
    """Explode joined version and register rows into typed addresses.

    A street entry with a null address line gets `listed` = 0, which excludes it from the array
    without dropping the customer.
    """
    street = when(is_organization(), col("office")).otherwise(col("street_address_1"))
    addresses = inline(typed_address_array(street=street))
    has_line = isnotnull("address_line_1_text")
    return (
        joined.select(
            "customer_id", addresses, *VERSION_PERIOD, *ADDRESS_PERIOD_COLUMNS
        )
        .filter(has_line | (col("address_type_code") != COMMUNICATION))
        .withColumn("listed", has_line.cast("int"))
    )


@releases_intermediates
def store_typed_histories(
    spark: SparkSession,
    *,
    versions: str,
    register: str,
    output: str,
    page_size: int | None = None,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Write each registered customer's home, office and mailing addresses with all their dates."""
    customers = restrict_party_types(spark.read.parquet(versions), spellings)
    histories = typed_histories(customers, spark.read.parquet(register), page_size)
    return StoredTable(spark, output).replace(histories)


def typed_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested home, registered-office and mailing addresses with version and register dates."""
    return store_typed_histories(
        spark,
        versions=VERSIONS.path(data_dir),
        register=REGISTER.path(data_dir),
        output=work_folder(spark, "typed-histories"),
    )


def outgoing_addresses(versions: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect addresses replaced by a different one of the same type, per customer, oldest first."""
    replaced = typed_address_changes(versions.filter(isnotnull("customer_id"))).select(
        "customer_id",
        col("address_type_code").alias("address_typecode"),
        label_for_code("address_type_code").alias("address_type"),
        "previous.*",
    )
    return nest(
        materialize(replaced, "outgoing"),
        "customer_id",
        ["record_start_ts", "address_typecode", "address_line_1_text"],
        ["address_typecode", "address_type", "address_line_1_text"],
        "addresses",
        page_size=page_size,
    )


@releases_intermediates
def store_outgoing_addresses(
    spark: SparkSession,
    *,
    versions: str,
    output: str,
    records: str,
    page_size: int | None = None,
) -> DataFrame:
    """Write each customer's replaced addresses to a table and publish them as JSON records."""
    outgoing = outgoing_addresses(VERSIONS.read(spark, versions), page_size)
    stored = StoredTable(spark, output).replace(outgoing)
    open_topic(spark, records).publish(to_records(to_messages(stored)))
    return stored


def outgoing_addresses_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that each customer has replaced."""
    return store_outgoing_addresses(
        spark,
        versions=VERSIONS.path(data_dir),
        output=work_folder(spark, "outgoing-addresses"),
        records=work_folder(spark, "outgoing-records"),
    )
