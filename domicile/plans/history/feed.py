"""Publish address histories as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size

from domicile.functions.address_types import STRICT_RULE, Rule
from domicile.functions.logic import any_column_differs
from domicile.functions.text import json_object, null_if_empty
from domicile.functions.times import OPEN_END_TEXT
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.nesting import nest_in_timeline
from domicile.operators.timelines import COPIES_COLUMN, Timeline, apply_over_timelines
from domicile.plans.history.nested import PAGE_SIZE
from domicile.plans.history.typed import classify_addresses, restrict_party_types
from domicile.sources.csv_files import read_csv
from domicile.sources.files import work_folder
from domicile.sources.tables import ADDRESS_LINES, CUSTOMER_EXTRACT, VERSIONS
from domicile.sources.topics import to_messages, open_topic, to_records

# Maps feed entry columns to the JSON keys that consumers expect.
FEED_ENTRY_FIELDS = {
    "address_type_code": "address_type_code",
    "address_type": "address_type",
    "address_line_1_text": "Address_Line_1_text",
    "change_begin_date": "address_start_date",
    "change_end_date": "address_end_date",
}

VERSION_ENTRY_COLUMNS = [
    "record_start_ts",
    "record_end_ts",
    "street_address_1",
    "mailing_address_1",
]


def build_change_feed(
    extract: DataFrame,
    register: DataFrame,
    rule: Rule = STRICT_RULE,
    page_size: int | None = None,
) -> DataFrame:
    """Build one message per registered customer, listing closed versions that changed a line.

    `extract` is the all-string customer export, so its dates sort lexicographically. A customer's
    first version (not a change) and current version (still open) are excluded. Each entry contains
    the address selected by `rule`, even if a different address line changed.
    """
    cleaned_df = extract.select(
        [null_if_empty(name).alias(name) for name in CUSTOMER_EXTRACT.columns]
    )
    column_mapping = {"party_number": "customer_id"} | FEED_ENTRY_FIELDS
    versions = classify_addresses(cleaned_df, rule).withColumnsRenamed(column_mapping)
    registered_ids_df = register.select(
        col("party_entity_number").alias("customer_id")
    ).distinct()
    is_closed = col("record_end_ts") != OPEN_END_TEXT

    def nest_closed_changes(timeline: Timeline, df: DataFrame) -> DataFrame:
        lagged_df = timeline.join(
            timeline.previous(df, ADDRESS_LINES), registered_ids_df, "semi"
        )
        # Reset the count to 1: among duplicates, only the first differs from its previous row.
        changed_df = lagged_df.filter(
            any_column_differs(ADDRESS_LINES) & is_closed
        ).withColumn(COPIES_COLUMN, lit(1))
        entry_columns = list(FEED_ENTRY_FIELDS.values())
        return nest_in_timeline(
            timeline, changed_df, entry_columns, "address_history", page_size=page_size
        )

    date_columns = ["address_start_date", "address_end_date", "record_end_ts"]
    order = [*date_columns, "customer_type_desc", *ADDRESS_LINES]
    return to_messages(
        apply_over_timelines(versions, ["customer_id"], order, nest_closed_changes)
    )


@releases_intermediates
def publish_change_feed(
    spark: SparkSession,
    *,
    customers: str,
    addresses: str,
    destination: str,
    keyed: bool = True,
    multi_line: bool = True,
    page_size: int | None = None,
    spellings: Sequence[str] = (),
) -> None:
    """Publish each customer's closed address changes from CSV files to a topic or directory.

    Every run publishes the full feed, so rerunning after an interruption covers every customer.
    """
    extract_df = read_csv(spark, customers, multi_line).select(
        *CUSTOMER_EXTRACT.columns
    )
    materialized_df = materialize(
        restrict_party_types(extract_df, spellings), "customer-extract"
    )
    messages_df = build_change_feed(
        materialized_df, read_csv(spark, addresses, multi_line), page_size=page_size
    )
    open_topic(spark, destination).publish(to_records(messages_df, keyed))


def history_pages(versions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each customer's sorted, distinct versions into messages of `page_size` entries."""

    def paginate_versions(timeline: Timeline, df: DataFrame) -> DataFrame:
        deduplicated_df = timeline.distinct(df)
        return nest_in_timeline(
            timeline,
            deduplicated_df,
            VERSION_ENTRY_COLUMNS,
            "address_history",
            page_size=page_size,
        )

    valid_df = versions.select("customer_id", *VERSION_ENTRY_COLUMNS).filter(
        isnotnull("customer_id")
    )
    pages_df = apply_over_timelines(
        valid_df, ["customer_id"], VERSION_ENTRY_COLUMNS, paginate_versions
    )
    return pages_df.select(
        "customer_id",
        "page_no",
        "page_count",
        size("address_history").alias("entry_count"),
        json_object(*pages_df.columns).alias("message"),
    )


@releases_intermediates
def publish_history_pages(
    spark: SparkSession, *, versions: str, destination: str, page_size: int = PAGE_SIZE
) -> None:
    """Publish all address histories, keyed by customer and paginated to fit broker size limits."""
    pages_df = history_pages(VERSIONS.read(spark, versions), page_size)
    open_topic(spark, destination).publish(to_records(pages_df))


def address_history_paged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full history as paginated JSON messages."""
    destination = work_folder(spark, "history-pages")
    publish_history_pages(
        spark, versions=VERSIONS.path(data_dir), destination=destination
    )
    return open_topic(spark, destination).messages()
