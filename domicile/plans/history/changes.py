"""Change detection between consecutive customer versions.

Every sort order below ends with all the compared columns. Tied rows are therefore
interchangeable, so results are deterministic regardless of input order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack

from domicile.functions.address_types import TYPED_ADDRESS_COLUMNS
from domicile.functions.logic import any_column_differs, first_matching_label, holds
from domicile.functions.text import bounded_edit_distance, standard_form
from domicile.functions.times import is_closed
from domicile.operators.timelines import (
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    total,
    with_previous,
)
from domicile.plans.history.typed import explode_addresses
from domicile.sources.tables import (
    ADDRESS_FIELDS,
    ADDRESS_LINES,
    VERSION_PERIOD,
    VERSIONS,
)

# Maximum edit distance at which two standardized lines are treated as the same address.
MAX_TYPO_EDITS = 2


def filter_dated_versions(versions: DataFrame) -> DataFrame:
    """Keep versions with a non-null customer ID and start timestamp."""
    return versions.filter(isnotnull("customer_id") & isnotnull("record_start_ts"))


def flag_changed_versions(versions: DataFrame) -> DataFrame:
    """Number each customer's versions and flag those that changed an address line.

    `address_changed` ignores changes to or from null; `address_changed_null_safe` includes
    them. Duplicate rows are kept, and only the first occurrence can be flagged.
    """

    def add_previous_and_running_count(timeline: Timeline, df: DataFrame) -> DataFrame:
        lagged_df = timeline.previous(df, ADDRESS_LINES)
        return timeline.unfold(
            timeline.accumulate(
                lagged_df, CUMULATIVE_FRAME, rows_so_far=total(COPIES_COLUMN)
            )
        )

    order = [*VERSION_PERIOD, *ADDRESS_LINES]
    valid_df = versions.select("customer_id", *order).filter(isnotnull("customer_id"))
    return apply_over_timelines(
        valid_df, ["customer_id"], order, add_previous_and_running_count
    ).select(
        "customer_id",
        (col("rows_so_far") - col(COPIES_COLUMN) + col("copy_no")).alias("version_no"),
        "record_start_ts",
        col("previous.street_address_1").alias("prev_street_address_1"),
        col("previous.mailing_address_1").alias("prev_mailing_address_1"),
        any_column_differs(ADDRESS_LINES).cast("int").alias("address_changed"),
        any_column_differs(ADDRESS_LINES, null_safe=True)
        .cast("int")
        .alias("address_changed_null_safe"),
        holds(is_closed()).alias("is_closed"),
    )


def version_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its version number, previous address lines and change flags."""
    return flag_changed_versions(VERSIONS.load(spark, data_dir))


def typed_address_changes(versions: DataFrame) -> DataFrame:
    """Return addresses whose line differs from the customer's `previous` address of that type."""
    keys = ["customer_id", "address_type_code"]
    order = ["record_start_ts", "address_line_1_text"]
    lagged_df = with_previous(explode_addresses(versions), keys, order, order)
    return lagged_df.filter(any_column_differs(["address_line_1_text"]))


def flag_outgoing_addresses(addresses: DataFrame) -> DataFrame:
    """Deduplicate addresses and flag those that differ from the customer's next of the same type.

    `is_outgoing` is null for the latest address of each type, which has no successor yet.
    """
    line_column = "address_line_1_text"

    def add_next_line(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.following(timeline.distinct(df), [line_column])

    columns = ["customer_id", "record_start_ts", *TYPED_ADDRESS_COLUMNS]
    keys = ["customer_id", "address_type_code"]
    order = ["record_start_ts", line_column]
    return apply_over_timelines(
        addresses.select(*columns), keys, order, add_next_line
    ).select(
        *columns,
        (col(f"following.{line_column}") != col(line_column)).alias("is_outgoing"),
    )


def field_changes(versions: DataFrame) -> DataFrame:
    """Return one row per address field that a version set, cleared or changed."""
    order = [*VERSION_PERIOD, *ADDRESS_FIELDS]
    lagged_df = with_previous(
        filter_dated_versions(versions), ["customer_id"], order, ADDRESS_FIELDS
    )
    stack_args = [
        value
        for name in ADDRESS_FIELDS
        for value in (lit(name), col(f"previous.{name}"), col(name))
    ]
    unpivoted_fields = stack(lit(len(ADDRESS_FIELDS)), *stack_args)
    change_kind = first_matching_label(
        {"set": isnull("old_value"), "cleared": isnull("new_value")}, "changed"
    )
    return (
        lagged_df.filter(any_column_differs(ADDRESS_FIELDS, null_safe=True))
        .select(
            "customer_id",
            col("record_start_ts").alias("changed_ts"),
            unpivoted_fields.alias("column_name", "old_value", "new_value"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .withColumn("change_kind", change_kind)
    )


def address_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of addresses, with old and new values."""
    return field_changes(VERSIONS.load(spark, data_dir))


def street_changes(versions: DataFrame) -> DataFrame:
    """Return each street line change as (`customer_id`, `changed_ts`, `old_line`, `new_line`)."""
    lines_df = filter_dated_versions(versions).select(
        "customer_id",
        col("record_start_ts").alias("changed_ts"),
        col("street_address_1").alias("new_line"),
    )
    order = ["changed_ts", "new_line"]
    lagged_df = with_previous(lines_df.dropna(), ["customer_id"], order, ["new_line"])
    return lagged_df.filter(any_column_differs(["new_line"])).select(
        "customer_id",
        "changed_ts",
        col("previous.new_line").alias("old_line"),
        "new_line",
    )


def classify_street_changes(versions: DataFrame) -> DataFrame:
    """Classify street changes as cosmetic, blank, typo or move by comparing standardized lines."""
    old = col("old_standard")
    new = col("new_standard")
    verdict_conditions = {
        "cosmetic": old == new,
        "blank": (old == "") | (new == ""),
        "typo": bounded_edit_distance(old, new, MAX_TYPO_EDITS).isNotNull(),
    }
    standardized_columns = {
        "old_standard": standard_form("old_line"),
        "new_standard": standard_form("new_line"),
    }
    changes_df = street_changes(versions).withColumns(standardized_columns)
    return changes_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, "move")
    ).drop("old_standard")


def cosmetic_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street changes, classified to distinguish real moves from reformatting and typos."""
    return classify_street_changes(VERSIONS.load(spark, data_dir))
