"""Idempotent repair jobs for the version table and the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, upper, when

from domicile.functions.logic import first_matching_label
from domicile.functions.times import open_end_timestamp, time_text
from domicile.operators.extremes import most_frequent
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.timelines import COPIES_COLUMN, Timeline, apply_over_timelines
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import REGISTER, VERSIONS

VERSION_KEY = ["customer_id", "record_start_ts"]

# Non-key columns, in tie-break order for deduplicating versions with the same key.
CONTENT_COLUMNS = [
    name
    for name in VERSIONS.columns_led_by(
        "record_end_ts", "street_address_1", "mailing_address_1"
    )
    if name not in VERSION_KEY
]


def rebuild_version_chains(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by customer and start time, and end each where the next one starts.

    A customer's last version keeps its end if that is after its start, and is open otherwise.
    `old_end` is the original end time and `source_rows` is the number of rows with the same key.
    """

    def deduplicate_and_add_next_start(timeline: Timeline, df: DataFrame) -> DataFrame:
        deduplicated_df = timeline.group_ties(df).agg(
            F.max(struct(*CONTENT_COLUMNS)).alias("content"),
            F.sum(COPIES_COLUMN).alias("source_rows"),
        )
        return timeline.following(deduplicated_df, ["record_start_ts"])

    chained_df = apply_over_timelines(
        filter_dated_versions(versions),
        ["customer_id"],
        ["record_start_ts"],
        deduplicate_and_add_next_start,
    )
    old_end = col("record_end_ts")
    valid_end = when(old_end > col("record_start_ts"), old_end)
    new_end = coalesce("following.record_start_ts", valid_end, open_end_timestamp())
    return (
        chained_df.select("*", "content.*")
        .withColumns({"old_end": old_end, "record_end_ts": new_end})
        .select(*VERSIONS.columns, "old_end", "source_rows")
    )


def find_dropped_versions(versions: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the rows dropped by `rebuild_version_chains`, each with a `reason`.

    Exact duplicates of a retained row are excluded.
    """
    duplicate_keys_df = rebuilt_df.filter("source_rows > 1").withColumn(
        "record_end_ts", col("old_end")
    )
    retained_df = duplicate_keys_df.select(
        *VERSION_KEY, struct(*CONTENT_COLUMNS).alias("survivor")
    )
    reasons = {
        "no_customer": isnull("customer_id"),
        "no_start": isnull("record_start_ts"),
        "displaced": struct(*CONTENT_COLUMNS) != col("survivor"),
    }
    joined_df = lookup_join(
        versions, materialize(retained_df, "survivors"), VERSION_KEY
    )
    labeled_df = joined_df.withColumn("reason", first_matching_label(reasons))
    return labeled_df.filter(isnotnull("reason")).drop("survivor")


@releases_intermediates
def repair_versions(
    spark: SparkSession, *, versions: str, output: str, quarantine: str
) -> DataFrame:
    """Write version chains rebuilt without gaps or overlaps, and quarantine the dropped rows."""
    original_df = VERSIONS.read(spark, versions)
    rebuilt_df = StoredTable(spark, output).replace(
        rebuild_version_chains(original_df), hidden=["old_end", "source_rows"]
    )
    StoredTable(spark, quarantine).replace(
        find_dropped_versions(original_df, rebuilt_df)
    )
    return rebuilt_df


def version_chain_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each customer's versions contiguous and return them with old and new end times."""
    repaired_df = repair_versions(
        spark,
        versions=VERSIONS.path(data_dir),
        output=work_folder(spark, "repaired-versions"),
        quarantine=work_folder(spark, "rejected-versions"),
    )
    return repaired_df.select(
        *VERSION_KEY,
        "street_address_1",
        "mailing_address_1",
        time_text("old_end").alias("old_end"),
        time_text("record_end_ts").alias("new_end"),
        "source_rows",
        (~col("old_end").eqNullSafe(col("record_end_ts"))).alias("repaired"),
    )


def correct_state_names(register: DataFrame) -> DataFrame:
    """Set each row's state name to the most frequent one for its country and state code.

    The original name is kept as `old_state_name`. State codes are not unique across countries.
    Country codes are matched case-insensitively.
    """
    state_key = ["_country", "state_code"]
    normalized_df = register.withColumn("_country", upper("country_code"))
    canonical_names_df = most_frequent(
        normalized_df, state_key, "state_name"
    ).withColumnRenamed("state_name", "usual_name")
    name_columns = {
        "old_state_name": col("state_name"),
        "state_name": coalesce("usual_name", "state_name"),
    }
    corrected_df = lookup_join(
        normalized_df, canonical_names_df, state_key
    ).withColumns(name_columns)
    return corrected_df.select(*register.columns, "old_state_name")


def repair_state_names(spark: SparkSession, *, register: str, output: str) -> DataFrame:
    """Write the register with misspelled and missing state names fixed. Return the changed rows."""
    corrected_df = correct_state_names(REGISTER.read(spark, register))
    stored_df = StoredTable(spark, output).replace(
        corrected_df, hidden=["old_state_name"]
    )
    return stored_df.filter(
        ~col("state_name").eqNullSafe(col("old_state_name"))
    ).select(
        "party_entity_number",
        "address_start_date",
        upper("country_code").alias("country_code"),
        "state_code",
        "old_state_name",
        col("state_name").alias("new_state_name"),
    )


def state_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return register rows whose state name is not the most frequent for their code."""
    output = work_folder(spark, "repaired-register")
    return repair_state_names(spark, register=REGISTER.path(data_dir), output=output)
