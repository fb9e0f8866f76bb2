"""Apply address notices to the versioned customer table as SCD Type 2 updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from domicile.functions.address_types import MAIL_KIND, STREET_KIND
from domicile.functions.logic import first_matching_label, holds
from domicile.functions.times import coalesce_open_end, is_open, time_text
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import materialize, releases_intermediates
from domicile.operators.merge import INSERTED, KEPT
from domicile.operators.timelines import (
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    max_aggregate,
)
from domicile.plans.history.changes import filter_dated_versions
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ADDRESS_FIELDS, NOTICES, VERSION_PERIOD, VERSIONS

APPLIED, CLOSED = "applied", "closed"

# Maps each version column prefix to the kind of notice that updates those columns.
ADDRESS_KIND_BY_PREFIX = {"street": STREET_KIND, "mailing": MAIL_KIND}

# Maps each address field provided by a notice to its column in the notices table.
REPORTED = {
    "address_1": "address_line",
    "postal_code": "postal_code",
    "country_code": "country_code",
}


def get_latest_open_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's latest open version, with its start renamed to `base_start`.

    This is the base version that notices are applied to.
    """
    order_by = VERSIONS.columns_led_by(
        "record_start_ts", "street_address_1", "mailing_address_1"
    )
    order_by = [
        name for name in order_by if name not in ("customer_id", "record_end_ts")
    ]
    latest = last_per_key(
        filter_dated_versions(versions).filter(is_open()), ["customer_id"], order_by
    )
    return latest.withColumnRenamed("record_start_ts", "base_start")


def classify_notices(notices: DataFrame, base_versions: DataFrame) -> DataFrame:
    """Deduplicate notices and add an `outcome`: either applied or the rejection reason."""
    rejection_rules = {
        "no_open_version": isnull("base_start"),
        "unknown_kind": ~holds(
            col("address_kind").isin(*ADDRESS_KIND_BY_PREFIX.values())
        ),
        "no_effective_time": isnull("effective_ts"),
        "superseded": col("effective_ts") <= col("base_start"),
    }
    joined = lookup_join(
        notices, base_versions.select("customer_id", "base_start"), ["customer_id"]
    )
    outcome = first_matching_label(rejection_rules, APPLIED).alias("outcome")
    return joined.select(*notices.columns, outcome).distinct()


def build_new_versions(valid_notices: DataFrame, base_versions: DataFrame) -> DataFrame:
    """Build one version per customer and effective time.

    Each version uses the latest notice of each kind as of that time.
    """

    def get_latest_notice(kind: str) -> Column:
        notice = struct("effective_ts", "notice_id", *REPORTED.values())
        return F.max(when(col("address_kind") == kind, notice)).alias(kind)

    def forward_fill_notices(timeline: Timeline, df: DataFrame) -> DataFrame:
        notices_by_time = timeline.group_ties(df).agg(
            *map(get_latest_notice, ADDRESS_KIND_BY_PREFIX.values())
        )
        with_next_ts = timeline.following(notices_by_time, ["effective_ts"])
        latest_by_prefix = {
            prefix: max_aggregate(kind)
            for prefix, kind in ADDRESS_KIND_BY_PREFIX.items()
        }
        return timeline.join(
            timeline.accumulate(with_next_ts, CUMULATIVE_FRAME, **latest_by_prefix),
            base_versions,
        )

    columns = [
        "customer_id",
        "address_kind",
        "effective_ts",
        "notice_id",
        *REPORTED.values(),
    ]
    states = apply_over_timelines(
        valid_notices.select(*columns),
        ["customer_id"],
        ["effective_ts"],
        forward_fill_notices,
    )
    period_columns = {
        "record_start_ts": col("effective_ts"),
        "record_end_ts": coalesce_open_end("following.effective_ts"),
    }
    return VERSIONS.conform(
        states.withColumns(period_columns | _address("street") | _address("mailing"))
    )


def _address(prefix: str) -> dict[str, Column]:
    """Build a new version's street or mailing columns from the notice struct named by `prefix`.

    Fields that a notice does not provide, such as the city, are retained only if its address line
    matches the base version's.
    """
    has_no_notice = isnull(prefix)
    is_same_line = col(f"{prefix}.address_line") == col(f"{prefix}_address_1")
    columns = {
        name: when(has_no_notice | is_same_line, col(name))
        for name in ADDRESS_FIELDS
        if name.startswith(f"{prefix}_")
    }
    for suffix, notice_field in REPORTED.items():
        name = f"{prefix}_{suffix}"
        columns[name] = when(has_no_notice, col(name)).otherwise(
            col(f"{prefix}.{notice_field}")
        )
    return columns


def merge_notices(
    versions: DataFrame, valid_notices: DataFrame, base_versions: DataFrame
) -> DataFrame:
    """Close each customer's open versions at the earliest notice and insert the new versions.

    Returns all versions with the `action` taken on each.
    """
    first_notices = valid_notices.groupBy("customer_id").agg(
        F.min("effective_ts").alias("closes_at")
    )
    current = lookup_join(
        versions.filter(is_open()), first_notices, ["customer_id"]
    ).withColumns(
        {
            "record_end_ts": coalesce("closes_at", "record_end_ts"),
            "action": first_matching_label({CLOSED: isnotnull("closes_at")}, KEPT),
        }
    )
    historical = versions.filter(~holds(is_open())).withColumn("action", lit(KEPT))
    inserted = build_new_versions(valid_notices, base_versions).withColumn(
        "action", lit(INSERTED)
    )
    return historical.unionByName(current.drop("closes_at")).unionByName(inserted)


@releases_intermediates
def apply_notices(
    spark: SparkSession,
    *,
    notices: str,
    versions: str,
    outcomes: str,
    initial: str | None = None,
) -> DataFrame:
    """Close the open versions of customers who reported an address, and insert the new versions.

    The `outcomes` table records each notice's first outcome, including any rejection reason.
    Reruns are idempotent: once applied, a notice's effective time is no later than the start of
    its customer's open version. Returns the new version table with the `action` taken on each row.
    """
    versions_table = StoredTable(spark, versions, initial)
    outcomes_table = StoredTable(spark, outcomes)
    existing = versions_table.read().select(*VERSIONS.columns)
    incoming = NOTICES.read(spark, notices)
    customer_ids = incoming.select("customer_id").distinct()
    base_versions = materialize(
        get_latest_open_versions(existing).join(customer_ids, "customer_id", "semi"),
        "bases",
    )
    classified = materialize(
        classify_notices(incoming, base_versions), "judged-notices"
    )
    outcomes_table.append(
        classified.join(
            outcomes_table.read(or_empty=classified.schema), "notice_id", "anti"
        )
    )
    valid_notices = classified.filter(col("outcome") == APPLIED)
    return versions_table.replace(
        merge_notices(existing, valid_notices, base_versions), hidden=["action"]
    )


def apply_address_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the address notices and return the updated version table."""
    merged = apply_notices(
        spark,
        notices=NOTICES.path(data_dir),
        versions=work_folder(spark, "versions"),
        outcomes=work_folder(spark, "notice-outcomes"),
        initial=VERSIONS.path(data_dir),
    )
    period_columns = [time_text(name).alias(name) for name in VERSION_PERIOD]
    return merged.select(
        "customer_id",
        *period_columns,
        "street_address_1",
        "mailing_address_1",
        "action",
    )


def address_notice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a dry run, reporting whether each notice would be applied and, if not, why."""
    open_versions = VERSIONS.load(spark, data_dir).filter(is_open())
    base_versions = open_versions.groupBy("customer_id").agg(
        F.max("record_start_ts").alias("base_start")
    )
    return classify_notices(NOTICES.load(spark, data_dir), base_versions)
