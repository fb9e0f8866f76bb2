"""Streaming jobs that process address notices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from domicile.functions.address_types import (
    MAIL_KIND,
    STREET_KIND,
    code_for_kind,
    label_for_code,
)
from domicile.functions.logic import first_matching_label, holds
from domicile.functions.text import json_object
from domicile.functions.times import hours_interval, minutes_interval, whole_seconds
from domicile.operators.extremes import last_per_key
from domicile.operators.joins import lookup_join
from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.files import work_folder
from domicile.sources.stored import MicroBatch, StoredTable
from domicile.sources.tables import NOTICES, REGISTER
from domicile.sources.topics import open_topic, to_records
from domicile.streaming.deliveries import (
    TriggerConfig,
    deduplicate_rows,
    for_each_micro_batch,
    read_stream,
    run,
    upsert_into,
)

BACKDATED_AFTER_HOURS = 168
BURST_GAP_MINUTES = 30

_ADDRESS_KINDS = (STREET_KIND, MAIL_KIND)


def track_current_addresses(
    spark: SparkSession,
    *,
    notices: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each customer's latest street and mailing notice, and quarantine invalid notices.

    Notices are ordered by effective time, so a backdated notice never overwrites a newer one.
    """
    rejection_rules = {
        "no_customer": isnull("customer_id"),
        "no_effective_time": isnull("effective_ts"),
        "unknown_kind": ~holds(col("address_kind").isin(*_ADDRESS_KINDS)),
    }
    checked_df = read_stream(spark, NOTICES, notices, pace).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    key_cols = ["customer_id", "address_kind"]
    address_cols = ["address_line", "postal_code", "country_code"]
    is_withdrawn = isnull("address_line").alias("withdrawn")
    valid_df = checked_df.filter(isnull("reason")).select(
        *key_cols, "notice_id", "effective_ts", *address_cols
    )
    invalid_df = checked_df.filter(isnotnull("reason"))

    def get_latest_notices(df: DataFrame) -> DataFrame:
        latest_df = last_per_key(
            df, key_cols, ["effective_ts", "notice_id", *address_cols]
        )
        return latest_df.select(*valid_df.columns, is_withdrawn)

    def deduplicate_notices(df: DataFrame) -> DataFrame:
        return last_per_key(df, ["notice_id"], invalid_df.drop("notice_id").columns)

    # Bucket by the grouping keys so that each task writes to a single bucket.
    output_table = BucketedTable(spark, output, key_cols, grouped=True)
    quarantine_table = BucketedTable(spark, quarantine, ["notice_id"], grouped=True)
    run(
        spark,
        pace,
        upsert_into(
            output_table,
            key_cols,
            valid_df,
            files.join(checkpoint, "usable"),
            get_latest_notices,
        ),
        upsert_into(
            quarantine_table,
            ["notice_id"],
            invalid_df,
            files.join(checkpoint, "held"),
            deduplicate_notices,
        ),
    )
    return output_table.read(or_empty=get_latest_notices(valid_df).schema)


def stream_current_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream and return each customer's latest reported street and mailing address."""
    return track_current_addresses(
        spark,
        notices=NOTICES.path(data_dir),
        output=work_folder(spark, "reported-addresses"),
        quarantine=work_folder(spark, "unusable-notices"),
        checkpoint=work_folder(spark, "stream"),
    )


def build_notice_messages(notices: DataFrame, parties: DataFrame) -> DataFrame:
    """Add a `status` to each notice, and a JSON `message` where the status is "published".

    `parties` must contain exactly one row per registered `customer_id`.
    """
    joined_df = lookup_join(
        notices, parties.withColumn("registered", lit(True)), ["customer_id"]
    )
    type_code = code_for_kind()
    rejection_rules = {
        "unknown_party": isnull("registered"),
        "unclassified": type_code.isNull(),
        "incomplete": isnull("address_line") | isnull("effective_ts"),
    }
    message = json_object(
        "customer_id",
        type_code.alias("address_type_code"),
        label_for_code(type_code).alias("address_type"),
        col("address_line").alias("Address_Line_1_text"),
        col("effective_ts").alias("address_start_date"),
    )
    status_df = joined_df.select(
        *notices.columns,
        first_matching_label(rejection_rules, "published").alias("status"),
    )
    return status_df.withColumn("message", when(col("status") == "published", message))


def publish_notices(
    spark: SparkSession,
    *,
    notices: str,
    register: str,
    destination: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Publish each valid notice once, even if it is redelivered, and quarantine invalid notices.

    The register is read once at startup. Each micro-batch reads only the register buckets for its
    own customers.
    """
    topic = open_topic(spark, destination, receipts=files.join(checkpoint, "published"))
    quarantine_table = StoredTable(spark, quarantine)
    customer_ids_df = (
        REGISTER.read(spark, register).select("party_entity_number").toDF("customer_id")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        messages_df = build_notice_messages(
            batch_df, parties_table.near(batch_df)
        ).persist()
        try:
            valid_df = messages_df.filter(isnotnull("message"))
            topic.publish(
                to_records(valid_df.select("notice_id", "customer_id", "message")),
                batch,
            )
            quarantine_table.append(
                messages_df.filter(isnull("message")).drop("message"), delivery=batch
            )
        finally:
            messages_df.unpersist()

    deduplicated_df = deduplicate_rows(
        read_stream(spark, NOTICES, notices, pace), ["notice_id"]
    )
    with files.scratch_folder(spark, "register") as temp_dir:
        parties_table = BucketedTable(
            spark, files.join(temp_dir, "parties"), ["customer_id"]
        )
        parties_table.add(customer_ids_df.distinct())
        run(spark, pace, for_each_micro_batch(deduplicated_df, write_batch, checkpoint))


def stream_address_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream and return each notice's published message or quarantine status."""
    destination = work_folder(spark, "notice-topic")
    quarantine = work_folder(spark, "held-notices")
    publish_notices(
        spark,
        notices=NOTICES.path(data_dir),
        register=REGISTER.path(data_dir),
        destination=destination,
        quarantine=quarantine,
        checkpoint=work_folder(spark, "stream"),
    )
    published_df = (
        open_topic(spark, destination).messages().withColumn("status", lit("published"))
    )
    quarantined_df = StoredTable(spark, quarantine).read()
    outcomes_df = published_df.unionByName(quarantined_df, allowMissingColumns=True)
    return outcomes_df.select("notice_id", "customer_id", "status", "message")


def compute_daily_counts(notices: DataFrame) -> DataFrame:
    """Aggregate distinct notices by effective date and address kind, in batch or streaming mode."""
    kind = when(
        col("address_kind").isin(*_ADDRESS_KINDS), col("address_kind")
    ).otherwise("other")
    is_backdated = col("received_ts") > col("effective_ts") + hours_interval(
        BACKDATED_AFTER_HOURS
    )
    required_cols = [
        "notice_id",
        "address_kind",
        "address_line",
        "effective_ts",
        "received_ts",
    ]
    return (
        deduplicate_rows(
            notices.select(*required_cols).filter(isnotnull("effective_ts")),
            ["notice_id"],
        )
        .withColumn("effective_date", col("effective_ts").cast("date"))
        .groupBy("effective_date", kind.alias("address_kind"))
        .agg(
            count("*").alias("notice_count"),
            count_if(isnull("address_line")).alias("withdrawn_count"),
            count_if(is_backdated).alias("backdated_count"),
            F.max("received_ts").alias("last_received_ts"),
        )
    )


def count_notices_daily(
    spark: SparkSession,
    *,
    notices: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert daily notice counts. Backdated notices count toward their effective date."""
    counts_df = compute_daily_counts(read_stream(spark, NOTICES, notices, pace))
    output_table = BucketedTable(spark, output, ["address_kind"])
    run(
        spark,
        pace,
        upsert_into(
            output_table, ["effective_date", "address_kind"], counts_df, checkpoint
        ),
    )
    return output_table.read(or_empty=counts_df.schema)


def stream_daily_notice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream and return notice counts by effective date and address kind."""
    return count_notices_daily(
        spark,
        notices=NOTICES.path(data_dir),
        output=work_folder(spark, "notice-counts"),
        checkpoint=work_folder(spark, "stream"),
    )


def aggregate_notice_slots(notices: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate each customer's distinct notices into tumbling windows (slots) of `gap_minutes`.

    Notices in the same slot always belong to the same burst, so bursts consist of whole slots.
    Unlike session windows, slots are partially aggregated before the shuffle and spread a hot
    key's state across all partitions.
    """
    slot = floor(whole_seconds("received_ts") / (60 * gap_minutes))
    required_cols = ["notice_id", "customer_id", "address_line", "received_ts"]
    return (
        deduplicate_rows(
            notices.select(*required_cols).filter(isnotnull("customer_id")),
            ["notice_id"],
        )
        .groupBy("customer_id", slot.alias("slot"))
        .agg(
            F.min("received_ts").alias("first_ts"),
            F.max(struct("received_ts", "notice_id", "address_line")).alias("last"),
            count("*").alias("notices"),
        )
    )


def merge_slots_into_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize slots into bursts of two or more notices.

    The number of slots per customer is bounded by the time range, regardless of notice volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap = col("first_ts") - lag("last.received_ts").over(customer_window)
    last_notice = F.max("last")
    return (
        slots.withColumn("after_pause", gap > minutes_interval(gap_minutes))
        .withColumn("burst_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "burst_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            last_notice["received_ts"].alias("last_ts"),
            F.sum("notices").alias("notice_count"),
            last_notice["notice_id"].alias("last_notice_id"),
            last_notice["address_line"].alias("last_address_line"),
        )
        .filter("notice_count > 1")
        .drop("burst_no")
    )


def track_notice_bursts(
    spark: SparkSession,
    *,
    notices: str,
    output: str,
    checkpoint: str,
    gap_minutes: int = BURST_GAP_MINUTES,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of each customer's bursts: notices received at most `gap_minutes` apart.

    The table includes bursts that are still open. A late notice may extend a burst or merge two,
    so each micro-batch recomputes its customers' bursts from their slots. Changing `gap_minutes`
    requires a new checkpoint and output.
    """
    slots_df = aggregate_notice_slots(
        read_stream(spark, NOTICES, notices, pace), gap_minutes
    )
    slots_table = BucketedTable(spark, files.join(checkpoint, "slots"), ["customer_id"])
    output_table = BucketedTable(spark, output, ["customer_id"])

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        slots_table.upsert(batch_df, ["customer_id", "slot"], delivery=batch)
        customer_ids_df = batch_df.select("customer_id").distinct()
        affected_slots_df = slots_table.near(customer_ids_df).join(
            customer_ids_df, "customer_id", "semi"
        )
        bursts_df = merge_slots_into_bursts(affected_slots_df, gap_minutes)
        output_table.upsert(
            bursts_df, ["customer_id"], clear=customer_ids_df, delivery=batch
        )

    run(
        spark,
        pace,
        for_each_micro_batch(slots_df, write_batch, files.join(checkpoint, "stream")),
    )
    return output_table.read(
        or_empty=merge_slots_into_bursts(slots_df, gap_minutes).schema
    )


def stream_notice_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream and return each customer's bursts of rapid corrections."""
    return track_notice_bursts(
        spark,
        notices=NOTICES.path(data_dir),
        output=work_folder(spark, "notice-bursts"),
        checkpoint=work_folder(spark, "stream"),
    )
