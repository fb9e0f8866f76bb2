"""Message sinks: a Kafka topic, or a file-backed substitute."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, decode, encode, length, lit, struct

from domicile.functions.text import json_object
from domicile.operators.lineage import intermediates
from domicile.sources import files
from domicile.sources.stored import MicroBatch, StoredTable

KAFKA_SCHEME = "kafka://"

# The default plus key and header overhead just fits the broker's default limit of 1 MiB.
MAX_MESSAGE_SETTING = "spark.domicile.kafka.maxMessageBytes"
DEFAULT_MAX_MESSAGE_BYTES = 1_000_000
_ENVELOPE_BYTES = 48_576


def to_messages(df: DataFrame) -> DataFrame:
    """Return each row's `customer_id` and a `message` with all its columns serialized as JSON."""
    return df.select("customer_id", json_object(*df.columns).alias("message"))


def to_records(messages: DataFrame, keyed: bool = True) -> DataFrame:
    """Encode `customer_id` as `key` and `message` as `value`, both UTF-8.

    Keying routes a customer's messages to the same topic partition. Other columns are preserved:
    the Kafka sink sends them as headers and the file sink stores them as columns.
    """
    key = encode("customer_id", "UTF-8") if keyed else lit(None).cast("binary")
    encoded_df = messages.withColumns({"key": key, "value": encode("message", "UTF-8")})
    return encoded_df.drop("customer_id", "message")


def from_records(records: DataFrame) -> DataFrame:
    """Decode `key` and `value` into `customer_id` and `message`, reversing `to_records`."""
    return records.select(
        decode("key", "UTF-8").alias("customer_id"),
        *[name for name in records.columns if name not in ("key", "value")],
        decode("value", "UTF-8").alias("message"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic written by the executors through Spark's Kafka connector.

    A fully sent micro-batch gets a commit marker in the `receipts` directory and is never resent.
    A partially sent one is resent, and consumers can deduplicate the records by their headers.
    """

    servers: str
    name: str
    receipts: str | None = None

    def publish(
        self, records: DataFrame, micro_batch: MicroBatch | None = None
    ) -> None:
        """Send `records` with extra columns as headers. Raise before sending if any is too large."""
        spark = records.sparkSession
        marker_path = (
            micro_batch
            and self.receipts
            and files.join(self.receipts, *map(str, micro_batch))
        )
        if marker_path and files.exists(spark, marker_path):
            return
        max_bytes = int(
            spark.conf.get(MAX_MESSAGE_SETTING, str(DEFAULT_MAX_MESSAGE_BYTES))
        )
        with intermediates(spark, "records") as materialize:
            records = materialize(_with_headers(records))
            if (
                oversized := records.filter(length("value") > max_bytes)
                .select("key")
                .first()
            ):
                raise ValueError(
                    f"the message with key {oversized.key} has more than {max_bytes} bytes; "
                    f"pass a page_size, or raise {MAX_MESSAGE_SETTING} if the broker takes more"
                )
            self.send(records, max_bytes)
        if marker_path:
            files.create_text(spark, marker_path, "")

    def send(self, records: DataFrame, max_bytes: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.max.request.size": max_bytes + _ENVELOPE_BYTES,
            "topic": self.name,
        }
        records.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a `StoredTable`, with exactly-once writes."""

    table: StoredTable

    def publish(
        self, records: DataFrame, micro_batch: MicroBatch | None = None
    ) -> None:
        """Append `records` if `micro_batch` is given; otherwise overwrite the table."""
        if micro_batch:
            self.table.append(records, delivery=micro_batch)
        else:
            self.table.replace(records)

    def messages(self) -> DataFrame:
        """Return the decoded messages, as a consumer would receive them."""
        return from_records(self.table.read())


def open_topic(
    spark: SparkSession, destination: str, receipts: str | None = None
) -> KafkaTopic | FolderTopic:
    """Open `kafka://host:port[,host:port]/topic` as a Kafka topic, or any other path as a file sink."""
    if not destination.startswith(KAFKA_SCHEME):
        return FolderTopic(StoredTable(spark, destination))
    servers, _, topic_name = destination.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {destination!r}")
    return KafkaTopic(servers, topic_name, receipts)


def _with_headers(records: DataFrame) -> DataFrame:
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in records.drop("key", "value").columns
    ]
    header_columns = [array(*headers).alias("headers")] if headers else []
    return records.select("key", "value", *header_columns)
