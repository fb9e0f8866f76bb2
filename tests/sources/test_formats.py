"""Tests for Parquet reads with an explicit schema, CSV files and Kafka topics."""

from pathlib import Path
from unittest import mock

import pytest

from domicile.sources.csv_files import read_csv, read_lines, write_csv
from domicile.sources.stored import MicroBatch
from domicile.sources.tables import VERSIONS
from domicile.sources.topics import KafkaTopic, open_topic, to_records
from tests.support import to_multiset, make_df


def test_schema_matches_case_insensitively_and_missing_columns_are_null(spark, at):
    source_df = make_df(
        spark, "CUSTOMER_ID string, Mailing_address_1 string, x int", [("1", "m", 0)]
    )
    source_df.write.parquet(at("versions"))
    row = VERSIONS.read(spark, at("versions")).first().asDict()
    assert row == dict.fromkeys(VERSIONS.columns) | {
        "customer_id": "1",
        "mailing_address_1": "m",
    }


def test_csv_round_trip_preserves_strings(spark, at):
    values = [
        "007",
        " x ",
        'say "x"',
        "a,b",
        "b\\",
        "a\nb",
        "a\r\nb",
        "#1",
        "\t",
        "\u0416",
        None,
    ]
    rows = [(value, value) for value in values]
    write_csv(make_df(spark, "one string, two string", rows), at("csv"))
    assert to_multiset(read_csv(spark, at("csv"))) == to_multiset(rows)


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one,two\n1,2\n")
    (tmp_path / "b.csv").write_text("two,one\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    content = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(150)],
        "b.csv": ["x", "x"],
    }
    for name, lines in content.items():
        Path(tmp_path, name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, *line) for name, lines in content.items() for line in enumerate(lines, 1)
    ]
    assert to_multiset(read_lines(session, str(tmp_path))) == to_multiset(expected)


def test_records_are_utf8_encoded_and_keyed_by_default(spark):
    messages_df = make_df(
        spark, "customer_id string, message string", [("1", "\u00e9")]
    )
    assert to_multiset(to_records(messages_df)) == to_multiset([(b"1", b"\xc3\xa9")])
    assert to_multiset(to_records(messages_df, keyed=False)) == to_multiset(
        [(None, b"\xc3\xa9")]
    )


def test_kafka_url_configures_spark_connector(spark):
    # The broker addresses are fake and the writer is mocked, so nothing is sent.
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/addresses")
    assert topic == KafkaTopic("one.invalid:9092,two.invalid:9092", "addresses")
    mock_df = mock.MagicMock()
    topic.send(mock_df, 1_000_000)
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "kafka.acks": "all",
        "topic": "addresses",
    }
    options["kafka.max.request.size"] = 1 << 20
    expected_call = mock.call.write.format("kafka").options(**options).save()
    assert mock_df.mock_calls == expected_call.call_list()
    with pytest.raises(ValueError, match="topic"):
        open_topic(spark, "kafka://one.invalid:9092")


@pytest.fixture
def sent():
    """Capture the records that would be sent to a Kafka broker."""
    captured = []
    with mock.patch.object(
        KafkaTopic, "send", lambda _, df, max_bytes: captured.extend(df.collect())
    ):
        yield captured


def test_publish_skips_completed_micro_batches_and_sets_id_headers(spark, at, sent):
    messages_df = make_df(
        spark, "notice_id long, customer_id string, message string", [(7, "1", "{}")]
    )
    topic = open_topic(
        spark, "kafka://one.invalid:9092/addresses", receipts=at("receipts")
    )
    for batch_id in (0, 0, 1):
        topic.publish(to_records(messages_df), MicroBatch("stream", batch_id))
    assert to_multiset(sent) == to_multiset([(b"1", b"{}", [("notice_id", b"7")])] * 2)


def test_oversized_message_raises_before_any_record_is_sent(spark, sent):
    messages_df = make_df(
        spark, "customer_id string, message string", [("1", ""), ("2", "x" * 2**20)]
    )
    with pytest.raises(ValueError, match="page_size"):
        open_topic(spark, "kafka://one.invalid:9092/addresses").publish(
            to_records(messages_df)
        )
    assert not sent
