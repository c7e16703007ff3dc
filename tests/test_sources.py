"""Tests for topics, payment files, record parsing and external tables."""

import gzip
from datetime import UTC, datetime

import pytest

from paysieve import KafkaTopic, open_topic
from paysieve.jobs.ingest import publish_files
from paysieve.operators.parsing import parse_messages
from paysieve.sources.external import read_external
from paysieve.sources.payment_files import read_payment_files
from paysieve.sources.tables import OPS_BATCH, TX_MESSAGES
from paysieve.sources.topic import from_kafka_records, to_kafka_records
from tests.builders import create_dataframe, build_message_rows
from tests.comparison import assert_same_rows

# This local time falls in a daylight saving gap in the session time zone.
DST_GAP_TIME = datetime(2023, 10, 1, 2, 30)


def test_parse_messages_classifies_malformed_payloads(spark):
    # The malformed messages are synthetic test data.
    expected_faults = {
        "1;?;2023-10-01T02:30:00Z;135;Ann;133;Bob\r\n": None,
        "1;x;bad": "bad_field_count",
        "1;?;2023-10-01T02:30:00Z;135;A;nn;133;Bob": "bad_field_count",
        None: "bad_field_count",
        "1;?;2023-02-29T02:30:00Z;;Ann;133;Bob": "bad_timestamp",
        "1;?;2023-10-01T02:30:00Z;;Ann;133;Bob": "missing_party",
    }
    parsed = sorted(
        parse_messages(
            create_dataframe(spark, TX_MESSAGES, build_message_rows(*expected_faults))
        ).collect()
    )
    assert [row.fault for row in parsed] == list(expected_faults.values())
    assert parsed[0][4:9] == (DST_GAP_TIME, "135", "Ann", "133", "Bob")


def test_payment_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "día 1+2%.txt").write_bytes(b"one\r\n\none\n two ")
    (tmp_path / "second.txt.gz").write_bytes(gzip.compress("dréi\n".encode()))
    expected = [("día 1+2%.txt", line) for line in ("one", "", "one", " two ")] + [
        ("second.txt.gz", "dréi")
    ]
    assert_same_rows(
        read_payment_files(spark, [str(tmp_path)]).drop("origin").collect(), expected
    )


def test_named_delivery_is_idempotent_and_message_ids_are_unique(topic, tmp_path):
    (tmp_path / "day.txt").write_text("one\ntwo\n")
    published_counts = [
        publish_files(topic, "7", [str(tmp_path / "day.txt")], name)
        for name in ("monday", "monday", None)
    ]
    assert published_counts == [2, 0, 2]
    assert len({message.msg_id for message in topic.read().collect()}) == 4


def test_rejects_source_symbol_containing_delimiter(topic, tmp_path):
    with pytest.raises(ValueError, match="source symbol"):
        publish_files(topic, "a;b", [str(tmp_path)])


def test_open_topic_parses_kafka_urls(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/payments")
    assert isinstance(topic, KafkaTopic) and topic.name == "payments"
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://one.example:9092")


def test_converts_kafka_records_to_messages(spark):
    sent_at = DST_GAP_TIME.replace(tzinfo=UTC)
    records = spark.createDataFrame(
        [
            (b"one", 0, 5, sent_at),
            (None, 1, 5, sent_at),
            ("dréi".encode(), 0, 6, sent_at),
        ],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = from_kafka_records(records)
    assert dict(messages.dtypes) == TX_MESSAGES.types
    messages_by_id = {
        message.msg_id: message[1:] for message in sorted(messages.collect())
    }
    assert list(messages_by_id.values()) == [
        (0, DST_GAP_TIME, "one"),
        (1, DST_GAP_TIME, None),
        (0, DST_GAP_TIME, "dréi"),
    ]


def test_metadata_round_trips_through_kafka_headers(spark):
    payloads = create_dataframe(spark, TX_MESSAGES, [(7, 0, DST_GAP_TIME, "one")]).toDF(
        "position", "unread", "due_at", "payload"
    )
    records = to_kafka_records(payloads)
    received = records.selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    messages = from_kafka_records(received, position="bigint", due_at="timestamp_ntz")
    assert messages.select("payload", "position", "due_at").collect() == [
        ("one", 7, DST_GAP_TIME)
    ]


def test_external_table_conforms_to_declared_schema(spark, tmp_path):
    rows = [(DST_GAP_TIME.replace(tzinfo=UTC), 7, "unused")]
    spark.createDataFrame(
        rows, "batch_end_dt timestamp, id int, note string"
    ).write.orc(str(tmp_path / "ops_batch"))
    batch_log = read_external(
        spark, OPS_BATCH, "orc", {"path": f"{tmp_path}/{{table}}"}
    )
    assert dict(batch_log.dtypes) == OPS_BATCH.types
    assert batch_log.collect() == [("7", None, DST_GAP_TIME, None, None)]
