"""Tests for message decoding and auditing. The payloads are synthetic, and some are deliberately malformed."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from salesmill.operators.messages import (
    audit_topic,
    cleaned_messages,
    decode_messages,
    malformed_messages,
)
from salesmill.schema import GUEST_EMAIL, MESSAGES
from salesmill.sources.files import Folder
from salesmill.sources.tables import create_dataframe
from salesmill.sources.topics import Batching, KafkaTopic
from tests.compare import assert_same_rows, collect_rows
from tests.rows import DEFAULT_TIMESTAMP, create_messages_df, payload


def test_decode_skips_headers_and_malformed_messages(spark):
    payloads = [
        payload(),
        payload(order_id="order_id"),
        payload()[:-1],
        None,
        "{}",
        payload(order_id="", quantity=3, channel="web"),
    ]
    messages_df = create_messages_df(spark, *payloads)
    assert collect_rows(
        decode_messages(messages_df), "msg_offset", "order_id", "quantity"
    ) == [
        (0, "A1", "2"),
        (4, None, None),
        (5, None, "3"),
    ]
    assert collect_rows(malformed_messages(messages_df), "msg_offset", "payload") == [
        (2, payloads[2]),
        (3, None),
    ]


def test_stream_cleaning_keeps_rows_with_missing_discount(spark):
    messages_df = create_messages_df(
        spark,
        *(
            payload(discount_percent=discount, customer_email="")
            for discount in ("0.25", "", "ten", "1.5")
        ),
    )
    assert collect_rows(cleaned_messages(messages_df), "revenue", "customer_email") == [
        (revenue, GUEST_EMAIL) for revenue in (15.0, None, None)
    ]


@pytest.mark.parametrize("block_offsets", [1, 7, 2**20])
def test_topic_audit_is_independent_of_block_size(spark, block_offsets):
    rng = random.Random(4)
    rows, expected = [], []
    for partition, start_offset in enumerate((-20, 2**40)):
        offsets = sorted(rng.sample(range(start_offset, start_offset + 150), 80))
        timestamps = [
            DEFAULT_TIMESTAMP + timedelta(seconds=i + rng.choice([0, 0, 0, -1, -30, 9]))
            for i in range(80)
        ]
        payloads = rng.choices(
            [payload(), payload(order_id="order_id"), "[", None], k=80
        )
        rows += [
            (partition, *message) for message in zip(offsets, timestamps, payloads)
        ]
        gap_count = sum(
            next_offset - offset > 1
            for offset, next_offset in zip(offsets, offsets[1:])
        )
        late_count = sum(
            timestamp < max(timestamps[: i + 1])
            for i, timestamp in enumerate(timestamps)
        )
        malformed_count = payloads.count("[") + payloads.count(None)
        header_count = payloads.count(payload(order_id="order_id"))
        expected.append(
            (
                partition,
                80,
                offsets[0],
                offsets[-1],
                offsets[-1] - offsets[0] - 79,
                gap_count,
                malformed_count,
                header_count,
                late_count,
            )
        )
    rng.shuffle(rows)
    assert_same_rows(
        audit_topic(create_dataframe(spark, rows, MESSAGES), block_offsets), expected
    )


def test_kafka_records_map_to_messages_and_back(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    records_df = create_dataframe(
        spark,
        [(3, 2**40, sent_at, "é".encode())],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_rows(KafkaTopic.to_messages(records_df)) == [
        (3, 2**40, sent_at.replace(tzinfo=None), "é")
    ]

    messages_df = create_dataframe(
        spark,
        [("a.csv", 12, "{}")],
        "file_name string, byte_offset bigint, payload string",
    )
    assert collect_rows(KafkaTopic.to_records(messages_df)) == [
        ("{}", [("file_name", b"a.csv"), ("byte_offset", b"12")])
    ]


def test_kafka_stream_options_set_batch_size_trigger_delay_and_starting_position(spark):
    topic = KafkaTopic("broker.example:9092", "sales")
    checkpoint_dir = Folder(spark, "progress/loader")
    assert (
        topic.stream_options(checkpoint_dir, Batching(), None)["startingOffsets"]
        == "earliest"
    )
    assert topic.stream_options(
        checkpoint_dir, Batching(100, 30, True, 2), datetime(1970, 1, 2)
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "sales",
        "groupIdPrefix": "loader",
        "maxOffsetsPerTrigger": 200,
        "minOffsetsPerTrigger": 200,
        "maxTriggerDelay": "30s",
        "minPartitions": 2,
        "startingTimestamp": 86_400_000,
        "startingOffsetsByTimestampStrategy": "latest",
    }
