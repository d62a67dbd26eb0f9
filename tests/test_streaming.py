"""Test that streams match the equivalent batch results across small micro-batches, crashes and restarts."""

import json
import random
import shutil
import time
from datetime import datetime, timedelta
from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from salesmill.operators import activity
from salesmill.operators.messages import cleaned_messages
from salesmill.queries import streams_sql
from salesmill.schema import CLEANED_COLUMNS, CSV_LINES, FILE_OFFSETS, MESSAGES
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import create_dataframe, stored_sales
from salesmill.sources.topics import Batching, FileTopic
from salesmill.streaming import live_tables, producer
from salesmill.streaming.consumer import ConsumerGroup, consume_messages
from salesmill.streaming.etl import run_stream_etl
from salesmill.streaming.runner import BatchLog
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    DEFAULT_TIMESTAMP,
    make_csv_line,
    make_file_lines,
    create_lines_df,
    payload,
    make_sale_row,
    write_dataset,
    write_rows,
)
from tests.stops import SimulatedCrash, stop_at

SINGLE_FILE_BATCHING = Batching(size=100, workers=1)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


class FakeTopicProducer:
    """Test producer that writes one topic file, and therefore one micro-batch, per ``send`` call."""

    def __init__(self, spark, dataset_dir, historical_sales=()):
        self.spark = spark
        self.folder = dataset_dir
        self.offsets = count()
        write_dataset(dataset_dir, stored_sales=historical_sales)
        self.topic = FileTopic(str(dataset_dir / "sales_messages.parquet"))

    def send(self, *messages):
        """Publish messages, each a payload or a (payload, publish time in minutes after noon) tuple."""
        rows = []
        for message in messages:
            text, minutes = message if isinstance(message, tuple) else (message, 0)
            offset = next(self.offsets)
            rows.append(
                (
                    offset % 2,
                    offset,
                    DEFAULT_TIMESTAMP + timedelta(minutes=minutes),
                    text,
                )
            )
        write_rows(
            self.folder / "sales_messages.parquet" / f"{rows[0][1]:05d}.parquet",
            rows,
            MESSAGES,
        )

    def group(self, start_at=None, batching=SINGLE_FILE_BATCHING):
        return ConsumerGroup(
            self.spark,
            self.topic,
            str(self.folder / "progress"),
            "test",
            start_at,
            batching,
        )


def generate_random_messages(seed, size=40):
    """Generate messages out of order by up to two days, including retries, refunds and malformed payloads."""
    rng = random.Random(seed)
    payloads = [
        payload(
            order_id=rng.choice([None, *(f"O{n}" for n in range(12))]),
            product_name=f"item {rng.randrange(14)}",
            quantity=str(rng.randint(-3, 6)),
            unit_price=rng.choice(["10", "12.5", "0", "900"]),
            discount_percent=rng.choice(["0", "0.2", "0.2", "", "7"]),
            region=rng.choice(["N", "W"]),
            sale_date=rng.choice(["2025-11-30", "2024-02-29", "2099-1-1", ""]),
        )
        for _ in range(size)
    ]
    retries = [(payload(), rng.randrange(0, 200, 5)) for _ in range(6)]
    payloads += [None, "{", payload(order_id="order_id")]
    return [(text, rng.randrange(0, 2880, 30)) for text in payloads] + retries


@pytest.mark.parametrize(
    "table, argument, sql",
    [
        (
            live_tables.LiveAggregate,
            activity.monthly_sales,
            streams_sql.STREAM_MONTHLY_SUMMARY,
        ),
        (
            live_tables.LiveAggregate,
            activity.hourly_sales,
            streams_sql.STREAM_HOURLY_SALES,
        ),
        (live_tables.LiveAggregate, activity.late_sales, streams_sql.STREAM_LATE_SALES),
        (live_tables.LiveLargestOrders, 5, streams_sql.STREAM_ANOMALY_RECORDS),
        (live_tables.LiveTopProducts, 10, streams_sql.STREAM_TOP_PRODUCTS),
        (live_tables.LiveRetryRuns, 10, streams_sql.STREAM_RETRY_RUNS),
        (live_tables.LivePriceAlerts, None, streams_sql.STREAM_PRICE_ALERTS),
    ],
    ids=[
        "monthly",
        "hourly",
        "late",
        "largest orders",
        "top products",
        "retry runs",
        "price alerts",
    ],
)
def test_live_table_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, table, argument, sql
):
    source = FakeTopicProducer(
        spark,
        tmp_path,
        [make_sale_row(product_name=f"item {n % 9}") for n in range(43)],
    )

    def create_live_table():
        return table(
            source.group(),
            str(tmp_path / "table"),
            argument or stored_sales(spark, str(tmp_path)),
        )

    assert create_live_table().read().isEmpty()
    source.send(*generate_random_messages(1))
    assert_matches_sql(create_live_table().catch_up(), str(tmp_path), sql)

    source.send(*generate_random_messages(2))
    source.send(*generate_random_messages(3, size=3))
    writes_directly = table in (
        live_tables.LiveAggregate,
        live_tables.LiveTopProducts,
        live_tables.LiveRetryRuns,
    )
    crash_target = (
        (DataFrameWriter, "parquet") if writes_directly else (BatchLog, "write")
    )
    with stop_at(*crash_target, after=True), pytest.raises(StreamingQueryException):
        create_live_table().catch_up()
    assert_matches_sql(create_live_table().catch_up(), str(tmp_path), sql)


def test_refund_restores_evicted_order_to_top_n(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    largest_orders = live_tables.LiveLargestOrders(
        source.group(), str(tmp_path / "table"), 2
    )
    source.send(
        *(
            payload(order_id=order_id, quantity=units)
            for order_id, units in (("a", "9"), ("b", "8"), ("c", "7"))
        )
    )
    source.send(payload(order_id="d", quantity="1"))
    assert collect_rows(largest_orders.catch_up(), "order_id") == [("a",), ("b",)]
    source.send(payload(order_id="a", quantity="-9"))
    assert collect_rows(largest_orders.catch_up()) == [("b", 40.0, 1), ("c", 35.0, 1)]


def corrupt_files(files):
    files = list(files)
    assert files
    for file in files:
        file.write_text("made-up damage that would fail any read")


def test_second_refund_does_not_read_totals_from_before_first_refund(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    largest_orders = live_tables.LiveLargestOrders(
        source.group(), str(tmp_path / "table"), 1
    )
    source.send(
        *(
            payload(order_id=order_id, quantity=units)
            for order_id, units in (("a", "9"), ("b", "8"), ("c", "7"))
        )
    )
    source.send(payload(order_id="a", quantity="-9"))
    assert collect_rows(largest_orders.catch_up(), "order_id") == [("b",)]
    corrupt_files((tmp_path / "progress").glob("*/order_totals/*/*.parquet"))
    source.send(payload(order_id="b", quantity="-9"))
    assert collect_rows(largest_orders.catch_up()) == [("c", 35.0, 1)]


def test_retry_runs_for_new_days_skip_old_burst_partitions(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    retry_runs = live_tables.LiveRetryRuns(source.group(), str(tmp_path / "table"), 10)
    source.send(*generate_random_messages(1), ("over midnight", 715))
    source.send(("over midnight", 724), ("over midnight", 735))
    retry_runs.catch_up()
    corrupt_files((tmp_path / "progress").glob("*/bursts/day=*/batch=*/*.parquet"))
    source.send((payload(), 10 * 24 * 60), (payload(), 10 * 24 * 60 + 5))
    assert_matches_sql(
        retry_runs.catch_up(), str(tmp_path), streams_sql.STREAM_RETRY_RUNS
    )


def test_top_products_for_new_days_skip_old_partitions(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    top_products = live_tables.LiveTopProducts(source.group(), str(tmp_path / "table"))
    source.send(*generate_random_messages(1))
    source.send("{")
    top_products.catch_up()
    old_files = list(
        (tmp_path / "progress").glob("*/slot_totals/day=*/batch=*/*.parquet")
    )
    assert 0 < len(old_files) == len({file.parent for file in old_files})
    corrupt_files(old_files)
    source.send(
        (payload(), 10 * 24 * 60), (payload(product_name="next day"), 11 * 24 * 60 - 1)
    )
    assert_matches_sql(
        top_products.catch_up(), str(tmp_path), streams_sql.STREAM_TOP_PRODUCTS
    )


def test_late_message_merges_two_retry_runs(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    retry_runs = live_tables.LiveRetryRuns(source.group(), str(tmp_path / "table"))
    source.send(("same", 0), ("same", 20), ("same", 30.001))
    assert retry_runs.catch_up().count() == 3
    source.send(("same", 10))
    assert sorted(collect_rows(retry_runs.catch_up(), "copies")) == [(1,), (3,)]


def test_retry_runs_are_written_once_for_multi_batch_backlog(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    retry_runs = live_tables.LiveRetryRuns(source.group(), str(tmp_path / "table"))
    for seed in range(3):
        source.send(*generate_random_messages(seed))
    with mock.patch.object(
        live_tables, "replace_folders", wraps=live_tables.replace_folders
    ) as replace_spy:
        assert_matches_sql(
            retry_runs.catch_up(), str(tmp_path), streams_sql.STREAM_RETRY_RUNS
        )
        retry_runs.catch_up()
    assert replace_spy.call_count == 1


def test_retry_runs_are_correct_before_materialization(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    retry_runs = live_tables.LiveRetryRuns(source.group(), str(tmp_path / "table"))
    source.send(
        ("same", 0),
        ("same", 20),
        ("over midnight", 715),
        ("over midnight", 724),
        ("later", 3000),
    )
    retry_runs.catch_up()
    source.send(("same", 10), ("over midnight", 706))
    with stop_at(live_tables, "replace_folders"), pytest.raises(SimulatedCrash):
        retry_runs.catch_up()
    assert_matches_sql(retry_runs.read(), str(tmp_path), streams_sql.STREAM_RETRY_RUNS)

    shutil.rmtree(max((tmp_path / "table").glob("day=*")))
    assert_matches_sql(
        retry_runs.catch_up(), str(tmp_path), streams_sql.STREAM_RETRY_RUNS
    )


def test_follow_mode_materializes_retry_runs_periodically(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    retry_runs = live_tables.LiveRetryRuns(
        source.group(batching=Batching(flush_seconds=1, follow=True)),
        str(tmp_path / "t"),
    )
    source.send(("same", 0), ("same", 5))
    with mock.patch.object(retry_runs, "_STORE_EVERY", 1):
        query = retry_runs.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    corrupt_files((tmp_path / "progress").glob("*/bursts/day=*/batch=*/*.parquet"))
    assert collect_rows(retry_runs.read(), "payload", "copies") == [("same", 2)]


def test_consumer_stores_each_message_exactly_once(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    store_dir = str(tmp_path / "store")
    source.send(
        payload(), payload(), "{", payload(sale_date="1970-1-1", discount_percent="")
    )
    source.send(payload(order_id="order_id"), None, payload(region="S"))
    with stop_at(SalesStore, "append", call=2, after=True), pytest.raises(
        StreamingQueryException
    ):
        consume_messages(source.group(), store_dir).awaitTermination()
    source.send(payload(order_id="after the restart"))
    consume_messages(source.group(), store_dir).awaitTermination()

    assert_same_rows(
        SalesStore(spark, store_dir).read(),
        cleaned_messages(source.topic.read(spark)).select(*CLEANED_COLUMNS),
    )
    malformed_df = spark.read.parquet((source.group().folder / "malformed").path)
    assert_same_rows(
        malformed_df.select("partition_id", "msg_offset", "payload"),
        [(0, 2, "{"), (1, 5, None)],
    )


def test_large_file_is_flushed_by_size_without_duplicates_after_batch_size_change(
    spark, tmp_path
):
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    source.send(*(payload(order_id=f"O{i}") for i in range(10)))
    with stop_at(SalesStore, "append", call=2, after=True), pytest.raises(
        StreamingQueryException
    ):
        consume_messages(
            source.group(batching=Batching(size=2, workers=2)), store.root.path
        ).awaitTermination()
    assert store.read().count() == 8
    consume_messages(source.group(), store.root.path).awaitTermination()
    assert sorted(collect_rows(store.read(), "order_id")) == [
        (f"O{i}",) for i in range(10)
    ]
    assert len(store.loads("")) == 3


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the flush counts", "after it"]
)
def test_consumer_run_retains_only_latest_load_records_and_restarts_without_duplicates(
    spark, tmp_path, settings, after
):
    settings("spark.sql.streaming.minBatchesToRetain", "2")
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    group = source.group(batching=Batching(size=1, workers=1))
    source.send(*(payload(order_id=f"O{i}") for i in range(8)))
    with stop_at(SalesStore, "append", call=4, after=after), pytest.raises(
        StreamingQueryException
    ):
        consume_messages(group, store.root.path).awaitTermination()
    loads_after_crash = [load.name for load in (store.root / "_loads").subfolders()]
    assert len(loads_after_crash) == 3

    consume_messages(group, store.root.path).awaitTermination()
    assert sorted(collect_rows(store.read(), "order_id")) == [
        (f"O{i}",) for i in range(8)
    ]
    assert [load.name for load in store.loads("")][:-2] == loads_after_crash


def test_follow_mode_consumer_flushes_full_batch_immediately(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    batching = Batching(size=2, flush_seconds=3600, follow=True, workers=1)
    query = consume_messages(source.group(batching=batching), store.root.path)
    try:
        for sent_count in (2, 4):
            source.send(payload(), payload())
            deadline = time.monotonic() + 60
            while store.read().count() < sent_count and time.monotonic() < deadline:
                time.sleep(0.2)
            assert store.read().count() == sent_count
        query.processAllAvailable()
    finally:
        query.stop()


def test_consumer_buffers_across_micro_batches_and_flushes_remainder_on_stop(
    spark, tmp_path
):
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    batching = Batching(size=100, flush_seconds=3600, follow=True, workers=1)
    query = consume_messages(source.group(batching=batching), store.root.path)
    order_ids = count()
    try:
        for sent_count, stored_count in ((10, 0), (95, 100), (94, 100), (110, 300)):
            source.send(
                *(payload(order_id=f"{next(order_ids):03d}") for _ in range(sent_count))
            )
            query.processAllAvailable()
            assert sorted(collect_rows(store.read(), "order_id")) == [
                (f"{i:03d}",) for i in range(stored_count)
            ]
        assert not query.awaitTermination(0.1)
    finally:
        query.stop()
    assert query.awaitTermination() and not query.isActive
    assert store.read().distinct().count() == store.read().count() == 309
    assert (
        len(store.loads("")) == 4
        and not (source.group().folder / "waiting").subfolders()
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the flush counts", "after it"]
)
def test_buffered_messages_survive_crash(spark, tmp_path, after):
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    batching = Batching(size=4, flush_seconds=3600, follow=True, workers=1)
    source.send(payload(order_id="a"), "{")
    with stop_at(SalesStore, "append", after=after), pytest.raises(
        StreamingQueryException
    ):
        query = consume_messages(source.group(batching=batching), store.root.path)
        query.processAllAvailable()
        source.send(payload(order_id="b"), "[", payload(order_id="c"))
        query.awaitTermination(120)
    consume_messages(
        source.group(batching=Batching(size=3, workers=1)), store.root.path
    ).awaitTermination()
    assert sorted(collect_rows(store.read(), "order_id")) == [("a",), ("b",), ("c",)]
    assert sorted(
        collect_rows(
            spark.read.parquet((source.group().folder / "malformed").path), "payload"
        )
    ) == [("[",), ("{",)]


def test_follow_mode_consumer_flushes_on_interval(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    store = SalesStore(spark, str(tmp_path / "store"))
    query = consume_messages(
        source.group(batching=Batching(flush_seconds=1, follow=True)), store.root.path
    )
    try:
        for sent_count in (1, 2):
            source.send(payload())
            deadline = time.monotonic() + 60
            while store.read().count() < sent_count and time.monotonic() < deadline:
                time.sleep(0.2)
            assert store.read().count() == sent_count
        query.processAllAvailable()
    finally:
        query.stop()


def test_consumer_group_skips_backlog_only_on_first_start(spark, tmp_path):
    source = FakeTopicProducer(spark, tmp_path)
    source.send(
        (payload(), 0), (payload(), 0), ("{", 60), (payload(), 1), (payload(), 2)
    )

    def refresh_partition_intake(start_at):
        table = live_tables.LiveAggregate(
            source.group(start_at), str(tmp_path / "table"), activity.partition_intake
        )
        return table.catch_up()

    assert collect_rows(
        refresh_partition_intake(DEFAULT_TIMESTAMP + timedelta(hours=1))
    ) == [(0, 2, 5, 2, 1, 10.0)]
    source.send((payload(), 3), (payload(), 4))
    assert_same_rows(
        refresh_partition_intake(datetime(2030, 1, 1)),
        [(0, 2, 7, 3, 2, 20.0), (1, 5, 6, 1, 1, 10.0)],
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "before saving progress"]
)
def test_producer_publishes_each_line_exactly_once(spark, tmp_path, after):
    topic = FileTopic(str(tmp_path / "topic"))
    checkpoint_dir = str(tmp_path / "progress")
    texts = [
        CSV_HEADER,
        *(make_csv_line(order_id=f"O{n}") for n in range(5)),
        '"broken',
    ]
    lines = make_file_lines("a.csv", *texts)
    start_offsets_df = create_dataframe(spark, [("a.csv", lines[1][1])], FILE_OFFSETS)
    with stop_at(FileTopic, "publish", call=2, after=after), pytest.raises(
        StreamingQueryException
    ):
        producer.produce_messages(
            create_lines_df(spark, lines).coalesce(1),
            topic,
            checkpoint_dir,
            start_offsets_df,
            batch_size=2,
            workers=1,
        )
    assert 0 < topic.read(spark).count() < 5
    assert producer.committed_offsets(spark, checkpoint_dir).isEmpty()

    extended_lines = make_file_lines("a.csv", *texts, make_csv_line(order_id="O5"))
    for _ in range(2):
        end_offsets_df = producer.produce_messages(
            create_lines_df(spark, extended_lines),
            topic,
            checkpoint_dir,
            start_offsets_df,
        )
        order_ids = [
            json.loads(text)["order_id"]
            for text, in collect_rows(topic.read(spark), "payload")
        ]
        assert sorted(order_ids) == [f"O{n}" for n in range(6)]
    assert collect_rows(end_offsets_df) == [("a.csv", extended_lines[-1][1] + 1)]
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 6
    )
    assert collect_rows(
        spark.read.parquet(f"{checkpoint_dir}/run-*/set_aside"), "line"
    ) == [('"broken',)]


def test_producer_finds_header_in_another_line_table_file(spark, tmp_path):
    table_dir = tmp_path / "lines"
    topic = FileTopic(str(tmp_path / "topic"))
    header, line = make_file_lines("a.csv", "order_id", "A1")
    write_rows(table_dir / "1.parquet", [line], CSV_LINES)
    write_rows(table_dir / "2.parquet", [header], CSV_LINES)
    producer.stream_line_table(
        spark, str(table_dir), topic, str(tmp_path / "progress"), SINGLE_FILE_BATCHING
    ).awaitTermination()
    assert collect_rows(topic.read(spark), "payload") == [('{"order_id":"A1"}',)]


def test_stream_etl_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_etl():
        output_dirs = (str(tmp_path / name) for name in ("progress", "store", "tables"))
        tables = run_stream_etl(
            spark, str(landing_dir), FileTopic(str(tmp_path / "topic")), *output_dirs
        )
        return collect_rows(tables.read("category_sales_trend"))

    assert run_etl() == []
    (landing_dir / "first [1].csv").write_text(
        f"{CSV_HEADER}\r\n{make_csv_line()}\r\n{make_csv_line(discount_percent='')}\r\n"
    )
    assert run_etl() == [("2025-01", "kitchen", 10.0, 4)]
    (landing_dir / "second.csv").write_text(
        'quantity,category\n3,"Toys, Games"\n"broken\n'
    )
    (landing_dir / "empty.csv").write_text("")
    assert run_etl() == [
        ("2025-01", "kitchen", 10.0, 4),
        ("unknown", "toys games", None, 3),
    ]


def test_producer_does_not_rescan_processed_files_for_headers(spark, tmp_path):
    table_dir = tmp_path / "lines"
    topic = FileTopic(str(tmp_path / "topic"))
    first_csv_lines = make_file_lines("a.csv", "quantity,order_id", "1,A1", "2,A2")
    for name, lines in (
        ("0.parquet", first_csv_lines[:2]),
        (
            "1.parquet",
            [first_csv_lines[2], *make_file_lines("b.csv", "order_id", "B1")],
        ),
    ):
        write_rows(table_dir / name, lines, CSV_LINES)
        producer.stream_line_table(
            spark, str(table_dir), topic, str(tmp_path / "progress")
        ).awaitTermination()
        # Corrupt the processed file to verify that it is never read again.
        (table_dir / name).write_bytes(b"no longer Parquet")

    published_rows = collect_rows(topic.read(spark), "payload")
    assert sorted(json.loads(text)["order_id"] for text, in published_rows) == [
        "A1",
        "A2",
        "B1",
    ]
