"""Streaming queries. The dataset's message table is the source topic; published messages go to a directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, size, try_element_at

from salesmill.operators import activity, messages
from salesmill.plans.scratch import scratch_folder
from salesmill.schema import RAW_SALES
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import read_table, replace_table, stored_sales, table_path
from salesmill.sources.topics import FileTopic
from salesmill.streaming import consumer, producer
from salesmill.streaming.etl import run_stream_etl
from salesmill.streaming.live_tables import (
    LiveAggregate,
    LiveLargestOrders,
    LivePriceAlerts,
    LiveRetryRuns,
    LiveTable,
    LiveTopProducts,
)

JOIN_TIME = datetime(2025, 12, 16)


def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed lines past the committed offsets; return each message in the topic with its parsed fields."""
    work_dir = scratch_folder(spark, "producer")
    topic = FileTopic((work_dir / "topic").path)
    lines, offsets = (
        read_table(spark, data_dir, name) for name in ("csv_lines", "file_offsets")
    )
    producer.produce_messages(lines, topic, (work_dir / "progress").path, offsets)
    published = topic.read_with_origin(spark).withColumn(
        "fields", from_json("payload", "map<string,string>")
    )
    fields = (
        try_element_at("fields", lit(name)).alias(name) for name in RAW_SALES.names
    )
    return published.select(
        "file_name",
        "byte_offset",
        "payload",
        size("fields").alias("field_count"),
        *fields
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages into raw rows, quarantining malformed messages."""
    topic = read_table(spark, data_dir, "sales_messages")
    replace_table(
        messages.malformed_messages(topic), scratch_folder(spark, "malformed").path
    )
    return messages.decode_messages(topic.drop("published_at"))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed, header and out-of-order messages per partition."""
    return messages.audit_topic(read_table(spark, data_dir, "sales_messages"))


def consume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic into a new store; return its rows."""
    store_dir = scratch_folder(spark, "streamed-store").path
    consumer.consume_messages(_group(spark, data_dir), store_dir).awaitTermination()
    return SalesStore(spark, store_dir).read()


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline on the landed files; return the stored sales trend by month and category."""
    work_dir = scratch_folder(spark, "stream-etl")
    topic_dir, progress_dir, store_dir, reports_dir = (
        (work_dir / name).path for name in ("topic", "progress", "store", "reports")
    )
    lines_path = table_path(data_dir, "csv_lines")
    tables = run_stream_etl(
        spark,
        lines_path,
        FileTopic(topic_dir),
        progress_dir,
        store_dir,
        reports_dir,
        producer.stream_line_table,
    )
    return tables.read("category_sales_trend")


def subscribe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic starting at ``JOIN_TIME``; return offsets and consumption totals per partition."""
    group = _group(spark, data_dir, JOIN_TIME)
    return LiveAggregate(
        group, (group.folder / "positions").path, activity.partition_intake
    ).catch_up()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by sale month."""
    return _catch_up_live_table(spark, data_dir, LiveAggregate, activity.monthly_sales)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by region and publish hour."""
    return _catch_up_live_table(spark, data_dir, LiveAggregate, activity.hourly_sales)


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arrival metrics by publish date and sale month."""
    return _catch_up_live_table(spark, data_dir, LiveAggregate, activity.late_sales)


def stream_anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 streamed orders by revenue."""
    return _catch_up_live_table(spark, data_dir, LiveLargestOrders)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue per 24-hour window, sliding every 6 hours."""
    return _catch_up_live_table(spark, data_dir, LiveTopProducts)


def stream_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate messages published within minutes of each other into retry runs."""
    return _catch_up_live_table(spark, data_dir, LiveRetryRuns)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming line items whose price is an outlier relative to the product's median in the stored sales."""
    return _catch_up_live_table(
        spark, data_dir, LivePriceAlerts, stored_sales(spark, data_dir)
    )


def _group(
    spark: SparkSession, data_dir: str, start_at: datetime | None = None
) -> consumer.ConsumerGroup:
    topic = FileTopic(table_path(data_dir, "sales_messages"))
    return consumer.ConsumerGroup(
        spark, topic, scratch_folder(spark, "progress").path, "sales", start_at
    )


def _catch_up_live_table(
    spark: SparkSession, data_dir: str, table: Callable[..., LiveTable], *arguments
) -> DataFrame:
    return table(
        _group(spark, data_dir), scratch_folder(spark, "live-table").path, *arguments
    ).catch_up()
