"""Sales message topics, backed by Kafka or, when no broker is available, by a folder of Parquet files.

Both are read as ``partition_id``, ``msg_offset``, ``published_at`` and ``payload``.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from salesmill.functions.dates import to_utc_timestamp_ntz, timestamp_ntz_literal
from salesmill.schema import MESSAGES
from salesmill.sources.files import Folder
from salesmill.sources.tables import (
    create_dataframe,
    read_parquet_or_empty,
    replace_table,
)

# By default, Spark's file source ignores files over a week older than the newest one. Input must never expire here.
UNLIMITED_FILE_AGE = "36500d"

POLL_SECONDS = 1

_ORIGIN_COLUMNS = ("file_name", "byte_offset")
_ROW_BITS = 33
_JOINED_MARKER = "_JOINED"


@dataclass(frozen=True)
class Batching:
    """Controls when a stream flushes: after ``size`` messages per worker, after ``flush_seconds``, and on termination.

    A stream stops at the end of its topic unless ``follow`` is set. ``workers`` defaults to the cluster's core count.
    """

    size: int = 50_000
    flush_seconds: int = 30
    follow: bool = False
    workers: int | None = None

    def worker_count(self, spark: SparkSession) -> int:
        return self.workers or spark.sparkContext.defaultParallelism

    def messages_per_flush(self, spark: SparkSession) -> int:
        return self.size * self.worker_count(spark)

    def trigger_seconds(self) -> int | None:
        return self.flush_seconds if self.follow else None


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish each ``payload`` unkeyed, tagged with ``file_name`` and ``byte_offset``; block until all are sent."""

    def stream(
        self, progress_dir: Folder, batching: Batching, start_at: datetime | None
    ) -> DataFrame:
        """Return a streaming DataFrame of messages for the consumer whose progress is stored in ``progress_dir``.

        A new consumer starts at each partition's earliest offset or, with ``start_at``, at the first message published
        at or after that time. ``start_at`` is ignored for a consumer that has run before.
        """

    def trigger_seconds(self, batching: Batching) -> int | None:
        """Return the trigger interval in seconds, or None to stop at the end of the topic."""


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic: a folder of segments or, for read-only use, any file or folder of messages.

    A batch is published by renaming its fully written segment, which makes publishing atomic and idempotent.
    Concurrent publishers are not supported. A micro-batch always reads whole files.
    """

    path: str
    file_messages: int = 50_000

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        root = Folder(messages.sparkSession, self.path)
        segment_dir = root / f"segment-{batch_key}"
        staging_dir = root / f"_draft-{batch_key}"
        if segment_dir.exists():
            return
        base_offset = len(root.subfolders("segment-")) << _ROW_BITS
        records = messages.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (monotonically_increasing_id() % 2**_ROW_BITS + base_offset).alias(
                "msg_offset"
            ),
            timestamp_ntz_literal(datetime.now(UTC)).alias("published_at"),
            "payload",
            *_ORIGIN_COLUMNS,
        )
        records.write.mode("overwrite").option(
            "maxRecordsPerFile", self.file_messages
        ).parquet(staging_dir.path)
        staging_dir.rename(segment_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._read(spark, MESSAGES)

    def read_with_origin(self, spark: SparkSession) -> DataFrame:
        """Read all messages with the ``file_name`` and ``byte_offset`` of their source lines."""
        return self._read(
            spark,
            StructType(list(MESSAGES))
            .add("file_name", "string")
            .add("byte_offset", "long"),
        )

    def stream(
        self, progress_dir: Folder, batching: Batching, start_at: datetime | None
    ) -> DataFrame:
        spark = progress_dir.spark
        offsets_dir = progress_dir / "start_offsets"
        if not progress_dir.is_marked(_JOINED_MARKER):
            if start_at is not None:
                replace_table(self._offsets_at(spark, start_at), offsets_dir.path)
            progress_dir.mark(_JOINED_MARKER)

        # In follow mode, read all available files, so that a small batch implies there is no backlog.
        max_files = (
            None
            if batching.follow
            else math.ceil(batching.messages_per_flush(spark) / self.file_messages)
        )
        messages = stream_parquet(spark, self.path, MESSAGES, max_files)
        if not offsets_dir.exists():
            return messages
        start_offsets = broadcast(
            read_parquet_or_empty(
                offsets_dir, "partition_id bigint, start_offset bigint"
            )
        )
        is_in_range = coalesce(col("msg_offset") >= col("start_offset"), lit(True))
        return (
            messages.join(start_offsets, "partition_id", "left")
            .where(is_in_range)
            .drop("start_offset")
        )

    def trigger_seconds(self, batching: Batching) -> int | None:
        return batching.trigger_seconds()

    def _offsets_at(self, spark: SparkSession, timestamp: datetime) -> DataFrame:
        """Return each partition's first offset published at or after ``timestamp``, or else its last offset + 1."""
        offset = col("msg_offset")
        first_offset = F.min(
            when(col("published_at") >= timestamp_ntz_literal(timestamp), offset)
        )
        start_offset = coalesce(first_offset, F.max(offset) + 1).alias("start_offset")
        return self.read(spark).groupBy("partition_id").agg(start_offset)

    def _read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not Folder(spark, self.path).exists():
            return create_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed unchanged.

    Delivery is at-least-once: after a restart, Kafka can receive a batch twice, and the consumer stores both copies.
    The ``file_name`` and ``byte_offset`` headers let other consumers tell redeliveries from duplicate source lines.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        writer = self.to_records(messages).write.format("kafka")
        writer.options(
            **self._connection(), topic=self.name, includeHeaders=True
        ).save()

    def stream(
        self, progress_dir: Folder, batching: Batching, start_at: datetime | None
    ) -> DataFrame:
        options = self.stream_options(progress_dir, batching, start_at)
        return self.to_messages(
            progress_dir.spark.readStream.format("kafka").options(**options).load()
        )

    def trigger_seconds(self, batching: Batching) -> int | None:
        """Poll every second in follow mode; the connector itself delays a batch until it is full or times out."""
        return POLL_SECONDS if batching.follow else None

    def stream_options(
        self, progress_dir: Folder, batching: Batching, start_at: datetime | None
    ) -> dict:
        """Build the Kafka source options.

        ``minPartitions`` splits a hot partition across tasks. The starting position applies only to a new checkpoint.
        """
        flush_size = batching.messages_per_flush(progress_dir.spark)
        options = {
            "subscribe": self.name,
            "groupIdPrefix": progress_dir.name,
            "maxOffsetsPerTrigger": flush_size,
            "minPartitions": batching.worker_count(progress_dir.spark),
        }
        if batching.follow:
            options |= {
                "minOffsetsPerTrigger": flush_size,
                "maxTriggerDelay": f"{batching.flush_seconds}s",
            }
        if start_at is None:
            options["startingOffsets"] = "earliest"
        else:
            millis = round(start_at.replace(tzinfo=UTC).timestamp() * 1000)
            options |= {
                "startingTimestamp": millis,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return options | self._connection()

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        headers = (
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in _ORIGIN_COLUMNS
        )
        return messages.select(
            col("payload").alias("value"), array(*headers).alias("headers")
        )

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages with UTC timestamps."""
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            to_utc_timestamp_ntz(col("timestamp")).alias("published_at"),
            col("value").cast("string").alias("payload"),
        )

    def _connection(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, including files that arrive later.

    Spark's file source requires an existing folder unless it is given a glob pattern, so the path is converted to one.
    """
    pattern = re.sub(r"([^/])/*$", r"{\1}", str(path))
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    reader = spark.readStream.schema(schema).options(
        **{key: value for key, value in options.items() if value}
    )
    return reader.parquet(pattern)
