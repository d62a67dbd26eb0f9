"""Consumer groups that read a topic from a checkpoint, and the job that writes their messages to the sales store."""

import time
from collections.abc import Callable
from concurrent.futures import Future, wait
from datetime import datetime
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from salesmill.operators.cleaning import DiscountPolicy, clean_sales
from salesmill.operators.messages import is_malformed, parse_messages, sales_records
from salesmill.sources.files import Folder
from salesmill.sources.store import LoadSeries, SalesStore
from salesmill.sources.tables import replace_table
from salesmill.sources.topics import POLL_SECONDS, Batching, Topic
from salesmill.streaming.buffer import MessageBuffer, position, get_committed_position
from salesmill.streaming.runner import Sink, batch_key, start_stream

_MIN_WAIT_SECONDS = 0.1


class ConsumerGroup:
    """A named consumer of a topic for a single job, with its progress stored in ``<progress_dir>/<name>``.

    A new group starts at each partition's earliest offset or, with ``start_at``, at the first message published at or
    after that time (UTC); passing the current time skips the backlog. The starting offsets are saved, so a restart
    resumes where the group stopped without missing messages that arrived in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        progress_dir: str,
        name: str,
        start_at: datetime | None = None,
        batching: Batching = Batching(),
    ):
        self.spark = spark
        self.topic = topic
        self.folder = Folder(spark, progress_dir) / name
        self.start_at = start_at
        self.batching = batching

    def start(
        self, transform: Callable[[DataFrame], DataFrame], on_batch: Sink, **options
    ) -> StreamingQuery:
        """Apply ``transform`` to the stream of messages and pass each micro-batch of the result to ``on_batch``."""
        messages = self.topic.stream(self.folder, self.batching, self.start_at)
        options = {"every_seconds": self.topic.trigger_seconds(self.batching)} | options
        return start_stream(
            transform(messages), on_batch, self.folder / "checkpoint", **options
        )


def consume_messages(group: ConsumerGroup, store_dir: str) -> "Consumer":
    """Parse and clean the group's messages, and append them to the store exactly once.

    Late data is never dropped: each record goes to the month of its sale date. Malformed messages don't stop the
    stream. They are quarantined under ``malformed`` in the group's folder, with their partition and offset.

    A flush holds at most ``batching.size`` messages per worker. In follow mode, the consumer flushes as soon as that
    many are pending, regardless of micro-batch boundaries, and flushes a partial batch ``flush_seconds`` after the
    last flush and on termination. Messages still pending after an interruption are stored when the group restarts,
    even with a different batch size. A run retains metadata for as many flushes as Spark retains batches
    (``spark.sql.streaming.minBatchesToRetain``).
    """
    return Consumer(group, SalesStore(group.spark, store_dir))


class Consumer:
    """A running :func:`consume_messages` job. Proxies its streaming query; termination includes the final flush."""

    def __init__(self, group: ConsumerGroup, store: SalesStore):
        self._group = group
        self._store = store
        self._batching = group.batching
        self._full = self._batching.messages_per_flush(group.spark)
        self._buffer = MessageBuffer(
            group.folder / "waiting", store, self._batching.size
        )
        self._loads = LoadSeries(
            store, int(group.spark.conf.get("spark.sql.streaming.minBatchesToRetain"))
        )
        self._stored_at_start: str | None = None
        self._flushing, self._outcome = Lock(), Future()
        self._drain()
        trigger_seconds = POLL_SECONDS if self._batching.follow else None
        self._query = group.start(
            lambda messages: messages, self._take, every_seconds=trigger_seconds
        )
        Thread(target=self._keep_time, daemon=True).start()

    def __getattr__(self, name: str):
        return getattr(self.__getattribute__("_query"), name)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for termination and re-raise any failure. Return False if ``timeout`` seconds elapse first."""
        return bool(wait([self._outcome], timeout).done) and self._outcome.result()

    def stop(self) -> None:
        self._query.stop()
        wait([self._outcome])

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        key = batch_key(messages, batch_id)
        with self._flushing:
            if self._stored_at_start is None:
                self._stored_at_start = get_committed_position(self._store, key)
            if position(key) <= self._stored_at_start:
                return
            if self._batching.follow or (count := messages.count()) > self._full:
                self._buffer.add(messages, key)
                self._flush_while(at_least=self._full if self._batching.follow else 1)
            elif count:
                self._append(messages, position(key, 0), position(key))

    def _keep_time(self) -> None:
        """Run the flush timer. An idle topic needs it, because a stream calls its sink only when messages arrive."""
        try:
            while not self._query.awaitTermination(
                max(self._due - time.monotonic(), _MIN_WAIT_SECONDS)
            ):
                if time.monotonic() >= self._due:
                    self._drain()
            self._drain()
            self._outcome.set_result(True)
        except Exception as error:
            try:
                self._query.stop()
            finally:
                self._outcome.set_exception(error)

    def _drain(self) -> None:
        with self._flushing:
            self._flush_while(at_least=1)
            self._due = time.monotonic() + self._batching.flush_seconds

    def _flush_while(self, at_least: int) -> None:
        while len(self._buffer) >= at_least:
            self._buffer.flush(self._full, self._append)
            self._due = time.monotonic() + self._batching.flush_seconds

    def _append(self, messages: DataFrame, start: str, end: str) -> None:
        parsed = (
            parse_messages(messages)
            .withColumn("payload", when(is_malformed(), col("payload")))
            .persist()
        )
        try:
            # A retried flush has the same start position, so it overwrites what the first attempt quarantined.
            malformed = parsed.where(is_malformed())
            quarantine = self._group.folder / "malformed" / f"flush={start}"
            if quarantine.exists() or not malformed.isEmpty():
                replace_table(malformed.drop("record"), quarantine.path)
            cleaned = clean_sales(sales_records(parsed), DiscountPolicy.LENIENT)
            self._loads.append(cleaned, end)
        finally:
            parsed.unpersist()
