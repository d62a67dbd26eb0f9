"""Start checkpointed streaming queries and persist their results to tables."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmill.plans.session import session_settings
from salesmill.sources.files import Folder
from salesmill.sources.tables import read_parquet_or_empty, replace_folders

Sink = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# State keyed by order or product is too large for the executor heap, so use RocksDB to keep it on disk.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def start_stream(
    rows: DataFrame,
    on_batch: Sink,
    checkpoint: Folder,
    every_seconds: int | None = None,
    output_mode: str = "append",
    settings: dict | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``on_batch``.

    ``every_seconds`` is the trigger interval; if it is None, the query processes the available input and stops.
    The last batch can be replayed after a restart, so ``on_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    sink = _with_adaptive_execution(
        on_batch, rows.sparkSession.conf.get(_AQE_ENABLED_KEY)
    )
    with session_settings(rows.sparkSession, settings or {}):
        return writer.foreachBatch(sink).start()


def _with_adaptive_execution(on_batch: Sink, aqe_enabled: str) -> Sink:
    """Wrap a sink so that it runs with the session's adaptive query execution (AQE) setting.

    Spark disables AQE for stateful streams and then ignores ``rebalance`` hints in the sink. The streaming plan is
    fixed before the sink runs, so it is safe to restore the session's setting for the duration of the call.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        stream_aqe_enabled = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, aqe_enabled)
        try:
            on_batch(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe_enabled)

    return sink


def batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for the current micro-batch, stable across replays and unique across checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:09d}"


class BatchLog:
    """A table partitioned by micro-batch. A replayed batch overwrites its partition, so writes are idempotent.

    Reads include the ``batch`` partition column.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition and return the rows read back from storage."""
        columns = StructType.fromDDL(self.schema).names
        rows.select(*columns).write.mode("overwrite").parquet(
            (self.folder / f"batch={batch_id}").path
        )
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        rows = read_parquet_or_empty(self.folder / f"batch={batch_id}", self.schema)
        return rows.withColumn("batch", lit(batch_id).cast("bigint"))

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.folder, f"{self.schema}, batch bigint")

    def batches(self) -> list[int]:
        return [
            int(folder.name.removeprefix("batch="))
            for folder in self.folder.subfolders("batch=")
        ]


class DailyLog:
    """Like :class:`BatchLog`, but partitioned by day and then by batch so that reads can be pruned by day."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, time_column: str, batch_id: int) -> list[date]:
        """Write a batch's rows and return the dates of the affected partitions."""
        dated_df = rows.withColumns(
            {"day": col(time_column).cast("date"), "batch": lit(batch_id)}
        ).persist()
        try:
            replace_folders(dated_df, self.folder.path, "day", "batch")
            return [row["day"] for row in dated_df.select("day").distinct().collect()]
        finally:
            dated_df.unpersist()

    def days(self) -> list[date]:
        return [
            date.fromisoformat(folder.name.removeprefix("day="))
            for folder in self.folder.subfolders("day=")
        ]

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days``, including the ``day`` and ``batch`` columns. At least one must exist."""
        partitions = (self.folder / f"day={day}" for day in days)
        reader = self.folder.spark.read.schema(f"{self.schema}, day date, batch bigint")
        return reader.option("basePath", self.folder.path).parquet(
            *(folder.path for folder in partitions if folder.exists())
        )


def get_latest_records(changes: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest record for each key in a change log, based on the ``batch`` column."""
    value_columns = [
        name for name in changes.columns if name not in (*key_columns, "batch")
    ]
    return changes.groupBy(*key_columns).agg(
        *(max_by(name, "batch").alias(name) for name in value_columns)
    )
