"""Producer that publishes CSV lines as JSON messages.

:func:`produce_messages` resumes each file from a byte offset, so it also supports files with whole lines appended.
:func:`stream_landing_folder` and :func:`stream_line_table` ingest complete files as they arrive.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmill.operators.landing import (
    Headers,
    advance_offsets,
    encode_lines,
    latest_offsets,
    unreadable_lines,
    filter_uncommitted_lines,
)
from salesmill.plans.scratch import releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.schema import CSV_LINES, FILE_OFFSETS
from salesmill.sources.changes import StagedChange, is_applied
from salesmill.sources.file_ranges import list_files
from salesmill.sources.files import Folder, escape_glob_path
from salesmill.sources.tables import read_folders, read_parquet_or_empty, replace_table
from salesmill.sources.text_files import FILE_HEADERS_SCHEMA, SETTLE_SECONDS, CsvFiles
from salesmill.sources.topics import UNLIMITED_FILE_AGE, Batching, Topic, stream_parquet
from salesmill.streaming.runner import BatchLog, batch_key, start_stream

BATCH_LINES = 100_000

_QUEUE_SCHEMA = "file_name string, byte_offset bigint, line string"
_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


@releasing_scratch()
def produce_messages(
    lines: DataFrame,
    topic: Topic,
    progress_dir: str,
    offsets: DataFrame | None = None,
    batch_size: int = BATCH_LINES,
    workers: int | None = None,
    first_lines: DataFrame | None = None,
    attachments: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Publish all uncommitted lines, stop at the end of the input, and return each file's committed offset.

    Each file resumes from the later of its offset in ``offsets`` and the one saved in ``progress_dir``. A run first
    queues its uncommitted lines there, in batches of at most ``batch_size``, and quarantines unreadable lines. It then
    encodes and publishes ``workers`` batches at a time, checkpointing after each step. The new offsets are committed
    only after all batches are published; an incomplete queue from a previous run is drained first. If the file headers
    are known, pass them as ``first_lines`` to avoid scanning ``lines``. ``attachments`` are saved with the offsets.
    """
    spark = lines.sparkSession
    progress = Folder(spark, progress_dir)
    send_queue = partial(_send_queue, topic, workers)
    num_committed_runs = _complete_pending_runs(progress, send_queue)

    start_offsets = committed_offsets(spark, progress_dir)
    if offsets is not None:
        start_offsets = latest_offsets(start_offsets, offsets)
    run_dir = progress / f"run-{num_committed_runs:09d}"

    def write_queue(draft: Folder) -> None:
        queue_dir = draft / "queue"
        headers, _ = run_concurrently(
            spark,
            lambda: Headers(
                lines if first_lines is None else first_lines, stripped=True
            ),
            lambda: filter_uncommitted_lines(lines, start_offsets)
            .write.option("maxRecordsPerFile", batch_size)
            .parquet(queue_dir.path),
        )
        pending_lines = read_parquet_or_empty(queue_dir, lines.schema)
        run_concurrently(
            spark,
            lambda: headers.first_lines.write.parquet((draft / "headers").path),
            lambda: replace_table(
                advance_offsets(pending_lines, start_offsets),
                (run_dir / "offsets").path,
            ),
            lambda: replace_table(
                unreadable_lines(pending_lines, headers), (run_dir / "set_aside").path
            ),
            *(
                partial(replace_table, df, (run_dir / name).path)
                for name, df in (attachments or {}).items()
            ),
        )

    StagedChange(run_dir, send_queue).make(write_queue)
    return committed_offsets(spark, progress_dir)


@releasing_scratch()
def produce_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    progress_dir: str,
    batch_size: int = BATCH_LINES,
    workers: int | None = None,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Run :func:`produce_messages` on a folder of CSV files, reading only the bytes past the committed offsets.

    A partial record is published once it is complete, or once its file has been unchanged for ``settle_seconds``.
    """
    progress = Folder(spark, progress_dir)
    _complete_pending_runs(progress, partial(_send_queue, topic, workers))
    offsets = committed_offsets(spark, progress_dir)
    file_headers = _read_progress_table(progress, "heads", FILE_HEADERS_SCHEMA)
    files = CsvFiles(
        spark, list_files(spark, landing_dir, settle_seconds), offsets, file_headers
    )
    if files.is_empty:
        return offsets
    header_kwargs = {
        "first_lines": files.first_lines,
        "attachments": {"heads": files.heads},
    }
    return produce_messages(
        files.lines,
        topic,
        progress_dir,
        batch_size=batch_size,
        workers=workers,
        **header_kwargs,
    )


def committed_offsets(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Return the byte offset that :func:`produce_messages` has committed for each file."""
    return _read_progress_table(Folder(spark, progress_dir), "offsets", FILE_OFFSETS)


def _read_progress_table(
    progress: Folder, table_name: str, schema: StructType | str
) -> DataFrame:
    committed_dirs = [
        run_dir / table_name
        for run_dir in progress.subfolders("run-")[-2:]
        if is_applied(run_dir)
    ]
    return read_folders(
        progress.spark,
        [folder for folder in committed_dirs[-1:] if folder.exists()],
        schema,
    )


def _complete_pending_runs(
    progress: Folder, send_queue: Callable[[Folder], None]
) -> int:
    """Finish any pending run and return the number of committed runs.

    The number of an aborted run is reused, so only the last run can be incomplete.
    """
    run_dirs = progress.subfolders("run-")
    return len(run_dirs[:-1]) + sum(
        StagedChange(run_dir, send_queue).finish() for run_dir in run_dirs[-1:]
    )


def _send_queue(topic: Topic, workers: int | None, draft: Folder) -> None:
    workers = workers or draft.spark.sparkContext.defaultParallelism
    headers = Headers(
        read_parquet_or_empty(draft / "headers", _QUEUE_SCHEMA),
        stripped=True,
        are_first=True,
    )

    def publish_batch(lines: DataFrame, batch_id: int) -> None:
        topic.publish(encode_lines(lines, headers), batch_key(lines, batch_id))

    queue_stream = stream_parquet(
        draft.spark, (draft / "queue").path, _QUEUE_SCHEMA, workers
    )
    start_stream(queue_stream, publish_batch, draft / "checkpoint").awaitTermination()


def stream_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    progress_dir: str,
    batching: Batching = Batching(),
) -> StreamingQuery:
    """Publish the data lines of each CSV file that arrives in ``landing_dir``, up to one file per worker per trigger.

    Each file is read once, so it must be complete on arrival. The stream contains only file paths; the lines are
    read in parallel splits.
    """
    progress = Folder(spark, progress_dir)

    @releasing_scratch()
    def publish_batch(paths_df: DataFrame, batch_id: int) -> None:
        files = CsvFiles(
            paths_df.sparkSession,
            [escape_glob_path(path) for path, in paths_df.collect()],
        )
        headers = Headers(files.first_lines, stripped=True, are_first=True)
        _publish_lines(files.lines, headers, topic, progress, batch_id)

    options = {
        "maxFilesPerTrigger": batching.worker_count(spark),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .options(**options)
        .load(landing_dir)
    )
    path_stream = file_stream.select(col("_metadata.file_path"))
    return start_stream(
        path_stream, publish_batch, progress / "checkpoint", batching.trigger_seconds()
    )


def stream_line_table(
    spark: SparkSession,
    table_path: str,
    topic: Topic,
    progress_dir: str,
    batching: Batching = Batching(),
) -> StreamingQuery:
    """Publish the data lines from a Parquet table of raw CSV lines as its files arrive.

    A CSV file's lines may span several Parquet files, so headers are logged in ``progress_dir`` as they are found.
    A full table scan is needed only when a batch contains lines from a new CSV file but not its first line.
    """
    progress = Folder(spark, progress_dir)

    @releasing_scratch()
    def publish_batch(lines: DataFrame, batch_id: int) -> None:
        header_log = BatchLog(
            Folder(lines.sparkSession, (progress / "headers").path), _QUEUE_SCHEMA
        )
        _publish_lines(
            lines,
            _resolve_and_log_headers(lines, batch_id, header_log, table_path),
            topic,
            progress,
            batch_id,
        )

    lines = stream_parquet(spark, table_path, CSV_LINES, batching.worker_count(spark))
    return start_stream(
        lines, publish_batch, progress / "checkpoint", batching.trigger_seconds()
    )


def _resolve_and_log_headers(
    lines: DataFrame, batch_id: int, header_log: BatchLog, table_path: str
) -> Headers:
    """Return the headers for a batch's files, logging any that were not seen in earlier batches."""
    known_headers = header_log.read().where(col("batch") < batch_id)
    batch_files = lines.groupBy("file_name").agg(F.min("byte_offset").alias("start"))
    if (
        batch_files.where("start != 0")
        .join(known_headers, "file_name", "left_anti")
        .isEmpty()
    ):
        candidate_headers = lines.where("byte_offset = 0").distinct()
    else:
        all_lines = (
            lines.sparkSession.read.schema(CSV_LINES)
            .option("recursiveFileLookup", True)
            .parquet(table_path)
        )
        candidate_headers = Headers(all_lines).first_lines
    new_headers = header_log.write(
        candidate_headers.join(known_headers, "file_name", "left_anti"), batch_id
    )
    return Headers(
        known_headers.union(new_headers).join(batch_files, "file_name", "left_semi"),
        stripped=True,
        are_first=True,
    )


def _publish_lines(
    lines: DataFrame, headers: Headers, topic: Topic, progress: Folder, batch_id: int
) -> None:
    key = batch_key(lines, batch_id)
    run_concurrently(
        lines.sparkSession,
        lambda: topic.publish(encode_lines(lines, headers, data_only=True), key),
        lambda: replace_table(
            unreadable_lines(lines, headers),
            (progress / "set_aside" / f"batch={batch_id}").path,
        ),
    )
