"""Parallel, resumable reader that loads CSV files of any size as a table of records with their byte offsets.

Lines end with LF, CRLF or CR, and a file's first non-blank line is its header. A line with an unclosed quote is joined
with any number of following lines if the result is a well-formed record with as many columns as the header.
Otherwise it is emitted on its own as a malformed record, and parsing continues with the next line.
"""

import math
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from copy import copy
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmill.functions.csv_fields import is_malformed, split_raw_fields
from salesmill.functions.text import WHITE_SPACE
from salesmill.plans.scratch import materialize_measured, scratch_folder
from salesmill.sources.csv_blocks import BLOCK_SUMMARY_SCHEMA, CsvBlock, record_ranges
from salesmill.sources.file_ranges import (
    LOOK_AHEAD_BYTES,
    RANGE_BYTES,
    byte_ranges,
    has_unread_bytes,
    list_files,
    next_line_start,
    read_range_lines,
)
from salesmill.sources.files import locate, open_file
from salesmill.sources.staging import (
    COMPRESSED_FILE_PATTERN,
    ChunkedFile,
    with_locations,
)

#: How long a recurring load waits after a file's last write for an incomplete record to be completed.
SETTLE_SECONDS = 900
#: Per-file metadata saved alongside the offset, so that consumed bytes never have to be re-read.
FILE_HEADERS_SCHEMA = (
    "file_name string, seen_length bigint, header_offset bigint, header string"
)

_RECORDS_SCHEMA = "file_name string, byte_offset bigint, arrived_at timestamp_ntz, line string, next_offset bigint"
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")


class CsvFiles:
    """Reads CSV records as ``file_name``, ``byte_offset``, ``arrived_at`` (UTC), ``line`` and ``next_offset``.

    ``files`` is one or more paths, or rows of :func:`list_files`. If a file isn't final, an unterminated last line and
    any record that may still be completed are deferred to a later read. Each file resumes at its ``committed_offset``
    in ``offsets``; passing the ``heads`` of the previous read also avoids re-reading its header.

    An eager initial scan produces one summary per block and finds the record boundaries. Record text is not shuffled.
    A compressed file is first decompressed to scratch space by a single task, and its offsets refer to uncompressed
    bytes. Files that only Spark can read are staged there first, see :func:`with_locations`.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: str | list[str] | DataFrame,
        offsets: DataFrame | None = None,
        heads: DataFrame | None = None,
    ):
        self._earlier_heads = heads
        listing = files if isinstance(files, DataFrame) else list_files(spark, files)
        scratch = scratch_folder(spark, "unpacked").encoded_uri()
        files = with_locations(
            unfinished_files(listing, offsets, heads), listing, scratch
        )
        header = col("header")
        files = files.mapInArrow(partial(_prepare_files, scratch=scratch), files.schema)
        files = files.withColumn(
            "width",
            when(is_malformed(header), 0).otherwise(size(split_raw_fields(header))),
        )

        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        schema = StructType([*files.schema, *StructType.fromDDL(BLOCK_SUMMARY_SCHEMA)])
        summarize = partial(_summarize, schema=to_arrow_schema(schema))
        ranges = record_ranges(
            byte_ranges(files, min(max_partition_bytes, RANGE_BYTES)).mapInArrow(
                summarize, schema
            )
        )
        self._ranges, metrics = materialize_measured(
            ranges, count=count("*"), size=F.sum(expr("end - start"))
        )
        self.is_empty = not metrics["count"]
        num_tasks = max(
            math.ceil((metrics["size"] or 0) / max_partition_bytes),
            spark.sparkContext.defaultParallelism,
        )
        self._tasks = max(min(num_tasks, metrics["count"]), 1)

    @property
    def lines(self) -> DataFrame:
        """All records, starting at each file's header or committed offset."""
        return self._records_in(self._ranges)

    @property
    def broken_lines(self) -> DataFrame:
        """The records with malformed quoting. Only blocks that contain one are read."""
        return self._records_in(self._ranges.where("has_broken")).where(
            is_malformed(col("line"))
        )

    @property
    def first_lines(self) -> DataFrame:
        """``file_name``, ``byte_offset`` and ``line`` of each header, even if it precedes the committed offset."""
        return self._first_ranges().selectExpr(
            "file_name", "header_offset AS byte_offset", "header AS line"
        )

    @property
    def heads(self) -> DataFrame:
        """The header metadata to save with the new offsets and pass to the next read."""
        heads = self._first_ranges().select(
            *StructType.fromDDL(FILE_HEADERS_SCHEMA).names
        )
        previous = self._earlier_heads
        return (
            heads
            if previous is None
            else heads.union(previous.join(heads, "file_name", "left_anti"))
        )

    def whole_files(self) -> "CsvFiles":
        """Return a reader restricted to the files with no deferred records."""
        reader = copy(self)
        ranges = self._ranges.withColumn(
            "reached", F.max("end").over(Window.partitionBy("file_name"))
        )
        reader._ranges = ranges.where(col("reached") >= col("length"))
        return reader

    def _first_ranges(self) -> DataFrame:
        return self._ranges.where(col("start") == col("committed_offset"))

    def _records_in(self, ranges: DataFrame) -> DataFrame:
        splits = ranges.select(
            "file_name", "location", "length", "arrived_at", "width", "start", "end"
        )
        return splits.repartition(self._tasks).mapInArrow(
            _read_records, _RECORDS_SCHEMA
        )


def unfinished_files(
    files: DataFrame, offsets: DataFrame | None = None, heads: DataFrame | None = None
) -> DataFrame:
    """Return the rows of :func:`list_files` that have unread bytes, joined with ``offsets`` and ``heads``."""
    for state_df, schema in (
        (offsets, "file_name string, committed_offset bigint"),
        (heads, FILE_HEADERS_SCHEMA),
    ):
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(schema)[1:]
        }
        files = (
            files.withColumns(null_columns)
            if state_df is None
            else files.join(state_df, "file_name", "left")
        )
    # Without seen_length, an offset past the end of the file may just indicate a missing line terminator.
    has_more = when(isnull("seen_length"), col("length") > _bytes_consumed()).otherwise(
        has_unread_bytes(_bytes_consumed())
    )
    return files.fillna(0, ["committed_offset"]).where(has_more)


def _bytes_consumed() -> Column:
    """Return the bytes consumed. The offset is one past ``seen_length`` if an unterminated last line was consumed."""
    when_compressed = when(
        col("file_name").rlike(COMPRESSED_FILE_PATTERN), coalesce("seen_length", lit(0))
    )
    return when_compressed.otherwise(least("committed_offset", "seen_length"))


def _prepare_files(
    batches: Iterator[pa.RecordBatch], scratch: str
) -> Iterator[pa.RecordBatch]:
    """Yield the files that have a header, each with a seekable ``location`` and the offset to resume from."""
    for batch in batches:
        files = batch.to_pylist()
        for row in files:
            name = row["file_name"]
            offset = row["committed_offset"]
            was_unterminated, row["seen_length"] = (
                row["seen_length"] == offset - 1,
                row["length"],
            )
            if re.search(COMPRESSED_FILE_PATTERN, name):
                row["location"], row["length"] = _decompress_file(
                    row["location"], scratch
                )
            with _open(row) as file:
                if was_unterminated and file.read_at(1, offset - 1) not in b"\r\n":
                    raise ValueError(
                        f"{name} has grown inside a line that was already taken; give it longer to settle"
                    )
                if row["header"] is None:
                    row["header_offset"], row["header"] = _find_header(
                        file, row["length"], row["is_final"]
                    )
            row["committed_offset"] = max(offset, row["header_offset"])
        yield pa.RecordBatch.from_pylist(
            [row for row in files if row["header"]], batch.schema
        )


def _open(file_info: dict) -> AbstractContextManager[pa.NativeFile | ChunkedFile]:
    location = file_info["location"]
    return (
        nullcontext(ChunkedFile(location, file_info["length"]))
        if location.endswith("/")
        else open_file(location)
    )


def _decompress_file(source: str, scratch: str) -> tuple[str, int]:
    """Decompress a file and return the result's location and length. Copies staged by Spark are already plain text."""
    if source.endswith("/"):
        return source, ChunkedFile(source).size
    location = f"{scratch}/{uuid.uuid4().hex}"
    (source_fs, source_path), (scratch_fs, scratch_path) = locate(source), locate(
        location
    )
    with source_fs.open_input_stream(
        source_path
    ) as reader, scratch_fs.open_output_stream(scratch_path) as writer:
        shutil.copyfileobj(reader, writer, RANGE_BYTES)
        return location, writer.tell()


def _find_header(
    file: pa.NativeFile, length: int, is_final: bool
) -> tuple[int, str | None]:
    offset = 0
    while offset < length:
        end = next_line_start(file, offset + LOOK_AHEAD_BYTES, length, _LINE_END)
        for line in _terminate_last_line(
            file.read_at(end - offset, offset), is_final
        ).splitlines(keepends=True):
            text = line.decode("utf-8" if offset else "utf-8-sig", "replace")
            if text.strip(WHITE_SPACE):
                return offset, text.rstrip("\r\n")
            offset += len(line)
        offset = end
    return 0, None


def _terminate_last_line(data: bytes, is_final: bool) -> bytes:
    """Append a newline to an unterminated last line if the file is final; otherwise drop that line."""
    if not data or data.endswith((b"\n", b"\r")):
        return data
    return (
        data + b"\n"
        if is_final
        else data[: max(data.rfind(b"\n"), data.rfind(b"\r")) + 1]
    )


def _summarize(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = []
        for split in batch.to_pylist():
            with _open(split) as file:
                offset, data = read_range_lines(file, split, _LINE_END)
            if data := _terminate_last_line(data, split["is_final"]):
                summaries.append(
                    split | CsvBlock(data, offset, split["width"]).summary()
                )
        yield pa.RecordBatch.from_pylist(summaries, schema)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open(split) as file:
            data = file.read_at(
                min(split["end"], split["length"]) - split["start"], split["start"]
            )
        bounds, lines = CsvBlock(
            _terminate_last_line(data, is_final=True), split["start"], split["width"]
        ).records()
        file_name, arrived_at = (
            pa.repeat(split[column], len(lines))
            for column in ("file_name", "arrived_at")
        )
        columns = [file_name, bounds[:-1], arrived_at, lines, bounds[1:]]
        yield pa.record_batch(
            columns, ["file_name", "byte_offset", "arrived_at", "line", "next_offset"]
        )
