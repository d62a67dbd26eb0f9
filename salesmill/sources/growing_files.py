"""Incrementally read complete lines from text files that are still being written, resuming from a byte offset."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmill.sources.file_ranges import (
    RANGE_BYTES,
    byte_ranges,
    has_unread_bytes,
    list_files,
    read_range_lines,
)
from salesmill.sources.files import open_file

_LINES_SCHEMA = "file_name string, byte_offset bigint, line string, next_offset bigint"
_LINE_FEED = re.compile(b"\n")


def read_complete_lines(
    input_dir: str, offsets: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read lines from each file's ``committed_offset`` as ``file_name``, ``byte_offset``, ``line``, ``next_offset``.

    A line is complete once its LF is written; the trailing LF or CRLF is stripped. A byte-order mark is included in
    the offsets but not in the text, and invalid UTF-8 is replaced with U+FFFD. Bytes before the offset are never read,
    and files with no new bytes are not opened. Bytes appended after the directory is listed are left for the next
    call. Files must be uncompressed, and a file that has become shorter than its offset raises an error.
    """
    files = (
        list_files(offsets.sparkSession, input_dir)
        .join(offsets, "file_name", "left")
        .fillna(0, ["committed_offset"])
    )
    pending_files = files.where(has_unread_bytes(col("committed_offset")))
    return byte_ranges(pending_files, range_bytes).mapInArrow(
        _read_lines, _LINES_SCHEMA
    )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with open_file(byte_range["file_name"]) as file:
            offset, data = read_range_lines(file, byte_range, _LINE_FEED)
        *lines, _ = (
            data.decode("utf-8" if offset else "utf-8-sig", "replace")
            .replace("\r\n", "\n")
            .split("\n")
        )
        if lines:
            ends = (
                offset + 1 + np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
            )
            names = pa.repeat(byte_range["file_name"], len(lines))
            starts = np.append(offset, ends[:-1])
            yield pa.record_batch(
                {
                    "file_name": names,
                    "byte_offset": starts,
                    "line": lines,
                    "next_offset": ends,
                }
            )
