"""Split text files into byte ranges that tasks can read in parallel, starting from any offset.

Spark's text source always reads from the start of a file, exposes no offsets, and treats a partial last line as
complete. Here Spark lists the files and partitions their ranges, and each task seeks using Arrow's file systems.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    now,
    raise_error,
    sequence,
    unix_micros,
    when,
)

from salesmill.functions.dates import to_utc_timestamp_ntz
from salesmill.plans.session import shuffle_partitions

RANGE_BYTES = 16 * 2**20
LOOK_AHEAD_BYTES = 2**16

_SHORT_RANGE_BYTES = 2**20


def list_files(
    spark: SparkSession, paths: str | list[str], settle_seconds: float = 0
) -> DataFrame:
    """List non-empty files without opening them: ``file_name``, ``length``, ``arrived_at`` (UTC) and ``is_final``.

    ``file_name`` is the full URI, which distinguishes files with the same name in different directories. A file is
    final once it has not been modified for ``settle_seconds``. Length and modification time are as of this call.
    """
    modified_at = col("_metadata.file_modification_time")
    is_stable = unix_micros(now()) - unix_micros(modified_at) >= settle_seconds * 1e6
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_size").alias("length"),
            to_utc_timestamp_ntz(modified_at).alias("arrived_at"),
            (is_stable if settle_seconds else lit(True)).alias("is_final"),
        )
    )


def has_unread_bytes(offset: Column) -> Column:
    """Return whether a file listed by :func:`list_files` has bytes beyond the committed ``offset``.

    A file shorter than its offset was truncated or replaced, which raises an error. Waiting for it to grow past the
    offset again would skip its first lines and resume in the middle of a line.
    """
    message = concat(
        "file_name",
        lit(" has lost bytes that were already taken; give new content a new name"),
    )
    return when(col("length") < offset, raise_error(message)).otherwise(
        col("length") > offset
    )


def byte_ranges(files: DataFrame, max_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split each file from ``committed_offset`` to ``length`` into ranges, one row each with ``start`` and ``stop``.

    Ranges are smaller than ``max_bytes`` when a file would otherwise leave cores idle.
    """
    spark = files.sparkSession
    offset = col("committed_offset")
    length = col("length")
    bytes_per_core = ceil((length - offset) / spark.sparkContext.defaultParallelism)
    size = least(greatest(bytes_per_core, lit(_SHORT_RANGE_BYTES)), lit(max_bytes))
    ranges = files.where(offset < length).withColumn(
        "start", explode(sequence(offset, length - 1, size))
    )
    return ranges.withColumn("stop", least(col("start") + size, length)).repartition(
        shuffle_partitions(spark)
    )


def read_range_lines(
    file: pa.NativeFile, byte_range: dict, delimiter: re.Pattern
) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines starting in a :func:`byte_ranges` row. The last may be unterminated."""
    start = byte_range["start"]
    stop = byte_range["stop"]
    if start > byte_range["committed_offset"]:
        start = next_line_start(file, start, stop, delimiter)
    if start == stop:
        return start, b""
    return start, file.read_at(
        next_line_start(file, stop, byte_range["length"], delimiter) - start, start
    )


def next_line_start(
    file: pa.NativeFile, position: int, limit: int, delimiter: re.Pattern
) -> int:
    """Return the first offset at or after ``position`` that follows a ``delimiter``, capped at ``limit``."""
    for offset in range(position - 1, limit - 1, LOOK_AHEAD_BYTES):
        if match := delimiter.search(
            file.read_at(min(LOOK_AHEAD_BYTES + 1, limit - offset), offset)
        ):
            return offset + match.end()
    return limit
