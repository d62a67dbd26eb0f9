"""Stage seekable copies of files that only Spark can read because of their file system or Hadoop-specific codec.

Spark's text source reads these files by input split, and each task writes its split to scratch space as one chunk.
Concatenating the chunks in order reproduces the file's bytes, so offsets are the same as when reading it directly.
"""

import uuid
from bisect import bisect_left, bisect_right
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    raise_error,
    regexp_extract,
    when,
)

from salesmill.plans.scratch import materialize
from salesmill.sources.file_ranges import list_files
from salesmill.sources.files import escape_glob_path, locate

#: Compressed file extensions. Arrow can't decompress the last three in Hadoop's framing format.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|deflate|lz4|snappy)$"
_HADOOP_CODEC_PATTERN = r"\.(deflate|lz4|snappy)$"
_FILE_SYSTEM_PATTERN = r"^[^:/]*:(//[^/]*)?"


def with_locations(files: DataFrame, listing: DataFrame, scratch: str) -> DataFrame:
    """Add a ``location`` column to ``files`` (a subset of ``listing``) with the URI that tasks should read.

    This is the original URI if Arrow can open it, and otherwise a :class:`ChunkedFile` directory under ``scratch``.
    Spark can't seek, so files are staged in full. A file that grows during staging is skipped until a later run, or
    raises an error if it was marked final. Only the names of the files to stage are collected to the driver.
    """
    name = col("file_name")
    fs_root = regexp_extract(name, _FILE_SYSTEM_PATTERN, 0)
    is_hadoop_codec = name.rlike(_HADOOP_CODEC_PATTERN)
    file_systems = (
        listing.groupBy(fs_root).agg(F.min(name), bool_or(is_hadoop_codec)).collect()
    )
    inaccessible_roots = [
        root for root, sample_uri, _ in file_systems if not _is_accessible(sample_uri)
    ]
    if not inaccessible_roots and not any(
        has_hadoop_codec for *_, has_hadoop_codec in file_systems
    ):
        return files.withColumn("location", name)
    if not _is_accessible(scratch):
        raise ValueError(
            f"pyarrow can't reach {scratch}; set spark.checkpoint.dir to a folder that it can"
        )
    needs_copy = fs_root.isin(inaccessible_roots) | is_hadoop_codec
    return (
        files.where(~needs_copy)
        .withColumn("location", name)
        .unionByName(_stage_files(files.where(needs_copy), scratch))
    )


class ChunkedFile:
    """Random-access reader for a file staged as chunks.

    Spark's reader strips the byte-order mark, so it is restored if the chunks total less than the file's ``length``.
    """

    def __init__(self, location: str, length: int = 0):
        self._system, chunk_dir = locate(location)
        chunks = [
            file
            for file in self._system.get_file_info(FileSelector(chunk_dir))
            if file.base_name.isdigit()
        ]
        self._pieces = sorted(chunks, key=lambda chunk: int(chunk.base_name))
        sizes = [chunk.size for chunk in self._pieces]
        self._mark = BOM_UTF8 if length > sum(sizes) else b""
        *self._starts, self.size = accumulate(sizes, initial=len(self._mark))

    def read_at(self, nbytes: int, offset: int) -> bytes:
        end = offset + nbytes
        parts = [self._mark[offset:end]]
        for index in range(
            max(bisect_right(self._starts, offset) - 1, 0),
            bisect_left(self._starts, end),
        ):
            chunk = self._pieces[index]
            chunk_start = self._starts[index]
            read_start = max(offset - chunk_start, 0)
            read_end = min(end - chunk_start, chunk.size)
            if read_start < read_end:
                with self._system.open_input_file(chunk.path) as file:
                    parts.append(file.read_at(read_end - read_start, read_start))
        return b"".join(parts)


def _is_accessible(uri: str) -> bool:
    try:
        fs, path = locate(uri)
        fs.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _stage_files(files: DataFrame, scratch: str) -> DataFrame:
    spark = files.sparkSession
    name = col("file_name")
    with_location = files.withColumn(
        "location", concat(lit(f"{scratch}/"), md5(name), lit("/"))
    )
    paths = [escape_glob_path(uri) for uri, in files.select(name).collect()]
    if not paths:
        return with_location
    lines = spark.read.text(paths, lineSep="\n").select(
        concat_ws("/", md5("_metadata.file_path"), "_metadata.file_block_start").alias(
            "piece"
        ),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    staged_locations = materialize(
        lines.mapInArrow(partial(_write_chunks, scratch=scratch), "location string")
    )

    current_lengths = list_files(spark, paths).select(
        name, col("length").alias("length_now")
    )
    changed_error = raise_error(
        concat(name, lit(" has changed while it was read; give it longer to settle"))
    )
    is_unchanged = when(col("length") == col("length_now"), True).when(
        col("is_final"), changed_error
    )
    unchanged_files = with_location.join(current_lengths, "file_name").where(
        is_unchanged
    )
    return unchanged_files.join(staged_locations, "location", "left_semi").select(
        *with_location.columns
    )


def _write_chunks(
    batches: Iterator[pa.RecordBatch], scratch: str
) -> Iterator[pa.RecordBatch]:
    """Write each chunk to a temporary file and rename it when complete, so failed or duplicate tasks are safe."""
    fs, root = locate(scratch)
    for chunk_key, runs in groupby(
        (run for batch in batches for run in _runs(batch)), itemgetter(0)
    ):
        chunk_dir = chunk_key.partition("/")[0]
        fs.create_dir(f"{root}/{chunk_dir}")
        temp_path = f"{root}/{chunk_dir}/draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for _, data in runs:
                file.write(data)
        fs.move(temp_path, f"{root}/{chunk_key}")
        yield pa.record_batch({"location": [f"{scratch}/{chunk_dir}/"]})


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    runs = pc.run_end_encode(batch["piece"])
    ends = runs.run_ends.to_pylist()
    for chunk_key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
        yield chunk_key, b"".join(batch["line"][start:end].to_pylist())
