"""The cleaned sales store: a Parquet table partitioned as ``month=.../region=...``.

Any tool that supports partitioned Parquet can read it. Changes are staged in directories that such tools ignore, so
the next run can complete an interrupted write. The store supports one writer at a time. Rows loaded with a
``file_name`` retain it across rewrites, so that a source file's rows can be rolled back.

- ``_loads/<id>`` stages an append until its files are moved into place, then remains as that load's commit record.
- ``_rewrites/<id>`` stages replacement rows until their partitions have been overwritten.
- ``_amendments/<id>`` does the same for tables attached to loads.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Mapping
from contextlib import suppress
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from salesmill.plans.session import run_concurrently, session_settings
from salesmill.schema import CLEANED_COLUMNS, STORED_LINES
from salesmill.sources.changes import StagedChange, TransientChanges, is_applied
from salesmill.sources.files import Folder, OwnedFolder
from salesmill.sources.tables import create_dataframe, replace_table

PARTITION_COLUMNS = ("month", "region")
ROWS_PER_FILE = 5_000_000
_ROWS_PER_SHARED_TASK = 250_000

Partition = tuple[str, str]

_PARTITION_SCHEMA = "month string, region string"
_TOTALS_SCHEMA = f"{_PARTITION_SCHEMA}, files bigint, row_count bigint, total_qty bigint, total_revenue double"
# File creation dominates a small load that touches many partitions, so keep AQE from coalescing it into one task.
_WRITE_ON_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Each task commits its own output files. This is safe only if nothing reads them before the whole job succeeds.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


class SalesStore:
    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.rows_per_file = rows_per_file
        self._rewrites = TransientChanges(
            self.root / "_rewrites", lambda staging: self._publish(staging)
        )
        self._amendments = TransientChanges(self.root / "_amendments", self._amend)

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. The result is empty if nothing has been written yet."""
        return self.read_with_origin().drop("file_name")

    def read_with_origin(self) -> DataFrame:
        """Like :meth:`read`, but include each row's source ``file_name`` (null if the load didn't provide one)."""
        return self._scan([self.root.path] if self.root.exists() else []).select(
            *STORED_LINES.names
        )

    def version(self) -> str:
        """Return a hash of all data file paths, which changes whenever the stored data changes."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.root.create().path)
        )
        return files.agg(F.hex(coalesce(bit_xor(xxhash64("path")), lit(0)))).first()[0]

    def read_slice(
        self, months: Iterable[str] | None = None, regions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given months and regions (None means all) without listing or opening files in other partitions."""
        return self.read_partitions(self.partitions(months, regions)).drop("file_name")

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, including the ``file_name`` column needed to rewrite them."""
        return self._scan(
            [self._folder(partition).path for partition in partitions]
        ).select(*STORED_LINES.names)

    def partitions(
        self, months: Iterable[str] | None = None, regions: Iterable[str] | None = None
    ) -> list[Partition]:
        """List the existing (month, region) partitions that match the given filters (None means all)."""
        months, regions = (
            None if values is None else set(values) for values in (months, regions)
        )
        return [
            (month, region)
            for month, month_dir in _list_partition_folders(self.root, "month", months)
            for region, _ in _list_partition_folders(month_dir, "region", regions)
        ]

    def folder_totals(self) -> DataFrame:
        """Return ``files``, ``row_count``, ``total_qty`` and ``total_revenue`` for each non-empty partition.

        Selecting only the counts reads only the Parquet footers.
        """
        if not self.root.exists():
            return create_dataframe(self.spark, [], _TOTALS_SCHEMA)
        aggs = {
            "row_count": count("*"),
            "total_qty": F.sum("quantity"),
            "total_revenue": F.sum("revenue"),
        }
        by_file = self._scan([self.root.path]).groupBy(
            *PARTITION_COLUMNS, "_metadata.file_name"
        )
        by_partition = by_file.agg(
            *(expr.alias(name) for name, expr in aggs.items())
        ).groupBy(*PARTITION_COLUMNS)
        return by_partition.agg(
            count("*").alias("files"), *(F.sum(name).alias(name) for name in aggs)
        )

    def overwrite(self, cleaned: DataFrame) -> None:
        """Overwrite the entire store, including its load history."""
        self._write(cleaned, self.root)

    def append(
        self,
        cleaned: DataFrame,
        load_id: str,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> Folder:
        """Append rows as new files, leaving existing files untouched. Idempotent per ``load_id``.

        ``attachments`` are tables, such as input offsets, that are written to the load directory and committed
        atomically with the load. Returns the load directory.
        """
        self.recover()
        load = self.root / "_loads" / load_id
        writes = [
            partial(replace_table, table, (load / name).path)
            for name, table in (attachments or {}).items()
        ]
        self._load(load).make(
            lambda dest: run_concurrently(
                self.spark, partial(self._draft, cleaned, dest), *writes
            )
        )
        return load

    def has_load(self, load_id: str) -> bool:
        """Return whether the load is committed, first completing it if it was interrupted after the commit."""
        self.recover()
        return self._load(self.root / "_loads" / load_id).finish()

    def loads(self, prefix: str) -> list[Folder]:
        """List committed load directories with ID ``prefix``, sorted by ID. Interrupted loads are completed first."""
        self.recover()
        return [
            load
            for load in (self.root / "_loads").subfolders(prefix)
            if self._load(load).finish()
        ]

    def finish_loads(self) -> list[Folder]:
        """Complete all committed but interrupted changes, and return all committed load directories."""
        return self.loads("")

    def last_load(self, prefix: str) -> Folder | None:
        """Return the last entry of :meth:`loads` without checking the earlier ones."""
        self.recover()
        latest_first = reversed((self.root / "_loads").subfolders(prefix))
        return next((load for load in latest_first if self._load(load).finish()), None)

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        cleaned: DataFrame,
        to_append: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``cleaned``, and truncate the remaining ``partitions``.

        ``cleaned`` may be derived from those same partitions, provided that :meth:`recover` ran before they were read.
        Rows in ``to_append`` are appended to other partitions as part of the same commit.
        """

        def stage_rewrite(staging: Folder) -> None:
            _to_store_schema(cleaned).write.options(**_COMMIT_IN_TASKS).parquet(
                (staging / "rows").path
            )
            create_dataframe(self.spark, partitions, _PARTITION_SCHEMA).coalesce(
                1
            ).write.parquet((staging / "folders").path)
            if to_append is not None:
                self._draft(to_append, staging / "added")

        self._rewrites.make(stage_rewrite)

    def replace_attachments(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite attachment ``name`` for each load ID in ``tables``. New tables may be derived from the old ones."""

        def stage_attachments(staging: Folder) -> None:
            for load_id, table in tables.items():
                table.write.parquet((staging / load_id / name).path)

        self._amendments.make(stage_attachments)

    def recover(self) -> None:
        """Complete any interrupted overwrite. Until then, some partitions or attachments may be stale or missing."""
        self._rewrites.finish()
        self._amendments.finish()

    def leftover_files(self) -> list[str]:
        """List orphaned Parquet files left uncommitted by interrupted runs. Committed changes are completed first."""
        loads = self.finish_loads()
        changes = [
            *loads,
            *self._rewrites.parent.subfolders(),
            *self._amendments.parent.subfolders(),
        ]
        staging_dirs = [
            staging for change in changes for staging in change.subfolders("draft-")
        ]
        uncommitted_loads = [
            load for load in (self.root / "_loads").subfolders() if not is_applied(load)
        ]
        temp_dirs = [
            *self.root.subfolders("_temporary"),
            *self.root.subfolders(".spark-staging-"),
        ]
        return [
            uri
            for folder in (*staging_dirs, *uncommitted_loads, *temp_dirs)
            for uri in folder.files(".parquet")
        ]

    def _load(self, load_dir: Folder) -> StagedChange:
        return StagedChange(load_dir, lambda staging: staging.move_into(self.root))

    def _publish(self, staging: Folder) -> None:
        """Overwrite partitions from a staged rewrite, each with as few files as ``rows_per_file`` allows."""
        rows = self.spark.read.schema(STORED_LINES).parquet((staging / "rows").path)
        targets = self.spark.read.schema(_PARTITION_SCHEMA).parquet(
            (staging / "folders").path
        )
        counts = rows.select(*PARTITION_COLUMNS, lit(1).alias("lines")).union(
            targets.withColumn("lines", lit(0))
        )
        sizes = {
            (month, region): size
            for month, region, size in counts.groupBy(*PARTITION_COLUMNS)
            .sum()
            .collect()
        }

        writer = (
            self._one_task_per_file(rows, sizes)
            .write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
        )
        writer.options(partitionOverwriteMode="DYNAMIC", **_COMMIT_IN_TASKS).parquet(
            self.root.path
        )

        empty_df = rows.drop(*PARTITION_COLUMNS).limit(0)
        for partition in (partition for partition, size in sizes.items() if not size):
            empty_df.write.mode("overwrite").parquet(self._folder(partition).path)
        if (staging / "added").exists():
            (staging / "added").move_into(self.root)

    def _one_task_per_file(
        self, rows: DataFrame, sizes: Mapping[Partition, int]
    ) -> DataFrame:
        """Distribute each partition's rows evenly across its files. The broadcast table has one row per partition.

        Each task sorts everything it writes, so only small files share a task, capped at one file's worth of rows.
        """
        rows_per_core = (
            sum(sizes.values()) // self.spark.sparkContext.defaultParallelism
        )
        assignments, num_tasks, capacity = [], 0, 0
        for partition in sorted(filter(sizes.get, sizes), key=sizes.get, reverse=True):
            num_files = math.ceil(sizes[partition] / self.rows_per_file)
            if sizes[partition] > capacity:
                num_tasks = num_tasks + num_files
                capacity = min(rows_per_core, self.rows_per_file, _ROWS_PER_SHARED_TASK)
            capacity -= sizes[partition]
            assignments.append((*partition, num_files, num_tasks - num_files))

        layout = broadcast(
            create_dataframe(
                self.spark,
                assignments,
                f"{_PARTITION_SCHEMA}, files int, first_task int",
            )
        )
        salted = rows.withColumn(
            "draw", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        task_id = (col("first_task") + pmod("draw", "files")).cast("int")
        salted = salted.join(layout, list(PARTITION_COLUMNS)).withColumn(
            "task", task_id
        )
        return salted.repartitionById(max(num_tasks, 1), "task").select(
            *STORED_LINES.names
        )

    def _amend(self, staging: Folder) -> None:
        for load in staging.subfolders():
            for table in load.subfolders():
                replace_table(
                    self.spark.read.parquet(table.path),
                    (self.root / "_loads" / load.name / table.name).path,
                )

    def _draft(self, cleaned: DataFrame, staging: Folder) -> None:
        self._write(cleaned, staging, **_COMMIT_IN_TASKS)

    def _write(self, cleaned: DataFrame, target: Folder, **options) -> None:
        """Rebalance and write, so small partitions get one file and large ones, such as undated rows, can be split."""
        rebalanced = _to_store_schema(cleaned).hint("rebalance", *PARTITION_COLUMNS)
        writer = (
            rebalanced.write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
            .options(**options)
        )
        with session_settings(cleaned.sparkSession, _WRITE_ON_ALL_CORES):
            writer.options(
                partitionOverwriteMode="STATIC", maxRecordsPerFile=self.rows_per_file
            ).parquet(target.path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_dataframe(self.spark, [], STORED_LINES)
        return (
            self.spark.read.schema(STORED_LINES)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )

    def _folder(self, partition: Partition) -> Folder:
        month, region = map(_escape_label, partition)
        return self.root / f"month={month}" / f"region={region}"


class LoadSeries:
    """A sequence of appends with increasing IDs, such as micro-batches, where the last ID is the high-water mark.

    Only the latest ``kept`` commit records created by this run are retained, so the cost of a restart, and of any job
    that scans the store's loads, doesn't grow with the stream's uptime.
    """

    def __init__(self, store: SalesStore, kept: int):
        self._store, self._kept = store, max(kept, 1)
        self._records: deque[OwnedFolder] = deque()

    def append(self, cleaned: DataFrame, load_id: str) -> None:
        # A micro-batch has its own SparkSession.
        store = SalesStore(
            cleaned.sparkSession, self._store.root.path, self._store.rows_per_file
        )
        created_dirs = []
        with suppress(FileExistsError):
            created_dirs.append(OwnedFolder(store.root / "_loads", load_id, exact=True))
        store.append(cleaned, load_id)
        self._records += created_dirs
        while len(self._records) > self._kept:
            self._records.popleft().remove()


def _to_store_schema(cleaned: DataFrame) -> DataFrame:
    source_file = col("file_name") if "file_name" in cleaned.columns else lit(None)
    return cleaned.select(
        *CLEANED_COLUMNS, source_file.cast("string").alias("file_name")
    )


def _list_partition_folders(
    parent: Folder, column: str, wanted: set[str] | None
) -> list[tuple[str, Folder]]:
    partitions = (
        (unquote(folder.name.partition("=")[2]), folder)
        for folder in parent.subfolders(f"{column}=")
    )
    return [
        (value, folder)
        for value, folder in partitions
        if wanted is None or value in wanted
    ]


def _escape_label(label: str) -> str:
    """Escape a partition value the way Spark does in directory names."""
    return re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        label,
    )
