"""Load CSV files into the store, either as a full load or incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salesmill.jobs.analytics import create_analytics
from salesmill.operators.cleaning import DiscountPolicy, clean_sales, get_rejected_rows
from salesmill.operators.landing import (
    Headers,
    advance_offsets,
    audit_files,
    file_quality,
    latest_offsets,
    redelivered_files,
    scan_lines,
    unreadable_lines,
    filter_uncommitted_lines,
)
from salesmill.plans.scratch import materialize, releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.schema import FILE_OFFSETS, UNREADABLE_LINES
from salesmill.sources.csv_files import read_csv
from salesmill.sources.file_ranges import list_files
from salesmill.sources.files import Folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import read_folders, replace_table
from salesmill.sources.text_files import FILE_HEADERS_SCHEMA, SETTLE_SECONDS, CsvFiles

_INCREMENT_PREFIX = "increment-"


def run_batch_etl(
    spark: SparkSession,
    csv_path: str,
    store_dir: str,
    tables_dir: str,
    policy: DiscountPolicy = DiscountPolicy.STRICT,
    set_aside_dir: str | None = None,
) -> ReportTables:
    """Clean a CSV file or directory, load it into the store, and build the report tables from the store.

    Malformed lines are quarantined in ``set_aside_dir``, which defaults to ``_set_aside`` under ``tables_dir``.
    All three outputs are fully overwritten, so the job is idempotent, even after an interrupted run.
    """
    store = SalesStore(spark, store_dir)
    tables = ReportTables(spark, tables_dir)
    with releasing_scratch():
        raw_df = read_csv(
            spark,
            csv_path,
            set_aside_dir or (tables.root / "_set_aside").path,
            with_origin=True,
        )
        store.overwrite(clean_sales(raw_df, policy))
    create_analytics(store.read(), tables)
    return tables


def scan_landing(lines: DataFrame, set_aside_dir: str) -> DataFrame:
    """Parse landed files into raw rows, and overwrite ``set_aside_dir`` with their malformed lines."""
    headers = Headers(lines)
    replace_table(unreadable_lines(lines, headers), set_aside_dir)
    return scan_lines(lines, headers)


@releasing_scratch()
def ingest_and_clean(lines: DataFrame, store: SalesStore, set_aside_dir: str) -> None:
    """Overwrite the store with the cleaned rows of landed files, and ``set_aside_dir`` with their malformed lines."""
    headers = Headers(lines)
    run_concurrently(
        store.spark,
        lambda: store.overwrite(clean_sales(scan_lines(lines, headers))),
        lambda: replace_table(unreadable_lines(lines, headers), set_aside_dir),
    )


@releasing_scratch()
def incremental_load(
    lines: DataFrame,
    store: SalesStore,
    offsets: DataFrame | None = None,
    first_lines: DataFrame | None = None,
    attachments: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean and append the lines that haven't been loaded yet, and return the updated offsets.

    Each file resumes from the greater of its offset in ``offsets`` and the one committed by the store's last
    incremental load. New rows, updated offsets and malformed lines are committed atomically in the load's
    directory, so an interruption never loses or duplicates a row. Previously loaded lines are filtered out during
    the scan. If the file headers are already known, pass them as ``first_lines`` to avoid searching ``lines``.
    ``attachments`` are saved alongside the offsets.
    """
    last_load = store.last_load(_INCREMENT_PREFIX)
    load_number = (
        int(last_load.name.removeprefix(_INCREMENT_PREFIX)) + 1 if last_load else 0
    )
    committed_offsets = _read_load_offsets(store, last_load)
    if offsets is not None:
        committed_offsets = latest_offsets(committed_offsets, offsets)
    headers, new_lines = run_concurrently(
        store.spark,
        lambda: Headers(lines if first_lines is None else first_lines),
        lambda: materialize(filter_uncommitted_lines(lines, committed_offsets)),
    )
    load_tables = {
        "offsets": advance_offsets(new_lines, committed_offsets),
        "set_aside": unreadable_lines(new_lines, headers),
    }
    load_tables |= attachments or {}
    load = store.append(
        clean_sales(scan_lines(new_lines, headers)),
        f"{_INCREMENT_PREFIX}{load_number:09d}",
        load_tables,
    )
    return _read_load_offsets(store, load)


@releasing_scratch()
def load_landing_folder(
    landing_dir: str, store: SalesStore, settle_seconds: float = SETTLE_SECONDS
) -> DataFrame:
    """Run :func:`incremental_load` on a directory of CSV files, reading only the bytes past the committed offsets.

    An unterminated last line or an unclosed quoted value may be a partial record. Loading from that point on is
    deferred until the record is complete or known to be malformed, or the file is unchanged for ``settle_seconds``.
    """
    last_load = store.last_load(_INCREMENT_PREFIX)
    offsets = _read_load_offsets(store, last_load)
    saved_headers = _read_load_table(store, last_load, "heads", FILE_HEADERS_SCHEMA)
    files = CsvFiles(
        store.spark,
        list_files(store.spark, landing_dir, settle_seconds),
        offsets,
        saved_headers,
    )
    if files.is_empty:
        return offsets
    return incremental_load(
        files.lines,
        store,
        first_lines=files.first_lines,
        attachments={"heads": files.heads},
    )


def read_saved_offsets(store: SalesStore) -> DataFrame:
    """Return the per-file offsets committed by the store's last incremental load."""
    return _read_load_offsets(store, store.last_load(_INCREMENT_PREFIX))


def _read_load_offsets(store: SalesStore, load: Folder | None) -> DataFrame:
    return _read_load_table(store, load, "offsets", FILE_OFFSETS)


def _read_load_table(
    store: SalesStore, load: Folder | None, table_name: str, schema: StructType | str
) -> DataFrame:
    return read_folders(
        store.spark,
        [load / table_name] if load and (load / table_name).exists() else [],
        schema,
    )


def read_unreadable_lines(store: SalesStore) -> DataFrame:
    """Return the malformed lines quarantined by all of the store's incremental loads."""
    return read_folders(
        store.spark,
        [load / "set_aside" for load in store.loads(_INCREMENT_PREFIX)],
        UNREADABLE_LINES,
    )


def quarantine_rejected_rows(raw_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine with the rows that batch cleaning rejects, partitioned by reason, and return them."""
    return replace_table(get_rejected_rows(raw_df), quarantine_dir, "reason")


def validate_landed_files(lines: DataFrame, held_dir: str) -> DataFrame:
    """Return each landed file's quality verdict, and overwrite ``held_dir`` with the held files and their counts."""
    quality_df = materialize(file_quality(lines))
    replace_table(quality_df.where(col("verdict") == "held"), held_dir)
    return quality_df


@releasing_scratch()
def audit_landing_folder(
    spark: SparkSession, landing_dir: str, audit_dir: str
) -> DataFrame:
    """Overwrite ``audit_dir`` with each CSV file's structure, quality and, for duplicates, ``original_file``."""
    lines = materialize(CsvFiles(spark, landing_dir).lines)
    duplicates = redelivered_files(lines).drop("line_count")
    audit_df = (
        audit_files(lines)
        .join(file_quality(lines), "file_name")
        .join(duplicates, "file_name", "left")
    )
    return replace_table(audit_df, audit_dir)
