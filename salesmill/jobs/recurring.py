"""Recurring, unattended loads that record each run's per-file results in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnotnull,
    lit,
    when,
)

from salesmill.jobs.analytics import refresh_reports
from salesmill.operators.cleaning import clean_sales
from salesmill.operators.landing import (
    Headers,
    advance_offsets,
    find_duplicate_files,
    file_quality,
    latest_offsets,
    redelivered_files,
    scan_lines,
    sequence_digests,
    unreadable_lines,
    filter_uncommitted_lines,
)
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize, materialize_measured, releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.schema import FILE_OFFSETS
from salesmill.sources.file_ranges import RANGE_BYTES, list_files
from salesmill.sources.growing_files import read_complete_lines
from salesmill.sources.progress import LoadProgress
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.text_files import SETTLE_SECONDS, CsvFiles

_FOLLOWED_HEADERS = "file_name string, byte_offset bigint, line string"
_JUDGED_FILES = (
    "file_name string, length bigint, arrived_at timestamp_ntz, digest string, status string, reason string, "
    "new_rows bigint"
)
_FILE_VERSION = ["file_name", "length", "arrived_at"]
_FAULTS = ("bad_discounts", "bad_prices", "bad_dates")


@releasing_scratch()
def follow_growing_files(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    progress_dir: str,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Tail CSV files, reading and appending only the lines completed since the last run.

    Files must be append-only, with a header followed by one record per line. Headers are saved with the offsets, so
    the only bytes read twice are those of a last line without an LF, which is deferred to a later run. Malformed
    lines go to ``set_aside`` in the run's directory under ``progress_dir``. A run with no new lines writes nothing.

    Returns one row per file with a complete line: its ``committed_offset``, and this run's ``lines_taken``,
    ``rows_added`` and ``revenue_added``.
    """
    progress = LoadProgress(SalesStore(spark, store_dir), progress_dir)
    committed_offsets = progress.latest("offsets", FILE_OFFSETS)
    new_lines, metrics = materialize_measured(
        read_complete_lines(landing_dir, committed_offsets, range_bytes),
        lines=count("*"),
    )
    if not metrics["lines"]:
        zero = lit(0).cast("bigint")
        return committed_offsets.withColumns(
            {"lines_taken": zero, "rows_added": zero, "revenue_added": lit(0.0)}
        )

    saved_headers = progress.latest("headers", _FOLLOWED_HEADERS)
    headers = Headers(
        saved_headers.union(
            new_lines.where("byte_offset = 0").select(*saved_headers.columns)
        ),
        are_first=True,
    )
    cleaned_df = clean_sales(scan_lines(new_lines, headers))
    offsets = advance_offsets(new_lines, committed_offsets)
    ledger = _build_ledger(
        offsets.join(_count_per_file(new_lines, "lines_taken"), "file_name", "left"),
        cleaned_df,
    )
    load_tables = {
        "offsets": offsets,
        "headers": headers.first_lines,
        "set_aside": unreadable_lines(new_lines, headers),
    }
    return progress.commit(cleaned_df, ledger=ledger, **load_tables)["ledger"]


@releasing_scratch()
def scheduled_load(
    spark: SparkSession,
    landing: str | DataFrame,
    store_dir: str,
    progress_dir: str,
    tables_dir: str,
    offsets: DataFrame | None = None,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Validate the landed files, append new lines from the accepted ones, and refresh the report tables.

    ``landing`` is a directory of CSV files or a DataFrame of their lines. Each file is classified as a whole, as in
    :func:`classify_files`, and resumes from the greater of its committed offset and the one in ``offsets``. Offsets
    advance only for accepted files, so a file that is fixed in place is loaded by a later run.

    For a directory, only new and modified files are read. The rest keep their saved statuses, and saved digests
    detect duplicates even after the original is deleted. A file that ends mid-record is ``unfinished``, and is
    classified once it is complete or has been unchanged for ``settle_seconds``.

    The run's directory under ``progress_dir`` contains the ``offsets``, the ``refused`` files with reasons, the
    malformed lines past the offsets in ``set_aside``, and the ``ledger``. Returns the ledger, which lists each file's
    ``status``, pending ``new_rows``, ``rows_added`` and ``revenue_added``.
    """
    store = SalesStore(spark, store_dir)
    progress = LoadProgress(store, progress_dir)
    committed_offsets = progress.latest("offsets", FILE_OFFSETS)
    if offsets is not None:
        committed_offsets = latest_offsets(committed_offsets, offsets)

    if isinstance(landing, DataFrame):
        ledger = _load_line_table(landing, committed_offsets, progress)
    else:
        ledger = _load_changed_files(
            materialize(list_files(spark, landing, settle_seconds)),
            committed_offsets,
            progress,
        )
    refresh_reports(store, ReportTables(spark, tables_dir))
    return ledger


def _load_line_table(
    lines: DataFrame, committed_offsets: DataFrame, progress: LoadProgress
) -> DataFrame:
    headers = Headers(lines)
    statuses, new_lines = run_concurrently(
        lines.sparkSession,
        lambda: classify_files(lines, headers),
        lambda: materialize(filter_uncommitted_lines(lines, committed_offsets)),
    )
    return _commit(
        _add_new_row_counts(statuses, new_lines, headers),
        new_lines,
        headers,
        committed_offsets,
        progress,
    )


def _load_changed_files(
    listing: DataFrame, committed_offsets: DataFrame, progress: LoadProgress
) -> DataFrame:
    status = col("status")
    classified_files = progress.latest("files", _JUDGED_FILES).where(
        status != "unfinished"
    )
    changed_files = materialize(
        listing.join(classified_files, _FILE_VERSION, "left_anti")
    )
    prior_files = classified_files.join(changed_files, "file_name", "left_anti")
    prior_files = prior_files.withColumn(
        "new_rows", when(status == "accepted", 0).otherwise(col("new_rows"))
    )

    files = CsvFiles(listing.sparkSession, changed_files).whole_files()
    lines = materialize(files.lines)
    headers = Headers(files.first_lines, are_first=True)
    digests = materialize(
        changed_files.join(sequence_digests(lines), "file_name", "left")
    )
    # Treat a previously classified file as the original, even if its duplicate has an earlier arrival time.
    all_files = prior_files.unionByName(digests, allowMissingColumns=True).withColumn(
        "is_new", status.isNull()
    )
    duplicates = find_duplicate_files(all_files, "is_new", "arrived_at").select(
        "file_name", "original_file"
    )
    statuses = digests.join(
        _assign_file_statuses(file_quality(lines, headers=headers), duplicates),
        "file_name",
        "left",
    )
    default_status = when(col("is_final"), "empty").otherwise("unfinished")

    new_lines = filter_uncommitted_lines(lines, committed_offsets)
    statuses = _add_new_row_counts(
        statuses.withColumn("status", coalesce(status, default_status)),
        new_lines,
        headers,
    )
    known_files = materialize(prior_files.unionByName(statuses.drop("is_final")))
    return _commit(
        known_files.join(listing, "file_name", "left_semi"),
        new_lines,
        headers,
        committed_offsets,
        progress,
        files=known_files,
    )


def _add_new_row_counts(
    statuses: DataFrame, new: DataFrame, headers: Headers
) -> DataFrame:
    return statuses.join(
        _count_per_file(scan_lines(new, headers), "new_rows"), "file_name", "left"
    )


def _commit(
    statuses: DataFrame,
    new: DataFrame,
    headers: Headers,
    committed_offsets: DataFrame,
    progress: LoadProgress,
    **tables
) -> DataFrame:
    """Append the ``new`` lines from accepted files in a single commit, and return the run's ledger."""
    files = Lookup(
        statuses.select("file_name", "status", "reason", "new_rows"), "file_name"
    )
    status = col("status")
    accepted_lines = files.where(status == "accepted").join(new, "left_semi")
    cleaned_df = clean_sales(scan_lines(accepted_lines, headers))
    committed_tables = progress.commit(
        cleaned_df,
        offsets=advance_offsets(accepted_lines, committed_offsets),
        refused=files.table.where(status.isin("duplicate", "held")).drop("new_rows"),
        set_aside=unreadable_lines(new, headers),
        ledger=_build_ledger(files.table.drop("reason"), cleaned_df),
        **tables,
    )
    return committed_tables["ledger"]


def classify_files(lines: DataFrame, headers: Headers | None = None) -> DataFrame:
    """Assign each file the first matching ``status``, with a readable ``reason`` for duplicate and held files.

    A file is ``duplicate`` if it matches one that arrived earlier, ``held`` if its discounts, prices or dates are
    mostly invalid, ``empty`` if it has no rows, and otherwise ``accepted``.
    """
    quality_df, duplicates = run_concurrently(
        lines.sparkSession,
        lambda: materialize(file_quality(lines, headers=headers)),
        lambda: redelivered_files(lines),
    )
    return _assign_file_statuses(quality_df, duplicates)


def _assign_file_statuses(quality_df: DataFrame, copies: DataFrame) -> DataFrame:
    is_duplicate = isnotnull("original_file")
    verdict = col("verdict")
    held_reason = format_string(
        "of %s rows, %s have a bad discount, %s a bad price, %s a bad date",
        "row_count",
        *_FAULTS,
    )
    status = (
        when(is_duplicate, "duplicate")
        .when(verdict == "passed", "accepted")
        .otherwise(verdict)
    )
    reason = when(is_duplicate, concat(lit("same lines as "), "original_file")).when(
        verdict == "held", held_reason
    )
    return quality_df.join(copies, "file_name", "left").select(
        "file_name", status.alias("status"), reason.alias("reason")
    )


def _count_per_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("file_name").agg(count("*").alias(name))


def _build_ledger(files: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Join per-file row counts and revenue from ``cleaned_df`` to ``files``, filling missing metrics with 0."""
    totals = cleaned_df.groupBy("file_name").agg(
        count("*").alias("rows_added"), F.sum("revenue").alias("revenue_added")
    )
    return files.join(totals, "file_name", "left").fillna(0)
