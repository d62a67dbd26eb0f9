"""Jobs that write a store or a summary. Jobs that modify existing data run on a copy of the stored sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from salesmill.jobs import (
    corrections,
    ingest,
    maintenance,
    recurring,
    retention,
    standardize,
)
from salesmill.jobs.analytics import refresh_reports
from salesmill.jobs.summaries import CustomerSummary, MonthlySummary, Summary
from salesmill.operators.cleaning import clean_sales
from salesmill.operators.reports import customer_order_summary
from salesmill.plans.scratch import scratch_folder
from salesmill.plans.session import run_concurrently
from salesmill.schema import GUEST_EMAIL
from salesmill.sources.csv_files import write_csv
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import PARTITION_COLUMNS, SalesStore
from salesmill.sources.tables import read_table, stored_sales

SLICE_MONTHS = ("2025-10", "2025-11", "2025-12")
SLICE_REGIONS = ("north", "west")
RELOADED_MONTHS = ("2025-01", "2025-02", "2025-03", "2025-04", "2025-05", "2025-06")
RETENTION_CUTOFF = date(2024, 1, 1)

_FOLDER = list(PARTITION_COLUMNS)


def batch_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on a CSV export of the raw sales; return the stored monthly summary."""
    work_dir = scratch_folder(spark, "batch-etl")
    export_dir, store_dir, reports_dir = (
        (work_dir / name).path for name in ("export", "store", "reports")
    )
    write_csv(read_table(spark, data_dir, "raw_sales"), export_dir)
    return ingest.run_batch_etl(spark, export_dir, store_dir, reports_dir).read(
        "monthly_sales_summary"
    )


def ingest_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into a new store; return its rows."""
    work_dir = scratch_folder(spark, "ingest")
    store = SalesStore(spark, (work_dir / "store").path)
    ingest.ingest_and_clean(
        read_table(spark, data_dir, "csv_lines"), store, (work_dir / "set_aside").path
    )
    return store.read()


def read_store_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales for Q4 2025 in the north and west regions, reading only those partitions."""
    return _create_working_copy(spark, data_dir).read_slice(SLICE_MONTHS, SLICE_REGIONS)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed lines past the committed offsets; return prior and added row counts and totals per partition."""
    store = _create_working_copy(spark, data_dir)
    lines, offsets = (
        read_table(spark, data_dir, name) for name in ("csv_lines", "file_offsets")
    )
    ingest.incremental_load(lines, store, offsets)
    rows_added = (col("row_count") - col("rows_before")).alias("rows_added")
    partition_totals = _compare_folder_totals(spark, data_dir, store)
    return partition_totals.select(
        *_FOLDER, "rows_before", rows_added, "total_qty", "total_revenue"
    )


def scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files, load new rows from the accepted ones and rebuild the reports; return the ledger."""
    store = _create_working_copy(spark, data_dir)
    work_dir = scratch_folder(spark, "scheduled-load")
    lines, offsets = (
        read_table(spark, data_dir, name) for name in ("csv_lines", "file_offsets")
    )
    progress_dir = (work_dir / "progress").path
    reports_dir = (work_dir / "reports").path
    return recurring.scheduled_load(
        spark, lines, store.root.path, progress_dir, reports_dir, offsets
    )


def reload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the first half of 2025 from the raw export; return before/after row counts and revenue per partition."""
    store = _create_working_copy(spark, data_dir)
    maintenance.reload_months(store, _cleaned_export(spark, data_dir), RELOADED_MONTHS)
    rows_after = col("row_count").alias("rows_after")
    return _compare_folder_totals(spark, data_dir, store).select(
        *_FOLDER, "rows_before", rows_after, "total_revenue"
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw export into the store by order ID; return change counts and revenue per partition."""
    store = _create_working_copy(spark, data_dir)
    quarantine_dir = scratch_folder(spark, "set-aside").path
    return _with_revenue(
        maintenance.upsert_orders(
            store, _cleaned_export(spark, data_dir), quarantine_dir
        ),
        store,
    )


def retract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files, then retract duplicate and held ones; return kept and retracted totals per partition."""
    lines = read_table(spark, data_dir, "csv_lines")
    reports_dir = scratch_folder(spark, "reports").path

    def load_all_files() -> SalesStore:
        store = _create_working_copy(spark, data_dir)
        ingest.incremental_load(lines, store)
        refresh_reports(store, ReportTables(spark, reports_dir))
        return store

    store, file_statuses = run_concurrently(
        spark, load_all_files, lambda: recurring.classify_files(lines)
    )
    rejected_files = file_statuses.where(col("status").isin("duplicate", "held"))
    return _with_revenue(
        corrections.retract_files(spark, rejected_files, store.root.path, reports_dir),
        store,
    )


def replay_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export, then replay rejected rows with percentage discounts; return replayed/remaining totals."""
    work_dir = scratch_folder(spark, "replay")
    raw_sales = read_table(spark, data_dir, "raw_sales")
    quarantine_dir, store_dir, reports_dir = (
        (work_dir / name).path for name in ("quarantine", "store", "reports")
    )
    run_concurrently(
        spark,
        lambda: SalesStore(spark, store_dir).overwrite(clean_sales(raw_sales)),
        lambda: ingest.quarantine_rejected_rows(raw_sales, quarantine_dir),
    )
    return corrections.replay_rejected_rows(
        spark, quarantine_dir, store_dir, reports_dir
    )


def expire_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase emails of customers who last purchased before 2024; return erased and remaining totals per partition."""
    store = _create_working_copy(spark, data_dir)
    tables = ReportTables(spark, scratch_folder(spark, "reports").path)
    tables.replace(
        "customer_order_summary", customer_order_summary(stored_sales(spark, data_dir))
    )
    erased_counts = retention.expire_customer_data(
        spark, store.root.path, tables.root.path, RETENTION_CUTOFF
    )
    remaining_totals = (
        store.read()
        .groupBy(*_FOLDER)
        .agg(
            count("*").alias("row_count"),
            count_distinct(nullif("customer_email", lit(GUEST_EMAIL))).alias(
                "emails_left"
            ),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    totals = remaining_totals.join(erased_counts, _FOLDER, "left").fillna(
        0, ["erased_rows", "erased_people"]
    )
    return totals.select(
        *_FOLDER,
        "row_count",
        "erased_rows",
        "erased_people",
        "emails_left",
        "total_revenue"
    )


def standardize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored sales with canonical product names and categories; return changes per month and category."""
    work_dir = scratch_folder(spark, "standardized")
    store = SalesStore(spark, (work_dir / "store").path)
    tables = ReportTables(spark, (work_dir / "reports").path)
    return standardize.standardize_store(stored_sales(spark, data_dir), store, tables)


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored sales by month, then merge in the raw export; return the merged summary."""
    return _refresh_summary(
        MonthlySummary(spark, scratch_folder(spark, "monthly-summary").path), data_dir
    )


def refresh_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored sales by customer, then merge in the raw export; return the merged summary."""
    return _refresh_summary(
        CustomerSummary(spark, scratch_folder(spark, "customer-summary").path), data_dir
    )


def _refresh_summary(summary: Summary, data_dir: str) -> DataFrame:
    summary.merge(stored_sales(summary.spark, data_dir), "stored_sales")
    summary.merge(_cleaned_export(summary.spark, data_dir), "raw_sales")
    return summary.read()


def _create_working_copy(spark: SparkSession, data_dir: str) -> SalesStore:
    store = SalesStore(spark, scratch_folder(spark, "store").path)
    store.overwrite(stored_sales(spark, data_dir))
    return store


def _cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "raw_sales"))


def _with_revenue(changes: DataFrame, store: SalesStore) -> DataFrame:
    return changes.join(
        store.folder_totals().select(*_FOLDER, "total_revenue"), _FOLDER, "left"
    )


def _compare_folder_totals(
    spark: SparkSession, data_dir: str, store: SalesStore
) -> DataFrame:
    counts_before = (
        stored_sales(spark, data_dir)
        .groupBy(*_FOLDER)
        .agg(count("*").alias("rows_before"))
    )
    return counts_before.join(store.folder_totals(), _FOLDER, "full").fillna(
        0, ["rows_before", "row_count"]
    )
