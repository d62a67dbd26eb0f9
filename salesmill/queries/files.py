"""CSV queries: exports, synthetic sales, and scans and audits of landed files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs import ingest
from salesmill.operators import landing, reconciliation
from salesmill.plans.scratch import scratch_folder
from salesmill.sources import synthetic
from salesmill.sources.csv_files import read_csv, write_csv
from salesmill.sources.tables import read_table
from salesmill.sources.text_files import CsvFiles

GENERATOR_SEED = 42
GENERATOR_LAST_DAY = date(2025, 12, 31)


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw sales to CSV and return the text of each written record."""
    export_path = scratch_folder(spark, "export").path
    write_csv(read_table(spark, data_dir, "raw_sales"), export_path)
    return (
        CsvFiles(spark, export_path)
        .lines.where("byte_offset > 0")
        .selectExpr("line AS record")
    )


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic sales to CSV for load testing, matching the raw export's row count, and read them back."""
    row_count = read_table(spark, data_dir, "raw_sales").count()
    export_path = scratch_folder(spark, "generated").path
    write_csv(
        synthetic.generate_sales(spark, row_count, GENERATOR_SEED, GENERATOR_LAST_DAY),
        export_path,
    )
    return read_csv(spark, export_path)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed files into raw rows using each file's own header."""
    return ingest.scan_landing(
        _lines(spark, data_dir), scratch_folder(spark, "set-aside").path
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and line structure of each landed file."""
    return landing.audit_files(_lines(spark, data_dir))


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files pass the data quality checks for loading."""
    return ingest.validate_landed_files(
        _lines(spark, data_dir), scratch_folder(spark, "held").path
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a new name."""
    return landing.redelivered_files(_lines(spark, data_dir))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unread lines and bytes in each landed file."""
    return landing.landing_backlog(
        _lines(spark, data_dir), read_table(spark, data_dir, "file_offsets")
    )


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals between batch and streaming ingestion of the landed files."""
    return reconciliation.path_reconciliation(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")
