"""Write raw sales to CSV files with headers, and read them back using each file's own header."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators.landing import Headers, scan_lines, unreadable_lines
from salesmill.schema import RAW_COLUMNS
from salesmill.sources.tables import replace_table
from salesmill.sources.text_files import CsvFiles

ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them, and preserve whitespace. Spark quotes a first field that starts with the comment
# character, so use a comment character that requires quoting anyway.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    raw_sales: DataFrame, csv_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``csv_dir`` with UTF-8 files of the nine raw columns, each with a header. Nulls become empty fields."""
    writer = (
        raw_sales.select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
    )
    writer.options(**_WRITE_OPTIONS).csv(csv_dir)


def read_csv(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Read the nine raw string columns from a CSV file or directory, mapping columns by each file's own header.

    Missing values and missing columns are null, and types are not inferred. Unparseable lines are skipped without
    affecting adjacent lines. If ``quarantine_dir`` is given, it is overwritten with those lines and their file, offset
    and reason. ``with_origin`` adds each row's source ``file_name``.
    """
    files = CsvFiles(spark, path)
    headers = Headers(files.first_lines, are_first=True)
    if quarantine_dir:
        candidate_lines = (
            files.broken_lines
            if headers.table.where("names IS NULL").isEmpty()
            else files.lines
        )
        replace_table(unreadable_lines(candidate_lines, headers), quarantine_dir)
    return scan_lines(files.lines, headers).select(
        *RAW_COLUMNS, *["file_name"] * with_origin
    )
