"""Helpers for plain Parquet tables (dataset inputs and job side outputs) and small in-memory tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmill.schema import CLEANED_SALES, CSV_LINES, FILE_OFFSETS, MESSAGES, RAW_SALES
from salesmill.sources.files import Folder

TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES,
    "stored_sales": CLEANED_SALES,
    "csv_lines": CSV_LINES,
    "file_offsets": FILE_OFFSETS,
    "sales_messages": MESSAGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_sales")


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that downstream plans don't need Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType | str
) -> DataFrame:
    """Read the Parquet tables in ``folders`` as a single DataFrame, which is empty if none are given."""
    if not folders:
        return create_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*(folder.path for folder in folders))


def read_parquet_or_empty(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the Parquet table in ``folder``, or return an empty DataFrame if it doesn't exist yet."""
    return read_folders(folder.spark, [folder] if folder.exists() else [], schema)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` in evenly sized files, and return the persisted table."""
    _overwrite(rows, path, partition_by, "STATIC")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_folders(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions at ``path`` that are present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "DYNAMIC")


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    writer = (
        rows.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
    )
    writer.partitionBy(*partition_by).parquet(path)
