"""Builders for small test inputs. All names, addresses and orders in the tests are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmill.schema import (
    CLEANED_COLUMNS,
    CLEANED_SALES,
    CSV_LINES,
    MESSAGES,
    RAW_COLUMNS,
    RAW_SALES,
)
from salesmill.sources.tables import TABLE_SCHEMAS, create_dataframe

CSV_HEADER = ",".join(RAW_COLUMNS)
DEFAULT_TIMESTAMP = datetime(2025, 12, 1, 12)

_RAW_DEFAULTS = dict(
    zip(
        RAW_COLUMNS,
        (
            "A1",
            "Wok",
            "Kitchen",
            "2",
            "10",
            "0.5",
            "North",
            "2025-01-15",
            "ann@example.org",
        ),
    )
)


def make_raw_row(**overrides) -> tuple:
    """Build a raw sales row with optional field overrides. The defaults give a revenue of 10."""
    return tuple((_RAW_DEFAULTS | overrides).values())


def make_csv_line(**overrides) -> str:
    return ",".join(make_raw_row(**overrides))


def payload(**overrides) -> str:
    return json.dumps(_RAW_DEFAULTS | overrides)


def make_sale_row(**overrides) -> tuple:
    """Build a cleaned sales row, deriving month and revenue from the other fields unless overridden."""
    row = dict(
        zip(
            RAW_COLUMNS,
            (
                "A1",
                "wok",
                "kitchen",
                1,
                10.0,
                0.0,
                "north",
                datetime(2025, 1, 15),
                "ann@example.org",
            ),
        )
    )
    row |= overrides
    sale_date = row["sale_date"]
    discount = row["discount_percent"]
    row.setdefault(
        "month",
        f"{sale_date.year:04d}-{sale_date.month:02d}" if sale_date else "unknown",
    )
    row.setdefault(
        "revenue",
        (
            None
            if discount is None
            else row["quantity"] * row["unit_price"] * (1 - discount)
        ),
    )
    return tuple(row[column] for column in CLEANED_COLUMNS)


def make_file_lines(
    file_name: str, *texts: str, arrived: datetime = DEFAULT_TIMESTAMP, start: int = 0
) -> list[tuple]:
    lines = []
    for text in texts:
        lines.append((file_name, start, arrived, text))
        start += len(text.encode()) + 1
    return lines


def create_raw_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, rows, RAW_SALES)


def create_sales_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, rows, CLEANED_SALES)


def create_lines_df(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    return create_dataframe(
        spark, [line for lines in files for line in lines], CSV_LINES
    )


def create_messages_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return create_dataframe(
        spark,
        [(0, offset, DEFAULT_TIMESTAMP, text) for offset, text in enumerate(payloads)],
        MESSAGES,
    )


def write_rows(path: Path, rows, schema: StructType) -> None:
    """Write one Parquet file atomically, as streaming file sources require."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        temp_path,
    )
    temp_path.rename(path)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write a dataset with the given rows per table and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(
            data_dir / f"{name}.parquet" / "rows.parquet", tables.get(name, ()), schema
        )
    return str(data_dir)
