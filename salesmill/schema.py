"""Schemas for every table that the jobs read or write, and placeholders for missing values."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a sales export, in file order.
RAW_COLUMNS = (
    "order_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_percent",
    "region",
    "sale_date",
    "customer_email",
)

# Placeholders that cleaning writes for missing labels and email addresses.
UNKNOWN = "unknown"
GUEST_EMAIL = "unknown@example.com"

# Placeholders that legacy loads wrote for missing strings and months. Existing stores still contain both.
LEGACY_MISSING_TEXT = "nan"
LEGACY_MISSING_MONTH = "NaT"
FALLBACK_NAMES = (UNKNOWN, LEGACY_MISSING_TEXT)


def _table(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


RAW_SALES = _table(**dict.fromkeys(RAW_COLUMNS, StringType))

CLEANED_SALES = _table(
    order_id=StringType,
    product_name=StringType,
    category=StringType,
    quantity=LongType,
    unit_price=DoubleType,
    discount_percent=DoubleType,
    region=StringType,
    sale_date=TimestampNTZType,
    customer_email=StringType,
    month=StringType,
    revenue=DoubleType,
)
CLEANED_COLUMNS = tuple(CLEANED_SALES.fieldNames())

# In the store's data files, each row also records its source file, if known.
STORED_LINES = StructType(list(CLEANED_SALES)).add("file_name", StringType())

REJECTED_ROWS = StructType(list(RAW_SALES)).add("reason", StringType())

CSV_LINES = _table(
    file_name=StringType,
    byte_offset=LongType,
    arrived_at=TimestampNTZType,
    line=StringType,
)

UNREADABLE_LINES = _table(
    file_name=StringType, byte_offset=LongType, line=StringType, reason=StringType
)

FILE_OFFSETS = _table(file_name=StringType, committed_offset=LongType)

MESSAGES = _table(
    partition_id=LongType,
    msg_offset=LongType,
    published_at=TimestampNTZType,
    payload=StringType,
)
