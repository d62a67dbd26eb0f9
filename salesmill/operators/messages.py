"""Decode sales topic messages into raw sales rows and audit the topic. Decoding also supports streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, greatest, isnull

from salesmill.functions.payloads import parse_envelope, extract_record
from salesmill.functions.text import null_if_missing
from salesmill.operators.cleaning import DiscountPolicy, clean_sales
from salesmill.plans.barrier import with_column_barrier
from salesmill.schema import RAW_COLUMNS

# Windows over a topic partition run per block of this many offsets, to bound window size for large partitions.
_BLOCK_OFFSETS = 2**20


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a ``record`` struct of the nine raw fields, or null if the payload is not a single strict JSON object."""
    envelope, record = _parsing_steps()
    return with_column_barrier(messages, "record", envelope).withColumn(
        "record", record
    )


@cache
def _parsing_steps() -> tuple[Column, Column]:
    """Build the parsing expressions. Cached so that consumers don't repeat the many JVM calls on every flush."""
    payload = col("payload")
    return parse_envelope(payload), extract_record(col("record"), payload)


def is_malformed() -> Column:
    """True for a row of :func:`parse_messages` whose ``record`` is null."""
    return isnull("record")


def is_header_record() -> Column:
    """True for a row of :func:`parse_messages` that is a CSV header, which the producer publishes with the data."""
    return col("record.order_id").eqNullSafe("order_id")


def is_sale() -> Column:
    return ~is_malformed() & ~is_header_record()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode sales messages into their non-payload columns followed by the nine raw string columns.

    Header records and malformed messages are dropped. Absent keys and missing values are null.
    """
    sales = sales_records(parse_messages(messages))
    return sales.withColumns({name: null_if_missing(col(name)) for name in RAW_COLUMNS})


def sales_records(parsed: DataFrame) -> DataFrame:
    """Filter :func:`parse_messages` output to sales, flattening the record into columns and dropping the payload."""
    return parsed.where(is_sale()).select("*", "record.*").drop("payload", "record")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return malformed messages unchanged, for quarantine."""
    return parse_messages(messages).where(is_malformed()).drop("record")


def cleaned_messages(messages: DataFrame) -> DataFrame:
    """Decode and clean messages using the lenient streaming policy, which keeps rows with a missing discount."""
    return clean_sales(sales_records(parse_messages(messages)), DiscountPolicy.LENIENT)


def audit_topic(
    messages: DataFrame, offsets_per_block: int = _BLOCK_OFFSETS
) -> DataFrame:
    """Report each partition's offset range, missing offsets, and malformed, header and out-of-order message counts.

    A message is ``out_of_order`` if one with a lower offset was published later. Each block of offsets is evaluated
    independently, seeded with the maximum offset and publish time of the preceding blocks.
    """
    offset = col("msg_offset")
    published_at = col("published_at")
    block_keys = ["partition_id", "block"]
    bucketed = messages.withColumn(
        "block", expr(f"msg_offset div {int(offsets_per_block)}")
    )

    def preceding_frame(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_blocks = preceding_frame(
        Window.partitionBy("partition_id").orderBy("block")
    )
    high_water_marks = bucketed.groupBy(*block_keys).agg(
        F.max(F.max(offset)).over(preceding_blocks).alias("carried_offset"),
        F.max(F.max(published_at)).over(preceding_blocks).alias("carried_time"),
    )
    flags = parse_messages(bucketed).select(
        *block_keys,
        offset,
        published_at,
        is_malformed().alias("malformed"),
        is_header_record().alias("header"),
    )
    preceding_rows = preceding_frame(Window.partitionBy(*block_keys).orderBy(offset))
    audited = flags.join(high_water_marks, block_keys).withColumns(
        {
            "after_gap": offset - 1
            > coalesce(F.max(offset).over(preceding_rows), col("carried_offset")),
            "is_late": published_at
            < greatest(F.max(published_at).over(preceding_rows), col("carried_time")),
        }
    )
    return audited.groupBy("partition_id").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
        count_if("after_gap").alias("gaps"),
        count_if("malformed").alias("malformed"),
        count_if("header").alias("header_records"),
        count_if("is_late").alias("out_of_order"),
    )
