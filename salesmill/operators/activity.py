"""Sales topic aggregations that produce the same results on batch and streaming input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    when,
)

from salesmill.functions.numbers import line_revenue
from salesmill.operators.cleaning import DiscountPolicy, repair_fields
from salesmill.operators.messages import cleaned_messages, is_sale, parse_messages
from salesmill.operators.totals import avg_discount, subtotals


def monthly_sales(messages: DataFrame) -> DataFrame:
    """Aggregate line items, revenue, quantity and average discount by sale month."""
    monthly = subtotals(cleaned_messages(messages), "month")
    return monthly.select(
        "month", "line_items", "total_revenue", "total_qty", avg_discount()
    )


def hourly_sales(messages: DataFrame) -> DataFrame:
    """Aggregate line items, quantity and revenue by region and hourly tumbling window on ``published_at``."""
    hourly = subtotals(
        cleaned_messages(messages), F.window("published_at", "1 hour"), "region"
    )
    return hourly.select(
        col("window.start").alias("hour_start"),
        "region",
        "line_items",
        "total_qty",
        "total_revenue",
    )


def late_sales(messages: DataFrame, late_days: int = 7) -> DataFrame:
    """Count line items over ``late_days`` late and compute the maximum delay, by publish date and sale month."""
    published_day = col("published_at").cast("date")
    delay = datediff(published_day, col("sale_date").cast("date"))
    return (
        cleaned_messages(messages)
        .groupBy(published_day.alias("published_day"), "month")
        .agg(
            count("*").alias("line_items"),
            count_if(delay > late_days).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def partition_intake(messages: DataFrame) -> DataFrame:
    """Return the offset range, message count, accepted sales count and revenue for each topic partition."""
    records = parse_messages(messages).select(
        "partition_id", "msg_offset", is_sale().alias("is_sale"), "record.*"
    )
    discount = col("discount_percent")
    is_valid = col("is_sale") & DiscountPolicy.LENIENT.keeps(discount)
    return (
        repair_fields(records)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            count("*").alias("messages"),
            count_if(is_valid).alias("kept_rows"),
            F.sum(
                when(
                    is_valid, line_revenue(col("quantity"), col("unit_price"), discount)
                )
            ).alias("total_revenue"),
        )
    )


def aggregate_retry_bursts(messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate identical payloads per ``gap_minutes`` tumbling window, within which they always share a session."""
    windowed = messages.dropna(subset=["payload"]).groupBy(
        "payload", F.window("published_at", f"{gap_minutes} minutes")
    )
    return windowed.agg(
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        count("*").alias("copies"),
    ).drop("window")


def retry_runs(bursts: DataFrame, gap_minutes: int, *group_cols: str) -> DataFrame:
    """Merge :func:`aggregate_retry_bursts` output across batches into sessions with no gap over ``gap_minutes``."""
    window = Window.partitionBy(*group_cols, "payload").orderBy("first_published")
    previous_end = F.max("last_published").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_published") > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    sessions = bursts.withColumn("after_pause", is_new_session).withColumn(
        "run", count_if("after_pause").over(window)
    )
    return (
        sessions.groupBy(*group_cols, "payload", "run")
        .agg(
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
            F.sum("copies").alias("copies"),
        )
        .drop("run")
    )
