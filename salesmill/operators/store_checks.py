"""Read-only data quality checks on cleaned sales: constraint violations, duplicate rows and reused order IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    nullif,
    struct,
)

from salesmill.functions.dates import month_label
from salesmill.functions.numbers import is_valid_discount, line_revenue
from salesmill.functions.text import REGIONS, is_fallback_name
from salesmill.plans.lookup import Lookup
from salesmill.schema import CLEANED_COLUMNS, GUEST_EMAIL, UNKNOWN

_REVENUE_TOLERANCE = 1e-6


def validate_store(sales: DataFrame) -> DataFrame:
    """Count the rows flagged by each check in a single scan.

    An ``error`` flags data that cleaning should never produce. A ``warning`` flags a row that uses a fallback value.
    """
    checks_by_severity = {"error": _error_checks(), "warning": _warning_checks()}
    results = [
        struct(
            lit(name).alias("check_name"),
            lit(severity).alias("severity"),
            count("*").alias("checked_rows"),
            count_if(condition).alias("hits"),
        )
        for severity, checks in checks_by_severity.items()
        for name, condition in checks.items()
    ]
    return sales.agg(array(*results).alias("results")).select(inline("results"))


def _error_checks() -> dict[str, Column]:
    discount = col("discount_percent")
    revenue = col("revenue")
    expected = line_revenue(col("quantity"), col("unit_price"), discount)
    return {
        "discount_range": ~is_valid_discount(discount),
        "region_label": ~col("region").isin(*REGIONS, UNKNOWN),
        "month_label": col("month") != month_label(col("sale_date")),
        "revenue_formula": (revenue.isNull() != expected.isNull())
        | (F.abs(revenue - expected) > _REVENUE_TOLERANCE),
    }


def _warning_checks() -> dict[str, Column]:
    return {
        "no_order_id": isnull("order_id"),
        "no_date": isnull("sale_date"),
        "no_discount": isnull("discount_percent"),
        "quantity_not_positive": col("quantity") <= 0,
        "price_not_positive": col("unit_price") <= 0,
        "fallback_name": is_fallback_name(col("product_name"))
        | is_fallback_name(col("category")),
        "no_customer": col("customer_email") == GUEST_EMAIL,
    }


def summarize_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Count exact duplicate rows per month, along with the excess units and revenue they contribute."""
    duplicate_count = col("copies") - 1
    return (
        sales.groupBy(*CLEANED_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("month")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            F.sum(duplicate_count * col("quantity")).alias("surplus_qty"),
            coalesce(F.sum(duplicate_count * col("revenue")), lit(0.0)).alias(
                "surplus_revenue"
            ),
        )
    )


def order_id_conflicts(sales: DataFrame) -> DataFrame:
    """Find order IDs reused across purchases: those with more than one known customer, sale day or region.

    Three distinct counts expand each input row into four. Comparing min and max detects the same conflicts with one
    row per order, so the distinct counts are computed only for the conflicting orders.
    """
    attributes = {
        "customers": nullif("customer_email", lit(GUEST_EMAIL)),
        "sale_days": col("sale_date").cast("date"),
        "regions": nullif("region", lit(UNKNOWN)),
    }
    line_items = (
        sales.where(col("order_id").isNotNull())
        .withColumns(attributes)
        .select("order_id", "revenue", *attributes)
    )
    orders = line_items.groupBy("order_id").agg(
        greatest(*(F.min(name) != F.max(name) for name in attributes)).alias("differs")
    )
    conflicting_ids = Lookup(orders.where("differs").select("order_id"), "order_id")
    return (
        conflicting_ids.join(line_items, "left_semi")
        .groupBy("order_id")
        .agg(
            *(count_distinct(name).alias(name) for name in attributes),
            count("*").alias("line_items"),
            F.sum("revenue").alias("order_revenue"),
        )
    )
