"""Additive subtotals of cleaned sales.

Averages aren't additive, so subtotals store the discount sum and count. Re-aggregating subtotals then matches
aggregating the line items directly, which lets reports share one scan and stored summaries update incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

MEASURES = (
    "line_items",
    "total_qty",
    "total_revenue",
    "discount_sum",
    "discount_count",
)
MEASURES_SCHEMA = "line_items bigint, total_qty bigint, total_revenue double, discount_sum double, discount_count bigint"


def subtotals(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate :data:`MEASURES` by ``keys`` from cleaned line items or finer-grained subtotals."""
    return sales.groupBy(*keys).agg(*measure_aggregates(sales))


def measure_aggregates(sales: DataFrame) -> list[Column]:
    """Return the expressions that aggregate :data:`MEASURES` from cleaned line items or finer-grained subtotals."""
    if set(MEASURES) <= set(sales.columns):
        return [F.sum(name).alias(name) for name in MEASURES]
    return [
        count("*").alias("line_items"),
        F.sum("quantity").alias("total_qty"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("discount_percent").alias("discount_sum"),
        count("discount_percent").alias("discount_count"),
    ]


def avg_discount() -> Column:
    """Return a subtotal's unweighted average discount, or null if all of its discounts are null."""
    return try_divide("discount_sum", "discount_count").alias("avg_discount")


def revenue_or_zero() -> Column:
    """Sum a group's revenue, returning 0 if all values are null."""
    return coalesce(F.sum("revenue"), lit(0.0))
