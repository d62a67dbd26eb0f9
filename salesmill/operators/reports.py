"""Standard reports on cleaned sales, each sorted for display.

Fallback labels such as ``unknown`` are grouped like any other value, duplicates are included, and nothing is rounded.
Reports that need only month, region and category also accept :func:`~salesmill.operators.totals.subtotals` at that grain.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, col, count_distinct

from salesmill.functions.ordering import (
    FRACTION_DECIMALS,
    MONEY_DECIMALS,
    descending_sort_keys,
)
from salesmill.operators.totals import avg_discount, subtotals


class DisplayOrder(NamedTuple):
    """Sort order for a report: ``measure`` descending, if set, then ``labels`` ascending."""

    measure: str | None
    labels: tuple[str, ...]
    decimals: int = MONEY_DECIMALS

    def keys(self) -> list[Column]:
        if self.measure is None:
            return [asc_nulls_last(label) for label in self.labels]
        return descending_sort_keys(self.measure, *self.labels, decimals=self.decimals)


DISPLAY_ORDERS = {
    "monthly_sales_summary": DisplayOrder(None, ("month",)),
    "top_products": DisplayOrder("total_revenue", ("product_name",)),
    "region_wise_performance": DisplayOrder("total_revenue", ("region",)),
    "category_discount_map": DisplayOrder(
        "avg_discount", ("category",), FRACTION_DECIMALS
    ),
    "anomaly_records": DisplayOrder("order_revenue", ("order_id",)),
    "category_sales_trend": DisplayOrder(None, ("month", "category")),
    "customer_order_summary": DisplayOrder("total_revenue", ("customer_email",)),
    "discount_effectiveness": DisplayOrder("total_revenue", ("category",)),
}


def sort_for_display(report_name: str, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*DISPLAY_ORDERS[report_name].keys())


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units and average discount by month."""
    summary = subtotals(sales, "month").select(
        "month", "total_revenue", "total_qty", avg_discount()
    )
    return sort_for_display("monthly_sales_summary", summary)


def top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, with their total units."""
    summary = subtotals(sales, "product_name").select(
        "product_name", _total_units(), "total_revenue"
    )
    return sort_for_display("top_products", summary).limit(count)


def region_wise_performance(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and units by region."""
    summary = subtotals(sales, "region").select("region", "total_revenue", "total_qty")
    return sort_for_display("region_wise_performance", summary)


def category_discount_map(sales: DataFrame) -> DataFrame:
    """Compute the average discount per category."""
    return sort_for_display(
        "category_discount_map",
        subtotals(sales, "category").select("category", avg_discount()),
    )


def anomaly_records(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return the highest-revenue orders for review. Rows with a null order ID are grouped as one order."""
    return largest_orders(order_totals(sales), count)


def order_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_id").agg(
        F.sum("revenue").alias("order_revenue"), F.count("*").alias("line_items")
    )


def largest_orders(totals: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of :func:`order_totals` by revenue."""
    return sort_for_display("anomaly_records", totals).limit(count)


def category_sales_trend(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and units by month and category."""
    summary = subtotals(sales, "month", "category").select(
        "month", "category", "total_revenue", _total_units()
    )
    return sort_for_display("category_sales_trend", summary)


def customer_order_summary(sales: DataFrame) -> DataFrame:
    """Compute the exact order count, revenue and average discount per customer. All guests count as one customer.

    The distinct count shuffles by customer and order first, so a skewed customer's rows are distributed across
    all tasks.
    """
    summary = (
        sales.where(col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
            avg("discount_percent").alias("avg_discount"),
        )
    )
    return sort_for_display("customer_order_summary", summary)


def top_customers(sales: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` rows of :func:`customer_order_summary`, shuffling only those customers' orders."""
    totals = subtotals(sales.where(col("customer_email").isNotNull()), "customer_email")
    top_totals = top_customers_by_revenue(
        totals.select("customer_email", "total_revenue", avg_discount()), count
    )
    top_customer_sales = sales.select("customer_email", "order_id").join(
        broadcast(top_totals), "customer_email"
    )
    summary = top_customer_sales.groupBy(*top_totals.columns).agg(
        count_distinct("order_id").alias("total_orders")
    )
    return top_customers_by_revenue(
        summary.select(
            "customer_email", "total_orders", "total_revenue", "avg_discount"
        ),
        count,
    )


def top_customers_by_revenue(summary: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` customers by ``total_revenue`` from a per-customer table, such as the stored summary."""
    return sort_for_display("customer_order_summary", summary).limit(count)


def discount_effectiveness(sales: DataFrame) -> DataFrame:
    """Compute the average discount and total revenue per category."""
    summary = subtotals(sales, "category").select(
        "category", avg_discount(), "total_revenue"
    )
    return sort_for_display("discount_effectiveness", summary)


def _total_units() -> Column:
    return col("total_qty").alias("total_units")
