"""Product rankings by revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from salesmill.functions.ordering import descending_sort_keys
from salesmill.operators.totals import revenue_or_zero
from salesmill.operators.trends import MIN_DIVISOR, revenue_ratio
from salesmill.plans.running import with_running_totals


def product_totals(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate units and revenue by ``keys`` and product, treating null revenue as 0."""
    aggregates = F.sum("quantity").alias("total_units"), revenue_or_zero().alias(
        "total_revenue"
    )
    return sales.groupBy(*keys, "product_name").agg(*aggregates)


def best_sellers(totals: DataFrame, group_cols: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rows of :func:`product_totals` per group, with their rank as ``position``.

    Spark applies the limit in each task before the shuffle, so large groups don't cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *descending_sort_keys("total_revenue", "product_name")
    )
    ranked = totals.withColumn("position", row_number().over(window)).where(
        col("position") <= count
    )
    return ranked.select(
        *group_cols, "position", "product_name", "total_units", "total_revenue"
    )


def top_products_by_month_region(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue for each month and region, with their revenue share."""
    group_cols = ["month", "region"]
    totals = product_totals(sales.dropna(subset=group_cols), *group_cols)
    group_revenue = sales.groupBy(*group_cols).agg(
        revenue_or_zero().alias("cell_revenue")
    )
    share = revenue_ratio(col("total_revenue"), col("cell_revenue"))
    top_products = best_sellers(totals, group_cols, count).join(
        group_revenue, group_cols
    )
    return top_products.withColumn("revenue_share", share).drop("cell_revenue")


def product_abc_classes(
    sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first ``a_share`` of revenue, class B extends to ``b_share``, and class C is the rest.
    """
    revenue = col("total_revenue")
    cumulative_revenue = col("reached")
    grand_total = col("reached_total")
    product_revenue = (
        product_totals(sales)
        .where(revenue >= MIN_DIVISOR)
        .select("product_name", revenue)
    )
    ranked = with_running_totals(
        product_revenue,
        descending_sort_keys("total_revenue", "product_name"),
        position=lit(1),
        reached=revenue,
    )
    preceding_share = (cumulative_revenue - revenue) / grand_total
    return ranked.select(
        "product_name",
        "position",
        revenue,
        (cumulative_revenue / grand_total).alias("cumulative_share"),
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
