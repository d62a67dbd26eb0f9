"""Outlier detection for order values and unit prices."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from salesmill.functions.dates import month_label
from salesmill.functions.ordering import MONEY_DECIMALS
from salesmill.functions.text import is_fallback_name
from salesmill.operators.totals import revenue_or_zero
from salesmill.plans.lookup import Lookup
from salesmill.plans.quantiles import exact_quantiles
from salesmill.plans.scratch import materialize


def order_values(sales: DataFrame) -> DataFrame:
    """Return each order's earliest sale month, total revenue (treating nulls as 0) and line count."""
    return (
        sales.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            month_label(F.min("sale_date")).alias("month"),
            revenue_or_zero().alias("order_revenue"),
            count("*").alias("line_items"),
        )
    )


def order_value_outliers(
    sales: DataFrame, iqr_multiplier: float = 3.0, min_orders: int = 8
) -> DataFrame:
    """Return orders more than ``iqr_multiplier`` interquartile ranges outside the exact quartiles of their month."""
    value = col("order_revenue")
    q1 = col("q1")
    q3 = col("q3")
    orders = materialize(
        order_values(sales).withColumn("order_revenue", F.round(value, MONEY_DECIMALS))
    )
    quartiles = exact_quantiles(
        orders, ["month"], "order_revenue", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    by_month = Lookup(quartiles.where(col("value_count") >= min_orders), "month")
    is_outlier = (
        F.round(
            greatest(value - q3, q1 - value) - iqr_multiplier * (q3 - q1),
            MONEY_DECIMALS,
        )
        > 0
    )
    direction = when(value > q3, "high").otherwise("low").alias("direction")
    return (
        by_month.join(orders)
        .where(is_outlier)
        .select("order_id", "month", value, "line_items", q1, q3, direction)
    )


def median_prices(sales: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return the exact median price of each named product that has at least ``min_lines`` priced lines."""
    medians = exact_quantiles(
        _filter_priced_sales(sales),
        ["product_name"],
        "unit_price",
        usual_price=Fraction(1, 2),
    )
    return medians.where(col("value_count") >= min_lines).select(
        "product_name", "usual_price"
    )


def mispriced_lines(
    sales: DataFrame, medians: Lookup, factor: float = 5.0
) -> DataFrame:
    """Join lines to :func:`median_prices` and keep those priced over ``factor`` times higher or lower."""
    return medians.join(_filter_priced_sales(sales)).where(
        _differ_by_factor(col("unit_price"), col("usual_price"), factor)
    )


def price_outliers(
    sales: DataFrame, factor: float = 5.0, min_lines: int = 5
) -> DataFrame:
    """Return lines whose price is far from their product's median, e.g. due to a misplaced decimal point."""
    medians = Lookup(median_prices(sales, min_lines), "product_name")
    ratio = (col("unit_price") / col("usual_price")).alias("price_ratio")
    return mispriced_lines(sales, medians, factor).select(
        "order_id",
        "product_name",
        "sale_date",
        "quantity",
        "unit_price",
        "usual_price",
        ratio,
    )


def _filter_priced_sales(sales: DataFrame) -> DataFrame:
    return sales.where((col("unit_price") > 0) & ~is_fallback_name(col("product_name")))


def _differ_by_factor(value: Column, reference: Column, factor: float) -> Column:
    return (value > reference * factor) | (value * factor < reference)
