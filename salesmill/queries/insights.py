"""Trend, ranking, outlier and data quality queries over stored sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators import (
    baskets,
    customers,
    discounts,
    labels,
    outliers,
    products,
    store_checks,
    trends,
)
from salesmill.sources.tables import stored_sales

# End date of the reporting period, and the as-of date for customer scoring.
LAST_DAY = date(2025, 12, 31)
SCORING_DAY = date(2026, 1, 1)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per region."""
    return trends.monthly_growth(stored_sales(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and trailing moving averages per category."""
    return trends.daily_revenue_trend(stored_sales(spark, data_dir))


def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region's revenue deviates sharply from its trailing four-week baseline."""
    return trends.daily_revenue_spikes(stored_sales(spark, data_dir), LAST_DAY)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of month, region and category."""
    return trends.sales_cube(stored_sales(spark, data_dir))


def top_products_by_month_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and region."""
    return products.top_products_by_month_region(stored_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes using cumulative revenue thresholds of 80% and 95%."""
    return products.product_abc_classes(stored_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least three orders."""
    return baskets.product_pairs(stored_sales(spark, data_dir))


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled product names, using the most frequent spelling as the canonical name."""
    return labels.product_name_clusters(stored_sales(spark, data_dir))


def category_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category variant to its canonical label."""
    return labels.category_synonyms(stored_sales(spark, data_dir))


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and discount cost by category and discount band."""
    return discounts.discount_band_performance(stored_sales(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log quantity on discount across each category's line items."""
    return discounts.discount_response(stored_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each known customer."""
    return customers.customer_rfm(stored_sales(spark, data_dir), SCORING_DAY)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.customer_cohorts(stored_sales(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with a value far outside their month's interquartile range."""
    return outliers.order_value_outliers(stored_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced far from their product's median price."""
    return outliers.price_outliers(stored_sales(spark, data_dir))


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate cleaning invariants or use fallback values."""
    return store_checks.validate_store(stored_sales(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate rows inflate monthly totals."""
    return store_checks.summarize_duplicate_lines(stored_sales(spark, data_dir))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs associated with multiple customers, sale dates or regions."""
    return store_checks.order_id_conflicts(stored_sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's 2024 to 2025 revenue change to volume, price, discount, assortment and returns."""
    return trends.revenue_bridge(stored_sales(spark, data_dir), LAST_DAY.year)


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned units and refunds by month and category."""
    return trends.returns_summary(stored_sales(spark, data_dir))


def customer_email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the same email address that reports count as separate customers."""
    return customers.customer_email_variants(stored_sales(spark, data_dir))
