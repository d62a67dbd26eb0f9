"""Queries over the stored sales: the standard reports, their materialized tables and the dashboard feed."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs import analytics
from salesmill.operators import reports
from salesmill.plans.scratch import scratch_folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.tables import stored_sales


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and average discount per month."""
    return reports.monthly_sales_summary(stored_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return reports.top_products(stored_sales(spark, data_dir))


def region_wise_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per region."""
    return reports.region_wise_performance(stored_sales(spark, data_dir))


def category_discount_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average discount per category."""
    return reports.category_discount_map(stored_sales(spark, data_dir))


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 orders by revenue."""
    return reports.anomaly_records(stored_sales(spark, data_dir))


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per month and category."""
    return reports.category_sales_trend(stored_sales(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average discount per customer."""
    return reports.customer_order_summary(stored_sales(spark, data_dir))


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average discount and revenue per category."""
    return reports.discount_effectiveness(stored_sales(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return reports.top_customers(stored_sales(spark, data_dir))


def create_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the eight report tables; return the row count and revenue of each."""
    return analytics.summarize_tables(_build_report_tables(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the report tables; return the dashboard panels read from them."""
    return analytics.build_dashboard_feed(_build_report_tables(spark, data_dir))


def preview_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary stored rows without a full scan."""
    return analytics.preview(stored_sales(spark, data_dir))


def _build_report_tables(spark: SparkSession, data_dir: str) -> ReportTables:
    tables = ReportTables(spark, scratch_folder(spark, "reports").path)
    analytics.create_analytics(stored_sales(spark, data_dir), tables)
    return tables
