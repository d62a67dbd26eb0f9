"""Cleaning and profiling queries over the raw sales export."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs.ingest import quarantine_rejected_rows
from salesmill.operators import cleaning, profiling
from salesmill.operators.cleaning import DiscountPolicy
from salesmill.plans.scratch import scratch_folder
from salesmill.sources.tables import read_table


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales with the batch load policy, keeping only rows with a discount between 0 and 1."""
    return cleaning.clean_sales(_read_raw_sales(spark, data_dir))


def clean_sales_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales with the streaming policy, which also keeps rows with a null discount."""
    return cleaning.clean_sales(
        _read_raw_sales(spark, data_dir), DiscountPolicy.LENIENT
    )


def clean_sales_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sales, keeping every row and clipping discounts to [0, 1]."""
    return cleaning.clean_sales(_read_raw_sales(spark, data_dir), DiscountPolicy.CLIP)


def clean_sales_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch cleaning with legacy fallback labels, for comparison with historical output."""
    return cleaning.clean_sales(_read_raw_sales(spark, data_dir), legacy_labels=True)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows a batch load rejects and read them back with their rejection reason."""
    return quarantine_rejected_rows(
        _read_raw_sales(spark, data_dir), scratch_folder(spark, "quarantine").path
    )


def discount_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly metrics across discount policies."""
    return profiling.discount_policy_impact(_read_raw_sales(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each raw column."""
    return profiling.profile_missing_values(_read_raw_sales(spark, data_dir))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw quantity, price and discount string to its parsed value."""
    return profiling.profile_number_parsing(_read_raw_sales(spark, data_dir))


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw date string to its parsed timestamp."""
    return profiling.profile_date_parsing(_read_raw_sales(spark, data_dir))


def standardize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw region string to its standardized label."""
    return profiling.profile_region_labels(_read_raw_sales(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product and category string to its normalized name."""
    return profiling.profile_name_normalization(_read_raw_sales(spark, data_dir))


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")
