"""Data profiling for raw exports: missing values and how each raw value is cleaned.

Each profile computes value counts first, so cleaning rules run only once per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, struct, when

from salesmill.functions.dates import month_label, parse_sale_date
from salesmill.functions.numbers import (
    clean_quantity,
    clean_unit_price,
    is_valid_discount,
    parse_number,
)
from salesmill.functions.text import normalize_name, null_if_missing, standardize_region
from salesmill.operators.cleaning import DiscountPolicy, repair_fields
from salesmill.schema import RAW_COLUMNS
from salesmill.sources.tables import create_dataframe


def profile_missing_values(
    raw_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Count nulls, missing-value markers and populated values per column.

    Also reports the distinct count and maximum length of the populated values.
    """
    value = col("raw_value")
    row_count = col("row_count")
    present_value = null_if_missing(value)
    zero_counts = create_dataframe(
        raw_df.sparkSession, zip(columns), "column_name string"
    ).withColumn("row_count", lit(0))
    counts = _value_counts(raw_df, columns).unionByName(
        zero_counts, allowMissingColumns=True
    )
    return counts.groupBy("column_name").agg(
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(
            when(value.isNotNull() & present_value.isNull(), row_count).otherwise(0)
        ).alias("marker_rows"),
        F.sum(when(present_value.isNotNull(), row_count).otherwise(0)).alias(
            "present_rows"
        ),
        count(present_value).alias("distinct_values"),
        F.max(length(present_value)).alias("max_length"),
    )


def profile_number_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct quantity, price and discount string with its parsed and cleaned values."""
    column_name = col("column_name")
    parsed = col("parsed")
    cleaned = (
        when(column_name == "quantity", clean_quantity(parsed).cast("double"))
        .when(column_name == "unit_price", clean_unit_price(parsed))
        .when(is_valid_discount(parsed), parsed)
    )
    return (
        _value_counts(raw_df, ["quantity", "unit_price", "discount_percent"])
        .withColumn("parsed", parse_number(col("raw_value")))
        .select(
            "column_name", "raw_value", "parsed", cleaned.alias("cleaned"), "row_count"
        )
    )


def profile_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed timestamp and month."""
    return (
        _value_counts(raw_df, ["sale_date"])
        .withColumn("sale_date", parse_sale_date(col("raw_value")))
        .select(
            "raw_value",
            "sale_date",
            month_label(col("sale_date")).alias("month"),
            "row_count",
        )
    )


def profile_region_labels(raw_df: DataFrame) -> DataFrame:
    """Return each distinct region string with its standardized label."""
    region = standardize_region(null_if_missing(col("raw_value")))
    return _value_counts(raw_df, ["region"]).select(
        "raw_value", region.alias("region"), "row_count"
    )


def profile_name_normalization(raw_df: DataFrame) -> DataFrame:
    """Return each distinct product and category string with its normalized name."""
    cleaned = normalize_name(null_if_missing(col("raw_value")))
    counts = _value_counts(raw_df, ["product_name", "category"])
    return counts.select(
        "column_name", "raw_value", cleaned.alias("cleaned"), "row_count"
    )


def discount_policy_impact(raw_df: DataFrame) -> DataFrame:
    """Compute monthly row counts, units, revenue and average discount under each discount policy.

    The export is parsed once. Revenue is linear in gross revenue (quantity times price), so the policies are
    applied after aggregating by month and discount rather than to every row.
    """
    discount = col("discount_percent")
    line_count = col("lines")
    discount_totals = (
        repair_fields(raw_df)
        .groupBy("month", "discount_percent")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum(col("quantity") * col("unit_price")).alias("gross"),
        )
    )
    policy_results = [
        struct(
            lit(policy.value).alias("policy"),
            policy.keeps(discount).alias("kept"),
            when(policy.keeps(discount), policy.applied(discount)).alias("applied"),
        )
        for policy in DiscountPolicy
    ]
    is_retained = col("kept")
    applied_discount = col("applied")
    return (
        discount_totals.select("*", inline(array(*policy_results)))
        .groupBy("policy", "month")
        .agg(
            F.sum(when(is_retained, line_count).otherwise(0)).alias("kept_rows"),
            F.sum(when(is_retained, 0).otherwise(line_count)).alias("dropped_rows"),
            F.sum(when(is_retained, col("quantity")).otherwise(0)).alias("total_qty"),
            F.sum(col("gross") * (1 - applied_discount)).alias("total_revenue"),
            (
                F.sum(applied_discount * line_count)
                / F.sum(when(applied_discount.isNotNull(), line_count))
            ).alias("avg_discount"),
        )
    )


def _value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = raw_df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )
