"""Approximate aggregations using mergeable sketches, for when exact results would require shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from salesmill.operators.outliers import order_values
from salesmill.schema import GUEST_EMAIL

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Bounds the frequency estimation error at 0.022% of the row count.
_FREQUENCY_COUNTERS = 10_000
_MERGE_FAN_IN = 64


def distinct_sketches(sales: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of orders and non-guest customers per month and region."""
    return sales.groupBy("month", "region").agg(
        count("*").alias("line_items"),
        _hll_sketch(col("order_id")).alias("order_sketch"),
        _hll_sketch(nullif("customer_email", lit(GUEST_EMAIL))).alias(
            "customer_sketch"
        ),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers over a cube of month and region; null marks a rolled-up dimension.

    Requires only the output of :func:`distinct_sketches`, from a single load or a union of several.
    """
    return sketches.cube("month", "region").agg(
        F.sum("line_items").alias("line_items"),
        hll_sketch_estimate(hll_union_agg("order_sketch")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("approx_customers"),
    )


def _hll_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch would otherwise skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the order count and approximate p50, p90 and p99 order value, per month and overall (null month)."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "order_revenue", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    monthly = (
        order_values(sales)
        .rollup("month")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return monthly.select("month", "order_count", *percentile_cols)


def heavy_hitters(
    raw_df: DataFrame,
    columns: Sequence[str] = ("customer_email", "product_name"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Find values in at least ``min_share`` of rows, with approximate counts, to detect skew before a load.

    Each task builds a frequent-items sketch per column, so only sketches are shuffled. They are merged in two
    stages so that no single task has to merge them all.
    """
    top_k = math.floor(1 / min_share) + 1
    num_counters = max(_FREQUENCY_COUNTERS, 40 * top_k)
    partial_sketches = raw_df.groupBy(
        (spark_partition_id() % _MERGE_FAN_IN).alias("merge_group")
    ).agg(
        count("*").alias("rows"),
        *(
            call_function(
                "approx_top_k_accumulate", col(name), lit(num_counters)
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), lit(num_counters))
        return call_function("approx_top_k_estimate", merged, lit(top_k)).alias(name)

    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"), *map(estimate_top_k, columns)
    )
    return (
        merged.unpivot("total_rows", list(columns), "column_name", "hitters")
        .select(
            "column_name",
            inline("hitters").alias("raw_value", "approx_rows"),
            "total_rows",
        )
        .where(
            col("raw_value").isNotNull()
            & (col("approx_rows") >= min_share * col("total_rows"))
        )
    )
