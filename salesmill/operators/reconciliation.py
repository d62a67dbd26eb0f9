"""Reconcile the batch and streaming outputs produced from the same input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from salesmill.functions.numbers import line_revenue
from salesmill.operators.cleaning import DiscountPolicy, repair_fields
from salesmill.operators.landing import Headers, scan_lines


def path_reconciliation(raw_lines: DataFrame) -> DataFrame:
    """Compare the monthly row counts, units and revenue that the batch and streaming paths produce from ``raw_lines``.

    The paths differ in two ways. Streaming keeps rows without a valid discount, which add units but no revenue;
    ``undiscounted_rows`` counts these. It also strips each line before splitting it, which can change the first or
    last field, or whether the line parses at all; ``other_rows`` is the residual difference attributed to this.
    """
    stream_records = scan_lines(
        raw_lines, Headers(raw_lines, stripped=True), data_only=True
    )
    paths = {
        "batch": (scan_lines(raw_lines), DiscountPolicy.STRICT),
        "stream": (
            stream_records.where(~col("order_id").eqNullSafe("order_id")),
            DiscountPolicy.LENIENT,
        ),
    }
    discount = col("discount_percent")
    batch_df, stream_df = (
        repair_fields(raw_df)
        .where(policy.keeps(discount))
        .withColumn("path", lit(path))
        for path, (raw_df, policy) in paths.items()
    )
    revenue = line_revenue(col("quantity"), col("unit_price"), discount)
    measures = {
        "rows": lit(1),
        "qty": col("quantity"),
        "revenue": coalesce(revenue, lit(0.0)),
    }
    monthly_totals = (
        batch_df.union(stream_df)
        .groupBy("month")
        .agg(
            *(
                F.sum(when(col("path") == path, measure).otherwise(0)).alias(
                    f"{path}_{name}"
                )
                for name, measure in measures.items()
                for path in paths
            ),
            count_if(discount.isNull()).alias("undiscounted_rows"),
        )
    )
    return monthly_totals.withColumn(
        "other_rows", col("stream_rows") - col("batch_rows") - col("undiscounted_rows")
    )
