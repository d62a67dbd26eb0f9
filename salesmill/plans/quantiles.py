"""Exact per-group quantiles without sorting an entire group in a single task."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize

_BINS_PER_LOG_UNIT = 256
_SUB_BINS_PER_LARGE_BIN = 4096
_MOST_SORTED_VALUES = 1_000_000


def exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return one row per group with its keys, ``value_count`` and a column for each named quantile.

    Uses the nearest-rank method: quantile q of n values is the value at 1-based rank ceil(q * n), so the median of
    an even number of values is the lower middle one. Null values are ignored; grouping keys must not be null.

    Value counts are aggregated before the shuffle. A histogram with 0.4%-wide bins then locates each target rank.
    Target bins are subdivided until none has too many distinct values for a single task. Only the values in the
    final target bins are sorted.
    """
    value_col = col(value)
    target_ranks = {
        name: expr(
            f"(value_count * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
        )
        for name, q in quantiles.items()
    }
    counts = materialize(
        rows.where(value_col.isNotNull())
        .groupBy(*group_cols, value)
        .agg(count("*").alias("_count"))
    )
    binned = counts.withColumns(
        {
            "value_count": lit(None).cast("bigint"),
            "_before": lit(0),
            "_bin": _bin_index(value_col),
        }
    )
    while True:
        target_bins = Lookup(
            _find_target_bins(binned, group_cols, value_col, target_ranks.values()),
            *group_cols,
            "_before",
            "_bin",
        )
        binned = target_bins.join(binned.drop("value_count")).withColumn(
            "_before", col("_start")
        )
        if target_bins.table.where(col("_values") > _MOST_SORTED_VALUES).isEmpty():
            break
        scaled_value = try_divide(
            value_col - col("_least"), col("_most") - col("_least")
        )
        sub_bin = coalesce(floor(scaled_value * _SUB_BINS_PER_LARGE_BIN), lit(0)).alias(
            "_bin"
        )
        binned = materialize(
            binned.select(*counts.columns, "value_count", "_before", sub_bin)
        )

    bin_window = Window.partitionBy(*group_cols, "_before").orderBy(value)
    cumulative_counts = binned.withColumn(
        "_reached", col("_before") + F.sum("_count").over(bin_window)
    )
    return cumulative_counts.groupBy(*group_cols, "value_count").agg(
        *(
            F.min(when(col("_reached") >= rank, value_col)).alias(name)
            for name, rank in target_ranks.items()
        )
    )


def _find_target_bins(
    binned: DataFrame,
    group_cols: Sequence[str],
    value_col: Column,
    ranks: Iterable[Column],
) -> DataFrame:
    """Return the bins containing any of ``ranks``, with the count of preceding values in the group as ``_start``.

    ``_before`` is the same offset for the parent bin, so it also identifies the parent bin within a group.
    """
    bins = binned.groupBy(*group_cols, "_before", "_bin").agg(
        F.max("value_count").alias("value_count"),
        F.sum("_count").alias("_size"),
        count("*").alias("_values"),
        F.min(value_col).alias("_least"),
        F.max(value_col).alias("_most"),
    )
    parent_window = Window.partitionBy(*group_cols, "_before")
    start = col("_start")
    size = col("_size")
    bins = bins.withColumn(
        "value_count", coalesce("value_count", F.sum(size).over(parent_window))
    )
    bins = bins.withColumn(
        "_start",
        col("_before") + F.sum(size).over(parent_window.orderBy("_bin")) - size,
    )
    return bins.where(
        reduce(or_, (rank.between(start + 1, start + size) for rank in ranks))
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    return signum(value) * floor(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
