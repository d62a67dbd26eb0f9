"""Optimization barrier that prevents Catalyst from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for downstream filters on it.

    Pushdown inlines a projected expression into every predicate that references it, so it would be evaluated several
    times. Filters on a generator's output can't be pushed down, and a single-element explode stays within
    whole-stage codegen.
    """
    return df.withColumn(name, explode(array(expr)))
