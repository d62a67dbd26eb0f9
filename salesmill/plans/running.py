"""Global row numbers and running totals without moving all data to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from salesmill.plans.scratch import materialize
from salesmill.sources.tables import create_dataframe


def with_running_totals(
    df: DataFrame,
    sort_keys: Sequence[Column],
    group_cols: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its overall total as ``<name>_total``.

    A constant measure of 1 gives the row number. Totals reset for each group in ``group_cols``, which should have
    low cardinality. The sort keys must have no ties, and the measures must not be null.

    The data is range-partitioned and materialized so that both passes see the same partitions. The first pass
    collects each partition's totals per group. The second adds the totals of the preceding partitions as an offset
    to the running sum within each partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *sort_keys).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_key = [*group_cols, "_range"]
    partition_sums = partitioned.groupBy(*partition_key).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )

    cumulative_sums = Counter()
    partition_offsets = []
    for row in sorted(partition_sums.collect(), key=lambda row: row["_range"]):
        group = row[: len(group_cols)]
        partition_offsets.append(
            (group, row["_range"], [cumulative_sums[group, name] for name in measures])
        )
        cumulative_sums.update({(group, name): row[name] for name in measures})

    group_totals = {
        group: [cumulative_sums[group, name] for name in measures]
        for group, _, _ in partition_offsets
    }
    offsets_df = create_dataframe(
        df.sparkSession,
        [
            (*group, partition_id, *offsets, *group_totals[group])
            for group, partition_id, offsets in partition_offsets
        ],
        partition_sums.withColumns(
            {f"{name}_total": col(name) for name in measures}
        ).schema,
    )
    window = (
        Window.partitionBy(*partition_key)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(broadcast(offsets_df), partition_key)
        .withColumns(running_totals)
        .drop("_range")
    )
