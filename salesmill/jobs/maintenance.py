"""Maintain an existing store: reload months, upsert restated orders, and compact small files.

Each job rewrites only the affected partitions, and any metrics are returned per month and region. Those tables have
one row per partition, so their size grows with the date range rather than the number of sales.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count_if, lit, when

from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize, releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.schema import CLEANED_COLUMNS
from salesmill.sources.store import PARTITION_COLUMNS, SalesStore
from salesmill.sources.tables import create_dataframe, replace_table

_PARTITION_KEYS = list(PARTITION_COLUMNS)


def reload_months(store: SalesStore, cleaned: DataFrame, months: Iterable[str]) -> None:
    """Overwrite the partitions for ``months``, in every region, with the matching rows of ``cleaned``.

    Partitions with no rows in ``cleaned`` are emptied. Other months are neither loaded nor modified.
    """
    months = list(months)
    store.recover()
    store.replace_partitions(
        store.partitions(months), cleaned.where(col("month").isin(months))
    )


@releasing_scratch()
def upsert_orders(
    store: SalesStore, cleaned: DataFrame, set_aside_dir: str
) -> DataFrame:
    """Upsert the orders in ``cleaned``, replacing each order's stored rows across all partitions.

    Rows without an order ID can't be matched, so they overwrite ``set_aside_dir`` instead. Insert-only partitions
    keep their existing files. Returns ``kept_rows``, ``deleted_rows`` and ``inserted_rows`` per month and region.
    """
    store.recover()
    source_df = materialize(cleaned.select(*CLEANED_COLUMNS))
    inserted_df = source_df.where(col("order_id").isNotNull())
    restated_orders, _ = run_concurrently(
        store.spark,
        lambda: Lookup(
            inserted_df.select("order_id").distinct().withColumn("restated", lit(True)),
            "order_id",
        ),
        lambda: replace_table(source_df.where(col("order_id").isNull()), set_aside_dir),
    )

    action = when(col("restated"), "deleted").otherwise("kept")
    actions_df = restated_orders.join(store.read(), "left").select(
        *_PARTITION_KEYS, action.alias("fate")
    )
    metrics_df = (
        actions_df.union(inserted_df.select(*_PARTITION_KEYS, lit("inserted")))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            *(
                count_if(col("fate") == name).alias(f"{name}_rows")
                for name in ("kept", "deleted", "inserted")
            )
        )
    )
    metric_rows = metrics_df.collect()
    partitions_to_rewrite = [row[:2] for row in metric_rows if row["deleted_rows"]]
    partitions_df = broadcast(
        create_dataframe(
            store.spark, partitions_to_rewrite, "month string, region string"
        )
    )
    unchanged_df = restated_orders.join(
        store.read_partitions(partitions_to_rewrite), "left_anti"
    )
    replacement_df, append_df = (
        inserted_df.join(partitions_df, _PARTITION_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    store.replace_partitions(
        partitions_to_rewrite,
        unchanged_df.unionByName(replacement_df, allowMissingColumns=True),
        append_df,
    )
    return create_dataframe(store.spark, metric_rows, metrics_df.schema)


def compact_store(store: SalesStore) -> DataFrame:
    """Compact partitions with more files than their row count requires, and return ``files_before`` per partition.

    A partition with at most ``store.rows_per_file`` rows ends up as a single file. The data is unchanged.
    """
    store.recover()
    target_file_count = ceil(col("row_count") / store.rows_per_file)
    stats = (
        store.folder_totals()
        .select(*_PARTITION_KEYS, "files", col("files") > target_file_count)
        .collect()
    )
    partitions_to_compact = [
        (month, region)
        for month, region, _, needs_compaction in stats
        if needs_compaction
    ]
    if partitions_to_compact:
        store.replace_partitions(
            partitions_to_compact, store.read_partitions(partitions_to_compact)
        )
    return create_dataframe(
        store.spark,
        (row[:3] for row in stats),
        "month string, region string, files_before bigint",
    )
