"""Correction jobs: retract rows from files loaded in error, and replay repaired rows from the quarantine."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from salesmill.functions.numbers import line_revenue, percentage_as_fraction
from salesmill.jobs.analytics import refresh_reports
from salesmill.operators.cleaning import clean_sales, repair_fields
from salesmill.plans.barrier import with_column_barrier
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.schema import CLEANED_SALES, RAW_COLUMNS, RAW_SALES, REJECTED_ROWS
from salesmill.sources.changes import TransientChanges
from salesmill.sources.files import Folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import PARTITION_COLUMNS, SalesStore
from salesmill.sources.tables import (
    create_dataframe,
    read_parquet_or_empty,
    replace_table,
)


@releasing_scratch()
def retract_files(
    spark: SparkSession,
    file_names: Iterable[str] | DataFrame,
    store_dir: str,
    tables_dir: str,
) -> DataFrame:
    """Delete the store's rows that were loaded from the given files, and refresh the report tables.

    ``file_names`` is an iterable of names as recorded in the load offsets and ledgers, or a DataFrame with a
    ``file_name`` column. Every load stores the source file name with its rows, so the files aren't needed and identical
    rows from other sources are kept. Only affected partitions are rewritten. Offsets are preserved, so later loads don't
    re-ingest the same lines. A name with no rows is a no-op, and rerunning after an interruption completes the job.

    Returns ``kept_rows``, ``retracted_rows`` and ``retracted_revenue`` for each month and region that had rows.
    """
    if not isinstance(file_names, DataFrame):
        file_names = create_dataframe(spark, zip(file_names), "file_name string")
    retracted_files = Lookup(
        file_names.select("file_name").distinct().withColumn("retracted", lit(True)),
        "file_name",
    )
    store = SalesStore(spark, store_dir)
    store.finish_loads()

    file_totals = store.read_with_origin().groupBy(*PARTITION_COLUMNS, "file_name")
    file_totals = file_totals.agg(
        count("*").alias("rows"), F.sum("revenue").alias("revenue")
    )
    is_retracted = isnotnull("retracted")
    summary_df = (
        retracted_files.join(file_totals, "left")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum(when(~is_retracted, col("rows"))).alias("kept_rows"),
            F.sum(when(is_retracted, col("rows"))).alias("retracted_rows"),
            F.sum(when(is_retracted, col("revenue"))).alias("retracted_revenue"),
        )
    )
    summary_rows = summary_df.fillna(0).collect()
    if partitions := [row[:2] for row in summary_rows if row["retracted_rows"]]:
        store.replace_partitions(
            partitions,
            retracted_files.join(store.read_partitions(partitions), "left_anti"),
        )
    refresh_reports(store, ReportTables(spark, tables_dir))
    return create_dataframe(spark, summary_rows, summary_df.schema)


@releasing_scratch()
def replay_rejected_rows(
    spark: SparkSession, quarantine_dir: str, store_dir: str, tables_dir: str
) -> DataFrame:
    """Move quarantined rows whose discount was entered as a percentage into the store, and refresh the reports.

    The discount is converted to a fraction and the row is cleaned as usual. Other rows remain quarantined. The store
    append and the quarantine rewrite are fully staged as a single change. After an interruption, the next run completes
    that change before starting a new one, so every row ends up in exactly one of the two locations.

    Returns ``replayed_rows``, ``replayed_qty``, ``replayed_revenue`` and ``remaining_rows`` per month and ``reason``
    for the rows that this run found in the quarantine.
    """
    store = SalesStore(spark, store_dir)
    quarantine = Folder(spark, quarantine_dir)
    replays = TransientChanges(
        quarantine / "_replays", partial(_move_replayed_rows, quarantine, store)
    )
    replays.finish()

    corrected_discount = percentage_as_fraction(col("discount_percent"))
    rejected_df = with_column_barrier(
        read_parquet_or_empty(quarantine, REJECTED_ROWS), "meant", corrected_discount
    )
    corrected_df = rejected_df.withColumn("discount_percent", col("meant"))
    can_replay = isnotnull("meant")
    summary_df = (
        repair_fields(corrected_df)
        .groupBy("month", "reason")
        .agg(
            count_if(can_replay).alias("replayed_rows"),
            F.sum(when(can_replay, col("quantity"))).alias("replayed_qty"),
            F.sum(line_revenue(col("quantity"), col("unit_price"), col("meant"))).alias(
                "replayed_revenue"
            ),
            count_if(~can_replay).alias("remaining_rows"),
        )
    )
    summary_rows = summary_df.fillna(0).collect()

    def stage_replay(draft: Folder) -> None:
        tables = {
            "moved": clean_sales(
                corrected_df.where(col("reason").isin(*reasons)).select(*RAW_COLUMNS)
            )
        }
        for reason in reasons:
            tables[f"reason={reason}"] = rejected_df.where(
                (col("reason") == reason) & ~can_replay
            ).select(*RAW_COLUMNS)
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, (draft / name).path)
                for name, df in tables.items()
            ),
        )

    if reasons := {row["reason"] for row in summary_rows if row["replayed_rows"]}:
        replays.make(stage_replay)
    refresh_reports(store, ReportTables(spark, tables_dir))
    return create_dataframe(spark, summary_rows, summary_df.schema)


def _move_replayed_rows(quarantine: Folder, store: SalesStore, draft: Folder) -> None:
    store.append(
        read_parquet_or_empty(draft / "moved", CLEANED_SALES), f"replay-of-{draft.name}"
    )
    for partition in draft.subfolders("reason="):
        replace_table(
            read_parquet_or_empty(partition, RAW_SALES),
            (quarantine / partition.name).path,
        )
