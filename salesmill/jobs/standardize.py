"""Rewrite a store with canonical product and category names, so that typos and synonyms don't split report groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from salesmill.jobs.analytics import create_analytics
from salesmill.operators.labels import standardized_sales
from salesmill.plans.scratch import releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import replace_table


@releasing_scratch()
def standardize_store(
    sales: DataFrame, target: SalesStore, tables: ReportTables
) -> DataFrame:
    """Overwrite ``target`` with the standardized ``sales``, which must be stored elsewhere, and rebuild the reports.

    Returns one row per month and category of the new store, with its ``row_count``, ``renamed_rows``,
    ``relabelled_rows``, ``products`` and ``total_revenue``, and saves it as ``standardized`` alongside the reports.
    All outputs are fully overwritten, so the job is idempotent, even after an interrupted run.
    """
    if target.root.holds_any(sales.inputFiles()):
        raise ValueError(
            f"{target.root.path} holds the sales to be standardised; choose another folder"
        )

    standardized_df = standardized_sales(sales)
    metrics_df = standardized_df.groupBy("month", "category").agg(
        count("*").alias("row_count"),
        count_if("is_renamed").alias("renamed_rows"),
        count_if("is_relabelled").alias("relabelled_rows"),
        count_distinct("product_name").alias("products"),
        F.sum("revenue").alias("total_revenue"),
    )
    _, stored_metrics_df = run_concurrently(
        target.spark,
        lambda: target.overwrite(standardized_df),
        lambda: replace_table(metrics_df, (tables.root / "standardized").path),
    )
    create_analytics(target.read(), tables)
    return stored_metrics_df
