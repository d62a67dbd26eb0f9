"""Build the eight report tables, and serve the dashboard from them."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    xxhash64,
)

from salesmill.operators import reports
from salesmill.operators.totals import subtotals
from salesmill.plans.running import with_running_totals
from salesmill.plans.scratch import materialize, releasing_scratch
from salesmill.plans.session import run_concurrently
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore

# Reports that need individual line items, and reports that can share one subtotal by month, region and category.
_LINE_REPORTS = {
    "customer_order_summary": reports.customer_order_summary,
    "anomaly_records": reports.anomaly_records,
    "top_products": reports.top_products,
}
_SUBTOTAL_REPORTS = {
    "monthly_sales_summary": reports.monthly_sales_summary,
    "region_wise_performance": reports.region_wise_performance,
    "category_discount_map": reports.category_discount_map,
    "category_sales_trend": reports.category_sales_trend,
    "discount_effectiveness": reports.discount_effectiveness,
}

# Maps each dashboard panel to its source table and its label, series, value and second value columns.
PANELS = {
    "monthly_sales_summary": (
        "monthly_sales_summary",
        "month",
        None,
        "total_revenue",
        None,
    ),
    "top_products": ("top_products", "product_name", None, "total_revenue", None),
    "region_wise_performance": (
        "region_wise_performance",
        "region",
        None,
        "total_revenue",
        None,
    ),
    "category_discount_map": (
        "category_discount_map",
        "category",
        None,
        "avg_discount",
        None,
    ),
    "anomaly_records": (
        "anomaly_records",
        "order_id",
        None,
        "order_revenue",
        "line_items",
    ),
    "category_sales_trend": (
        "category_sales_trend",
        "month",
        "category",
        "total_revenue",
        None,
    ),
    "top_customers": (
        "customer_order_summary",
        "customer_email",
        None,
        "total_revenue",
        None,
    ),
    "discount_effectiveness": (
        "discount_effectiveness",
        "category",
        None,
        "total_revenue",
        "avg_discount",
    ),
}


@releasing_scratch()
def create_analytics(cleaned: DataFrame, tables: ReportTables) -> list[str]:
    """Create or replace all report tables from the cleaned line items, and return their names.

    Registers a temp view for each table, plus a ``cleaned`` view for the input. Because five reports share one
    subtotal, the input is scanned only four times, reading a few columns each time.
    """
    spark = cleaned.sparkSession

    def make_tasks(builders: dict, source_df: DataFrame) -> list:
        return [
            partial(tables.replace, name, build_report(source_df))
            for name, build_report in builders.items()
        ]

    def build_from_subtotals() -> None:
        run_concurrently(
            spark,
            *make_tasks(
                _SUBTOTAL_REPORTS,
                materialize(subtotals(cleaned, "month", "region", "category")),
            )
        )

    run_concurrently(spark, build_from_subtotals, *make_tasks(_LINE_REPORTS, cleaned))
    cleaned.createOrReplaceTempView("cleaned")
    tables.create_views()
    return tables.names()


def refresh_reports(store: SalesStore, tables: ReportTables) -> None:
    """Run :func:`create_analytics`, or only register the views if all tables match the store's current version."""
    version = store.version()
    if tables.are_built_from(version):
        store.read().createOrReplaceTempView("cleaned")
        tables.create_views()
    else:
        create_analytics(store.read(), tables)
        tables.mark_built_from(version)


def preview(cleaned: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection. Spark stops scanning once it reaches the limit."""
    return cleaned.limit(num_rows)


def sample_lines(cleaned: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic, hash-based sample of all rows in ``cleaned``, independent of partitioning."""
    return cleaned.orderBy(xxhash64(*cleaned.columns), *cleaned.columns).limit(num_rows)


def summarize_tables(tables: ReportTables) -> DataFrame:
    """Return each table's ``row_count`` and ``revenue_sum``. Revenue must match across tables that cover all sales."""

    def summarize_table(name: str) -> DataFrame:
        df = tables.scan(name)
        revenue_col = next(
            (column for column in df.columns if column.endswith("_revenue")), None
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(_column_or_null(revenue_col, "double")).alias("revenue_sum"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables.names()))


def build_dashboard_feed(tables: ReportTables) -> DataFrame:
    """Union all panels into a long-format table using only the stored reports; ``position`` orders each panel's rows."""

    def build_panel(panel: str) -> DataFrame:
        table, label_col, series_col, value_col, second_value_col = PANELS[panel]
        df = (
            reports.top_customers_by_revenue(tables.scan(table))
            if panel == "top_customers"
            else tables.scan(table)
        )
        display_order = reports.DISPLAY_ORDERS[table]
        return df.select(
            lit(panel).alias("panel"),
            col(label_col).alias("label"),
            _column_or_null(series_col, "string").alias("series"),
            col(value_col).alias("value"),
            _column_or_null(second_value_col, "double").alias("second_value"),
            F.round(
                _column_or_null(display_order.measure, "double"), display_order.decimals
            ).alias("measure"),
        )

    order = [
        desc_nulls_last("measure"),
        asc_nulls_last("label"),
        asc_nulls_last("series"),
    ]
    feed_df = with_running_totals(
        reduce(DataFrame.union, map(build_panel, PANELS)),
        order,
        ["panel"],
        position=lit(1),
    )
    return feed_df.select(
        "panel", "position", "label", "series", "value", "second_value"
    ).orderBy("panel", "position")


def _column_or_null(name: str | None, data_type: str) -> Column:
    return (col(name) if name else lit(None)).cast(data_type)
