"""Persisted report tables: one Parquet directory per report, readable by any later session."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators.reports import sort_for_display
from salesmill.sources.files import Folder

REPORT_SCHEMAS = {
    "monthly_sales_summary": "month string, total_revenue double, total_qty bigint, avg_discount double",
    "top_products": "product_name string, total_units bigint, total_revenue double",
    "region_wise_performance": "region string, total_revenue double, total_qty bigint",
    "category_discount_map": "category string, avg_discount double",
    "anomaly_records": "order_id string, order_revenue double, line_items bigint",
    "category_sales_trend": "month string, category string, total_revenue double, total_units bigint",
    "customer_order_summary": "customer_email string, total_orders bigint, total_revenue double, avg_discount double",
    "discount_effectiveness": "category string, avg_discount double, total_revenue double",
}


class ReportTables:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def names(self) -> list[str]:
        """List the names of the stored reports."""
        return [
            folder.name
            for folder in self.root.subfolders()
            if folder.name in REPORT_SCHEMAS
        ]

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a report. Row order is not preserved across files, so a rebalance replaces the report's sort."""
        df.hint("rebalance").write.mode("overwrite").parquet((self.root / name).path)

    def scan(self, name: str) -> DataFrame:
        """Read a stored report without sorting it."""
        return self.spark.read.schema(REPORT_SCHEMAS[name]).parquet(
            (self.root / name).path
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored report, sorted for display."""
        return sort_for_display(name, self.scan(name))

    def are_built_from(self, version: str) -> bool:
        """Return whether all reports were built from this sales version. Overwriting a report clears its marker."""
        return all(
            (self.root / name).is_marked(f"_FROM_{version}") for name in REPORT_SCHEMAS
        )

    def mark_built_from(self, version: str) -> None:
        for name in REPORT_SCHEMAS:
            (self.root / name).mark(f"_FROM_{version}")

    def create_views(self) -> None:
        """Register each stored report as a temporary view of the same name."""
        for name in self.names():
            self.scan(name).createOrReplaceTempView(name)

    def register(self, database: str) -> None:
        """Register the stored reports as external tables in ``database``, visible to all users of the catalog."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for name in self.names():
            table = f"{database}.{name}"
            if self.spark.catalog.tableExists(table):
                self.spark.catalog.refreshTable(table)
            else:
                self.spark.catalog.createTable(
                    table, (self.root / name).uri(), "parquet", self.scan(name).schema
                )
