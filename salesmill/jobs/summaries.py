"""Summary tables that are updated incrementally, without rescanning historical sales.

Each load writes a new version to a directory named after the version number and load ID, then adds a completion marker.
If it is interrupted before writing the marker, the previous version stays current. Merges are idempotent per load ID.
"""

from abc import ABC, abstractmethod
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from salesmill.operators.totals import (
    MEASURES,
    MEASURES_SCHEMA,
    avg_discount,
    subtotals,
)
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize, releasing_scratch
from salesmill.sources.files import Folder
from salesmill.sources.tables import read_folders

_COMPLETION_MARKER = "_COMPLETE"


class Summary(ABC):
    """Base class for additive aggregates grouped by ``key`` and stored under ``path``."""

    key: str
    totals_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    @releasing_scratch()
    def merge(self, cleaned_df: DataFrame, load_id: str) -> bool:
        """Upsert a load of cleaned rows. Returns False, and changes nothing, if ``load_id`` was already merged."""
        versions = self._versions()
        encoded_id = quote(load_id, safe="")
        if any(version.name.partition("-")[2] == encoded_id for version in versions):
            return False
        version = self.root / f"{len(versions):09d}-{encoded_id}"
        load_totals = self._summarize(cleaned_df, version, versions).withColumn(
            "is_loaded", lit(True)
        )
        combined_df = (
            self._totals(versions)
            .drop("status")
            .withColumn("is_loaded", lit(False))
            .unionByName(load_totals)
        )
        status = (
            when(F.min("is_loaded"), "inserted")
            .when(F.max("is_loaded"), "updated")
            .otherwise("unchanged")
        )
        sums = (
            F.sum(name).alias(name)
            for name in combined_df.columns
            if name not in (self.key, "is_loaded")
        )
        merged_df = combined_df.groupBy(self.key).agg(*sums, status.alias("status"))
        merged_df.write.mode("overwrite").parquet((version / "totals").path)
        version.mark(_COMPLETION_MARKER)
        return True

    def read(self) -> DataFrame:
        """Return the summary with each row's status from the last merge: ``inserted``, ``updated`` or ``unchanged``."""
        return self._totals(self._versions()).select(
            self.key, *self._figures(), "status"
        )

    @abstractmethod
    def _summarize(
        self, cleaned_df: DataFrame, version: Folder, previous_versions: list[Folder]
    ) -> DataFrame:
        """Compute a load's contribution to the totals for each key."""

    @abstractmethod
    def _figures(self) -> list[Column | str]:
        """Return the metric columns that :meth:`read` selects from the totals."""

    def _versions(self) -> list[Folder]:
        return [
            version
            for version in self.root.subfolders()
            if version.is_marked(_COMPLETION_MARKER)
        ]

    def _totals(self, versions: list[Folder]) -> DataFrame:
        latest = [version / "totals" for version in versions[-1:]]
        return read_folders(self.spark, latest, f"{self.totals_schema}, status string")


class MonthlySummary(Summary):
    """Revenue, units and mean discount per month."""

    key = "month"
    totals_schema = f"month string, {MEASURES_SCHEMA}"

    def _summarize(
        self, cleaned_df: DataFrame, version: Folder, previous_versions: list[Folder]
    ) -> DataFrame:
        return subtotals(cleaned_df, self.key)

    def _figures(self) -> list[Column | str]:
        return ["total_revenue", "total_qty", avg_discount()]


class CustomerSummary(Summary):
    """Orders, revenue and mean discount per customer.

    To keep order counts exact, each version also stores the (customer, order) pairs first seen in its load. Later
    loads deduplicate their pairs against these, which for a typical load size takes a scan but no shuffle.
    """

    key = "customer_email"
    totals_schema = f"customer_email string, {MEASURES_SCHEMA}, total_orders bigint"
    _pair = ("customer_email", "order_id")

    def _summarize(
        self, cleaned_df: DataFrame, version: Folder, previous_versions: list[Folder]
    ) -> DataFrame:
        order_totals = materialize(
            subtotals(cleaned_df.dropna(subset=[self.key]), *self._pair)
        )
        new_pairs = order_totals.select(*self._pair).dropna()
        if previous_versions:
            existing_pairs = Lookup(new_pairs, *self._pair).join(
                self._pairs(previous_versions), "left_semi"
            )
            new_pairs = new_pairs.join(existing_pairs, list(self._pair), "left_anti")
        new_pairs.write.mode("overwrite").parquet((version / "orders").path)

        amounts = order_totals.select(self.key, *MEASURES, lit(0).alias("total_orders"))
        new_orders = self._pairs([version]).select(
            self.key, lit(1).alias("total_orders")
        )
        return amounts.unionByName(new_orders, allowMissingColumns=True)

    def _figures(self) -> list[Column | str]:
        return ["total_orders", "total_revenue", avg_discount()]

    def _pairs(self, versions: list[Folder]) -> DataFrame:
        folders = [version / "orders" for version in versions]
        return read_folders(
            self.spark, folders, "customer_email string, order_id string"
        )
