"""Materialized tables that are updated incrementally from the sales topic.

None of them sets a watermark: a sale can arrive months late and must still be counted. Results are independent of
arrival order, flush size and restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.ordering import MONEY_DECIMALS
from salesmill.operators.activity import aggregate_retry_bursts, retry_runs
from salesmill.operators.messages import cleaned_messages
from salesmill.operators.outliers import mispriced_lines, median_prices
from salesmill.operators.products import best_sellers, product_totals
from salesmill.operators.reports import sort_for_display, largest_orders, order_totals
from salesmill.plans.lookup import Lookup
from salesmill.schema import MESSAGES
from salesmill.sources.files import Folder
from salesmill.sources.tables import (
    create_dataframe,
    read_parquet_or_empty,
    replace_folders,
    replace_table,
)
from salesmill.streaming.consumer import ConsumerGroup
from salesmill.streaming.runner import (
    LARGE_STATE_CONFIG,
    BatchLog,
    DailyLog,
    get_latest_records,
)


class LiveTable(ABC):
    """A table in ``table_dir`` that is kept up to date by a dedicated consumer group."""

    def __init__(self, group: ConsumerGroup, table_dir: str):
        self.group = group
        self.spark = group.spark
        self.folder = Folder(group.spark, table_dir)

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start or resume the stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last flush."""

    def catch_up(self) -> DataFrame:
        """Run the stream until it stops, by default at the end of the topic, and return the table."""
        self.start().awaitTermination()
        return self.read()


class LiveAggregate(LiveTable):
    """A streaming aggregate whose cardinality grows with time or partition count, not with message volume.

    The result stays small, so every flush overwrites the whole table from the stream's state.
    """

    def __init__(
        self,
        group: ConsumerGroup,
        table_dir: str,
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(group, table_dir)
        self.aggregate = aggregate

    def start(self) -> StreamingQuery:
        def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
            replace_table(batch_df, self.folder.path)

        return self.group.start(self.aggregate, overwrite_table, output_mode="complete")

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return self.aggregate(create_dataframe(self.spark, [], MESSAGES))
        return self.spark.read.parquet(self.folder.path)


class LiveLargestOrders(LiveTable):
    """The top ``count`` orders by revenue so far.

    The stream keeps a total per order and emits those updated by each flush. The new top orders come from these and
    the previous top orders, unless a negative line item has lowered the cutoff. Only then are all orders rescanned.
    A rescan, and every hundredth flush, compacts the totals log into a snapshot, so later scans skip older entries.
    """

    _SCHEMA = "order_id string, order_revenue double, line_items bigint"
    _FOLD_EVERY = 100

    def __init__(self, group: ConsumerGroup, table_dir: str, count: int = 5):
        super().__init__(group, table_dir)
        self.count = count
        self._totals = BatchLog(group.folder / "order_totals", self._SCHEMA)
        self._snapshots = BatchLog(group.folder / "snapshots", self._SCHEMA)
        self._leaders = BatchLog(group.folder / "leaders", self._SCHEMA)

    def start(self) -> StreamingQuery:
        def aggregate_by_order(messages: DataFrame) -> DataFrame:
            return order_totals(cleaned_messages(messages))

        return self.group.start(
            aggregate_by_order,
            self._refresh,
            output_mode="update",
            settings=LARGE_STATE_CONFIG,
        )

    def read(self) -> DataFrame:
        return sort_for_display(
            "anomaly_records", read_parquet_or_empty(self.folder, self._SCHEMA)
        )

    def _refresh(self, updated_totals: DataFrame, batch_id: int) -> None:
        candidates = self._totals.write(updated_totals, batch_id)
        previous_top = []
        if batch_id:
            previous_top_df = self._leaders.read_batch(batch_id - 1)
            previous_top = self._first(previous_top_df)
            candidates = get_latest_records(
                candidates.unionByName(previous_top_df), "order_id"
            )
        top_orders = self._first(candidates)
        needs_rescan = len(previous_top) == self.count and not _is_cutoff_maintained(
            previous_top[-1], top_orders[-1]
        )
        if needs_rescan or (batch_id + 1) % self._FOLD_EVERY == 0:
            top_orders = self._first(self._fold(batch_id))

        top_orders_df = create_dataframe(self.spark, top_orders, self._SCHEMA).coalesce(
            1
        )
        self._leaders.write(top_orders_df, batch_id)
        top_orders_df.write.mode("overwrite").parquet(self.folder.path)

    def _fold(self, batch_id: int) -> DataFrame:
        snapshot_id = max(
            (batch for batch in self._snapshots.batches() if batch < batch_id),
            default=-1,
        )
        changes = self._totals.read().where(col("batch") > snapshot_id)
        totals = get_latest_records(
            changes.union(self._snapshots.read_batch(snapshot_id)), "order_id"
        )
        return self._snapshots.write(totals, batch_id)

    def _first(self, totals: DataFrame) -> list[Row]:
        return largest_orders(totals.drop("batch"), self.count).collect()


def _is_cutoff_maintained(old_cutoff: Row, new_cutoff: Row) -> bool:
    """Return whether the top-N cutoff definitely has not dropped, so that no unchanged order can now qualify."""
    old_revenue = old_cutoff["order_revenue"]
    new_revenue = new_cutoff["order_revenue"]
    if old_cutoff[:2] == new_cutoff[:2]:
        return True
    return new_revenue is not None and (
        old_revenue is None or new_revenue - old_revenue > 10**-MONEY_DECIMALS
    )


class LiveTopProducts(LiveTable):
    """The best-selling products per 24-hour window of publish time, sliding every 6 hours.

    The stream keeps totals per product and 6-hour slot, which takes a quarter of the state of per-window totals.
    Both the log of updated totals and the rankings are partitioned by day. A flush reads and re-ranks only the
    changed and adjacent days, regardless of how long the stream has run.
    """

    _SLOT, _WINDOW = "6 hours", "24 hours"
    _TOTALS = "product_name string, total_units bigint, total_revenue double"

    def __init__(self, group: ConsumerGroup, table_dir: str, count: int = 10):
        super().__init__(group, table_dir)
        self.count = count
        self._log = DailyLog(
            group.folder / "slot_totals", f"slot timestamp_ntz, {self._TOTALS}"
        )

    def start(self) -> StreamingQuery:
        def aggregate_by_slot(messages: DataFrame) -> DataFrame:
            slot_totals = product_totals(
                cleaned_messages(messages), window("published_at", self._SLOT)
            )
            return slot_totals.withColumn("slot", col("window.start")).drop("window")

        return self.group.start(
            aggregate_by_slot,
            self._refresh,
            output_mode="update",
            settings=LARGE_STATE_CONFIG,
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.folder, f"window_start timestamp_ntz, position int, {self._TOTALS}"
        ).drop("day")

    def _refresh(self, updated_totals: DataFrame, batch_id: int) -> None:
        changed_days = self._log.write(updated_totals, "slot", batch_id)
        affected_days = {
            day - timedelta(offset) for day in changed_days for offset in (0, 1)
        }
        if not affected_days:
            return

        changes = self._log.read(
            {day + timedelta(offset) for day in affected_days for offset in (0, 1)}
        )
        slot_totals = get_latest_records(changes.drop("day"), "slot", "product_name")
        start_day = col("window_start").cast("date")
        windows = slot_totals.withColumn(
            "window_start", window("slot", self._WINDOW, self._SLOT)["start"]
        )
        sums = (F.sum(name).alias(name) for name in ("total_units", "total_revenue"))
        totals = (
            windows.where(start_day.isin(*affected_days))
            .groupBy("window_start", "product_name")
            .agg(*sums)
        )
        rankings = best_sellers(totals, ["window_start"], self.count)
        replace_folders(rankings.withColumn("day", start_day), self.folder.path, "day")


class LivePriceAlerts(LiveTable):
    """Alerts for line items priced more than ``factor`` times above or below their product's median in ``history``.

    The medians are saved on the first start, so a restart uses the same baseline even if the history has grown.
    """

    _SCHEMA = (
        "partition_id bigint, msg_offset bigint, order_id string, product_name string, "
        "unit_price double, usual_price double"
    )
    _PRICED = "_PRICED"

    def __init__(
        self,
        group: ConsumerGroup,
        table_dir: str,
        history: DataFrame,
        factor: float = 5.0,
    ):
        super().__init__(group, table_dir)
        self.history = history
        self.factor = factor
        self._alerts = BatchLog(self.folder, self._SCHEMA)

    def start(self) -> StreamingQuery:
        medians_dir = self.group.folder / "usual_prices"
        if not self.group.folder.is_marked(self._PRICED):
            replace_table(median_prices(self.history), medians_dir.path)
            self.group.folder.mark(self._PRICED)
        medians = Lookup(
            read_parquet_or_empty(
                medians_dir, "product_name string, usual_price double"
            ),
            "product_name",
        )

        def write_alerts(sales: DataFrame, batch_id: int) -> None:
            self._alerts.write(mispriced_lines(sales, medians, self.factor), batch_id)

        return self.group.start(cleaned_messages, write_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch")


class LiveRetryRuns(LiveTable):
    """Runs of duplicate payloads published at most ``gap_minutes`` apart, with the number of copies in each.

    A session window would have to keep every payload ever seen in state, because a late message can merge two runs
    of any age. Instead, each flush logs its retry bursts by day and marks those days as stale, so its cost doesn't
    depend on their existing data. Their runs are rewritten once the stream has caught up, and every hundredth flush
    in follow mode. Reads recompute stale days from the log and merge the runs near day boundaries.
    """

    _SCHEMA = "payload string, first_published timestamp_ntz, last_published timestamp_ntz, copies bigint"
    _STORE_EVERY = 100
    _STALE = "_STALE"

    def __init__(self, group: ConsumerGroup, table_dir: str, gap_minutes: int = 10):
        super().__init__(group, table_dir)
        self.gap_minutes = gap_minutes
        self._bursts = DailyLog(group.folder / "bursts", self._SCHEMA)

    def start(self) -> StreamingQuery:
        return self.group.start(
            lambda messages: messages.select("payload", "published_at"), self._refresh
        )

    def catch_up(self) -> DataFrame:
        self.start().awaitTermination()
        self._store_runs()
        return self.read()

    def read(self) -> DataFrame:
        runs = read_parquet_or_empty(self.folder, f"{self._SCHEMA}, day date")
        if stale_days := self._stale_days():
            runs = runs.where(~col("day").isin(stale_days)).unionByName(
                self._runs_of(stale_days)
            )
        gap = make_dt_interval(mins=lit(self.gap_minutes))
        day_start = col("day").cast("timestamp_ntz")
        # A burst is assigned to the day it starts on, so it can extend up to one gap into the next day.
        starts_after_overlap = col("first_published") > day_start + 2 * gap
        is_final = starts_after_overlap & (
            col("last_published") + gap < day_start + make_dt_interval(days=lit(1))
        )
        return (
            runs.where(is_final)
            .drop("day")
            .union(retry_runs(runs.where(~is_final), self.gap_minutes))
        )

    def _refresh(self, messages: DataFrame, batch_id: int) -> None:
        for day in self._bursts.write(
            aggregate_retry_bursts(messages, self.gap_minutes),
            "first_published",
            batch_id,
        ):
            (self.folder / f"day={day}").mark(self._STALE)
        if self.group.batching.follow and (batch_id + 1) % self._STORE_EVERY == 0:
            self._store_runs()

    def _store_runs(self) -> None:
        """Overwrite the stale day partitions, which also removes their stale markers."""
        if stale_days := self._stale_days():
            replace_folders(self._runs_of(stale_days), self.folder.path, "day")

    def _stale_days(self) -> list[date]:
        """Return the days whose partition is marked stale, or is missing after an interrupted overwrite."""
        partitions = {day: self.folder / f"day={day}" for day in self._bursts.days()}
        return [
            day
            for day, folder in partitions.items()
            if folder.is_marked(self._STALE) or not folder.exists()
        ]

    def _runs_of(self, days: list[date]) -> DataFrame:
        return retry_runs(self._bursts.read(days), self.gap_minutes, "day")
