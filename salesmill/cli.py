"""CLI with one subcommand per job. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs import (
    analytics,
    corrections,
    ingest,
    maintenance,
    recurring,
    retention,
)
from salesmill.jobs.standardize import standardize_store
from salesmill.operators import activity
from salesmill.operators.cleaning import DiscountPolicy, clean_sales
from salesmill.operators.store_checks import validate_store
from salesmill.queries.catalog import QUERIES
from salesmill.sources.csv_files import read_csv, write_csv
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.synthetic import generate_sales
from salesmill.sources.tables import replace_table
from salesmill.sources.text_files import SETTLE_SECONDS
from salesmill.sources.topics import Batching, FileTopic, KafkaTopic, Topic
from salesmill.streaming import live_tables
from salesmill.streaming.consumer import ConsumerGroup, consume_messages
from salesmill.streaming.etl import run_stream_etl
from salesmill.streaming.producer import BATCH_LINES, produce_landing_folder

Arguments = argparse.Namespace

_LIVE_TABLES = {
    "monthly_summary": partial(
        live_tables.LiveAggregate, aggregate=activity.monthly_sales
    ),
    "hourly_sales": partial(live_tables.LiveAggregate, aggregate=activity.hourly_sales),
    "late_sales": partial(live_tables.LiveAggregate, aggregate=activity.late_sales),
    "anomaly_records": live_tables.LiveLargestOrders,
    "top_products": live_tables.LiveTopProducts,
    "retry_runs": live_tables.LiveRetryRuns,
}


def _start_time(text: str) -> datetime:
    start_time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return start_time.astimezone(UTC) if start_time.tzinfo else start_time


_OPTIONS = {
    "csv": {"required": True, "help": "a CSV file or a folder of them"},
    "store": {"required": True, "help": "the folder of the cleaned store"},
    "tables": {"required": True, "help": "the folder of the report tables"},
    "set-aside": {
        "required": True,
        "help": "the folder for lines that can't be loaded",
    },
    "unreadable": {
        "help": "the folder for CSV lines with broken quoting, each with its file and offset"
    },
    "progress": {"required": True, "help": "the folder for offsets and checkpoints"},
    "topic": {
        "required": True,
        "help": "a Kafka topic if --bootstrap-servers is given, else a folder",
    },
    "bootstrap-servers": {"help": "the Kafka brokers"},
    "policy": {
        "type": DiscountPolicy,
        "choices": list(DiscountPolicy),
        "default": DiscountPolicy.STRICT,
    },
    "database": {"help": "also enter the tables in this catalog database"},
    "months": {"required": True, "nargs": "+", "help": "months as yyyy-MM"},
    "cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day of sales that count as recent",
    },
    "rows": {"type": int, "default": 100_000_000},
    "seed": {"type": int, "default": 0},
    "as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the last sale date",
    },
    "batch-lines": {
        "type": int,
        "default": BATCH_LINES,
        "help": "lines per worker between saves of progress",
    },
    "batch-size": {
        "type": int,
        "default": Batching.size,
        "help": "messages per worker and flush",
    },
    "flush-seconds": {"type": int, "default": Batching.flush_seconds},
    "workers": {
        "type": int,
        "help": "batches at a time; by default the cluster's cores",
    },
    "group": {
        "default": "sales",
        "help": "the name under which the consumer's position is saved",
    },
    "start-at": {
        "type": _start_time,
        "help": "for a new group: 'now' or a time in UTC; by default the beginning",
    },
    "table": {"required": True, "choices": list(_LIVE_TABLES)},
    "output": {"required": True, "help": "the folder for the result"},
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"required": True, "help": "a dataset folder"},
    "files": {
        "required": True,
        "nargs": "+",
        "help": "file names as the offsets and ledgers of the loads show them",
    },
    "quarantine": {"required": True, "help": "the folder of the rejected rows"},
    "settle-seconds": {
        "type": float,
        "default": SETTLE_SECONDS,
        "help": "how long to wait for the rest of a record",
    },
    "show": {
        "type": int,
        "default": 200,
        "help": "how many rows of the result to print",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running instead of stopping at the end of the topic",
    },
}


def generate(spark: SparkSession, args: Arguments) -> None:
    """Generate reproducible dirty sales data as CSV files."""
    write_csv(generate_sales(spark, args.rows, args.seed, args.as_of), args.csv)


def etl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the store with the cleaned CSV data, and build the report tables."""
    tables = ingest.run_batch_etl(
        spark, args.csv, args.store, args.tables, args.policy, args.unreadable
    )
    return tables.read("monthly_sales_summary")


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load new CSV lines into the store."""
    return ingest.load_landing_folder(
        args.csv, SalesStore(spark, args.store), args.settle_seconds
    )


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the complete lines appended to the CSV files since the last run."""
    return recurring.follow_growing_files(spark, args.csv, args.store, args.progress)


def scheduled_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the CSV files, incrementally load the accepted ones, and rebuild the report tables."""
    saved_offsets = ingest.read_saved_offsets(SalesStore(spark, args.store))
    folders = (args.csv, args.store, args.progress, args.tables)
    return recurring.scheduled_load(spark, *folders, saved_offsets, args.settle_seconds)


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the structure and data quality of CSV files before loading, and detect duplicate files."""
    return ingest.audit_landing_folder(spark, args.csv, args.output)


def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine the CSV rows that a batch load rejects, and count them by reason."""
    rejected_df = ingest.quarantine_rejected_rows(
        read_csv(spark, args.csv, args.unreadable), args.output
    )
    return rejected_df.groupBy("reason").count()


def reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the report tables from the store."""
    tables = ReportTables(spark, args.tables)
    analytics.create_analytics(SalesStore(spark, args.store).read(), tables)
    if args.database:
        tables.register(args.database)
    return analytics.summarize_tables(tables)


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the dashboard feed, and count its rows by panel."""
    feed_df = replace_table(
        analytics.build_dashboard_feed(ReportTables(spark, args.tables)), args.output
    )
    return feed_df.groupBy("panel").count().orderBy("panel")


def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show five rows from the store."""
    return analytics.preview(SalesStore(spark, args.store).read())


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the store against the cleaning rules."""
    return validate_store(SalesStore(spark, args.store).read())


def reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the given months in the store from a CSV export."""
    maintenance.reload_months(
        SalesStore(spark, args.store), _read_cleaned_sales(spark, args), args.months
    )


def upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert orders from a CSV export into the store."""
    return maintenance.upsert_orders(
        SalesStore(spark, args.store), _read_cleaned_sales(spark, args), args.set_aside
    )


def retract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete the store's rows that were loaded from the given files, and refresh the report tables."""
    return corrections.retract_files(spark, args.files, args.store, args.tables)


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move quarantined rows whose discount is a percentage into the store, and refresh the report tables."""
    return corrections.replay_rejected_rows(
        spark, args.quarantine, args.store, args.tables
    )


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact small files in the store's partitions."""
    return maintenance.compact_store(SalesStore(spark, args.store))


def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase the email addresses of customers with no purchases since the cutoff."""
    return retention.expire_customer_data(spark, args.store, args.tables, args.cutoff)


def standardize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a new store with canonical product names and main categories, and build the report tables from it."""
    source_df = SalesStore(spark, args.store).read()
    return standardize_store(
        source_df, SalesStore(spark, args.output), ReportTables(spark, args.tables)
    )


def produce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the CSV lines that haven't been sent yet."""
    batching_args = (args.batch_lines, args.workers, args.settle_seconds)
    return produce_landing_folder(
        spark, args.csv, _create_topic(args), args.progress, *batching_args
    )


def consume(spark: SparkSession, args: Arguments) -> None:
    """Clean the topic's messages and write them to a store."""
    consume_messages(_group(spark, args, args.group), args.store).awaitTermination()


def live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a live table with new messages from the topic."""
    return _LIVE_TABLES[args.table](
        _group(spark, args, args.table), args.output
    ).catch_up()


def price_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add an alert for each incoming line item whose price is far from its product's median in the store."""
    history_df = SalesStore(spark, args.store).read()
    return live_tables.LivePriceAlerts(
        _group(spark, args, "price_alerts"), args.output, history_df
    ).catch_up()


def stream_etl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream newly landed CSV files through the topic into a store, and build the report tables."""
    tables = run_stream_etl(
        spark, args.csv, _create_topic(args), args.progress, args.store, args.tables
    )
    return analytics.summarize_tables(tables)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a dataset folder, and write its result as Parquet."""
    return replace_table(QUERIES[args.name](spark, args.data), args.output)


_CONSUMER_OPTIONS = (
    "topic progress bootstrap-servers start-at batch-size flush-seconds workers follow"
)
_COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    generate: "csv rows seed as-of",
    etl: "csv store tables policy unreadable",
    load: "csv store settle-seconds",
    follow: "csv store progress",
    scheduled_load: "csv store progress tables settle-seconds",
    audit: "csv output",
    quarantine: "csv output unreadable",
    reports: "store tables database",
    dashboard: "tables output",
    preview: "store",
    validate: "store",
    reload: "csv store months policy unreadable",
    upsert: "csv store set-aside policy unreadable",
    retract: "files store tables",
    replay: "quarantine store tables",
    compact: "store",
    expire: "store tables cutoff",
    standardize: "store output tables",
    produce: "csv topic progress bootstrap-servers batch-lines workers settle-seconds",
    consume: f"store group {_CONSUMER_OPTIONS}",
    live: f"table output {_CONSUMER_OPTIONS}",
    price_alerts: f"store output {_CONSUMER_OPTIONS}",
    stream_etl: "csv topic progress store tables bootstrap-servers",
    query: "name data output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="salesmill", description="Clean, store and report on sales with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for run, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in (*options.split(), "show"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    result = args.run(SparkSession.builder.appName("salesmill").getOrCreate(), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _create_topic(args: Arguments) -> Topic:
    return (
        KafkaTopic(args.bootstrap_servers, args.topic)
        if args.bootstrap_servers
        else FileTopic(args.topic)
    )


def _group(spark: SparkSession, args: Arguments, name: str) -> ConsumerGroup:
    batching = Batching(args.batch_size, args.flush_seconds, args.follow, args.workers)
    return ConsumerGroup(
        spark, _create_topic(args), args.progress, name, args.start_at, batching
    )


def _read_cleaned_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    return clean_sales(read_csv(spark, args.csv, args.unreadable), args.policy)
