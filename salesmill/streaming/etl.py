"""End-to-end streaming ETL: publish landed files as messages, load them into a store, and refresh the report tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmill.jobs.analytics import refresh_reports
from salesmill.sources.files import Folder
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import SalesStore
from salesmill.sources.topics import Topic
from salesmill.streaming.consumer import ConsumerGroup, consume_messages
from salesmill.streaming.producer import stream_landing_folder

Producer = Callable[[SparkSession, str, Topic, str], StreamingQuery]


def run_stream_etl(
    spark: SparkSession,
    landing_path: str,
    topic: Topic,
    progress_dir: str,
    store_dir: str,
    tables_dir: str,
    producer: Producer = stream_landing_folder,
) -> ReportTables:
    """Publish the files that have landed since the last run, consume their messages, and refresh the reports.

    The producer and consumer each resume from their own checkpoint. ``store_dir`` should not be the batch store, which
    a batch run overwrites. To read a table of lines instead of a folder of CSV files, pass ``stream_line_table``. If
    there is no new input and the reports are up to date, no sales data is read.
    """
    producer(
        spark, landing_path, topic, (Folder(spark, progress_dir) / "producer").path
    ).awaitTermination()
    consume_messages(
        ConsumerGroup(spark, topic, progress_dir, "consumer"), store_dir
    ).awaitTermination()
    tables = ReportTables(spark, tables_dir)
    refresh_reports(SalesStore(spark, store_dir), tables)
    return tables
