"""Data retention: erase long-inactive customers' email addresses from the store while keeping their sales."""

from collections.abc import Iterator
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    when,
    zip_with,
)

from salesmill.functions.text import lower_unicode
from salesmill.operators.customers import find_lapsed_emails
from salesmill.operators.reports import customer_order_summary
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize, releasing_scratch
from salesmill.schema import GUEST_EMAIL, UNREADABLE_LINES
from salesmill.sources.files import locate
from salesmill.sources.report_tables import ReportTables
from salesmill.sources.store import PARTITION_COLUMNS, SalesStore
from salesmill.sources.tables import create_dataframe, read_folders

# Match a token containing an at sign, bounded by the delimiters that can surround an email in a CSV line.
_EMAIL_PATTERN = r"""(?U)(?<![^\s,;"])[^\s,;"@]*+@[^\s,;"]*+"""


@releasing_scratch()
def expire_customer_data(
    spark: SparkSession, store_dir: str, tables_dir: str, cutoff: date
) -> DataFrame:
    """Replace the emails of customers whose last dated sale is before ``cutoff`` with the guest placeholder.

    Only affected partitions are rewritten, and the stored customer summary is rebuilt. The emails are also erased from
    the store's quarantined lines and from orphan files left by interrupted runs. These are handled first, because
    lapsed customers can't be identified once the store is rewritten. A truncated orphan file can't be read, so it is
    emptied. Exports, topics and progress directories are not owned by the store and are left unchanged.

    Returns ``erased_rows`` and ``erased_people`` for each affected month and region.
    """
    store = SalesStore(spark, store_dir)
    orphan_files = store.leftover_files()
    lapsed_emails = Lookup(find_lapsed_emails(store.read(), cutoff), "customer_email")

    _anonymize_files(spark, orphan_files)
    _mask_unreadable_lines(store, lapsed_emails)

    metrics_df = (
        lapsed_emails.join(store.read())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("erased_rows"),
            count_distinct("person").alias("erased_people"),
        )
    )
    metric_rows = metrics_df.collect()
    if partitions := [row[:2] for row in metric_rows]:
        masked_email = when(isnull("person"), col("customer_email")).otherwise(
            GUEST_EMAIL
        )
        sales = lapsed_emails.join(store.read_partitions(partitions), "left")
        store.replace_partitions(
            partitions, sales.withColumn("customer_email", masked_email)
        )
    ReportTables(spark, tables_dir).replace(
        "customer_order_summary", customer_order_summary(store.read())
    )
    return create_dataframe(spark, metric_rows, metrics_df.schema)


def _mask_unreadable_lines(store: SalesStore, lapsed_emails: Lookup) -> None:
    """Mask lapsed customers' emails in quarantined lines, rewriting only the tables that contain a match."""
    quarantine_dirs = [
        load / "set_aside"
        for load in store.finish_loads()
        if (load / "set_aside").exists()
    ]
    if not quarantine_dirs:
        return
    lapsed_customers = Lookup(lapsed_emails.table.select("person").distinct(), "person")
    join_keys = ["load", "file_name", "byte_offset"]
    load_name = regexp_extract("_metadata.file_path", "/([^/]+)/[^/]+/[^/]+$", 1)
    lines = read_folders(store.spark, quarantine_dirs, UNREADABLE_LINES).withColumn(
        "load", load_name
    )
    emails_df = lines.select(
        *join_keys,
        explode(regexp_extract_all("line", lit(_EMAIL_PATTERN), 0)).alias("address"),
    )
    matched_df = lapsed_customers.join(
        emails_df.withColumn("person", lower_unicode(col("address"))), "left_semi"
    )
    line_matches = materialize(
        matched_df.groupBy(*join_keys).agg(collect_set("address").alias("addresses"))
    )
    if not (
        affected_loads := [
            name for name, in line_matches.select("load").distinct().collect()
        ]
    ):
        return

    segments = split("line", _EMAIL_PATTERN)
    emails = regexp_extract_all("line", lit(_EMAIL_PATTERN), 0)
    masked_emails = transform(
        emails,
        lambda email: when(array_contains("addresses", email), GUEST_EMAIL).otherwise(
            email
        ),
    )
    masked_line = array_join(
        zip_with(
            segments,
            masked_emails,
            lambda segment, email: concat_ws("", segment, email),
        ),
        "",
    )
    masked_df = (
        lines.where(col("load").isin(*affected_loads))
        .join(line_matches, join_keys, "left")
        .withColumn("line", masked_line)
    )
    masked_df = materialize(masked_df.drop("addresses"))
    tables = {
        unquote(name): masked_df.where(col("load") == name).drop("load")
        for name in affected_loads
    }
    store.replace_attachments("set_aside", tables)


def _anonymize_files(spark: SparkSession, uris: list[str]) -> None:
    """Rewrite orphan Parquet files in place with all emails masked, one record batch at a time."""
    placeholder = GUEST_EMAIL

    def mask_emails(file: pa.NativeFile) -> pa.Buffer:
        source = pq.ParquetFile(file)
        sink = pa.BufferOutputStream()
        with pq.ParquetWriter(sink, source.schema_arrow) as writer:
            for batch in source.iter_batches():
                # Malformed lines can contain emails anywhere in their text, so replace the whole line.
                for name in {"customer_email", "line"}.intersection(batch.column_names):
                    column_index = batch.column_names.index(name)
                    batch = batch.set_column(
                        column_index,
                        batch.field(name),
                        pa.repeat(placeholder, len(batch)),
                    )
                writer.write(batch)
        return sink.getvalue()

    def anonymize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, path in map(locate, batch["uri"].to_pylist()):
                try:
                    with fs.open_input_file(path) as file:
                        buffer = mask_emails(file)
                except pa.ArrowInvalid:
                    pq.write_table(
                        pa.table({"customer_email": pa.array([], pa.string())}),
                        path,
                        filesystem=fs,
                    )
                    continue
                with fs.open_output_stream(path) as file:
                    file.write(buffer)
            yield batch

    if uris:
        files = create_dataframe(spark, zip(uris), "uri string").repartition(len(uris))
        files.mapInArrow(anonymize, "uri string").write.format("noop").mode(
            "overwrite"
        ).save()
