"""Test that loads of growing files read only new bytes and never a partial record. All data is synthetic."""

import json
import os
import random
from codecs import BOM_UTF8

import pytest
from pyspark.errors import PythonException

from salesmill.jobs import ingest, recurring
from salesmill.operators.landing import advance_offsets
from salesmill.schema import FILE_OFFSETS
from salesmill.sources.file_ranges import list_files
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import create_dataframe
from salesmill.sources.text_files import CsvFiles
from salesmill.sources.topics import FileTopic
from salesmill.streaming.producer import produce_landing_folder
from tests.compare import assert_same_rows, collect_rows
from tests.rows import CSV_HEADER, make_csv_line

RECORD_COLUMNS = ("file_name", "byte_offset", "line")


@pytest.fixture
def file(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing" / "sales.csv"


@pytest.fixture
def store(spark, tmp_path):
    return SalesStore(spark, str(tmp_path / "store"))


def test_incremental_reads_split_at_any_byte_match_full_read(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "40")
    settings("spark.sql.files.maxPartitionNum", "8")
    rng = random.Random(3)
    # Fuzz input with opening, closing, escaped and stray quotes in random order.
    contents = [
        ("a,b\n" + "".join(rng.choices('"",,aé\n\n', k=60))).encode() for _ in range(40)
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content[: rng.randrange(len(content))])
    first_read = CsvFiles(spark, list_files(spark, str(tmp_path), settle_seconds=3600))
    consumed_df = create_dataframe(
        spark, collect_rows(first_read.lines), first_read.lines.schema
    )
    offsets_df = advance_offsets(consumed_df, create_dataframe(spark, [], FILE_OFFSETS))

    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    resumed_read = CsvFiles(spark, str(tmp_path), offsets_df, first_read.heads)
    full_read = CsvFiles(spark, str(tmp_path))
    expected = collect_rows(full_read.lines, *RECORD_COLUMNS)
    assert consumed_df.count() > 100 and sum("\n" in line for *_, line in expected) > 10
    assert_same_rows(
        consumed_df.union(resumed_read.lines).select(*RECORD_COLUMNS), expected
    )


@pytest.mark.parametrize("command", ["load", "produce"])
def test_reads_only_new_bytes_and_defers_partial_record(
    spark, tmp_path, file, store, command
):
    def run_command() -> tuple[int, list[tuple]]:
        if command == "load":
            offsets_df = ingest.load_landing_folder(str(file.parent), store)
            rows = [row.asDict() for row in store.read().collect()]
        else:
            offsets_df = produce_landing_folder(
                spark, str(file.parent), topic, str(tmp_path / "progress")
            )
            rows = [
                json.loads(row.payload)
                for row in topic.read_with_origin(spark)
                .where("byte_offset > 0")
                .collect()
            ]
        sales = sorted(
            (row["order_id"], row["product_name"], float(row["discount_percent"]))
            for row in rows
        )
        return offsets_df.first().committed_offset, sales

    topic = FileTopic(str(tmp_path / "topic"))
    sales = [("A1", "wok", 0.55), ("A2", "wok", 0.55), ("A3", "two\nlines", 0.55)]
    lines = [
        make_csv_line(
            order_id=order_id, product_name=f'"{name}"', discount_percent="0.55"
        )
        for order_id, name, _ in sales
    ]
    content = BOM_UTF8 + "\r\n".join([CSV_HEADER, *lines, ""]).encode()
    committed_offset = 0
    expected_offsets = [content.index(b"A2"), content.index(b"A3"), len(content)]
    file_sizes = [
        content.index(b"0.55", expected_offsets[0]) + 3,
        content.index(b"lines"),
        len(content),
    ]
    for row_count, (file_size, expected_offset) in enumerate(
        zip(file_sizes, expected_offsets), 1
    ):
        # Corrupt the committed bytes, including the header, to verify that they are never reread.
        file.write_bytes(b'"' * committed_offset + content[committed_offset:file_size])
        committed_offset, rows = run_command()
        assert (committed_offset, rows) == (expected_offset, sales[:row_count])


def test_settled_file_is_read_to_eof_and_extending_last_line_raises(file, store):
    file.write_text(f'{CSV_HEADER}\n"never closed\n{make_csv_line()}')
    os.utime(file, (1, 1))
    ingest.load_landing_folder(str(file.parent), store)
    assert collect_rows(store.read(), "order_id") == [("A1",)]
    assert collect_rows(ingest.read_unreadable_lines(store), "line") == [
        ('"never closed',)
    ]

    file.write_text(f"{file.read_text()}.uk\n")
    with pytest.raises(PythonException, match="has grown inside a line"):
        ingest.load_landing_folder(str(file.parent), store)


@pytest.mark.parametrize("command", ["load", "follow"])
def test_truncated_file_is_rejected_until_renamed(
    spark, tmp_path, file, store, command
):
    def run_command() -> list[str]:
        if command == "load":
            ingest.load_landing_folder(str(file.parent), store)
        else:
            recurring.follow_growing_files(
                spark, str(file.parent), store.root.path, str(tmp_path / "progress")
            )
        return sorted(order_id for order_id, in collect_rows(store.read(), "order_id"))

    committed_text = (
        f"{CSV_HEADER}\n{make_csv_line()}\n{make_csv_line(order_id='A2')}\n"
    )
    file.write_text(f"{committed_text}A3,half")
    assert run_command() == ["A1", "A2"]
    # A writer may truncate an incomplete trailing line.
    file.write_text(committed_text)
    assert run_command() == ["A1", "A2"]

    file.write_text(f"{CSV_HEADER}\n{make_csv_line(order_id='B1')}\n")
    with pytest.raises(Exception, match="sales.csv has lost bytes"):
        run_command()
    file.rename(file.with_name("sales-2.csv"))
    assert run_command() == ["A1", "A2", "B1"]


def test_bytes_appended_after_listing_are_deferred(spark, file):
    file.write_text("a,b\n1,2\n")
    os.utime(file, (1, 1))
    listing_df = list_files(spark, str(file.parent), settle_seconds=3600)
    file.write_text("a,b\n1,2\n3,ha")
    assert sorted(collect_rows(CsvFiles(spark, listing_df).lines, "line")) == [
        ("1,2",),
        ("a,b",),
    ]


def test_follow_skips_bom_but_counts_it_in_offset(spark, tmp_path, file, store):
    file.write_bytes(BOM_UTF8 + f"{CSV_HEADER}\n{make_csv_line()}\n".encode())
    ledger_df = recurring.follow_growing_files(
        spark, str(file.parent), store.root.path, str(tmp_path / "progress")
    )
    assert collect_rows(ledger_df, "committed_offset") == [(file.stat().st_size,)]
    assert collect_rows(store.read(), "order_id") == [("A1",)]
