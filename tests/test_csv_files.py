import bz2
import csv
import gzip
import io
import json
import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from salesmill.jobs import ingest
from salesmill.operators.cleaning import clean_sales
from salesmill.operators.landing import scan_lines, unreadable_lines
from salesmill.schema import RAW_COLUMNS
from salesmill.sources.csv_files import read_csv, write_csv
from salesmill.sources.store import SalesStore
from salesmill.sources.synthetic import (
    CATEGORIES,
    PRODUCT_NAMES,
    REGION_NAMES,
    generate_sales,
)
from salesmill.sources.tables import read_table
from salesmill.sources.text_files import CsvFiles
from salesmill.sources.topics import FileTopic
from salesmill.streaming.producer import produce_landing_folder
from tests.compare import assert_same_rows, collect_rows
from tests.rows import CSV_HEADER, make_csv_line, make_raw_row, create_raw_df

# Synthetic values that CSV writers and readers often corrupt.
EDGE_CASE_VALUES = [
    "#1",
    " padded\t",
    "a,b",
    '27"',
    '"',
    '""',
    "a\nb",
    "\n",
    "a\n\nb",
    "a\rb",
    "a\r\nb",
    "a\\",
    '\\"',
    "ทา🎁",
    " ",
]
AS_OF_DATE = date(2025, 12, 31)


def records(spark, folder):
    return CsvFiles(spark, str(folder)).lines.where("byte_offset > 0").select("line")


@pytest.mark.parametrize("rows_per_file", [1, 5, 1000])
def test_csv_round_trip_is_lossless(spark, tmp_path, rows_per_file):
    rows = [(value,) * 9 for value in EDGE_CASE_VALUES] + [
        (None,) * 9,
        RAW_COLUMNS,
        make_raw_row(),
        make_raw_row(),
    ]
    write_csv(
        create_raw_df(spark, make_raw_row(order_id="from an earlier run")),
        str(tmp_path),
    )
    write_csv(create_raw_df(spark, *rows).coalesce(1), str(tmp_path), rows_per_file)
    assert all(
        file.read_text().startswith(CSV_HEADER + "\n")
        for file in tmp_path.glob("*.csv")
    )
    assert_same_rows(read_csv(spark, str(tmp_path)), rows)


def test_write_csv_uses_minimal_quoting(spark, tmp_path):
    def format_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [(value,) * 9 for value in [*EDGE_CASE_VALUES, "", None, "NA"]] + [
        RAW_COLUMNS
    ]
    write_csv(create_raw_df(spark, *rows), str(tmp_path))
    assert_same_rows(
        records(spark, tmp_path), [(format_csv_record(row),) for row in rows]
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line()}\n\n{make_csv_line(region='NA')}\n"
    )
    (tmp_path / "odd [name] 1%.csv").write_bytes(
        b'\xef\xbb\xbf"region",channel,order_id,region\r\nEast,web,B2,x\r\nWest\r\n'
    )
    (tmp_path / "spanning.csv").write_text('\nproduct_name,order_id\n"two\nlines",C3\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"order_id\nD4\n"))
    (tmp_path / "header only.csv").write_text(CSV_HEADER)
    (tmp_path / "blank.csv").write_text("\n \n")
    (tmp_path / "empty.csv").write_text("")
    assert_same_rows(
        read_csv(spark, str(tmp_path)).select("order_id", "product_name", "region"),
        [
            ("A1", "Wok", "North"),
            ("A1", "Wok", None),
            ("B2", None, "East"),
            (None, None, "West"),
            ("C3", "two\nlines", None),
            ("D4", None, None),
        ],
    )


def test_large_file_is_read_in_parallel(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    rows = [
        make_raw_row(order_id=f"A{i}", product_name='Monitor 27"') for i in range(300)
    ]
    (tmp_path / "sales.csv").write_text("\n".join(map(",".join, [RAW_COLUMNS, *rows])))
    raw_df = read_csv(spark, str(tmp_path / "sales.csv"))
    assert raw_df.rdd.getNumPartitions() > 5
    assert_same_rows(raw_df, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_with_multiline_values_is_read_in_parallel(
    spark, tmp_path, settings, line_end
):
    settings("spark.sql.files.maxPartitionBytes", "500")
    rng = random.Random(1)
    values = [*EDGE_CASE_VALUES, "Wok", 'a\n"b",c\n', "over\nseveral splits\n" * 80]
    rows = [
        tuple(rng.choices(values, [8] * (len(values) - 1) + [1], k=9))
        for _ in range(120)
    ]
    with open(tmp_path / "sales.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [RAW_COLUMNS, *rows[:60], (), *rows[60:]]
        )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert_same_rows(read_csv(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("split_bytes", ["5", "150", "1000000"])
def test_record_boundaries_match_sequential_reader(
    spark, tmp_path, settings, split_bytes
):
    def read_record_lines(lines, start):
        reader = csv.reader((f"{line}\n" for line in lines[start:]), strict=True)
        try:
            is_valid = len(next(reader)) == 2
        except csv.Error:
            is_valid = False
        return lines[start : start + (reader.line_num if is_valid else 1)]

    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    expected = []
    for file_index in range(4):
        # Fuzz input: opening, closing, escaped and stray quotes in random order.
        lines = ["".join(rng.choices('"",,ab', k=rng.randrange(7))) for _ in range(400)]
        (tmp_path / f"{file_index}.csv").write_text(
            "".join(f"{line}\n" for line in ["two,names", *lines])
        )
        start = 0
        while start < len(lines):
            record_lines = read_record_lines(lines, start)
            expected.append(("\n".join(record_lines),))
            start += len(record_lines)
    assert sum("\n" in text for text, in expected) > 20
    assert_same_rows(records(spark, tmp_path), expected)


@pytest.mark.parametrize("split_bytes", ["100000", "128m"])
def test_multi_megabyte_multiline_value_is_read_as_one_row(
    spark, tmp_path, settings, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    embedded_csv = f"{make_csv_line(order_id='inner')}\n" * 40_000
    rows = [
        make_raw_row(),
        make_raw_row(
            order_id="A2", product_name=embedded_csv, category=f'"{"x" * 2**21}\r'
        ),
        make_raw_row(order_id="A3"),
    ]
    csv_path, store_path, tables_path = (
        str(tmp_path / name) for name in ("csv", "store", "tables")
    )
    write_csv(create_raw_df(spark, *rows).coalesce(1), csv_path)
    assert (
        len(embedded_csv) > 2**21
        and sorted(collect_rows(read_csv(spark, csv_path))) == rows
    )
    if split_bytes == "128m":
        ingest.run_batch_etl(spark, csv_path, store_path, tables_path)
        assert_same_rows(
            SalesStore(spark, store_path).read(),
            clean_sales(create_raw_df(spark, *rows)),
        )


def test_unclosed_quote_quarantines_one_line_regardless_of_next_quote_position(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "300000")
    landing_dir = tmp_path / "csv"
    unclosed_line = make_csv_line(product_name='"open')
    valid_lines = [make_csv_line()] * 25_000
    landing_dir.mkdir()
    lines = [
        CSV_HEADER,
        unclosed_line,
        *valid_lines,
        make_csv_line(category='"a,b"'),
        unclosed_line,
        *valid_lines,
    ]
    (landing_dir / "sales.csv").write_text("\n".join(lines))
    assert read_csv(spark, str(landing_dir), str(tmp_path / "aside")).count() == 50_001
    assert collect_rows(spark.read.parquet(str(tmp_path / "aside")), "line") == 2 * [
        (unclosed_line,)
    ]


def test_bzip2_files_are_split_and_invalid_utf8_is_replaced(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "200")
    # The 0xFF byte is invalid UTF-8 and simulates corruption.
    (tmp_path / "año + día.csv.bz2").write_bytes(
        bz2.compress(b"order_id,region\n" + b'\xff,"a\nb"\n' * 200)
    )
    raw_df = read_csv(spark, str(tmp_path)).select("order_id", "region")
    assert raw_df.rdd.getNumPartitions() > 5 and collect_rows(raw_df) == 200 * [
        ("\ufffd", "a\nb")
    ]


def test_all_ingestion_paths_parse_every_valid_record_despite_unclosed_quote(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    valid_lines = [make_csv_line(order_id=f"A{i}") for i in range(300)]
    landing_dir.mkdir()
    unclosed_line = make_csv_line(product_name='"open')
    multiline_record = make_csv_line(order_id="B", product_name='"two\r\nlines"')
    (landing_dir / "open.csv").write_text(
        "\n".join([CSV_HEADER, unclosed_line, *valid_lines[:290], multiline_record]),
        newline="",
    )
    (landing_dir / "mixed.csv").write_text(
        "{}\n{}\r\n{}\n{}\r\n{}\r\n".format(CSV_HEADER, *valid_lines[290:294]),
        newline="",
    )
    (landing_dir / "returns.csv").write_text(
        "\r".join([CSV_HEADER, *valid_lines[294:]]) + "\r", newline=""
    )
    expected = [tuple(line.split(",")) for line in valid_lines] + [
        make_raw_row(order_id="B", product_name="two\r\nlines")
    ]

    quarantine_path = str(tmp_path / "aside")
    store = SalesStore(spark, tmp_path / "store")
    topic = FileTopic(f"{tmp_path}/topic")
    assert_same_rows(read_csv(spark, str(landing_dir), quarantine_path), expected)
    assert collect_rows(spark.read.parquet(quarantine_path), "byte_offset", "line") == [
        (len(CSV_HEADER) + 1, unclosed_line)
    ]
    ingest.load_landing_folder(str(landing_dir), store, settle_seconds=0)
    assert_same_rows(store.read(), clean_sales(create_raw_df(spark, *expected)))
    produce_landing_folder(
        spark, str(landing_dir), topic, str(tmp_path / "progress"), settle_seconds=0
    )
    produced_rows = [
        tuple(json.loads(payload).values())
        for payload, in collect_rows(topic.read(spark), "payload")
    ]
    assert_same_rows(produced_rows, expected + 3 * [RAW_COLUMNS])


def test_batch_etl_on_csv_files_matches_csv_lines_table(spark, tmp_path, dataset):
    lines_df = read_table(spark, dataset("sf0.01"), "csv_lines")
    lines_by_file = defaultdict(list)
    for name, _, line in sorted(
        collect_rows(lines_df, "file_name", "byte_offset", "line")
    ):
        lines_by_file[name].append(f"{line}\n")
    (tmp_path / "csv").mkdir()
    for file_index, file_lines in enumerate(lines_by_file.values()):
        (tmp_path / "csv" / f"{file_index}.csv").write_text(
            "".join(file_lines), encoding="utf-8", newline=""
        )
    ingest.run_batch_etl(
        spark, *(str(tmp_path / name) for name in ("csv", "store", "tables"))
    )
    assert_same_rows(
        SalesStore(spark, tmp_path / "store").read(),
        clean_sales(scan_lines(lines_df).select(*RAW_COLUMNS)),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "tables" / "_set_aside"))
    assert_same_rows(
        quarantined_df.select("line", "reason"),
        unreadable_lines(lines_df).select("line", "reason"),
    )


def test_byte_offsets_are_correct_across_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "300")
    texts = [f"línea {i} " + "x" * (i * 37 % 700) for i in range(60)] + ["", "last"]
    expected = []
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / name).write_bytes(line_end.join(texts).encode())
        expected += [
            (name, len("".join(t + line_end for t in texts[:n]).encode()), text)
            for n, text in enumerate(texts)
        ]
    lines = collect_rows(
        CsvFiles(spark, str(tmp_path)).lines, "file_name", "byte_offset", "line"
    )
    assert_same_rows(
        [(path.rpartition("/")[2], offset, text) for path, offset, text in lines],
        expected,
    )


def test_generated_rows_depend_on_seed_but_not_partition_count(spark):
    rows = collect_rows(generate_sales(spark, 500, 7, AS_OF_DATE, partitions=1))
    assert rows == collect_rows(
        generate_sales(spark, 500, 7, AS_OF_DATE, partitions=13)
    )
    assert rows != collect_rows(generate_sales(spark, 500, 8, AS_OF_DATE))


def test_generated_rows_match_expected_distributions(spark):
    row_count = 60_000
    columns = dict(
        zip(
            RAW_COLUMNS,
            zip(*collect_rows(generate_sales(spark, row_count, 1, AS_OF_DATE))),
        )
    )

    def assert_distribution(values, probabilities):
        observed_counts = Counter(values)
        assert set(observed_counts) == set(probabilities)
        for value, p in probabilities.items():
            assert abs(observed_counts[value] - row_count * p) <= 5 * math.sqrt(
                row_count * p * (1 - p)
            )

    for name, labels in (
        ("product_name", PRODUCT_NAMES),
        ("category", CATEGORIES),
        ("region", REGION_NAMES),
    ):
        assert_distribution(columns[name], dict.fromkeys(labels, 1 / len(labels)))
    quantity_probs = {
        str(n): 1 / 63 + (1 / 33 if 0 <= n <= 10 else 0) for n in range(-5, 16)
    }
    assert_distribution(columns["quantity"], quantity_probs | {None: 1 / 3})
    discount_probs = {f"{n / 100:.2f}": 1 / 303 for n in range(101)} | {
        f"{n / 100:.2f}": 1 / 273 for n in range(110, 201)
    }
    assert_distribution(columns["discount_percent"], discount_probs | {None: 1 / 3})
    null_flags = zip(
        *(
            [value is None for value in columns[name]]
            for name in ("unit_price", "sale_date", "customer_email")
        )
    )
    assert_distribution(
        null_flags,
        {
            (a, b, c): 1 / 8
            for a in (True, False)
            for b in (True, False)
            for c in (True, False)
        },
    )

    sale_dates = sorted(filter(None, columns["sale_date"]))
    assert (sale_dates[0], sale_dates[-1]) == ("2024-01-01", "2025-12-31")
    assert all(
        10 <= float(price) <= 1000 and len(price.split(".")[1]) <= 2
        for price in filter(None, columns["unit_price"])
    )
    assert all(
        1 <= int(order_id.removeprefix("ORD")) <= row_count // 2
        for order_id in columns["order_id"]
    )
