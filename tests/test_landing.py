"""Tests for line-level processing of landing files. The files are synthetic, with many deliberately malformed lines."""

import json
from datetime import timedelta

from salesmill.operators import landing
from salesmill.schema import FILE_OFFSETS
from salesmill.sources.tables import create_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    DEFAULT_TIMESTAMP,
    make_csv_line,
    make_file_lines,
    create_lines_df,
)

IRREGULAR_CSV_LINES = make_file_lines(
    "shapes.csv",
    'region,"order_id",channel,region,product_name',
    'East,A1,web,West,"Monitor 27"", black"',
    " East ,NA",
    'East,A3,web,West,27" \\,surplus',
    " \t",
    'East,"A4"x',
    'region,"order_id",channel,region,product_name',
    start=40,
)
MALFORMED_HEADER_LINES = make_file_lines("broken.csv", '"order_id', "A5")
BLANK_HEADER_LINES = make_file_lines("blank.csv", "", "A6", "")


def test_lines_are_parsed_with_their_file_header(spark):
    parsed_df = landing.scan_lines(
        create_lines_df(
            spark,
            IRREGULAR_CSV_LINES,
            MALFORMED_HEADER_LINES,
            BLANK_HEADER_LINES,
            make_file_lines("plain.csv", CSV_HEADER, make_csv_line()),
        )
    )
    assert_same_rows(
        parsed_df.select("order_id", "product_name", "region", "quantity"),
        [
            ("A1", 'Monitor 27", black', "East", None),
            (None, None, " East ", None),
            ("A3", '27" \\', "East", None),
            ("order_id", "product_name", "region", None),
            ("A1", "Wok", "North", "2"),
        ],
    )


def test_unreadable_lines_are_reported_with_file_and_offset(spark):
    assert_same_rows(
        landing.unreadable_lines(
            create_lines_df(
                spark, IRREGULAR_CSV_LINES, MALFORMED_HEADER_LINES, BLANK_HEADER_LINES
            )
        ),
        [
            ("shapes.csv", IRREGULAR_CSV_LINES[5][1], 'East,"A4"x', "broken_quoting"),
            ("broken.csv", 0, '"order_id', "broken_quoting"),
            ("broken.csv", 10, "A5", "no_header"),
            ("blank.csv", 1, "A6", "no_header"),
        ],
    )


def test_encode_lines_trims_lines_and_preserves_raw_values(spark):
    lines = make_file_lines(
        "a.csv", " b,a,b,extra\xa0", "1,,3,NA,surplus", ' "x,y" ', "", '"open'
    )
    payloads_df = landing.encode_lines(
        create_lines_df(spark, lines, MALFORMED_HEADER_LINES)
    ).orderBy("byte_offset")
    assert [
        json.loads(payload) for payload, in collect_rows(payloads_df, "payload")
    ] == [
        {"b": "b", "a": "a", "extra": "extra"},
        {"b": "1", "a": "", "extra": "NA"},
        {"b": "x,y"},
    ]


def test_offsets_select_uncommitted_lines_and_advance_monotonically(spark):
    lines_df = create_lines_df(
        spark,
        *(
            make_file_lines(name, "abc", "def")
            for name in ("half", "null", "absent", "beyond")
        ),
    )
    offsets_df = create_dataframe(
        spark, [("half", 4), ("null", None), ("beyond", 99), ("gone", 7)], FILE_OFFSETS
    )
    uncommitted_df = landing.filter_uncommitted_lines(lines_df, offsets_df)
    assert_same_rows(
        uncommitted_df.select("file_name", "byte_offset"),
        [("half", 4), ("null", 0), ("null", 4), ("absent", 0), ("absent", 4)],
    )
    updated_offsets_df = landing.advance_offsets(uncommitted_df, offsets_df)
    assert dict(collect_rows(updated_offsets_df)) == {
        "half": 5,
        "null": 5,
        "absent": 5,
        "beyond": 99,
        "gone": 7,
    }
    assert landing.filter_uncommitted_lines(lines_df, updated_offsets_df).isEmpty()


def test_file_audit(spark):
    audit_by_file = {
        row[0]: row[1:]
        for row in collect_rows(
            landing.audit_files(
                create_lines_df(
                    spark,
                    IRREGULAR_CSV_LINES,
                    BLANK_HEADER_LINES,
                    make_file_lines("h", CSV_HEADER),
                )
            )
        )
    }
    missing_columns = (
        "category,customer_email,discount_percent,quantity,sale_date,unit_price"
    )
    assert audit_by_file["shapes.csv"] == (
        missing_columns,
        "channel",
        6,
        1,
        1,
        1,
        1,
        1,
        1,
    )
    assert audit_by_file["blank.csv"] == (
        ",".join(sorted(CSV_HEADER.split(","))),
        "",
        2,
        1,
        0,
        0,
        0,
        1,
        0,
    )
    assert audit_by_file["h"] == ("", "", 0, 0, 0, 0, 0, 0, 0)


def test_files_are_held_only_when_more_than_half_of_rows_are_invalid(spark):
    invalid_line = make_csv_line(discount_percent="15", sale_date="soon")
    files = [
        make_file_lines("half", CSV_HEADER, invalid_line, make_csv_line()),
        make_file_lines(
            "most",
            CSV_HEADER,
            invalid_line,
            invalid_line,
            make_csv_line(unit_price="free"),
        ),
        make_file_lines("none", CSV_HEADER, ""),
    ]
    assert_same_rows(
        landing.file_quality(create_lines_df(spark, *files)),
        [
            ("half", 2, 1, 0, 1, "passed"),
            ("most", 3, 2, 1, 2, "held"),
            ("none", 0, 0, 0, 0, "empty"),
        ],
    )


def test_duplicate_files_require_identical_lines_in_the_same_order(spark):
    texts = ("h", "a", "a", "b")
    later_arrival = DEFAULT_TIMESTAMP + timedelta(days=1)
    sparse_offset_lines = [
        ("sparse", i * 50_000_000, later_arrival, text) for i, text in enumerate(texts)
    ]
    files = [
        make_file_lines("z-first", *texts),
        make_file_lines("a-later", *texts, arrived=later_arrival, start=17),
        sparse_offset_lines,
        make_file_lines("reordered", "h", "a", "b", "a"),
        make_file_lines("tied", "h", "a", "b", "a"),
        make_file_lines("fewer", "h", "a", "b"),
        make_file_lines("lone", "h"),
        make_file_lines("lone too", "h"),
    ]
    assert_same_rows(
        landing.redelivered_files(create_lines_df(spark, *files)),
        [("a-later", "z-first", 4), ("sparse", "z-first", 4), ("tied", "reordered", 4)],
    )
