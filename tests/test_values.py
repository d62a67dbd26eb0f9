"""Test value parsing and cleaning against plain Python references, using handpicked and random inputs."""

import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from salesmill.functions.csv_fields import parse_field_values, is_malformed
from salesmill.functions.dates import month_label, parse_sale_date
from salesmill.functions.numbers import clean_quantity, clip_discount, parse_number
from salesmill.functions.text import (
    MISSING_MARKERS,
    WHITE_SPACE,
    normalize_name,
    null_if_missing,
    standardize_region,
)
from salesmill.operators.messages import parse_messages
from salesmill.schema import RAW_COLUMNS
from salesmill.sources.tables import create_dataframe
from tests.compare import collect_rows
from tests.rows import create_messages_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dictionary key to its expected value."""

    def assert_mapping(column_fn, expected):
        input_df = create_dataframe(spark, zip(expected), "text string")
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return assert_mapping


def generate_random_texts(tokens, max_tokens, count=4000):
    """Generate random strings from tokens that the function under test is sensitive to."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_missing_markers_match_exactly(check):
    non_missing = {
        text: text for text in (" ", " NA", "na", "Null", "NONE", "0", "#N/A N/A ")
    }
    check(null_if_missing, dict.fromkeys((*MISSING_MARKERS, None)) | non_missing)


def test_parse_number(check):
    valid_cases = {
        "3": 3.0,
        "3.": 3.0,
        ".5": 0.5,
        "03.50": 3.5,
        " +5\t": 5.0,
        "-1E3\n": -1000.0,
        "1e-999": 0.0,
    }
    invalid_inputs = (
        "",
        ".",
        "10d",
        "2f",
        "0x1p3",
        "1,000",
        "1_000",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "15%",
        "5\xa0",
        "٣",
        None,
    )
    check(parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_number_matches_reference_on_random_inputs(check):
    def parse_number_reference(text):
        stripped = text.strip(" \t\n\v\f\r")
        is_number = stripped and set(stripped) <= set("0123456789+-.eE")
        try:
            return (
                float(stripped)
                if is_number and math.isfinite(float(stripped))
                else None
            )
        except ValueError:
            return None

    check(
        parse_number,
        {
            text: parse_number_reference(text)
            for text in generate_random_texts([*"019.+-eEd \n\x00", "400"], 6)
        },
    )


def test_quantities_are_truncated_and_fit_64_bits(check):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        "abc": 0,
        "1e30": 0,
        "9223372036854775808": 0,
        "-9223372036854775808": -(2**63),
    }
    check(lambda text: clean_quantity(parse_number(text)), expected | {None: 0})


def test_clip_discount_preserves_null(check):
    check(
        lambda text: clip_discount(parse_number(text)),
        {"15": 1.0, "-0.1": 0.0, "0.3": 0.3, "x": None},
    )


def test_normalize_name(check):
    expected = {
        "T-Shirt": "tshirt",
        "Café": "caf",
        "Bed & Bath": "bed  bath",
        "Wok !": "wok ",
        "! !": " ",
        "\tLIGHT İNK\xa0": "light ink",
        "!!!": "unknown",
        " ": "unknown",
        None: "unknown",
        "Ab" * 5000: "ab" * 5000,
    }
    check(normalize_name, expected)


def test_normalize_name_matches_reference_on_unicode_inputs(check):
    def normalize_name_reference(text):
        valid_chars = (
            c
            for c in text.lower().strip(WHITE_SPACE)
            if c in WHITE_SPACE or re.fullmatch("[a-z0-9]", c)
        )
        return "".join(valid_chars) or "unknown"

    characters = [chr(code_point) for code_point in range(0x3100)] + ["🎁"]
    texts = [f"{c}a{c}B{c}" for c in characters] + generate_random_texts(
        ["a", "Z", " ", "\t", "\xa0", "-", "é", "\x1f"], 5
    )
    check(normalize_name, {text: normalize_name_reference(text) for text in texts})


def test_standardize_region(check):
    def standardize_region_reference(text):
        normalized = text.lower().strip(WHITE_SPACE)
        labels = {"n": "north", "s": "south", "e": "east", "w": "west"}
        return (
            "unknown" if "\n" in normalized else labels.get(normalized[:1], "unknown")
        )

    check(
        standardize_region,
        {
            "Export": "east",
            "Sth": "south",
            "Ñorth": "unknown",
            "North\nEast": "unknown",
            None: "unknown",
        },
    )
    check(
        standardize_region,
        {
            text: standardize_region_reference(text)
            for text in generate_random_texts([*"NsEwxÑſ \n\r\x85", "\N{EM SPACE}"], 4)
        },
    )


def test_parse_sale_date(check):
    expected_date = datetime(2025, 3, 9)
    valid_cases = {
        text: expected_date
        for text in (
            "2025-03-09",
            " 2025-3-9\n",
            "2025/3/09",
            "3/9/2025",
            "9-Mar-2025",
            "09-MAR-2025",
        )
    }
    valid_cases |= {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-3-9t2:3:4": datetime(2025, 3, 9, 2, 3, 4),
        "0001-1-1": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "2/29/2024": datetime(2024, 2, 29),
        "1-oct-2025": datetime(2025, 10, 1),
    }
    invalid_inputs = (
        "2025-02-29",
        "13/1/2025",
        "0000-1-1",
        "2025-07",
        "3/7/25",
        "20250317",
        "17.03.2025",
        "1-Foo-2025",
        "1-March-2025",
        "2025-1-1 24:00:00",
        "2025-1-1 1:60:0",
        "2025-1-1 23:59:60",
        "2025-1-1 1:1",
        "2025-1-1T1:1:1Z",
        "2025-1-1 1:1:1.5",
        "2025/1/1 1:1:1",
        "2025-001-1",
        "2025-1-1\xa0",
        "today",
        "epoch",
        "",
        None,
    )
    check(parse_sale_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_month_label(check):
    expected = {
        "2025-12-31 23:59:59": "2025-12",
        "0099-1-1": "0099-01",
        "junk": "unknown",
    }
    check(lambda text: month_label(parse_sale_date(text)), expected)


def test_csv_parsing_matches_reference(check):
    def parse_fields_reference(line):
        """Parse a CSV line character by character, returning None if it is malformed."""
        values, pos = [], 0
        while pos <= len(line):
            if line[pos : pos + 1] != '"':
                value = line[pos:].split(",")[0]
                pos += len(value)
            else:
                value, pos = "", pos + 1
                while line[pos : pos + 1] != '"' or line[pos : pos + 2] == '""':
                    if pos >= len(line):
                        return None
                    value = value + line[pos]
                    pos = pos + (2 if line[pos] == '"' else 1)
                pos += 1
                if line[pos : pos + 1] not in ("", ","):
                    return None
            values.append(value)
            pos += 1
        return values

    long_lines = ['"' + 'ab""' * 20_000 + '",x', "," * 20_000 + '""']
    texts = generate_random_texts([*'a,,""\\ \r', "🎁"], 9) + long_lines
    check(
        lambda line: when(~is_malformed(line), parse_field_values(line)),
        {text: parse_fields_reference(text) for text in texts},
    )


def test_json_numbers_preserve_raw_text(spark):
    text = ' {"order_id":-0,"category":"a\\": 1.50,","quantity" : 3, '
    text += '"unit_price":19.90 ,"discount_percent":1E-2,"region":[1]}'
    rows = parse_messages(
        create_messages_df(
            spark, text, '{"quantity":1.}', '{"quantity":01.5}', "{1.5:1.5}"
        )
    ).collect()
    assert rows[0]["record"][:7] == (
        "-0",
        None,
        'a": 1.50,',
        "3",
        "19.90",
        "1E-2",
        "[1]",
    )
    assert [row["record"] for row in rows[1:]] == [None, None, None]


def test_json_numbers_preserve_raw_text_after_nested_values(spark):
    expected = {
        '{"tags":[1],"unit_price":19.90}': ("unit_price", "19.90"),
        '{"tags":[],"order_id":12345678901234567890.5}': (
            "order_id",
            "12345678901234567890.5",
        ),
        '{"x":[],"quantity":1e999}': ("quantity", "1e999"),
        '{"x":{"a":[[{"b":{"c":[{"d":1.0,"e":"]"}]}}]]},"quantity":2.50}': (
            "quantity",
            "2.50",
        ),
        '{"region":{"quantity":1},"quantity":2.50}': ("region", '{"quantity":1}'),
    }
    rows = parse_messages(create_messages_df(spark, *expected)).collect()
    assert [
        (name, row["record"][name]) for row, (name, _) in zip(rows, expected.values())
    ] == list(expected.values())


def test_nested_json_values_preserve_raw_text_at_any_depth(spark):
    values = [
        '{"a":1.5,"b":[[[[1]]]]}',
        "[19.90,1e999,12345678901234567890.5]",
        '[ "\\u00e9\\\\", "}\\"",\n\t-0 ]',
        "[" * 3000 + "1.10" + "]" * 3000,
        "9" * 3000,
    ]
    payloads = [
        f'{{"quantity":1.0,"region": {value} ,"category":{value},"unit_price":2.50}}'
        for value in values
    ]
    records_df = parse_messages(create_messages_df(spark, *payloads)).select("record.*")
    assert collect_rows(records_df, "quantity", "region", "category", "unit_price") == [
        ("1.0", v, v, "2.50") for v in values
    ]


def test_payload_must_be_single_strict_json_object(spark):
    def parse_payload_reference(text):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            value = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        fields, end = {}, 0
        while (start := text.find('"', end)) > 0:
            name, end = json.JSONDecoder().raw_decode(text, start)
            start = len(text) - len(text[end:].lstrip(" \n:"))
            value, end = json.JSONDecoder().raw_decode(text, start)
            fields[name] = (
                value if value is None or isinstance(value, str) else text[start:end]
            )
        return tuple(map(fields.get, RAW_COLUMNS))

    # Fuzz the parser with synthetic payloads, most of them deliberately corrupted.
    rng = random.Random(2)
    members = [
        '"region":"a\\n\\u00e9"',
        '"region":null',
        '"Region":"b"',
        '"quantity":3',
        '"unit_price":-2.5',
        '"category":[1,{"x":true}]',
        '"sale_date":{"]\\"":[[1.50], 1e999]}',
        '"_corrupt_record":"c"',
    ]
    fuzz_tokens = [
        "",
        "",
        "",
        " ",
        ",",
        "{",
        "}",
        "[",
        "]",
        '"',
        "'",
        "\\x",
        "NaN",
        "{}",
        ",{}",
        "\n",
        "/**/",
        "null",
        "]}",
    ]
    payloads = [
        "",
        "null",
        "3",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        "{'region':'a'}",
        '{"quantity":NaN}',
        '{"quantity":01}',
        "{} {}",
    ]
    for _ in range(4000):
        text = "{" + ",".join(rng.choices(members, k=rng.randint(0, 3))) + "}"
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        payloads.append(
            text[:pos] + rng.choice(fuzz_tokens) + text[pos + rng.choice([0, 0, 1]) :]
        )

    parsed_rows = (
        parse_messages(create_messages_df(spark, None, *payloads))
        .select("payload", "record")
        .collect()
    )
    assert {text: fields and tuple(fields) for text, fields in parsed_rows} == {
        None: None
    } | {t: parse_payload_reference(t) for t in payloads}
