"""Compare each built-in query with its reference SQL on sample, edge-case and empty datasets."""

import random
from datetime import datetime, timedelta

import pytest

from salesmill.queries import (
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    insights,
    insights_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from salesmill.queries.catalog import discover_queries
from salesmill.schema import GUEST_EMAIL, RAW_COLUMNS
from tests.compare import assert_matches_sql
from tests.rows import (
    CSV_HEADER,
    make_csv_line,
    make_file_lines,
    payload,
    make_raw_row,
    make_sale_row,
    write_dataset,
)

SQL_MODULE_BY_QUERY_MODULE = {
    cleaning: cleaning_sql,
    reports: reports_sql,
    insights: insights_sql,
    files: files_sql,
    loads: loads_sql,
    streams: streams_sql,
}
QUERIES_WITHOUT_SQL = [files.generate_sales, reports.preview_cleaned]
QUERIES_WITH_SQL = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, query in discover_queries(query_module).items()
    if query not in QUERIES_WITHOUT_SQL
]


def has_display_order(query) -> bool:
    return query.__module__ == reports.__name__ and query not in (
        reports.create_analytics,
        reports.dashboard_feed,
    )


@pytest.fixture(scope="module")
def odd_dataset(tmp_path_factory):
    """Write synthetic tables with nulls, duplicates, ties, outlier dates and hot keys on a third of the rows."""
    rng = random.Random(9)

    def pick_skewed(hot_value, *other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    dates = [
        datetime(2025, 1, 1) + timedelta(days=n, hours=n % 24)
        for n in (*range(25, 45), *range(272, 278))
    ]
    stored_rows = [
        make_sale_row(
            order_id=pick_skewed(
                "hot", None, "", "o1 ", *(f"O{n}" for n in range(150))
            ),
            product_name=pick_skewed(
                "steel wok pro",
                "steel wok pr",
                "steel  wok pro ",
                "nan",
                "unknown",
                " ",
                "lamp",
                "desk",
                "rug",
            ),
            category=pick_skewed("kitchen", "kitchn", "nan", "unknown", "home"),
            quantity=pick_skewed(1, 0, -2, 2, 3, 400),
            unit_price=pick_skewed(10.0, 0.0, -0.0, -5.0, 12.5, 50.0, 50.01, 2.0),
            discount_percent=pick_skewed(0.0, None, 0.1, 0.25, 0.5, 1.0, 1.5),
            region=pick_skewed("north", "west", "North"),
            sale_date=pick_skewed(
                dates[0],
                None,
                datetime(1970, 1, 1),
                datetime(2024, 2, 29),
                datetime(2099, 12, 31, 23, 59),
                *dates,
            ),
            customer_email=pick_skewed(
                "hot@example.org",
                GUEST_EMAIL,
                "HOT@example.org",
                *(f"c{n}@example.org" for n in range(20)),
            ),
        )
        for _ in range(500)
    ]
    stored_rows += [
        *stored_rows[:20],
        make_sale_row(month="NaT", sale_date=None, revenue=None),
        make_sale_row(revenue=1.0, discount_percent=None),
    ]

    def make_dirty_fields() -> dict:
        return {
            "order_id": pick_skewed("hot", "", "NA", "O1", "O2", "new"),
            "product_name": pick_skewed("Steel Wok PRO", "", "!!", " lamp\xa0", "İnk"),
            "quantity": pick_skewed("2", "", "-3.7", "1e30", "3 pcs"),
            "unit_price": pick_skewed("10", "", "1e999", " 99.5", "0.5"),
            "discount_percent": pick_skewed("0.25", "", "-0", "1", "15", "15%", "-0.1"),
            "region": pick_skewed("N", "", "null", " west"),
            "sale_date": pick_skewed(
                "2025-01-26",
                "",
                "3/9/2025",
                "2025-03-09 02:30:00",
                "2025-02-30",
                "1-DEC-2025",
            ),
            "customer_email": pick_skewed("hot@example.org", "", "new@example.org"),
        }

    raw_rows = [make_raw_row(**make_dirty_fields()) for _ in range(200)] + [
        RAW_COLUMNS,
        (None,) * 9,
        make_raw_row(product_name=' "a",\r\n\\b '),
    ]
    edge_case_lines = [
        "",
        "  ",
        '"open',
        '"a"b',
        CSV_HEADER,
        "short,line",
        f"{make_csv_line()},more",
        f" {make_csv_line()} ",
        make_csv_line(category='"a,""b"""'),
    ]
    big_file_lines = [
        CSV_HEADER,
        *(make_csv_line(**make_dirty_fields()) for _ in range(100)),
        *edge_case_lines,
    ]
    landing_lines = [
        *make_file_lines("big.csv", *big_file_lines),
        *make_file_lines("big again.csv", *big_file_lines, start=3),
        *make_file_lines(
            "other.csv",
            "sale_date,x,order_id,x,discount_percent",
            "2025-1-1,1,B,2,0.5",
            "2025-1-1",
        ),
        *make_file_lines("header only.csv", CSV_HEADER),
        *make_file_lines("no header.csv", " ", make_csv_line()),
    ]
    edge_case_payloads = [
        None,
        "",
        "[]",
        "{}",
        "{'a':1}",
        payload(order_id="order_id"),
        payload(),
    ]
    payloads = [
        payload(**make_dirty_fields()) for _ in range(150)
    ] + 3 * edge_case_payloads
    start_time = datetime(2025, 12, 15, 18)
    messages = [
        (
            pick_skewed(0, 1, 2),
            2**33 + 2 * n - n % 2,
            start_time + timedelta(minutes=5 * n - pick_skewed(0, 10, 600)),
            text,
        )
        for n, text in enumerate(payloads)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        stored_sales=stored_rows,
        raw_sales=raw_rows,
        csv_lines=landing_lines,
        file_offsets=[
            ("big.csv", 3000),
            ("other.csv", None),
            ("header only.csv", 10**9),
            ("gone.csv", 5),
        ],
        sales_messages=[*messages, (7, 0, start_time, "backlog only")],
    )


@pytest.fixture(scope="module")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, dataset, query, sql):
    assert_matches_sql(
        query(spark, dataset("sf0.01")),
        dataset("sf0.01"),
        sql,
        has_display_order(query),
    )


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, odd_dataset, no_broadcast, query, sql
):
    assert_matches_sql(
        query(spark, odd_dataset), odd_dataset, sql, has_display_order(query)
    )


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_dataset, query, sql):
    assert_matches_sql(query(spark, empty_dataset), empty_dataset, sql)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_cases_and_empty_tables(
    spark, odd_dataset, empty_dataset, query
):
    assert query(spark, odd_dataset).collect()
    assert not query(spark, empty_dataset).collect()
