"""Test the analytics and audit operators on small inputs against hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from salesmill.operators import (
    customers,
    discounts,
    labels,
    outliers,
    products,
    profiling,
    store_checks,
    trends,
)
from salesmill.operators.landing import landing_backlog
from salesmill.operators.reconciliation import path_reconciliation
from salesmill.schema import FILE_OFFSETS, GUEST_EMAIL
from salesmill.sources.tables import create_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    CSV_HEADER,
    make_csv_line,
    make_file_lines,
    create_lines_df,
    make_raw_row,
    create_raw_df,
    make_sale_row,
    create_sales_df,
)

NEW_YEAR = datetime(2025, 1, 1)


def day(offset: int) -> datetime:
    return NEW_YEAR + timedelta(offset)


@pytest.fixture
def sales(spark):
    return lambda *rows: create_sales_df(spark, *rows)


def test_monthly_growth_is_null_without_prior_period(sales):
    units_by_month = {(2024, 12): 4, (2025, 1): 2, (2025, 3): 3, (2025, 12): 6}
    rows = [
        make_sale_row(sale_date=datetime(*month, 9), quantity=units)
        for month, units in units_by_month.items()
    ]
    assert_same_rows(
        trends.monthly_growth(sales(*rows, make_sale_row(sale_date=None))).drop(
            "region"
        ),
        [
            ("2024-12", 40.0, None, None, None, None, 40.0),
            ("2025-01", 20.0, 40.0, None, 0.5, None, 20.0),
            ("2025-03", 30.0, None, None, None, None, 50.0),
            ("2025-12", 60.0, None, 40.0, None, 1.5, 110.0),
        ],
    )


def test_moving_averages_include_days_without_sales_and_respect_window_bounds(sales):
    trend_df = trends.daily_revenue_trend(
        sales(*(make_sale_row(sale_date=day(n), unit_price=28.0) for n in (0, 6, 7)))
    )
    assert_same_rows(
        trend_df.select("avg_7_days", "avg_28_days"),
        [(4.0, 1.0), (8.0, 2.0), (8.0, 3.0)],
    )


def test_day_without_sales_is_flagged_as_spike(sales):
    sales_df = sales(
        *(
            make_sale_row(sale_date=day(n), unit_price=price)
            for n, price in enumerate([9.0, 10.0, 11.0])
        )
    )
    spikes_df = trends.daily_revenue_spikes(
        sales_df, day(3).date(), baseline_days=3, min_active_days=3
    )
    assert_same_rows(spikes_df, [("north", day(3).date(), 0.0, 10.0, 1.0, -10.0)])


def test_sales_cube_counts_distinct_orders_per_cell(sales):
    cube_df = trends.sales_cube(
        sales(
            make_sale_row(),
            make_sale_row(region="west"),
            make_sale_row(order_id=None),
            make_sale_row(order_id="A2"),
        )
    )
    assert cube_df.count() == 12
    by_region_df = cube_df.where("month IS NULL AND category IS NULL").select(
        "region", "line_items", "total_orders"
    )
    assert_same_rows(by_region_df, [("north", 3, 2), ("west", 1, 1), (None, 4, 2)])


def test_revenue_bridge_components_sum_to_revenue_change(sales):
    prior_year_date = datetime(2024, 5, 1)
    sales_df = sales(
        make_sale_row(sale_date=prior_year_date, quantity=10),
        make_sale_row(quantity=15, unit_price=12.0, discount_percent=0.25),
        make_sale_row(sale_date=prior_year_date, product_name="gone", quantity=3),
        make_sale_row(quantity=-1),
    )
    assert_same_rows(
        trends.revenue_bridge(sales_df, 2025),
        [("kitchen", 130.0, 50.0, 30.0, -45.0, -30.0, -10.0, 125.0)],
    )


def test_returns_are_reported_separately_from_sales(sales):
    sales_df = sales(
        make_sale_row(quantity=8),
        make_sale_row(quantity=-2),
        make_sale_row(quantity=-1, category="toys", discount_percent=None),
    )
    assert_same_rows(
        trends.returns_summary(sales_df).drop("month"),
        [("kitchen", 8, 2, 1, 20.0, 0.25), ("toys", 0, 1, 1, 0.0, None)],
    )


def test_top_products_break_ties_by_name_and_report_share_of_group_total(sales):
    sales_df = sales(
        *(
            make_sale_row(product_name=name, quantity=units)
            for name, units in (("c", 1), ("b", 2), ("a", 1))
        )
    )
    top_products_df = products.top_products_by_month_region(sales_df, 2)
    assert_same_rows(
        top_products_df.select("position", "product_name", "revenue_share"),
        [(1, "b", 0.5), (2, "a", 0.25)],
    )


def test_abc_class_includes_product_that_reaches_threshold(sales):
    sales_df = sales(
        *(
            make_sale_row(product_name=name, quantity=n)
            for name, n in zip("abcde", (80, 15, 4, 1, -3))
        )
    )
    assert_same_rows(
        products.product_abc_classes(sales_df).select(
            "product_name", "cumulative_share", "abc_class"
        ),
        [("a", 0.8, "A"), ("b", 0.95, "B"), ("c", 0.99, "C"), ("d", 1.0, "C")],
    )


def test_category_synonyms_are_inferred_from_shared_products(sales):
    sales_df = sales(
        *3 * [make_sale_row()],
        *2 * [make_sale_row(category="cookware")],
        make_sale_row(category="cookware", product_name="pan"),
    )
    assert_same_rows(
        labels.category_synonyms(sales_df),
        [("kitchen", 3, "kitchen", 1.0), ("cookware", 3, "kitchen", 2 / 3)],
    )


def test_discount_band_upper_bound_is_inclusive(sales):
    sales_df = sales(
        *(
            make_sale_row(discount_percent=d, quantity=n)
            for d, n in ((0.0, 2), (0.1, 3), (0.5, 4), (0.51, 1), (None, 9))
        )
    )
    assert_same_rows(
        discounts.discount_band_performance(sales_df).select(
            "band", "discount_cost", "quantity_ratio"
        ),
        [
            ("none", 0.0, 1.0),
            ("low", 3.0, 1.5),
            ("high", 20.0, 2.0),
            ("deep", 5.1, 0.5),
        ],
    )


def test_discount_response_fits_log_linear_demand_exactly(sales):
    rows = [make_sale_row(discount_percent=n / 10, quantity=2**n) for n in range(3)]
    estimates_df = discounts.discount_response(
        sales(*rows, *3 * [make_sale_row(category="never varies")]), min_lines=3
    )
    assert_same_rows(
        estimates_df.drop("slope_error"), [("kitchen", 3, 10 * math.log(2), 0.0, 1.0)]
    )


def test_tied_customers_get_the_same_rfm_score(sales):
    rows = [
        make_sale_row(customer_email=f"c{n}", quantity=units)
        for n, units in enumerate((1, 2, 2, 2, 9))
    ]
    scores_df = customers.customer_rfm(
        sales(*rows, make_sale_row(customer_email=GUEST_EMAIL)), date(2025, 2, 1)
    )
    assert_same_rows(
        scores_df.select(
            "recency_days", "recency_score", "frequency_score", "revenue_score"
        ),
        [(17, 1, 1, score) for score in (1, 2, 2, 2, 5)],
    )


def test_cohorts_omit_months_without_active_customers(sales):
    sales_df = sales(
        make_sale_row(),
        make_sale_row(),
        make_sale_row(customer_email="b"),
        make_sale_row(sale_date=day(60)),
        make_sale_row(customer_email=GUEST_EMAIL),
    )
    assert_same_rows(
        customers.customer_cohorts(sales_df),
        [("2025-01", 0, 2, 2, 1.0, 30.0), ("2025-01", 2, 1, 2, 0.5, 10.0)],
    )


def test_email_normalization_handles_unicode(sales):
    emails = [
        "ÉVA@x.org",
        "éva@x.org",
        "éva@x.org",
        " INGA@x.org",
        "inga@x.org",
        "alone@x.org",
    ]
    assert_same_rows(
        customers.customer_email_variants(
            sales(*(make_sale_row(customer_email=email) for email in emails))
        ),
        [
            ("éva@x.org", 2, "éva@x.org", 3, 30.0, 1, 10.0),
            ("inga@x.org", 2, " INGA@x.org", 2, 20.0, 1, 10.0),
        ],
    )


def test_order_value_at_iqr_fence_is_not_an_outlier(sales):
    order_values = [-21, 10, 10, 10, 15, 15, 20, 20, 20, 20, 50, 51]
    sales_df = sales(
        *(
            make_sale_row(order_id=f"O{n}", unit_price=float(value))
            for n, value in enumerate(order_values)
        )
    )
    assert_same_rows(
        outliers.order_value_outliers(sales_df).select(
            "order_revenue", "q1", "q3", "direction"
        ),
        [(-21.0, 10.0, 20.0, "low"), (51.0, 10.0, 20.0, "high")],
    )


def test_price_at_five_times_median_is_not_an_outlier(sales):
    sales_df = sales(
        *(
            make_sale_row(unit_price=price)
            for price in (0.0, 1.9, 2.0, 10.0, 10.0, 10.0, 50.0, 50.5)
        )
    )
    assert_same_rows(
        outliers.price_outliers(sales_df).select("unit_price", "price_ratio"),
        [(1.9, 0.19), (50.5, 5.05)],
    )


def test_validate_store_counts_each_violation_once(sales):
    sales_df = sales(
        make_sale_row(),
        make_sale_row(revenue=11.0),
        make_sale_row(region="Central"),
        make_sale_row(month="2025-02"),
        make_sale_row(discount_percent=None),
    )
    assert_same_rows(
        store_checks.validate_store(sales_df)
        .where("hits > 0")
        .select("check_name", "checked_rows", "hits"),
        [
            (name, 5, 1)
            for name in (
                "revenue_formula",
                "region_label",
                "month_label",
                "no_discount",
            )
        ],
    )


def test_duplicate_count_excludes_first_occurrence(sales):
    sales_df = sales(
        *3 * [make_sale_row(quantity=2)],
        *2 * [make_sale_row(order_id=None, discount_percent=None)],
        make_sale_row(),
    )
    assert_same_rows(
        store_checks.summarize_duplicate_lines(sales_df),
        [("2025-01", 6, 3, 3, 5, 40.0)],
    )


def test_order_id_conflicts_ignore_unknown_values(sales):
    consistent_rows = [
        make_sale_row(),
        make_sale_row(customer_email=GUEST_EMAIL, region="unknown", sale_date=None),
    ]
    sales_df = sales(
        *consistent_rows,
        make_sale_row(order_id="A2"),
        make_sale_row(order_id="A2", region="west"),
        make_sale_row(order_id=None, region="east"),
    )
    assert_same_rows(
        store_checks.order_id_conflicts(sales_df), [("A2", 1, 1, 2, 2, 20.0)]
    )


def count_expanded_rows(plan) -> int:
    """Sum the output rows of an executed plan's Expand nodes, which Spark uses for distinct counts."""
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Expand"
        else 0
    )
    return node_row_count + sum(
        count_expanded_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_distinct_counts_expand_only_rows_with_conflicting_order_ids(
    sales, settings, broadcast_limit
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    conflicting_rows = [
        *(
            make_sale_row(order_id="B1", customer_email=email, sale_date=None)
            for email in ("a@x.test", "A@x.test", "A@x.test")
        ),
        *(
            make_sale_row(
                order_id="B2", customer_email=GUEST_EMAIL, sale_date=day(offset)
            )
            for offset in (0, 1)
        ),
    ]
    consistent_rows = [make_sale_row(order_id=f"A{i // 2}") for i in range(200)]
    conflicts_df = store_checks.order_id_conflicts(
        sales(*conflicting_rows, *consistent_rows)
    )
    assert sorted(map(tuple, conflicts_df.collect())) == [
        ("B1", 2, 0, 1, 3, 30.0),
        ("B2", 0, 2, 1, 2, 20.0),
    ]
    assert count_expanded_rows(
        conflicts_df._jdf.queryExecution().executedPlan()
    ) <= 4 * len(conflicting_rows)


def test_profile_distinguishes_nulls_missing_markers_and_present_values(spark):
    raw_df = create_raw_df(
        spark,
        *(make_raw_row(region=region) for region in (None, "", "NA", " NA", "N", "N")),
    )
    assert collect_rows(profiling.profile_missing_values(raw_df, ["region"])) == [
        ("region", 1, 2, 3, 2, 3)
    ]


def test_discount_policies_retain_different_rows(spark):
    raw_df = create_raw_df(
        spark,
        *(make_raw_row(discount_percent=discount) for discount in ("0.5", "", "2")),
    )
    assert_same_rows(
        profiling.discount_policy_impact(raw_df).drop("month"),
        [
            ("strict", 1, 2, 2, 10.0, 0.5),
            ("lenient", 2, 1, 4, 10.0, 0.5),
            ("clip", 3, 0, 6, 10.0, 0.75),
        ],
    )


def test_backlog_bytes_include_line_terminators(spark):
    lines_df = create_lines_df(
        spark,
        *(make_file_lines(name, "ab", "é", "cdef") for name in ("new", "half", "read")),
    )
    offsets_df = create_dataframe(
        spark, [("half", 3), ("read", 11), ("lost", 7)], FILE_OFFSETS
    )
    assert_same_rows(
        landing_backlog(lines_df, offsets_df).select(
            "file_name", "unread_lines", "unread_bytes", "status"
        ),
        [
            ("new", 3, 11, "unread"),
            ("half", 2, 8, "partly_read"),
            ("read", 0, 0, "done"),
            ("lost", 0, 0, "gone"),
        ],
    )


def test_batch_and_streaming_paths_differ_on_missing_discounts_and_padded_lines(spark):
    padded_line = make_csv_line(customer_email='"ann@example.org" ')
    lines_df = create_lines_df(
        spark,
        make_file_lines(
            "a.csv",
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(discount_percent=""),
            padded_line,
        ),
    )
    assert_same_rows(
        path_reconciliation(lines_df), [("2025-01", 1, 3, 2, 6, 10.0, 20.0, 1, 1)]
    )
