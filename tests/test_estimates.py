"""Test sketches against exact results, and models against holdout data or synthetic ground truth."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from salesmill.operators import sketches
from salesmill.operators.customers import customer_segments
from salesmill.operators.discounts import discount_uplift
from salesmill.operators.forecast import forecast_category_revenue
from salesmill.operators.imputation import fill_missing_category, fill_missing_price
from salesmill.schema import GUEST_EMAIL
from salesmill.sources.tables import stored_sales
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.rows import make_raw_row, create_raw_df, make_sale_row, create_sales_df

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]
HOLDOUT_START_DATE = date(2025, 7, 1)
HOLDOUT_TIMESTAMP = datetime(2025, 8, 1)


def sql(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_distinct_counts_handle_empty_null_and_guest_values(spark):
    sales_df = create_sales_df(
        spark,
        *2 * [make_sale_row(order_id="", customer_email=GUEST_EMAIL)],
        make_sale_row(order_id=None, region="east"),
    )
    counts_df = sketches.distinct_counts(sketches.distinct_sketches(sales_df)).where(
        "month IS NULL"
    )
    assert_same_rows(
        counts_df.drop("month"),
        [("north", 2, 1, 0), ("east", 1, 0, 1), (None, 3, 1, 1)],
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, bucket = 400_000, col("id") % 1000
    email = (
        when(bucket < 300, None)
        .when(bucket < 305, "just in")
        .when(bucket < 308, "just out")
        .otherwise(col("id").cast("string"))
    )
    input_df = spark.range(0, row_count, 1, 100).select(
        email.alias("customer_email"), when(bucket < 900, "").alias("product_name")
    )
    assert sorted(collect_rows(sketches.heavy_hitters(input_df))) == [
        (
            "customer_email",
            "just in",
            pytest.approx(2000, abs=row_count / 1000),
            row_count,
        ),
        ("product_name", "", 360_000, row_count),
    ]


def test_heavy_hitters_are_exact_for_small_input(spark):
    raw_df = create_raw_df(
        spark,
        make_raw_row(),
        make_raw_row(customer_email="NA"),
        make_raw_row(customer_email=None),
    )
    assert_same_rows(
        sketches.heavy_hitters(raw_df),
        [
            ("customer_email", "ann@example.org", 1, 3),
            ("customer_email", "NA", 1, 3),
            ("product_name", "Wok", 3, 3),
        ],
    )


def test_category_imputation_handles_edge_case_names_and_ignores_holdout(spark):
    sales_df = create_sales_df(
        spark,
        *3 * [make_sale_row(product_name="acme wok", sale_date=None)],
        *2 * [make_sale_row(product_name="acme lamp", category="lighting")],
        *9
        * [
            make_sale_row(
                product_name="zeta lamp", category="toys", sale_date=HOLDOUT_TIMESTAMP
            )
        ],
        make_sale_row(product_name="zeta lamp", category="nan"),
        make_sale_row(product_name=" ", category="unknown"),
        make_sale_row(product_name="unknown", category="toys"),
    )
    assert_same_rows(
        fill_missing_category(sales_df, HOLDOUT_START_DATE),
        [
            ("acme wok", 0, "kitchen"),
            ("acme lamp", 0, "lighting"),
            ("zeta lamp", 1, "lighting"),
            (" ", 1, "kitchen"),
        ],
    )
    assert collect_rows(
        fill_missing_category(
            create_sales_df(spark, make_sale_row(sale_date=HOLDOUT_TIMESTAMP)),
            HOLDOUT_START_DATE,
        )
    ) == [("wok", 0, None)]


def test_price_imputation_handles_edge_case_names_and_ignores_holdout(spark):
    sales_df = create_sales_df(
        spark,
        *(
            make_sale_row(product_name="acme wok", unit_price=price)
            for price in (20.0, 20.0, 20.0, 20.0, 200.0, 2000.0)
        ),
        *9
        * [
            make_sale_row(
                product_name="acme wok", unit_price=99.0, sale_date=HOLDOUT_TIMESTAMP
            )
        ],
        make_sale_row(
            product_name="acmee wok", category="nan", unit_price=0.0, quantity=3
        ),
        make_sale_row(product_name="unknown", category="toys", unit_price=5.0),
        make_sale_row(
            product_name="kite", category="toys", unit_price=0.0, quantity=-1
        ),
        make_sale_row(product_name="nan", category="new", unit_price=-4.0),
    )
    assert_same_rows(
        fill_missing_price(sales_df, HOLDOUT_START_DATE),
        [
            ("acme wok", "kitchen", 0, 0, 20.0),
            ("acmee wok", "nan", 1, 3, 20.0),
            ("unknown", "toys", 0, 0, 5.0),
            ("kite", "toys", 1, -1, 5.0),
            ("nan", "new", 0, 0, (20.0**4 * 200 * 2000 * 5) ** (1 / 7)),
        ],
    )
    assert collect_rows(
        fill_missing_price(
            create_sales_df(spark, make_sale_row(unit_price=0.0)), HOLDOUT_START_DATE
        )
    ) == [("wok", "kitchen", 1, 1, None)]


@pytest.mark.parametrize("scale", SCALE_FACTORS)
@pytest.mark.parametrize("start", [date(2025, 4, 1), date(2025, 10, 1)])
def test_forecast_beats_seasonal_naive_baseline(spark, dataset, scale, start):
    rows = forecast_category_revenue(
        stored_sales(spark, dataset(scale)), start
    ).collect()
    forecast_error = sum(
        abs(row["forecast_revenue"] - row["actual_revenue"]) for row in rows
    )
    assert forecast_error < sum(
        abs(row["last_year_revenue"] - row["actual_revenue"]) for row in rows
    )


def test_forecast_captures_seasonality_and_growth_without_data_leakage(spark):
    """The 50% annual growth observed in only 211 rows is shrunk toward a no-growth prior weighted as 1000 rows."""
    history_rows = [
        make_sale_row(sale_date=datetime(year + (month < 10), month, 5))
        for year, rows_per_month in ((2022, 4), (2023, 6), (2024, 9))
        for month in range(1, 13)
        for _ in range(rows_per_month * (3 if month == 11 else 1))
    ]
    edge_case_rows = [
        make_sale_row(sale_date=None),
        make_sale_row(sale_date=datetime(1970, 1, 1), category="old"),
        make_sale_row(category="new", discount_percent=None),
    ]
    growth_factor = (1.5 * 211 + 1000 * 1.0) / (211 + 1000)
    holdout_rows = [
        make_sale_row(sale_date=datetime(2025, 11, 1), revenue=7.0),
        make_sale_row(sale_date=datetime(2025, 10, 1), category="later"),
    ]
    assert_same_rows(
        forecast_category_revenue(
            create_sales_df(spark, *history_rows, *edge_case_rows, *holdout_rows),
            date(2025, 10, 1),
        ),
        [
            ("kitchen", "2025-10", 90 * growth_factor, 0.0, 90.0),
            ("kitchen", "2025-11", 270 * growth_factor, 7.0, 270.0),
            ("kitchen", "2025-12", 90 * growth_factor, 0.0, 90.0),
            *(("new", f"2025-{month}", 0.0, 0.0, 0.0) for month in (10, 11, 12)),
        ],
    )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_identical_customers_share_a_segment_and_no_segment_is_empty(spark, kinds):
    sale_rows = [
        make_sale_row(customer_email=f"{tier}-{n}", revenue=10.0**tier)
        for tier in range(kinds)
        for n in range(1 if tier else 200)
    ]
    segments_df = (
        customer_segments(create_sales_df(spark, *sale_rows), date(2026, 1, 1))
        .select("total_revenue", "segment")
        .distinct()
    )
    segments_by_revenue = [segment for _, segment in sorted(collect_rows(segments_df))]
    assert len(segments_by_revenue) == kinds and segments_by_revenue == sorted(
        segments_by_revenue
    )
    assert set(segments_by_revenue) == set(range(min(kinds, 5)))


def test_uplift_recovers_true_responses_despite_seasonality_and_product_mix(spark):
    """The best-selling product and the peak month get deeper discounts, which confounds a naive regression."""
    rng = np.random.default_rng(8)
    true_responses = {"elastic": 2.0, "flat": 0.0}
    sale_rows = [
        make_sale_row(category="fixed price"),
        make_sale_row(category="fixed price", quantity=-1),
        make_sale_row(category="x", discount_percent=None),
    ]
    for category, response in true_responses.items():
        for _ in range(8000):
            is_popular, is_peak = rng.integers(2, size=2).tolist()
            discount = round(0.1 * (is_popular + is_peak + int(rng.integers(4))), 1)
            units = rng.poisson(
                6 * 1.6 ** (is_popular + is_peak) * math.exp(response * discount)
            )
            sale_rows.append(
                make_sale_row(
                    category=category,
                    product_name=f"p{is_popular}",
                    sale_date=datetime(2025, 1 + is_peak, 1),
                    discount_percent=discount,
                    quantity=int(units),
                )
            )
    estimates = {
        row["category"]: row
        for row in discount_uplift(create_sales_df(spark, *sale_rows)).collect()
    }
    for category, response in true_responses.items():
        assert estimates[category]["response"] == pytest.approx(response, abs=0.1)
    assert estimates["elastic"]["suggested_discount"] == pytest.approx(0.5, abs=0.04)
    assert estimates["elastic"]["revenue_uplift"] > 0
    assert (
        estimates["flat"]["suggested_discount"] == 0
        and estimates["flat"]["revenue_uplift"] < 0
    )
    assert (
        estimates["fixed price"]["response"],
        estimates["fixed price"]["suggested_discount"],
    ) == (None, 0)


def test_uplift_recovers_responses_of_highly_elastic_and_small_bulk_categories(spark):
    rng, sale_rows = np.random.default_rng(9), []
    category_params = {
        "everyday": (0.0, 2, 10_000),
        "bulk": (3.0, 500, 30),
        "steep": (7.0, 20, 300),
    }
    for category, (response, baseline_units, row_count) in category_params.items():
        for discount in rng.choice([0.0, 0.1, 0.2, 0.3], row_count).tolist():
            units = int(rng.poisson(baseline_units * math.exp(response * discount)))
            sale_rows.append(
                make_sale_row(
                    category=category, discount_percent=discount, quantity=units
                )
            )
    estimates = {
        row["category"]: row
        for row in discount_uplift(create_sales_df(spark, *sale_rows)).collect()
    }
    for category in ("bulk", "steep"):
        assert estimates[category]["response"] == pytest.approx(
            category_params[category][0], abs=0.2
        )
        assert (
            estimates[category]["revenue_uplift"] > 0
            and estimates[category]["suggested_discount"] == 0.3
        )


def test_forecast_preserves_revenue_level_of_small_high_priced_categories(spark):
    """Use ten such categories: with five rows a month, a single one could match last year's revenue by chance."""
    rng = np.random.default_rng(10)
    sale_rows = [
        make_sale_row(
            category=category,
            unit_price=float(price),
            sale_date=datetime(2023 + month // 12, month % 12 + 1, 5),
        )
        for month in range(36)
        for category, mean_price, row_count in (
            ("cheap", 10, 3500),
            *((f"dear {n}", 2000, 5) for n in range(10)),
        )
        for price in rng.uniform(0.5 * mean_price, 1.5 * mean_price, row_count)
    ]
    rows = forecast_category_revenue(
        create_sales_df(spark, *sale_rows), date(2025, 10, 1)
    ).collect()
    assert all(
        row["forecast_revenue"] == pytest.approx(10_000, rel=0.1)
        for row in rows
        if row["category"] != "cheap"
    )
    forecast_error = sum(
        abs(row["forecast_revenue"] - row["actual_revenue"]) for row in rows
    )
    assert forecast_error < sum(
        abs(row["last_year_revenue"] - row["actual_revenue"]) for row in rows
    )
