from salesmill.jobs.analytics import (
    create_analytics,
    build_dashboard_feed,
    preview,
    sample_lines,
    summarize_tables,
)
from salesmill.operators import reports
from salesmill.schema import GUEST_EMAIL
from salesmill.sources.report_tables import REPORT_SCHEMAS, ReportTables
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.rows import make_sale_row, create_sales_df


def test_ranking_breaks_ties_by_key_and_sorts_nulls_last(spark):
    sales_df = create_sales_df(
        spark,
        make_sale_row(order_id="no revenue", discount_percent=None),
        make_sale_row(order_id=None, revenue=0.3),
        make_sale_row(order_id="b", revenue=0.1),
        make_sale_row(order_id="b", revenue=0.2),
        make_sale_row(order_id="a", revenue=0.3),
        make_sale_row(order_id="B", revenue=0.3),
        make_sale_row(order_id="refund", revenue=-5.0),
    )
    ranked_ids = [
        order_id
        for order_id, in collect_rows(reports.anomaly_records(sales_df, 10), "order_id")
    ]
    assert ranked_ids == ["B", "a", "b", None, "refund", "no revenue"]
    assert reports.anomaly_records(sales_df).count() == 5


def test_averages_are_unweighted_and_ignore_nulls(spark):
    sales_df = create_sales_df(
        spark,
        make_sale_row(quantity=0, discount_percent=0.5),
        make_sale_row(quantity=100, discount_percent=0.1),
        make_sale_row(discount_percent=None),
        make_sale_row(sale_date=None, discount_percent=None),
    )
    assert_same_rows(
        reports.monthly_sales_summary(sales_df),
        [("2025-01", 900.0, 101, 0.3), ("unknown", None, 1, None)],
        ordered=True,
    )


def test_counts_distinct_orders_per_customer(spark):
    sales_df = create_sales_df(
        spark,
        make_sale_row(),
        make_sale_row(),
        make_sale_row(order_id="A2"),
        make_sale_row(customer_email=GUEST_EMAIL),
        make_sale_row(customer_email="x", order_id=None),
        make_sale_row(customer_email=None),
    )
    assert collect_rows(
        reports.customer_order_summary(sales_df),
        "customer_email",
        "total_orders",
        "total_revenue",
    ) == [
        ("ann@example.org", 2, 30.0),
        (GUEST_EMAIL, 1, 10.0),
        ("x", 0, 10.0),
    ]


def test_sample_is_input_subset_independent_of_order_and_partitioning(spark):
    rows = [
        make_sale_row(quantity=n, order_id=None if n % 2 else "A1") for n in range(50)
    ]
    sample = collect_rows(sample_lines(create_sales_df(spark, *rows)))
    assert len(set(sample)) == 5 and set(sample) <= set(rows)
    assert sample == collect_rows(
        sample_lines(create_sales_df(spark, *reversed(rows)).repartition(7))
    )


def test_top_n_prunes_columns_and_avoids_global_sort(spark, dataset):
    plan = explain_plan(
        reports.anomaly_records(
            spark.read.parquet(f"{dataset('sf0.001')}/stored_sales.parquet")
        )
    )
    assert "ReadSchema: struct<order_id:string,revenue:double>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_tables_are_overwritten_and_readable_in_new_session(spark, tmp_path):
    tables = ReportTables(spark, str(tmp_path))
    create_analytics(create_sales_df(spark, make_sale_row(region="west")), tables)
    tables.register("shop")
    assert collect_rows(spark.table("shop.region_wise_performance"), "region") == [
        ("west",)
    ]

    sales_df = create_sales_df(
        spark,
        *(
            make_sale_row(
                order_id=f"A{n}", region="east" if n % 3 else "south", quantity=n
            )
            for n in range(9)
        ),
    )
    assert sorted(create_analytics(sales_df, tables)) == sorted(REPORT_SCHEMAS)
    tables.register("shop")
    assert spark.table("cleaned").count() == 9 and preview(sales_df).count() == 5
    assert spark.sql("SELECT * FROM anomaly_records").count() == 5
    assert spark.table("shop.region_wise_performance").count() == 2

    reopened_tables = ReportTables(spark.newSession(), str(tmp_path))
    for name in REPORT_SCHEMAS:
        expected_df = getattr(reports, name)(sales_df)
        assert reopened_tables.read(name).dtypes == expected_df.dtypes
        assert_same_rows(reopened_tables.read(name), expected_df, ordered=True)
    revenue_by_table = dict(
        collect_rows(summarize_tables(reopened_tables), "table_name", "revenue_sum")
    )
    assert revenue_by_table == dict.fromkeys(REPORT_SCHEMAS, 360.0) | {
        "category_discount_map": None,
        "anomaly_records": 300.0,
    }
    regions_df = build_dashboard_feed(reopened_tables).where(
        "panel = 'region_wise_performance'"
    )
    assert collect_rows(regions_df, "position", "label", "value") == [
        (1, "east", 270.0),
        (2, "south", 90.0),
    ]
