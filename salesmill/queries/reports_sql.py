"""The standard reports in DuckDB SQL."""

MONTHLY_SALES_SUMMARY = """
SELECT month, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_qty, avg(discount_percent) AS avg_discount
FROM stored_sales GROUP BY ALL ORDER BY month
"""

TOP_PRODUCTS = """
SELECT product_name, sum(quantity)::BIGINT AS total_units, sum(revenue) AS total_revenue
FROM stored_sales GROUP BY ALL ORDER BY round(total_revenue, 6) DESC NULLS LAST, product_name LIMIT 10
"""

REGION_WISE_PERFORMANCE = """
SELECT region, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_qty
FROM stored_sales GROUP BY ALL ORDER BY round(total_revenue, 6) DESC NULLS LAST, region
"""

CATEGORY_DISCOUNT_MAP = """
SELECT category, avg(discount_percent) AS avg_discount
FROM stored_sales GROUP BY ALL ORDER BY round(avg_discount, 9) DESC NULLS LAST, category
"""

ANOMALY_RECORDS = """
SELECT order_id, sum(revenue) AS order_revenue, count(*) AS line_items
FROM stored_sales GROUP BY ALL ORDER BY round(order_revenue, 6) DESC NULLS LAST, order_id NULLS LAST LIMIT 5
"""

CATEGORY_SALES_TREND = """
SELECT month, category, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM stored_sales GROUP BY ALL ORDER BY month, category
"""

CUSTOMER_ORDER_SUMMARY = """
SELECT customer_email, count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue,
       avg(discount_percent) AS avg_discount
FROM stored_sales WHERE customer_email IS NOT NULL
GROUP BY ALL ORDER BY round(total_revenue, 6) DESC NULLS LAST, customer_email
"""

DISCOUNT_EFFECTIVENESS = """
SELECT category, avg(discount_percent) AS avg_discount, sum(revenue) AS total_revenue
FROM stored_sales GROUP BY ALL ORDER BY round(total_revenue, 6) DESC NULLS LAST, category
"""

TOP_CUSTOMERS = f"{CUSTOMER_ORDER_SUMMARY} LIMIT 20"


def over(report_sql: str, sales_sql: str) -> str:
    """Rewrite a report query to read from the subquery ``sales_sql`` instead of ``stored_sales``."""
    return report_sql.replace("FROM stored_sales", f"FROM ({sales_sql})")


def _size(table: str, report_sql: str, revenue: str = "total_revenue") -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS row_count, sum({revenue}) AS revenue_sum FROM ({report_sql})"


def _panel_sql(
    panel: str,
    report_sql: str,
    label: str,
    value: str,
    series="NULL",
    second="NULL",
    decimals=6,
) -> str:
    value_order = f"round({value}, {decimals}) DESC NULLS LAST, {label} NULLS LAST"
    order_by = f"{label}, series" if decimals is None else value_order
    return f"""
    SELECT '{panel}' AS panel, row_number() OVER (ORDER BY {order_by}) AS position, {label} AS label, series,
           {value} AS value, {second}::DOUBLE AS second_value
    FROM (SELECT *, {series}::VARCHAR AS series FROM ({report_sql}))"""


CREATE_ANALYTICS = " UNION ALL ".join(
    [
        _size("monthly_sales_summary", MONTHLY_SALES_SUMMARY),
        _size("top_products", TOP_PRODUCTS),
        _size("region_wise_performance", REGION_WISE_PERFORMANCE),
        _size("category_discount_map", CATEGORY_DISCOUNT_MAP, "NULL::DOUBLE"),
        _size("anomaly_records", ANOMALY_RECORDS, "order_revenue"),
        _size("category_sales_trend", CATEGORY_SALES_TREND),
        _size("customer_order_summary", CUSTOMER_ORDER_SUMMARY),
        _size("discount_effectiveness", DISCOUNT_EFFECTIVENESS),
    ]
)

DASHBOARD_FEED = " UNION ALL ".join(
    [
        _panel_sql(
            "monthly_sales_summary",
            MONTHLY_SALES_SUMMARY,
            "month",
            "total_revenue",
            decimals=None,
        ),
        _panel_sql("top_products", TOP_PRODUCTS, "product_name", "total_revenue"),
        _panel_sql(
            "region_wise_performance",
            REGION_WISE_PERFORMANCE,
            "region",
            "total_revenue",
        ),
        _panel_sql(
            "category_discount_map",
            CATEGORY_DISCOUNT_MAP,
            "category",
            "avg_discount",
            decimals=9,
        ),
        _panel_sql(
            "anomaly_records",
            ANOMALY_RECORDS,
            "order_id",
            "order_revenue",
            second="line_items",
        ),
        _panel_sql(
            "category_sales_trend",
            CATEGORY_SALES_TREND,
            "month",
            "total_revenue",
            "category",
            decimals=None,
        ),
        _panel_sql("top_customers", TOP_CUSTOMERS, "customer_email", "total_revenue"),
        _panel_sql(
            "discount_effectiveness",
            DISCOUNT_EFFECTIVENESS,
            "category",
            "total_revenue",
            second="avg_discount",
        ),
    ]
)
