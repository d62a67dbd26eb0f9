"""DuckDB reference SQL for trends, rankings, outliers and data quality checks.

The queries are deliberately naive, using unpartitioned windows and all-pairs joins.
"""

from salesmill.queries.cleaning_sql import UNICODE_SPACE, month, strip_whitespace

_DATED = "(SELECT *, sale_date::DATE AS sale_day FROM stored_sales WHERE sale_date IS NOT NULL)"
_REVENUE = "coalesce(sum(revenue), 0)"
_NAMED = "product_name NOT IN ('unknown', 'nan')"

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT region, date_trunc('month', sale_day) AS first_day, {_REVENUE} AS total_revenue FROM {_DATED} GROUP BY ALL
)
SELECT m.region, {month("m.first_day")} AS month, m.total_revenue,
       p.total_revenue AS previous_month_revenue, y.total_revenue AS previous_year_revenue,
       CASE WHEN p.total_revenue >= 0.01 THEN m.total_revenue / p.total_revenue END AS month_ratio,
       CASE WHEN y.total_revenue >= 0.01 THEN m.total_revenue / y.total_revenue END AS year_ratio,
       sum(m.total_revenue) OVER (PARTITION BY m.region, year(m.first_day) ORDER BY m.first_day) AS year_to_date
FROM months m
LEFT JOIN months p ON p.region = m.region AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.region = m.region AND y.first_day = m.first_day - INTERVAL 1 YEAR
"""

DAILY_REVENUE_TREND = f"""
WITH days AS (
    SELECT category, sale_day, {_REVENUE} AS total_revenue, sum(quantity)::BIGINT AS total_units
    FROM {_DATED} GROUP BY ALL
)
SELECT d.*, sum(e.total_revenue) FILTER (e.sale_day > d.sale_day - 7) / 7 AS avg_7_days,
       sum(e.total_revenue) / 28 AS avg_28_days
FROM days d JOIN days e ON e.category = d.category AND e.sale_day BETWEEN d.sale_day - 27 AND d.sale_day
GROUP BY ALL
"""

DAILY_REVENUE_SPIKES = f"""
WITH days AS (
    SELECT region, sale_day, {_REVENUE} AS revenue FROM {_DATED} GROUP BY ALL
), calendar AS (
    SELECT region, unnest(generate_series(min(sale_day) - 28, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS sale_day
    FROM days GROUP BY region
), baselines AS (
    SELECT region, sale_day, coalesce(revenue, 0) AS total_revenue, count(revenue) OVER baseline AS active_days,
           avg(coalesce(revenue, 0)) OVER baseline AS baseline_mean,
           stddev_samp(coalesce(revenue, 0)) OVER baseline AS baseline_sd
    FROM calendar LEFT JOIN days USING (region, sale_day)
    WINDOW baseline AS (PARTITION BY region ORDER BY sale_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (active_days), (total_revenue - baseline_mean) / baseline_sd AS z_score
FROM baselines WHERE active_days >= 7 AND baseline_sd >= 0.01 AND abs(z_score) > 3
"""

SALES_CUBE = """
SELECT month, region, category, count(*) AS line_items, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_qty, sum(revenue) AS total_revenue, avg(discount_percent) AS avg_discount
FROM stored_sales GROUP BY CUBE (month, region, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_MONTH_REGION = f"""
SELECT month, region,
       row_number() OVER (cell ORDER BY round(total_revenue, 6) DESC, product_name)::INTEGER AS position,
       product_name, total_units, total_revenue,
       CASE WHEN sum(total_revenue) OVER cell >= 0.01 THEN total_revenue / sum(total_revenue) OVER cell END
       AS revenue_share
FROM (SELECT month, region, product_name, sum(quantity)::BIGINT AS total_units, {_REVENUE} AS total_revenue
      FROM stored_sales GROUP BY ALL)
WINDOW cell AS (PARTITION BY month, region)
QUALIFY position <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_name, position, total_revenue, reached / whole AS cumulative_share,
       CASE WHEN reached - total_revenue < 0.8 * whole THEN 'A'
            WHEN reached - total_revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(total_revenue) OVER ranking AS reached,
           sum(total_revenue) OVER () AS whole
    FROM (SELECT product_name, {_REVENUE} AS total_revenue FROM stored_sales GROUP BY ALL HAVING total_revenue >= 0.01)
    WINDOW ranking AS (ORDER BY round(total_revenue, 6) DESC, product_name))
"""

PRODUCT_PAIRS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS orders
    FROM (SELECT DISTINCT order_id, product_name FROM stored_sales
          WHERE order_id IS NOT NULL AND quantity > 0 AND {_NAMED})
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY product_a, product_b, orders_a, orders_b HAVING pair_orders >= 3
"""

# Cleaned names contain only ASCII and whitespace. DuckDB's levenshtein counts bytes, so normalize whitespace to
# single-byte spaces first.
PRODUCT_NAME_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT product_name, count(*) AS row_count, {_REVENUE} AS revenue,
           regexp_replace({strip_whitespace("product_name")}, '[{UNICODE_SPACE}]+', ' ', 'g') AS form
    FROM stored_sales GROUP BY product_name
), forms AS (
    SELECT DISTINCT form FROM names
), links AS MATERIALIZED (
    SELECT a.form AS a, b.form AS b FROM forms a JOIN forms b ON length(a.form) - length(b.form) BETWEEN -1 AND 1
    WHERE length(a.form) >= 8 AND length(b.form) >= 8
      AND CASE WHEN left(a.form, 3) = left(b.form, 3) OR right(a.form, 3) = right(b.form, 3)
               THEN levenshtein(a.form, b.form) = 1 END
), reached AS (
    SELECT form, form AS other FROM forms
    UNION SELECT form, b FROM reached JOIN links ON other = a
)
SELECT product_name, row_count,
       first(product_name) OVER (members ORDER BY row_count DESC, product_name) AS canonical_name,
       count(*) OVER members AS cluster_size, sum(revenue) OVER members AS cluster_revenue
FROM names JOIN (SELECT form, min(other) AS cluster FROM reached GROUP BY form) USING (form)
WINDOW members AS (PARTITION BY cluster)
"""

CATEGORY_SYNONYMS = f"""
WITH used AS (
    SELECT product_name, category, count(*) OVER (PARTITION BY category) AS size
    FROM stored_sales WHERE {_NAMED} AND category NOT IN ('unknown', 'nan')
), mains AS (
    SELECT product_name, category AS main_category, size AS main_size FROM used GROUP BY product_name, category, size
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, size DESC, category) = 1
)
SELECT category, size AS row_count, main_category, count(*) / size AS support
FROM used JOIN mains USING (product_name) GROUP BY category, size, main_category, main_size
QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, main_size DESC, main_category) = 1
"""

DISCOUNT_BAND_PERFORMANCE = """
WITH bands AS (
    SELECT category,
           CASE WHEN discount_percent <= 0 THEN 'none' WHEN discount_percent <= 0.1 THEN 'low'
                WHEN discount_percent <= 0.25 THEN 'medium' WHEN discount_percent <= 0.5 THEN 'high'
                ELSE 'deep' END AS band,
           count(*) AS line_items, avg(quantity) AS avg_quantity, sum(quantity * unit_price) AS gross_revenue,
           sum(quantity * unit_price * discount_percent) AS discount_cost
    FROM stored_sales WHERE discount_percent IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL
)
SELECT b.*, b.avg_quantity / n.avg_quantity AS quantity_ratio
FROM bands b LEFT JOIN bands n ON n.category = b.category AND n.band = 'none'
"""

DISCOUNT_RESPONSE = """
SELECT category, count(*) AS line_items, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       corr(y, x) AS correlation,
       sqrt(regr_syy(y, x) * greatest(1 - regr_r2(y, x), 0) / (count(*) - 2) / regr_sxx(y, x)) AS slope_error
FROM (SELECT category, discount_percent AS x, ln(quantity) AS y FROM stored_sales WHERE quantity > 0 AND x < 1)
GROUP BY category HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
"""

CUSTOMER_RFM = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_revenue, 6)) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT customer_email, (DATE '2026-01-01' - max(sale_day))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS total_orders, {_REVENUE} AS total_revenue
    FROM {_DATED} WHERE sale_day < DATE '2026-01-01' AND customer_email <> 'unknown@example.com' GROUP BY ALL)
"""

CUSTOMER_COHORTS = f"""
WITH purchases AS (
    SELECT *, date_trunc('month', min(sale_day) OVER (PARTITION BY customer_email)) AS cohort
    FROM {_DATED} WHERE customer_email <> 'unknown@example.com'
), sizes AS (
    SELECT cohort, count(DISTINCT customer_email) AS cohort_size FROM purchases GROUP BY cohort
)
SELECT {month("cohort")} AS cohort_month, date_diff('month', cohort, sale_day)::INTEGER AS months_since,
       count(DISTINCT customer_email) AS active_customers, cohort_size,
       count(DISTINCT customer_email) / cohort_size AS retention, {_REVENUE} AS total_revenue
FROM purchases JOIN sizes USING (cohort) GROUP BY cohort_month, months_since, cohort_size
"""

ORDER_VALUES = f"""
SELECT order_id, {month("min(sale_date)")} AS month, round({_REVENUE}, 6) AS order_revenue, count(*) AS line_items
FROM stored_sales WHERE order_id IS NOT NULL GROUP BY order_id
"""

ORDER_VALUE_OUTLIERS = f"""
WITH orders AS ({ORDER_VALUES}), quartiles AS (
    SELECT month, list(order_revenue ORDER BY order_revenue)[(count(*) + 3) // 4] AS q1,
           list(order_revenue ORDER BY order_revenue)[(3 * count(*) + 3) // 4] AS q3
    FROM orders GROUP BY month HAVING count(*) >= 8
)
SELECT orders.*, q1, q3, CASE WHEN order_revenue > q3 THEN 'high' ELSE 'low' END AS direction
FROM orders JOIN quartiles USING (month)
WHERE round(order_revenue - q3 - 3 * (q3 - q1), 6) > 0 OR round(q1 - order_revenue - 3 * (q3 - q1), 6) > 0
"""

USUAL_PRICES = f"""
SELECT product_name, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
FROM stored_sales WHERE unit_price > 0 AND {_NAMED} GROUP BY product_name HAVING count(*) >= 5
"""

PRICE_OUTLIERS = f"""
SELECT order_id, product_name, sale_date, quantity, unit_price, usual_price, unit_price / usual_price AS price_ratio
FROM stored_sales JOIN ({USUAL_PRICES}) USING (product_name)
WHERE unit_price > 0 AND (unit_price > 5 * usual_price OR unit_price * 5 < usual_price)
"""

_FORMULA = "quantity * unit_price * (1 - discount_percent)"
VALIDATE_STORE = " UNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, '{severity}' AS severity, count(*) AS checked_rows,
               count(*) FILTER ({failure_predicate}) AS hits FROM stored_sales"""
    for check_name, severity, failure_predicate in [
        ("discount_range", "error", "discount_percent < 0 OR discount_percent > 1"),
        (
            "region_label",
            "error",
            "region NOT IN ('north', 'south', 'east', 'west', 'unknown')",
        ),
        ("month_label", "error", f"month <> {month('sale_date')}"),
        (
            "revenue_formula",
            "error",
            f"abs(revenue - {_FORMULA}) > 1e-6 OR (revenue IS NULL) <> ({_FORMULA} IS NULL)",
        ),
        ("no_order_id", "warning", "order_id IS NULL"),
        ("no_date", "warning", "sale_date IS NULL"),
        ("no_discount", "warning", "discount_percent IS NULL"),
        ("quantity_not_positive", "warning", "quantity <= 0"),
        ("price_not_positive", "warning", "unit_price <= 0"),
        ("fallback_name", "warning", f"NOT {_NAMED} OR category IN ('unknown', 'nan')"),
        ("no_customer", "warning", "customer_email = 'unknown@example.com'"),
    ]
)

REPEATED_LINES = """
SELECT month, count(*) AS row_count, count(*) FILTER (copy = 1) AS distinct_rows,
       count(*) FILTER (copy > 1) AS surplus_rows, coalesce(sum(quantity) FILTER (copy > 1), 0)::BIGINT AS surplus_qty,
       coalesce(sum(revenue) FILTER (copy > 1), 0) AS surplus_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_name, category, quantity, unit_price,
                discount_percent, region, sale_date, customer_email, month, revenue) AS copy FROM stored_sales)
GROUP BY month
"""

ORDER_ID_CONFLICTS = """
SELECT order_id, count(DISTINCT customer_email) FILTER (customer_email <> 'unknown@example.com') AS customers,
       count(DISTINCT sale_date::DATE) AS sale_days, count(DISTINCT region) FILTER (region <> 'unknown') AS regions,
       count(*) AS line_items, sum(revenue) AS order_revenue
FROM stored_sales WHERE order_id IS NOT NULL GROUP BY order_id HAVING customers > 1 OR sale_days > 1 OR regions > 1
"""

REVENUE_BRIDGE = f"""
WITH lines AS (
    SELECT *, year(sale_day) = 2025 AS is_new, quantity > 0 AND unit_price > 0 AS is_sale
    FROM {_DATED} WHERE year(sale_day) IN (2024, 2025) AND revenue IS NOT NULL
), products AS (
    SELECT category, product_name, is_new, sum(quantity) AS units, sum(revenue) AS net,
           sum(quantity * unit_price) / units AS list_price, net / sum(quantity * unit_price) AS paid_share
    FROM lines WHERE is_sale GROUP BY category, product_name, is_new
), effects AS (
    SELECT category, sum((n.units - o.units) * o.list_price * o.paid_share) AS volume,
           sum(n.units * (n.list_price - o.list_price) * o.paid_share) AS price,
           sum(n.units * n.list_price * (n.paid_share - o.paid_share)) AS discount,
           sum(coalesce(n.net, -o.net)) FILTER (n.net IS NULL OR o.net IS NULL) AS new_range
    FROM (FROM products WHERE NOT is_new) o FULL JOIN (FROM products WHERE is_new) n USING (category, product_name)
    GROUP BY category
)
SELECT category, coalesce(sum(revenue) FILTER (NOT is_new), 0) AS previous_revenue,
       coalesce(volume, 0) AS volume_effect, coalesce(price, 0) AS price_effect,
       coalesce(discount, 0) AS discount_effect, coalesce(new_range, 0) AS range_effect,
       coalesce(sum(if(is_new, revenue, -revenue)) FILTER (NOT is_sale), 0) AS returns_effect,
       coalesce(sum(revenue) FILTER (is_new), 0) AS total_revenue
FROM lines LEFT JOIN effects USING (category) GROUP BY category, volume, price, discount, new_range
"""

RETURNS_SUMMARY = """
SELECT month, category, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       count(*) FILTER (quantity < 0) AS return_lines, coalesce(sum(-revenue) FILTER (quantity < 0), 0) AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM stored_sales GROUP BY month, category
"""

CUSTOMER_EMAIL_VARIANTS = f"""
WITH lines AS (
    SELECT *, lower({strip_whitespace("customer_email")}) AS address, count(*) OVER (PARTITION BY customer_email) AS uses
    FROM stored_sales WHERE customer_email <> 'unknown@example.com'
)
SELECT address, count(DISTINCT customer_email) AS spellings, main_spelling, count(*) AS line_items,
       {_REVENUE} AS total_revenue, count(*) FILTER (customer_email <> main_spelling) AS split_lines,
       coalesce(sum(revenue) FILTER (customer_email <> main_spelling), 0) AS split_revenue
FROM (SELECT *, first(customer_email) OVER (PARTITION BY address ORDER BY uses DESC, customer_email) AS main_spelling
      FROM lines)
GROUP BY address, main_spelling HAVING spellings > 1
"""
