"""Expected results of the load jobs in DuckDB SQL. Each result is fully recomputed rather than merged."""

from salesmill.queries.cleaning_sql import (
    CLEAN_SALES,
    RAW_COLUMN_LIST,
    REJECTED_ROWS,
    cleaned,
    month,
    number,
    strip_whitespace,
    timestamp,
    whole_units,
)
from salesmill.queries.files_sql import (
    CSV_SCAN,
    FILE_QUALITY_GATE,
    REDELIVERED_FILES,
    uncommitted_rows_sql,
)
from salesmill.queries.insights_sql import CATEGORY_SYNONYMS, PRODUCT_NAME_CLUSTERS
from salesmill.queries.reports_sql import MONTHLY_SALES_SUMMARY, over

_STORED_AND_LOADED = f"SELECT *, false AS is_new FROM stored_sales UNION ALL SELECT *, true FROM ({CLEAN_SALES})"
_STATUS = "CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END"

BATCH_ETL = over(MONTHLY_SALES_SUMMARY, CLEAN_SALES)

INGEST_AND_CLEAN = cleaned(f"(SELECT {RAW_COLUMN_LIST} FROM ({CSV_SCAN}))")

READ_STORE_SLICE = """
SELECT * FROM stored_sales WHERE month IN ('2025-10', '2025-11', '2025-12') AND region IN ('north', 'west')
"""

INCREMENTAL_LOAD = f"""
SELECT month, region, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       sum(quantity)::BIGINT AS total_qty, sum(revenue) AS total_revenue
FROM (SELECT *, false AS is_new FROM stored_sales
      UNION ALL SELECT *, true FROM ({cleaned(f"(SELECT {RAW_COLUMN_LIST} FROM ({uncommitted_rows_sql(CSV_SCAN)}))")}))
GROUP BY month, region
"""

RELOAD_MONTHS = f"""
SELECT month, region, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (stays) AS rows_after,
       sum(revenue) FILTER (stays) AS total_revenue
FROM (SELECT *, is_new = regexp_full_match(month, '2025-0[1-6]') AS stays FROM ({_STORED_AND_LOADED}))
WHERE stays OR NOT is_new GROUP BY month, region
"""

UPSERT_ORDERS = f"""
SELECT month, region, count(*) FILTER (fate = 'kept') AS kept_rows, count(*) FILTER (fate = 'deleted') AS deleted_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows, sum(revenue) FILTER (fate <> 'deleted') AS total_revenue
FROM (
    SELECT *, CASE WHEN is_new THEN 'inserted' WHEN bool_or(is_new) OVER (PARTITION BY order_id) THEN 'deleted'
                   ELSE 'kept' END AS fate
    FROM ({_STORED_AND_LOADED}) WHERE order_id IS NOT NULL OR NOT is_new)
GROUP BY month, region
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT month, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_qty, avg(discount_percent) AS avg_discount,
       {_STATUS} AS status
FROM ({_STORED_AND_LOADED}) GROUP BY month
"""

REFRESH_CUSTOMER_SUMMARY = f"""
SELECT customer_email, count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue,
       avg(discount_percent) AS avg_discount, {_STATUS} AS status
FROM ({_STORED_AND_LOADED}) GROUP BY customer_email
"""

SCHEDULED_LOAD = f"""
WITH files AS (
    SELECT file_name, CASE WHEN original_file IS NOT NULL THEN 'duplicate' WHEN verdict = 'passed' THEN 'accepted'
                           ELSE verdict END AS status
    FROM ({FILE_QUALITY_GATE}) LEFT JOIN ({REDELIVERED_FILES}) USING (file_name)
), waiting AS MATERIALIZED ({uncommitted_rows_sql(CSV_SCAN)}), added AS (
    SELECT file_name, count(*) AS rows_added, sum(revenue) AS revenue_added
    FROM ({cleaned("waiting")}) JOIN files USING (file_name) WHERE status = 'accepted' GROUP BY file_name
)
SELECT file_name, status, coalesce(new_rows, 0) AS new_rows, coalesce(rows_added, 0) AS rows_added,
       coalesce(revenue_added, 0) AS revenue_added
FROM files LEFT JOIN (SELECT file_name, count(*) AS new_rows FROM waiting GROUP BY file_name) USING (file_name)
     LEFT JOIN added USING (file_name)
"""

EXPIRE_CUSTOMER_DATA = f"""
SELECT month, region, count(*) AS row_count, count(*) FILTER (has_lapsed) AS erased_rows,
       count(DISTINCT person) FILTER (has_lapsed) AS erased_people,
       count(DISTINCT nullif(customer_email, 'unknown@example.com')) FILTER (NOT has_lapsed) AS emails_left,
       sum(revenue) AS total_revenue
FROM (SELECT *, person <> 'unknown@example.com'
                AND coalesce(max(sale_date) OVER (PARTITION BY person) < TIMESTAMP '2024-01-01', false) AS has_lapsed
      FROM (SELECT *, lower({strip_whitespace("customer_email")}) AS person FROM stored_sales))
GROUP BY month, region
"""

STANDARDIZE_STORE = f"""
SELECT new_month AS month, new_category AS category, count(*) AS row_count,
       count(*) FILTER (new_name <> product_name) AS renamed_rows,
       count(*) FILTER (new_category <> old_category) AS relabelled_rows,
       count(DISTINCT new_name) AS products, sum(revenue) AS total_revenue
FROM (SELECT product_name, category AS old_category, revenue, coalesce(nullif(month, 'NaT'), 'unknown') AS new_month,
             coalesce(nullif(canonical_name, 'nan'), 'unknown') AS new_name,
             coalesce(nullif(coalesce(main_category, category), 'nan'), 'unknown') AS new_category
      FROM stored_sales JOIN ({PRODUCT_NAME_CLUSTERS}) USING (product_name)
           LEFT JOIN ({CATEGORY_SYNONYMS}) USING (category))
GROUP BY new_month, new_category
"""

RETRACT_FILES = f"""
WITH refused AS (
    SELECT file_name FROM ({REDELIVERED_FILES}) UNION SELECT file_name FROM ({FILE_QUALITY_GATE}) WHERE verdict = 'held'
), sales AS (
    SELECT month, region, revenue, false AS goes FROM stored_sales
    UNION ALL SELECT month, region, revenue, file_name IN (FROM refused) FROM ({cleaned(f"({CSV_SCAN})")})
)
SELECT month, region, count(*) FILTER (NOT goes) AS kept_rows, count(*) FILTER (goes) AS retracted_rows,
       coalesce(sum(revenue) FILTER (goes), 0) AS retracted_revenue, sum(revenue) FILTER (NOT goes) AS total_revenue
FROM sales GROUP BY month, region
"""

REPLAY_REJECTED_ROWS = f"""
SELECT month, reason, count(percentage) AS replayed_rows,
       coalesce(sum(units) FILTER (percentage IS NOT NULL), 0)::BIGINT AS replayed_qty,
       coalesce(sum(units * price * (1 - percentage / 100)), 0) AS replayed_revenue,
       count(*) - count(percentage) AS remaining_rows
FROM (
    SELECT {month(timestamp("sale_date"))} AS month, reason, {whole_units(number("quantity"))} AS units,
           coalesce({number("unit_price")}, 0) AS price, {number("discount_percent")} AS bare,
           CASE WHEN ends_with(discount_percent, '%') THEN {number("discount_percent[:-2]")} END AS marked,
           CASE WHEN marked BETWEEN 0 AND 100 THEN marked
                WHEN bare BETWEEN 3 AND 100 AND bare = trunc(bare) THEN bare END AS percentage
    FROM ({REJECTED_ROWS}))
GROUP BY month, reason
"""
