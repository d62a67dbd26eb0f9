"""Expected final results of the streaming pipeline in DuckDB SQL, as batch queries over all messages."""

from salesmill.queries.cleaning_sql import (
    RAW_COLUMN_LIST,
    cleaned,
    null_if_missing,
    strip_whitespace,
)
from salesmill.queries.files_sql import field, split_lines, uncommitted_rows_sql
from salesmill.queries.insights_sql import USUAL_PRICES
from salesmill.queries.reports_sql import ANOMALY_RECORDS, CATEGORY_SALES_TREND, over
from salesmill.schema import RAW_COLUMNS

_PARSED = """
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS record
FROM sales_messages"""

_FIELDS = ", ".join(
    null_if_missing(f"(record ->> '{column}')") + f" AS {column}"
    for column in RAW_COLUMNS
)
_DECODED = f"""
SELECT partition_id, msg_offset, published_at, {_FIELDS} FROM ({_PARSED})
WHERE record IS NOT NULL AND (record ->> 'order_id') IS DISTINCT FROM 'order_id'"""

_KEPT = cleaned(f"({_DECODED})", "lenient")

_ENCODED = f"""
SELECT line = header AS is_header, file_name, byte_offset,
       to_json(map(keys, [fields[list_position(names, key)] FOR key IN keys]))::VARCHAR AS payload,
       len(keys)::INTEGER AS field_count, {", ".join(f"{field(column)} AS {column}" for column in RAW_COLUMNS)}
FROM (SELECT *, [names[i] FOR i IN generate_series(1, least(len(names), len(fields)))
                 IF list_position(names, names[i]) = i] AS keys
      FROM ({split_lines(strip_whitespace("line"))}) WHERE fields IS NOT NULL AND names IS NOT NULL)"""

PRODUCE_MESSAGES = uncommitted_rows_sql(
    f"SELECT * EXCLUDE (is_header) FROM ({_ENCODED})"
)

DECODE_MESSAGES = f"SELECT * EXCLUDE (published_at) FROM ({_DECODED})"

TOPIC_AUDIT = f"""
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) - count(record) AS malformed, count(*) FILTER ((record ->> 'order_id') = 'order_id') AS header_records,
       count(*) FILTER (published_at < latest) AS out_of_order
FROM (SELECT *, msg_offset - lag(msg_offset) OVER log - 1 AS skipped, max(published_at) OVER log AS latest
      FROM ({_PARSED}) WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset))
GROUP BY partition_id
"""

CONSUME_MESSAGES = f"SELECT {RAW_COLUMN_LIST}, month, revenue FROM ({_KEPT})"

_SENT_SALES = f"(SELECT * FROM ({_ENCODED}) WHERE NOT is_header AND order_id IS DISTINCT FROM 'order_id')"

STREAM_ETL = over(CATEGORY_SALES_TREND, cleaned(_SENT_SALES, "lenient"))

SUBSCRIBE_MESSAGES = f"""
SELECT partition_id, start_offset, max(msg_offset) + 1 AS next_offset, count(*) AS messages,
       count(quantity) AS kept_rows, sum(revenue) AS total_revenue
FROM sales_messages
JOIN (SELECT partition_id, min(msg_offset) AS start_offset FROM sales_messages
      WHERE published_at >= TIMESTAMP '2025-12-16' GROUP BY partition_id) USING (partition_id)
LEFT JOIN ({_KEPT}) USING (partition_id, msg_offset)
WHERE msg_offset >= start_offset GROUP BY partition_id, start_offset
"""

STREAM_MONTHLY_SUMMARY = f"""
SELECT month, count(*) AS line_items, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_qty,
       avg(discount_percent) AS avg_discount
FROM ({_KEPT}) GROUP BY month
"""

STREAM_HOURLY_SALES = f"""
SELECT date_trunc('hour', published_at) AS hour_start, region, count(*) AS line_items,
       sum(quantity)::BIGINT AS total_qty, sum(revenue) AS total_revenue
FROM ({_KEPT}) GROUP BY ALL
"""

STREAM_LATE_SALES = f"""
SELECT published_at::DATE AS published_day, month, count(*) AS line_items, count(*) FILTER (delay > 7) AS late_lines,
       max(delay)::INTEGER AS max_delay_days, sum(revenue) AS total_revenue
FROM (SELECT *, published_at::DATE - sale_date::DATE AS delay FROM ({_KEPT})) GROUP BY ALL
"""

STREAM_ANOMALY_RECORDS = over(ANOMALY_RECORDS, _KEPT)

STREAM_TOP_PRODUCTS = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY round(total_revenue, 6) DESC, product_name)::INTEGER
       AS position, product_name, total_units, total_revenue
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, published_at) - to_hours(back) AS window_start, product_name,
           sum(quantity)::BIGINT AS total_units, coalesce(sum(revenue), 0) AS total_revenue
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({_KEPT})) GROUP BY ALL)
QUALIFY position <= 10
"""

STREAM_RETRY_RUNS = """
SELECT payload, min(published_at) AS first_published, max(published_at) AS last_published, count(*) AS copies
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (PARTITION BY payload ORDER BY published_at) AS run
    FROM (SELECT *, published_at - lag(published_at) OVER (PARTITION BY payload ORDER BY published_at) AS pause
          FROM sales_messages WHERE payload IS NOT NULL))
GROUP BY payload, run
"""

STREAM_PRICE_ALERTS = f"""
SELECT partition_id, msg_offset, order_id, product_name, unit_price, usual_price
FROM ({_KEPT}) JOIN ({USUAL_PRICES}) USING (product_name)
WHERE unit_price > 0 AND (unit_price > 5 * usual_price OR usual_price > 5 * unit_price)
"""
