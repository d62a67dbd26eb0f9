"""DuckDB reference SQL for CSV exports and for scans and audits of landed files."""

from salesmill.queries.cleaning_sql import (
    UNICODE_SPACE,
    cleaned,
    number,
    null_if_missing,
    strip_whitespace,
    timestamp,
)
from salesmill.schema import RAW_COLUMNS

_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_SALES_COLUMNS = "[{}]".format(", ".join(f"'{column}'" for column in RAW_COLUMNS))


def split_lines(text: str = "line") -> str:
    """Build SQL that splits each line into ``fields`` and adds the column ``names`` from its file's header.

    ``fields`` is null for blank or malformed lines.
    """
    return f"""
    SELECT *, first(fields) OVER file AS names, first(line) OVER file AS header, row_number() OVER file > 1 AS is_data
    FROM (
        SELECT *, regexp_full_match(line, '[{UNICODE_SPACE}]*') AS is_blank,
               NOT regexp_full_match(line, '({_FIELD})(,({_FIELD}))*') AS is_broken,
               CASE WHEN NOT is_blank AND NOT is_broken THEN
                   [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                    FOR field IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] END AS fields
        FROM (SELECT file_name, byte_offset, {text} AS line FROM csv_lines))
    WINDOW file AS (PARTITION BY file_name ORDER BY byte_offset)"""


def field(column: str) -> str:
    return f"fields[list_position(names, '{column}')]"


def uncommitted_rows_sql(rows: str) -> str:
    return f"""
    SELECT r.* FROM ({rows}) r LEFT JOIN file_offsets USING (file_name)
    WHERE byte_offset >= coalesce(committed_offset, 0)"""


def _csv_field_sql(column: str) -> str:
    return f"""CASE WHEN regexp_matches({column}, '[,"\\r\\n]') THEN '"' || replace({column}, '"', '""') || '"'
               ELSE coalesce({column}, '') END"""


CSV_WRITE = f"SELECT concat_ws(',', {', '.join(map(_csv_field_sql, RAW_COLUMNS))}) AS record FROM raw_sales"

_RAW_FIELDS = ", ".join(
    f"{null_if_missing(field(column))} AS {column}" for column in RAW_COLUMNS
)


def scan_lines_sql(text: str = "line") -> str:
    """Build SQL that parses the ``text`` expression of each data line into a raw row."""
    return f"""
    SELECT file_name, byte_offset, {_RAW_FIELDS}
    FROM ({split_lines(text)}) WHERE is_data AND fields IS NOT NULL AND names IS NOT NULL"""


CSV_SCAN = scan_lines_sql()

CSV_FILE_AUDIT = f"""
SELECT file_name,
       coalesce(array_to_string(
           list_sort([name FOR name IN {_SALES_COLUMNS} IF NOT list_contains(names, name)]), ','), '')
       AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([name FOR name IN names IF NOT list_contains({_SALES_COLUMNS}, name)])), ','), '')
       AS extra_columns,
       count(shape) AS data_lines, count(*) FILTER (shape = 'blank') AS blank_lines,
       count(*) FILTER (shape = 'broken') AS broken_lines, count(*) FILTER (shape = 'header') AS header_lines,
       count(*) FILTER (shape = 'short') AS short_lines, count(*) FILTER (shape = 'long') AS long_lines,
       count(*) FILTER (shape = 'good') AS good_lines
FROM (
    SELECT file_name, coalesce(names, []) AS names,
           CASE WHEN NOT is_data THEN NULL WHEN is_blank THEN 'blank' WHEN is_broken THEN 'broken'
                WHEN line = header THEN 'header' WHEN len(fields) < coalesce(len(names), 0) THEN 'short'
                WHEN len(fields) > coalesce(len(names), 0) THEN 'long' ELSE 'good' END AS shape
    FROM ({split_lines()}))
GROUP BY file_name, names
"""

FILE_QUALITY_GATE = f"""
SELECT *, CASE WHEN row_count = 0 THEN 'empty'
               WHEN 2 * greatest(bad_discounts, bad_prices, bad_dates) > row_count THEN 'held'
               ELSE 'passed' END AS verdict
FROM (
    SELECT file_name, count(byte_offset) AS row_count,
           count(byte_offset) - count(*) FILTER ({number("discount_percent")} BETWEEN 0 AND 1) AS bad_discounts,
           count(byte_offset) - count({number("unit_price")}) AS bad_prices,
           count(byte_offset) - count({timestamp("sale_date")}) AS bad_dates
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN ({CSV_SCAN}) USING (file_name) GROUP BY file_name)
"""

REDELIVERED_FILES = """
SELECT file_name, first(file_name) OVER (PARTITION BY texts ORDER BY arrived_at, file_name) AS original_file, line_count
FROM (SELECT file_name, list(line ORDER BY byte_offset) AS texts, min(arrived_at) AS arrived_at, count(*) AS line_count
      FROM csv_lines GROUP BY file_name HAVING count(*) > 1)
QUALIFY file_name <> original_file
"""

LANDING_BACKLOG = """
SELECT file_name, committed_offset, count(line) AS line_count, count(*) FILTER (is_unread) AS unread_lines,
       coalesce(max(byte_offset + strlen(line) + 1) - min(byte_offset) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
       CASE WHEN line_count = 0 THEN 'gone' WHEN unread_lines = 0 THEN 'done'
            WHEN unread_lines = line_count THEN 'unread' ELSE 'partly_read' END AS status
FROM (SELECT *, byte_offset >= coalesce(committed_offset, 0) AS is_unread
      FROM csv_lines FULL JOIN file_offsets USING (file_name))
GROUP BY file_name, committed_offset
"""

_STREAMED = f"""(
SELECT * FROM (SELECT file_name, byte_offset, {_RAW_FIELDS} FROM ({split_lines(strip_whitespace("line"))})
               WHERE line <> header AND fields IS NOT NULL AND names IS NOT NULL)
WHERE order_id IS DISTINCT FROM 'order_id')"""

PATH_RECONCILIATION = f"""
SELECT month, count(*) FILTER (is_batch) AS batch_rows, count(*) FILTER (NOT is_batch) AS stream_rows,
       coalesce(sum(quantity) FILTER (is_batch), 0)::BIGINT AS batch_qty,
       coalesce(sum(quantity) FILTER (NOT is_batch), 0)::BIGINT AS stream_qty,
       coalesce(sum(revenue) FILTER (is_batch), 0) AS batch_revenue,
       coalesce(sum(revenue) FILTER (NOT is_batch), 0) AS stream_revenue,
       count(*) - count(discount_percent) AS undiscounted_rows,
       stream_rows - batch_rows - undiscounted_rows AS other_rows
FROM (SELECT *, true AS is_batch FROM ({cleaned(f"({CSV_SCAN})")})
      UNION ALL SELECT *, false FROM ({cleaned(_STREAMED, "lenient")}))
GROUP BY month
"""
