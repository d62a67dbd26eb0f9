"""DuckDB reference SQL for cleaning and profiling. The other SQL modules reuse the fragments defined here."""

from salesmill.functions.text import MISSING_MARKERS
from salesmill.schema import RAW_COLUMNS

RAW_COLUMN_LIST = ", ".join(RAW_COLUMNS)
UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_DATE_FORMS = r"\d{4}-\d\d?-\d\d?([ t]\d\d?:\d\d?:[0-5]?\d)?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-[a-z]{3}-\d{4}"
_DATE_FORMATS = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dt%H:%M:%S', '%Y/%m/%d', '%m/%d/%Y', '%d-%b-%Y']"


def null_if_missing(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN ({_MARKERS}) THEN {text} END)"


def strip_whitespace(text: str, whitespace: str = UNICODE_SPACE) -> str:
    return f"regexp_replace({text}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


def number(text: str) -> str:
    trimmed = strip_whitespace(text, r"\t-\r ")
    return rf"""(CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END)"""


def timestamp(text: str) -> str:
    normalized = "lower({})".format(strip_whitespace(text, r"\t-\r "))
    return f"""(CASE WHEN regexp_full_match({normalized}, '{_DATE_FORMS}') AND NOT contains({normalized}, '0000')
        THEN try_strptime({normalized}, {_DATE_FORMATS}) END)"""


def name(text: str) -> str:
    normalized = f"regexp_replace({strip_whitespace(f'lower({text})')}, '[^a-z0-9{UNICODE_SPACE}]', '', 'g')"
    return f"coalesce(nullif({normalized}, ''), 'unknown')"


def region(text: str) -> str:
    normalized = strip_whitespace(f"lower({text})")
    return f"""(CASE WHEN contains({normalized}, chr(10)) THEN 'unknown' ELSE CASE left({normalized}, 1)
        WHEN 'n' THEN 'north' WHEN 's' THEN 'south' WHEN 'e' THEN 'east' WHEN 'w' THEN 'west' ELSE 'unknown' END END)"""


def whole_units(value: str) -> str:
    return f"coalesce(try_cast(trunc({value}) AS BIGINT), 0)"


def month(timestamp_expr: str, fallback: str = "unknown") -> str:
    return f"coalesce(strftime({timestamp_expr}, '%Y-%m'), '{fallback}')"


def cleaned(source: str, policy: str = "strict", legacy: bool = False) -> str:
    """Build SQL that cleans ``source`` under a discount policy. Extra columns pass through unchanged."""

    def build_label_sql(column: str) -> str:
        return (
            f"coalesce({null_if_missing(column)}, 'nan')"
            if legacy
            else null_if_missing(column)
        )

    discount_predicate = {
        "strict": "discount_percent BETWEEN 0 AND 1",
        "lenient": "discount_percent BETWEEN 0 AND 1 OR discount_percent IS NULL",
        "clip": "true",
    }[policy]
    return f"""
    SELECT *, {month("sale_date", "NaT" if legacy else "unknown")} AS month,
           quantity * unit_price * (1 - discount_percent) AS revenue
    FROM (
        SELECT * REPLACE (
            CASE WHEN discount_percent < 0 THEN 0 WHEN discount_percent > 1 THEN 1 ELSE discount_percent END
            AS discount_percent)
        FROM (
            SELECT * REPLACE (
                {null_if_missing("order_id")} AS order_id,
                {name(build_label_sql("product_name"))} AS product_name,
                {name(build_label_sql("category"))} AS category,
                {whole_units(number("quantity"))} AS quantity,
                coalesce({number("unit_price")}, 0) AS unit_price,
                {number("discount_percent")} AS discount_percent,
                {region(build_label_sql("region"))} AS region,
                {timestamp("sale_date")} AS sale_date,
                coalesce({null_if_missing("customer_email")}, 'unknown@example.com') AS customer_email)
            FROM {source})
        WHERE {discount_predicate})"""


def _value_counts(*columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count FROM raw_sales GROUP BY ALL"
        for column in columns
    )


CLEAN_SALES = cleaned("raw_sales")
CLEAN_SALES_LENIENT = cleaned("raw_sales", "lenient")
CLEAN_SALES_CLIPPED = cleaned("raw_sales", "clip")
CLEAN_SALES_LEGACY = cleaned("raw_sales", legacy=True)

REJECTED_ROWS = f"""
SELECT {RAW_COLUMN_LIST},
       CASE WHEN {null_if_missing("discount_percent")} IS NULL THEN 'missing' WHEN discount IS NULL THEN 'not_a_number'
            WHEN discount < 0 THEN 'below_zero' WHEN discount > 1 THEN 'above_one' END AS reason
FROM (SELECT *, {number("discount_percent")} AS discount FROM raw_sales)
WHERE reason IS NOT NULL
"""

DISCOUNT_POLICY_IMPACT = f"""
WITH kept AS (
    SELECT 'strict' AS policy, * FROM ({CLEAN_SALES})
    UNION ALL SELECT 'lenient', * FROM ({CLEAN_SALES_LENIENT})
    UNION ALL SELECT 'clip', * FROM ({CLEAN_SALES_CLIPPED})
), months AS (
    SELECT unnest(['strict', 'lenient', 'clip']) AS policy, month, raw_rows
    FROM (SELECT month, count(*) AS raw_rows FROM kept WHERE policy = 'clip' GROUP BY month)
)
SELECT policy, month, count(quantity) AS kept_rows, raw_rows - count(quantity) AS dropped_rows,
       coalesce(sum(quantity), 0)::BIGINT AS total_qty, sum(revenue) AS total_revenue,
       avg(discount_percent) AS avg_discount
FROM months LEFT JOIN kept USING (policy, month)
GROUP BY policy, month, raw_rows
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows,
           count({column}) - count(value) AS marker_rows, count(value) AS present_rows,
           count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
    FROM (SELECT {column}, {null_if_missing(column)} AS value FROM raw_sales)"""
    for column in RAW_COLUMNS
)

PARSE_NUMBERS = f"""
SELECT column_name, raw_value, {number("raw_value")} AS parsed,
       CASE WHEN column_name = 'quantity' THEN {whole_units("parsed")}::DOUBLE
            WHEN column_name = 'unit_price' THEN coalesce(parsed, 0)
            WHEN parsed BETWEEN 0 AND 1 THEN parsed END AS cleaned,
       row_count
FROM ({_value_counts("quantity", "unit_price", "discount_percent")})
"""

PARSE_SALE_DATE = f"""
SELECT raw_value, {timestamp("raw_value")} AS sale_date, {month("sale_date")} AS month, row_count
FROM ({_value_counts("sale_date")})
"""

STANDARDIZE_REGION = f"""
SELECT raw_value, {region(null_if_missing("raw_value"))} AS region, row_count FROM ({_value_counts("region")})
"""

NORMALIZE_NAMES = f"""
SELECT column_name, raw_value, {name(null_if_missing("raw_value"))} AS cleaned, row_count
FROM ({_value_counts("product_name", "category")})
"""
