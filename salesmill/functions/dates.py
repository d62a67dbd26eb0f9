"""Column expressions for sale dates. All use wall-clock time, so they are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    floor,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from salesmill.functions.text import lower_latin
from salesmill.schema import UNKNOWN

MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def _build_date_pattern(template: str) -> str:
    return (
        r"\A\s*+" + template.format(year=r"((?!0000)\d{4})", n=r"(\d\d?)") + r"\s*+\z"
    )


# Date formats used in exports: 2025-3-7 with an optional time, 2025/3/7, 3/7/2025 and 7-Mar-2025.
_ISO = _build_date_pattern("{year}-{n}-{n}(?:[ Tt]{n}:{n}:{n})?")
_YEAR_FIRST = _build_date_pattern("{year}/{n}/{n}")
_MONTH_FIRST = _build_date_pattern("{n}/{n}/{year}")
_NAMED_MONTH = _build_date_pattern("{n}-([A-Za-z][A-Za-z][A-Za-z])-{year}")


def parse_sale_date(text: Column) -> Column:
    """Parse text in any supported date format into a timestamp, or return null if it is invalid.

    The format is detected per value and rewritten in ISO order; the cast then rejects invalid calendar dates.
    """
    day, month_name, year = (
        regexp_extract(text, _NAMED_MONTH, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower_latin(month_name), lit(MONTH_NAMES))
    iso_text = (
        when(text.rlike(_ISO), replace(text, lit("t"), lit("T")))
        .when(text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"))
        .when(text.rlike(_YEAR_FIRST), replace(text, lit("/"), lit("-")))
        .when(text.rlike(_NAMED_MONTH), concat_ws("-", year, month, day))
    )
    return iso_text.try_cast("timestamp_ntz")


def month_label(timestamp: Column, null_label: str = UNKNOWN) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, using ``null_label`` for nulls."""
    return coalesce(
        substring(timestamp.cast("date").cast("string"), 1, 7), lit(null_label)
    )


def month_number(timestamp: Column) -> Column:
    """Return the number of months since January of year 0, so that differences are in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_number_label(month_index: Column) -> Column:
    """Format a :func:`month_number` value as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from ``dt``, dropping its time zone without conversion."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
