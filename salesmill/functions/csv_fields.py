"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader is permissive about invalid quoting. These expressions are strict: a field that opens with a double
quote must close it right before a comma or the end of the line, or the whole line is malformed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers avoid backtracking and deep recursion on long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def is_malformed(line: Column) -> Column:
    """Return true if the line has a quoted field that isn't properly closed."""
    return line.contains('"') & ~line.rlike(_LINE_PATTERN)


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by :func:`split_raw_fields` and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field_values(line: Column) -> Column:
    """Parse a well-formed line into an array of unquoted field values."""
    return when(
        line.contains('"'), transform(split_raw_fields(line), unquote)
    ).otherwise(split(line, ","))
