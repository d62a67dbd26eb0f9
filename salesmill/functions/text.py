"""Column expressions for detecting missing text values and normalizing names and regions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    collate,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from salesmill.schema import FALLBACK_NAMES, UNKNOWN

# Missing-value markers used by spreadsheets and data tools. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Canonical sales regions. Raw values are mapped to them by first letter.
REGIONS = ("north", "south", "east", "west")

# Uppercase letters whose lowercase form contains a letter in a-z: A-Z, the dotted I and the Kelvin sign.
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0130\u212a"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzik"

_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null. The text is not trimmed first."""
    markers = expr(
        "array({})".format(", ".join(f"'{marker}'" for marker in MISSING_MARKERS))
    )
    return when(
        (octet_length(text) > _MAX_MARKER_LENGTH) | ~array_contains(markers, text), text
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only whitespace."""
    return text.rlike(r"(?U)\A\s*+\z")


def lower_latin(text: Column) -> Column:
    """Lowercase only the letters that map to a-z. Unlike ``lower``, this is locale-independent."""
    return translate(text, _UPPERCASE_LETTERS, _LOWERCASE_LETTERS)


def lower_unicode(text: Column) -> Column:
    """Lowercase all letters using locale-independent Unicode case mapping."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return regexp_replace(strip(text), r"(?U)\s+", " ")


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a product or category name, then remove all characters except a-z, 0-9 and whitespace.

    Spaces around removed characters are kept, so ``Bed & Bath`` has two. Null or empty results become ``unknown``.
    """
    normalized = regexp_replace(lower_latin(strip(text)), r"(?U)[^a-z0-9\s]+", "")
    return coalesce(nullif(normalized, lit("")), lit(UNKNOWN))


def standardize_region(text: Column) -> Column:
    """Map the trimmed text to the region with the same first letter, or to ``unknown``.

    Text that continues after a line feed is ambiguous and also maps to ``unknown``.
    """
    first_letter = regexp_extract(text, r"(?U)\A\s*+(.)[^\n]*+\s*+\z", 1)
    entries = ", ".join(
        f"'{letter}', '{region}'"
        for region in REGIONS
        for letter in (region[0], region[0].upper())
    )
    return coalesce(try_element_at(expr(f"map({entries})"), first_letter), lit(UNKNOWN))


def is_fallback_name(name: Column) -> Column:
    """Return true if a cleaned name is a placeholder for a missing value."""
    return name.isin(*FALLBACK_NAMES)
