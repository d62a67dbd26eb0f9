"""Column expressions for encoding and parsing the JSON payload of a sales message."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from salesmill.schema import RAW_SALES

_ENVELOPE = (
    StructType().add("items", ArrayType(RAW_SALES)).add("_corrupt_record", StringType())
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_STRING = r'"(?:[^"\\]++|\\.)*+"?+'
# Matches a bracket or the text between two brackets, ignoring brackets inside strings.
_TOKEN = rf'(?s)[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++'
_NESTED_VALUE = r":\s*+[\[{]"

# The first pattern detects a number that Spark would reformat; the second captures a numeric value and its prefix.
_REFORMATTED_NUMBER = r":\s*+(?:-0|-?\d++[.eE])"
_PREFIX_AND_NUMBER = rf'\G((?:{_STRING}|[^":]|:(?!\s*+[-\d]))*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}}])'
# Combines _REFORMATTED_NUMBER and _NESTED_VALUE, so that a payload of plain strings needs only one regex search.
_NEEDS_QUOTING = r":\s*+(?:[\[{]|-0|-?\d++[.eE])"


def encode_payload(names: Column, values: Column) -> Column:
    """Encode header names and a line's field values as a JSON object of strings.

    Keys without a value are omitted and extra values are dropped. For duplicate names, the first value is used.
    """
    present_names = F.slice(names, 1, size(values))
    keys = array_distinct(present_names)
    first_values = transform(
        keys,
        lambda key: get(values, (array_position(present_names, key) - 1).cast("int")),
    )
    map_values = when(
        size(keys) == size(present_names), F.slice(values, 1, size(keys))
    ).otherwise(first_values)
    return to_json(map_from_arrays(keys, map_values))


def parse_envelope(payload: Column) -> Column:
    """Parse a payload into an envelope struct; use :func:`extract_record` to get the sales fields from it.

    ``from_json`` ignores any text after the first JSON value. To detect trailing text, the payload is parsed as the
    first of two array items. The second is a sentinel with the payload's checksum, which is only parsed correctly if
    the first is exactly one complete value.
    """
    # Bind the tokens to a higher-order function argument so that Spark tokenizes the payload only once.
    quoted_nested = transform(
        array(regexp_extract_all(payload, lit(_TOKEN), 0)), _quote_values
    )[0]
    quoted = when(payload.rlike(_NESTED_VALUE), quoted_nested).otherwise(
        _quote_numbers(payload)
    )
    item = when(payload.rlike(_NEEDS_QUOTING), quoted).otherwise(payload)
    wrapped = concat(
        lit('{"items":['),
        item,
        lit(',{"order_id":"'),
        _payload_checksum(payload),
        lit('"}]}'),
    )
    return from_json(wrapped, _ENVELOPE, _STRICT_JSON)


def extract_record(envelope: Column, payload: Column) -> Column:
    """Return the nine raw sales fields, or null unless the payload is exactly one strict JSON object."""
    items = envelope["items"]
    is_well_formed = envelope["_corrupt_record"].isNull() & (size(items) == 2)
    return when(
        is_well_formed & (get(items, 1)["order_id"] == _payload_checksum(payload)),
        get(items, 0),
    )


def _quote_values(tokens: Column) -> Column:
    """Rebuild the payload with each number, array or object value quoted as a string, preserving its original text.

    Tracks nesting depth to split the tokens at the start and end of each nested value, so odd-indexed segments are the
    nested values. Each is also kept unquoted under an unused key, so that the parser still rejects invalid JSON.
    """

    def make_state(depth: Column, position: Column, boundaries: Column) -> Column:
        return struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def update_state(acc: Column, token: Column) -> Column:
        depth = acc.depth + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        is_start = (acc.depth == 1) & (depth == 2)
        is_end = (acc.depth == 2) & (depth == 1)
        boundaries = when(
            is_start | is_end, array_append(acc.cuts, acc.place + is_end.cast("int"))
        )
        return make_state(depth, acc.place + 1, boundaries.otherwise(acc.cuts))

    def split_segments(final_state: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(final_state.cuts, index + 1), final_state.place)
            return array_join(F.slice(tokens, start, end - start), "")

        return transform(final_state.cuts, extract_segment)

    def quote_segment(segment: Column, index: Column) -> Column:
        as_string = btrim(to_json(array(segment)), lit("[]"))
        return when(index % 2 == 1, concat(as_string, lit(',"":'), segment)).otherwise(
            _quote_numbers(segment)
        )

    initial_state = make_state(lit(0), lit(1), lit([1]))
    return array_join(
        transform(
            aggregate(tokens, initial_state, update_state, split_segments),
            quote_segment,
        ),
        "",
    )


def _quote_numbers(payload: Column) -> Column:
    """Quote numbers to preserve their formatting; otherwise ``19.90`` is read into a string field as ``19.9``."""
    quoted = regexp_replace(payload, _PREFIX_AND_NUMBER, '$1"$2"')
    return when(payload.rlike(_REFORMATTED_NUMBER), quoted).otherwise(payload)


def _payload_checksum(payload: Column) -> Column:
    return xxhash64(payload).cast("string")
