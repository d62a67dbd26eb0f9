"""Parse and audit landed CSV files, given as a DataFrame of lines. Each line is parsed using its own file's header.

A line is identified by ``file_name`` and ``byte_offset``, and a file's first line is its header. Headers are joined
to the lines instead of grouping lines by file, so even a single very large file is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    row_number,
    sha2,
    signum,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from salesmill.functions.csv_fields import (
    parse_field_values,
    is_malformed,
    unquote,
    split_raw_fields,
)
from salesmill.functions.dates import parse_sale_date
from salesmill.functions.numbers import is_valid_discount, parse_number
from salesmill.functions.payloads import encode_payload
from salesmill.functions.text import is_blank, null_if_missing, strip
from salesmill.plans.barrier import with_column_barrier
from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize
from salesmill.schema import RAW_COLUMNS

# Windows over a file's lines are partitioned into blocks of this many bytes, to bound partition size for large files.
_BLOCK_BYTES = 32 * 2**20
_DIGEST_PARTS = 4
_DIGEST_PART_DIGITS = 15


class Headers:
    """Lookup of the header of each file in ``lines``, used to parse those lines or any subset of them.

    Set ``stripped`` to trim surrounding whitespace from every line first, as the producer does. Set ``are_first``
    when ``lines`` contains only header lines, to skip searching for them.
    """

    def __init__(
        self, lines: DataFrame, stripped: bool = False, are_first: bool = False
    ):
        self._stripped = stripped
        header = col("header")
        header_lines = self._prepared(lines if are_first else _first_lines(lines))
        header_lines = header_lines.selectExpr(
            "file_name", "byte_offset AS header_offset", "line AS header"
        )
        column_names = when(_is_readable(header), parse_field_values(header))
        self._lookup = Lookup(
            header_lines.withColumn("names", column_names), "file_name"
        )

    @property
    def table(self) -> DataFrame:
        """Table of ``file_name``, ``header_offset``, ``header`` and ``names`` (null for blank or malformed headers)."""
        return self._lookup.table

    @property
    def first_lines(self) -> DataFrame:
        """The headers in the input line schema, from which this lookup can be rebuilt."""
        return self.table.selectExpr(
            "file_name", "header_offset AS byte_offset", "header AS line"
        )

    def attach(self, lines: DataFrame) -> DataFrame:
        """Join each line to its file's header."""
        return self._lookup.join(self._prepared(lines))

    def flag_lacking(self, lines: DataFrame) -> DataFrame:
        """Add a ``lacks_header`` flag. Few files lack a valid header, so this needs no shuffle even with many files."""
        joined = self._lookup.where(isnull("names")).join(self._prepared(lines), "left")
        return joined.withColumn("lacks_header", isnotnull("header_offset"))

    def _prepared(self, lines: DataFrame) -> DataFrame:
        return (
            with_column_barrier(lines, "line", strip(col("line")))
            if self._stripped
            else lines
        )


def scan_lines(
    lines: DataFrame, headers: Headers | None = None, data_only: bool = False
) -> DataFrame:
    """Parse data lines into ``file_name``, ``byte_offset`` and the nine raw string columns, matched by header name.

    Missing values and columns absent from the header or a short line are null. Blank lines and
    :func:`unreadable_lines` are dropped. Repeated headers are kept as ordinary rows unless ``data_only`` is set. Pass
    ``headers`` when ``lines`` may not include the first line of each file.
    """
    data = _readable_lines(lines, headers or Headers(lines), data_only).where(
        _is_data()
    )
    split_lines = with_column_barrier(data, "fields", split_raw_fields(col("line")))
    raw_fields = {
        name: get("fields", (array_position("names", name) - 1).cast("int"))
        for name in RAW_COLUMNS
    }
    return (
        split_lines.select(
            "file_name",
            "byte_offset",
            *(field.alias(name) for name, field in raw_fields.items()),
        )
        .withColumns({name: unquote(col(name)) for name in RAW_COLUMNS})
        .withColumns({name: null_if_missing(col(name)) for name in RAW_COLUMNS})
    )


def unreadable_lines(lines: DataFrame, headers: Headers | None = None) -> DataFrame:
    """Return lines to quarantine, with a ``reason``: ``broken_quoting``, or ``no_header`` if the header is invalid."""
    line = col("line")
    reason = when(is_malformed(line), "broken_quoting").when(
        col("lacks_header") & ~is_blank(line), "no_header"
    )
    flagged = (headers or Headers(lines)).flag_lacking(lines)
    return flagged.select(
        "file_name", "byte_offset", line, reason.alias("reason")
    ).dropna(subset=["reason"])


def encode_lines(
    lines: DataFrame, headers: Headers | None = None, data_only: bool = False
) -> DataFrame:
    """Encode each readable line as a JSON ``payload``, keeping its ``file_name`` and ``byte_offset``.

    Lines are stripped first. Values are kept verbatim and keyed by header name, including unknown columns. Header
    lines, including repeats, are also encoded unless ``data_only`` is set.
    """
    readable = _readable_lines(
        lines, headers or Headers(lines, stripped=True), data_only
    )
    parsed = with_column_barrier(readable, "values", parse_field_values(col("line")))
    return parsed.select(
        "file_name",
        "byte_offset",
        encode_payload(col("names"), col("values")).alias("payload"),
    )


def filter_uncommitted_lines(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep lines at or after their file's ``committed_offset``. Files without one are read from the start."""
    with_offsets = Lookup(offsets, "file_name").join(lines, "left")
    return with_offsets.where(
        col("byte_offset") >= coalesce("committed_offset", lit(0))
    ).select(*lines.columns)


def advance_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Advance ``offsets`` past all of ``lines``, using ``next_offset`` if present, otherwise ``byte_offset + 1``.

    Offsets never decrease, and are retained for files that no longer exist.
    """
    next_offset = (
        col("next_offset") if "next_offset" in lines.columns else col("byte_offset") + 1
    )
    return latest_offsets(
        lines.select("file_name", next_offset.alias("committed_offset")), offsets
    )


def latest_offsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two offset tables, keeping the highest ``committed_offset`` for each file."""
    return (
        left.unionByName(right)
        .groupBy("file_name")
        .agg(F.max("committed_offset").alias("committed_offset"))
    )


def landing_backlog(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Report the line count, unread lines, unread bytes and ``status`` of each file in ``lines`` or ``offsets``.

    Unread bytes span from the first unread line to the end of the last, counting its terminator as one byte. The status
    is ``unread``, ``partly_read``, ``done``, or ``gone`` for a file that has an offset but no lines.
    """
    offset_lookup = Lookup(offsets, "file_name")
    is_unread = col("byte_offset") >= coalesce("committed_offset", lit(0))
    end_offset = F.max(col("byte_offset") + coalesce(octet_length("line"), lit(0)) + 1)
    stats = (
        offset_lookup.join(lines, "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_unread).alias("unread_lines"),
            (end_offset - F.min(when(is_unread, col("byte_offset")))).alias(
                "unread_bytes"
            ),
        )
    )
    total = col("line_count")
    lag = col("unread_lines")
    status = (
        when(total == 0, "gone")
        .when(lag == 0, "done")
        .when(lag == total, "unread")
        .otherwise("partly_read")
    )
    files = offset_lookup.table.join(stats, "file_name", "full").fillna(
        0, ["line_count", "unread_lines", "unread_bytes"]
    )
    return files.withColumn("status", status)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing and extra header columns, and its data line counts by line type."""
    headers = Headers(lines)
    line = col("line")
    field_diff = size(split_raw_fields(col("line"))) - coalesce(
        array_size("names"), lit(0)
    )
    line_type = (
        when(is_blank(line), "blank")
        .when(is_malformed(line), "broken")
        .when(line == col("header"), "header")
        .otherwise(
            element_at(
                lit(["short", "good", "long"]), signum(field_diff).cast("int") + 2
            )
        )
    )
    classified = headers.attach(lines).select(
        "file_name", when(_is_data(), line_type).alias("shape")
    )
    counts = (
        classified.groupBy("file_name", "shape")
        .count()
        .groupBy("file_name")
        .agg(
            _count_lines_where(col("shape").isNotNull()).alias("data_lines"),
            *(
                _count_lines_where(col("shape") == kind).alias(f"{kind}_lines")
                for kind in ("blank", "broken", "header", "short", "long", "good")
            ),
        )
    )
    actual = coalesce("names", array().cast("array<string>"))
    expected = lit(list(RAW_COLUMNS))
    schema_diff = headers.table.select(
        "file_name",
        array_join(array_sort(array_except(expected, actual)), ",").alias(
            "missing_columns"
        ),
        array_join(array_sort(array_except(actual, expected)), ",").alias(
            "extra_columns"
        ),
    )
    return schema_diff.join(counts, "file_name")


def file_quality(
    lines: DataFrame, max_bad_share: float = 0.5, headers: Headers | None = None
) -> DataFrame:
    """Count each file's rows with an invalid discount, price or date, and assign a ``verdict``.

    A file is ``held`` if any of the three counts exceeds ``max_bad_share`` of its rows, ``empty`` if it has no rows,
    and ``passed`` otherwise.
    """
    headers = headers or Headers(lines)
    checks = {
        "bad_discounts": is_valid_discount(parse_number(col("discount_percent"))),
        "bad_prices": parse_number(col("unit_price")).isNotNull(),
        "bad_dates": parse_sale_date(col("sale_date")).isNotNull(),
    }
    counts = (
        scan_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            count("*").alias("row_count"),
            *((count("*") - count_if(ok)).alias(name) for name, ok in checks.items()),
        )
    )
    total = col("row_count")
    verdict = (
        when(total == 0, "empty")
        .when(greatest(*checks) > total * max_bad_share, "held")
        .otherwise("passed")
    )
    return (
        headers.table.select("file_name")
        .join(counts, "file_name", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files with the same sequence of lines as an earlier arrival, which is reported as ``original_file``.

    A sum of line hashes rules out nearly all files without shuffling the lines. Only the remaining candidates have
    their lines numbered for comparison by an order-sensitive 240-bit digest. Single-line files are excluded.
    """
    files = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(xxhash64("line").cast("decimal(20,0)")).alias("checksum"),
        F.min("arrived_at").alias("arrived_at"),
    )
    files = materialize(files.where(col("line_count") > 1))
    duplicate_checksums = (
        files.groupBy("line_count", "checksum").count().where(col("count") > 1)
    )
    candidates = Lookup(
        Lookup(duplicate_checksums, "line_count", "checksum").join(files, "left_semi"),
        "file_name",
    )

    digests = materialize(
        candidates.join(sequence_digests(candidates.join(lines, "left_semi")))
    )
    return find_duplicate_files(digests, "arrived_at").select(
        "file_name", "original_file", "line_count"
    )


def find_duplicate_files(files: DataFrame, *order: str) -> DataFrame:
    """Return duplicate files by ``digest``, each with its ``original_file``: the first by ``order``, then by name."""
    originals = files.groupBy("digest").agg(
        min_by("file_name", struct(*order, "file_name")).alias("original_file")
    )
    return (
        Lookup(originals, "digest")
        .join(files)
        .where(col("file_name") != col("original_file"))
    )


def sequence_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``digest`` per multi-line file by summing slices of each numbered line's SHA-256."""
    bucketed = lines.withColumn("block", floor(col("byte_offset") / _BLOCK_BYTES))
    block_keys = ["file_name", "block"]
    preceding_lines = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("count")
    starts = (
        bucketed.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_lines.alias("start"))
    )
    line_number = col("start") + row_number().over(
        Window.partitionBy(*block_keys).orderBy("byte_offset")
    )
    hashed = bucketed.join(starts, block_keys).withColumn(
        "hash", sha2(concat_ws(":", line_number, "line"), 256)
    )
    parts = [
        conv(
            substring("hash", 1 + part * _DIGEST_PART_DIGITS, _DIGEST_PART_DIGITS),
            16,
            10,
        ).cast("decimal(20,0)")
        for part in range(_DIGEST_PARTS)
    ]
    digest = when(count("*") > 1, concat_ws(":", *map(F.sum, parts)))
    return hashed.groupBy("file_name").agg(digest.alias("digest")).dropna()


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's line at its lowest offset, which is nearly always 0. Only offsets are aggregated, not text."""
    min_offsets = lines.groupBy("file_name").agg(
        F.min("byte_offset").alias("byte_offset")
    )
    nonzero_starts = Lookup(
        min_offsets.where(col("byte_offset") != 0), "file_name", "byte_offset"
    )
    at_zero = lines.where(col("byte_offset") == 0)
    first_lines = (
        at_zero.unionByName(nonzero_starts.join(lines))
        if nonzero_starts.size
        else at_zero
    )
    return first_lines.dropDuplicates(["file_name", "byte_offset", "line"])


def _readable_lines(lines: DataFrame, headers: Headers, data_only: bool) -> DataFrame:
    readable = headers.attach(lines).where(
        isnotnull("names") & _is_readable(col("line"))
    )
    return readable.where(col("line") != col("header")) if data_only else readable


def _is_readable(line: Column) -> Column:
    return ~is_blank(line) & ~is_malformed(line)


def _is_data() -> Column:
    return col("byte_offset") > col("header_offset")


def _count_lines_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
