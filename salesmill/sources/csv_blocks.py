"""Find CSV record boundaries, both within a task's block of lines and across the blocks of a file.

A record with an unclosed quoted field can only end at the next *closing* line: the first that doesn't itself end inside
quotes. The lines form one record if the closing line is well formed and the total field count matches the header.
"""

from codecs import BOM_UTF8

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    get,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

# The grammar of ``functions.csv_fields``, in Arrow's regex syntax.
_OPEN_QUOTED_FIELD = r'"(?:[^"]|"")*'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|[^",][^,]*|)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*$"
_OPEN_LINE = rf"^(?:{_FIELD},)*{_OPEN_QUOTED_FIELD}$"

_SCAN_RESULT_SCHEMA = (
    "struct<has_broken boolean, open array<struct<start bigint, lacks bigint>>>"
)
BLOCK_SUMMARY_SCHEMA = f"start bigint, end bigint, commas bigint, closed_at bigint, outside {_SCAN_RESULT_SCHEMA}, inside {_SCAN_RESULT_SCHEMA}"


class CsvBlock:
    """A block of complete lines starting at byte ``offset`` in a file whose header has ``num_fields`` fields."""

    def __init__(self, data: bytes, offset: int, num_fields: int):
        byte_values = np.frombuffer(data, np.uint8)
        is_line_end = byte_values == ord("\n")
        if b"\r" in data:
            is_line_end |= (byte_values == ord("\r")) & ~np.append(
                is_line_end[1:], False
            )
        self._data = data
        self._offset = offset
        self._bounds = np.append(0, np.flatnonzero(is_line_end) + 1)
        lines = self._texts(self._bounds)

        quoted_indices = np.flatnonzero(
            np.logical_or.reduceat(byte_values == ord('"'), self._bounds[:-1])
        )
        self._broken = quoted_indices[~_matches(lines.take(quoted_indices), _LINE)]
        self._openers = self._broken[_matches(lines.take(self._broken), _OPEN_LINE)]
        ends_in_quotes = _matches(
            _wrap_lines(b'"', lines.take(quoted_indices)), _OPEN_LINE
        )
        closers = np.append(quoted_indices[~ends_in_quotes], len(lines))
        self._first_closer, self._closers = (
            closers[0],
            closers[np.searchsorted(closers, self._openers, "right")],
        )

        # Count the delimiters each line adds to an open record. Malformed closing lines get too many for any record.
        comma_counts = np.zeros(len(lines) + 1, np.int64)
        comma_counts[quoted_indices[ends_in_quotes]] = _commas(
            _wrap_lines(b'"', lines.take(quoted_indices[ends_in_quotes]), b'"')
        )
        closing_indices = np.setdiff1d(
            np.append(self._closers, self._first_closer), len(lines)
        )
        closing_lines = _wrap_lines(b'"', lines.take(closing_indices))
        comma_counts[closing_indices] = np.where(
            _matches(closing_lines, _LINE), _commas(closing_lines), num_fields
        )
        self._commas = np.cumsum(comma_counts)
        opener_commas = _commas(_wrap_lines(b"", lines.take(self._openers), b'"'))
        self._lacks = (
            num_fields
            - 1
            - opener_commas
            - (self._commas[self._closers] - self._commas[self._openers])
        )

    def records(self) -> tuple[np.ndarray, pa.Array]:
        """Return the records' boundary offsets and text. Assumes that no record crosses a block boundary."""
        bounds = self._bounds[self._record_starts(0)]
        texts = self._texts(bounds)
        try:
            return self._offset + bounds, texts.cast(pa.string())
        except pa.ArrowInvalid:
            return self._offset + bounds, pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def summary(self) -> dict:
        """Return the metadata needed to resolve records that span blocks; see :func:`record_ranges`."""
        closed_at = self._bounds[self._first_closer + 1 :]
        return {
            "start": self._offset,
            "end": self._offset + len(self._data),
            "commas": self._commas[self._first_closer],
            "closed_at": self._offset + closed_at[0] if len(closed_at) else None,
            "outside": self._reading(0),
            "inside": self._reading(self._first_closer + 1),
        }

    def _reading(self, first_line: int) -> dict:
        is_start = self._record_starts(first_line)
        is_open = (
            is_start[self._openers]
            & (self._closers == len(is_start) - 1)
            & (self._lacks >= 0)
        )
        open_records = zip(
            self._offset + self._bounds[self._openers[is_open]], self._lacks[is_open]
        )
        return {
            "has_broken": (is_start[self._broken] & is_start[self._broken + 1]).any(),
            "open": list(open_records),
        }

    def _record_starts(self, first_line: int) -> np.ndarray:
        is_start = np.arange(len(self._bounds)) >= first_line
        is_complete = (self._lacks == 0) & (self._closers < len(is_start) - 1)
        for opener, closer in zip(
            self._openers[is_complete].tolist(), self._closers[is_complete].tolist()
        ):
            if is_start[opener]:
                is_start[opener + 1 : closer + 1] = False
        return is_start

    def _texts(self, bounds: np.ndarray) -> pa.Array:
        if not self._offset and self._data.startswith(BOM_UTF8):
            bounds = bounds.clip(len(BOM_UTF8))
        raw_texts = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self._data)
        )
        return pc.ascii_rtrim(raw_texts, "\r\n").cast(pa.large_binary())


def record_ranges(summaries: DataFrame) -> DataFrame:
    """Align each block's ``start`` and ``end`` to record boundaries, using prefix scans over its file's summaries.

    A summary gives the offset where a record continued from an earlier block would end (``closed_at``) and the
    delimiter count up to there (``commas``). For each initial state, ``outside`` or ``inside`` a record, it lists the
    unterminated records (``open``) and how many delimiters each still needs (``lacks``). A backward scan determines
    which of those are completed. A forward scan then determines each block's initial state, since every block either
    sets, preserves or toggles that state.

    When ``is_final`` is false, a file's ranges end before any record that appended lines could still complete.
    """
    file_window = Window.partitionBy("file_name")
    preceding, following = (
        file_window.orderBy(sort_order("start")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for sort_order in (asc, desc)
    )
    running_commas = col("passed")
    closed_at = col("closed_at")
    close = col("close")
    blocks = summaries.withColumn(
        "passed", F.sum("commas").over(file_window.orderBy("start"))
    )
    next_close = last(
        when(closed_at.isNotNull(), struct(running_commas, closed_at)), ignorenulls=True
    ).over(following)
    blocks = blocks.withColumns(
        {"close": next_close, "in_all": F.max(running_commas).over(following)}
    )
    commas_ahead = coalesce(close["passed"], "in_all", running_commas) - running_commas

    def find_spanning_record_start(initial_state: str) -> Column:
        def spans_blocks(line: Column) -> Column:
            return when(
                close.isNull(), ~col("is_final") & (line.lacks >= commas_ahead)
            ).otherwise(line.lacks == commas_ahead)

        return get(F.filter(col(initial_state)["open"], spans_blocks), 0)["start"]

    blocks = blocks.withColumns(
        {
            "from_outside": find_spanning_record_start("outside"),
            "from_inside": find_spanning_record_start("inside"),
        }
    )
    open_if_outside = isnotnull("from_outside")
    open_if_inside = isnotnull("from_inside") | closed_at.isNull()
    blocks = blocks.withColumn(
        "flips", count_if(open_if_outside & ~open_if_inside).over(preceding)
    )
    last_reset = last(
        when(
            open_if_outside == open_if_inside,
            open_if_outside.cast("int") + col("flips"),
        ),
        ignorenulls=True,
    )
    blocks = blocks.withColumn(
        "is_inside",
        (coalesce(last_reset.over(preceding), lit(0)) + col("flips")) % 2 == 1,
    )

    def select_by_state(outside_col: str, inside_col: str) -> Column:
        return when(col("is_inside"), col(inside_col)).otherwise(col(outside_col))

    spanning_start = select_by_state("from_outside", "from_inside")
    range_columns = {
        "start": select_by_state("start", "closed_at"),
        "end": when(spanning_start.isNull(), col("end")).otherwise(
            coalesce(close["closed_at"], spanning_start)
        ),
        "has_broken": select_by_state("outside.has_broken", "inside.has_broken"),
    }
    ranges = blocks.withColumns(range_columns).where(col("start") < col("end"))
    return ranges.select(*summaries.columns, "has_broken").drop(
        "commas", "closed_at", "outside", "inside"
    )


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _wrap_lines(prefix: bytes, lines: pa.Array, suffix: bytes = b"") -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(text, lines.type) for text in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(prefix, lines, suffix, separator)


def _commas(lines: pa.Array) -> np.ndarray:
    """Count the field delimiters in each line. The lines must be well formed."""
    return (
        pc.count_substring_regex(_wrap_lines(b"", lines, b","), f"{_FIELD},").to_numpy()
        - 1
    )
