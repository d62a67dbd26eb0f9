"""Labelled text spans. Offsets are in code points and end-exclusive."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_TYPE = "array<struct<kind string, start int, end int, base boolean>>"


class Span(NamedTuple):
    """A labelled span. ``base`` is true for rule-based matches and false for model predictions."""

    kind: str
    start: int
    end: int
    base: bool = True


#: Maps a batch of UTF-8 texts to the spans found in each.
SpanFinder = Callable[[Sequence[bytes]], Sequence[Sequence[Span]]]


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
