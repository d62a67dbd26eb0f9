"""Durable buffer for messages that have been received but not yet flushed, stored as files to survive restarts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmill.schema import MESSAGES
from salesmill.sources.files import Folder, OwnedFolder
from salesmill.sources.store import SalesStore
from salesmill.sources.tables import read_folders, read_parquet_or_empty

_READY_MARKER = "_READY"
_END = "end"


class _MessageRange(NamedTuple):
    """A batch's messages with indexes in ``[first, end)``, stored in a file that starts at index ``base``."""

    key: str
    file: Folder
    base: int
    first: int
    end: int


def position(key: str, index: int | None = None) -> str:
    """Format the position before a batch's message at ``index``, or after its last. Positions sort in stream order."""
    return f"{key}-{_END}" if index is None else f"{key}-{index:015d}"


def get_committed_position(store: SalesStore, key: str) -> str:
    """Return the last position committed by this batch's stream, or an empty string before the first flush."""
    last_load = store.last_load(key.rpartition("-")[0])
    return last_load.name if last_load else ""


class MessageBuffer:
    """Buffers pending messages in one folder per micro-batch, with at most ``max_records_per_file`` in each file.

    A flush takes the oldest messages, and its load is named after its end position (see :func:`position`). The
    store's load history therefore determines what is pending, with no separate state that a crash could leave stale.
    """

    def __init__(self, folder: Folder, store: SalesStore, max_records_per_file: int):
        self._folder = folder
        self._store = store
        self._file_messages = max_records_per_file
        self._known: list[_MessageRange] | None = None
        self._own: dict[str, OwnedFolder] = {}

    def __len__(self) -> int:
        return sum(span.end - span.first for span in self._waiting())

    def add(self, messages: DataFrame, key: str) -> None:
        """Buffer a micro-batch under the given batch key."""
        pending = self._waiting()
        batch_dir = self._own[key] = OwnedFolder(self._folder, key)
        writer = messages.select(*MESSAGES.names).write.option(
            "maxRecordsPerFile", self._file_messages
        )
        writer.parquet((batch_dir / "messages").path)
        added = _rows_in(batch_dir, key)
        batch_dir.mark(_READY_MARKER)
        self._keep(pending + added)

    def flush(self, limit: int, store: Callable[[DataFrame, str, str], None]) -> None:
        """Pass up to ``limit`` of the oldest messages to ``store``, along with their start and end positions."""
        to_flush, remaining = [], []
        for span in self._waiting():
            split_index = min(span.first + limit, span.end)
            limit -= split_index - span.first
            to_flush += [span._replace(end=split_index)] * (span.first < split_index)
            remaining += [span._replace(first=split_index)] * (split_index < span.end)

        oldest, newest = to_flush[0], to_flush[-1]
        file_name = col("_metadata.file_name")
        row_index = col("_metadata.row_index")
        is_committed = (file_name == oldest.file.name) & (
            row_index < oldest.first - oldest.base
        )
        is_deferred = (file_name == newest.file.name) & (
            row_index >= newest.end - newest.base
        )
        messages = read_folders(
            self._folder.spark, [span.file for span in to_flush], MESSAGES
        )
        end_position = position(
            newest.key,
            newest.end if remaining and remaining[0].key == newest.key else None,
        )
        # Invalidate the cache: if the flush fails, only the store knows whether it was committed.
        self._known = None
        store(
            messages.where(~is_committed & ~is_deferred),
            position(oldest.key, oldest.first),
            end_position,
        )
        self._keep(remaining)

    def _waiting(self) -> list[_MessageRange]:
        """Return the pending message ranges, including those left by previous runs."""
        if self._known is not None:
            return self._known
        pending = []
        for batch_dir in self._folder.subfolders():
            key = batch_dir.name.rpartition("-")[0]
            committed_position = get_committed_position(self._store, key)
            if committed_position < position(key) and batch_dir.is_marked(
                _READY_MARKER
            ):
                num_committed = (
                    int(committed_position.rpartition("-")[2])
                    if committed_position.startswith(key)
                    else 0
                )
                uncommitted = (
                    span
                    for span in _rows_in(batch_dir, key)
                    if span.end > num_committed
                )
                pending += [
                    span._replace(first=max(span.first, num_committed))
                    for span in uncommitted
                ]
        self._keep(pending)
        return pending

    def _keep(self, pending: list[_MessageRange]) -> None:
        self._known = pending
        for key in self._own.keys() - {span.key for span in pending}:
            self._own.pop(key).remove()


def _rows_in(batch_dir: Folder, key: str) -> list[_MessageRange]:
    """Return one message range per file in a batch, indexed in file name order. Only Parquet footers are read."""
    row_counts = (
        read_parquet_or_empty(batch_dir / "messages", MESSAGES)
        .groupBy("_metadata.file_name")
        .count()
    )
    ranges, offset = [], 0
    for file_name, row_count in sorted(row_counts.collect()):
        ranges.append(
            _MessageRange(
                key,
                batch_dir / "messages" / file_name,
                offset,
                offset,
                offset + row_count,
            )
        )
        offset += row_count
    return ranges
