"""Conversions between NumPy and Arrow, and vectorized operations over array ranges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def positions_within_ranges(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its range, for consecutive ranges of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def dictionary_encode(
    values: np.ndarray | pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of binary ``values``. Inverse of :func:`pack_binary`."""
    values = values.cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into non-empty tables of about ``target_bytes`` each, preserving row order."""
    buffered_batches, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered_batches.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
