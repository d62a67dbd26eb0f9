"""Vectorized CRC-32 over many spans of a single buffer.

A CRC is linear in the bits of its message. A byte's contribution depends only on its value and its distance from the
span's end, so a span's CRC is the XOR of one lookup table entry per byte and a length-dependent constant.
"""

import numpy as np

from salesmill.llm.arrays import positions_within_ranges

# The reflected CRC-32 generator polynomial, and the initial register value, which is also the final XOR mask.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_REGISTER_BYTES = 4


class SpanCrc:
    """CRC-32 lookup tables for spans of up to ``block_bytes``. Longer spans are processed one block at a time."""

    def __init__(self, block_bytes: int = 256):
        if block_bytes < _REGISTER_BYTES:
            raise ValueError(f"a block needs at least {_REGISTER_BYTES} bytes")
        byte_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte_table = (byte_table >> 1) ^ (byte_table & 1) * _POLYNOMIAL

        def build_shift_table(registers: np.ndarray, n_zero_bytes: int) -> np.ndarray:
            rows = [registers]
            for _ in range(n_zero_bytes):
                rows.append((rows[-1] >> 8) ^ byte_table[rows[-1] & 255])
            return np.array(rows)

        self._block_bytes = block_bytes
        self._by_distance = build_shift_table(byte_table, block_bytes - 1)
        self._by_length = build_shift_table(_ALL_ONES, block_bytes)

    def of_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the unsigned CRC-32 of ``data[start:end]`` for each span. Spans may overlap but must not be empty."""
        block_size = self._block_bytes
        n_full_blocks = (ends - starts - 1) // block_size
        head_ends = ends - n_full_blocks * block_size
        registers = (
            self._contributions(data, starts, head_ends)
            ^ self._by_length[head_ends - starts]
        )

        active_spans = np.flatnonzero(n_full_blocks)
        counts = n_full_blocks[active_spans]
        block_starts = np.repeat(
            head_ends[active_spans], counts
        ) + block_size * positions_within_ranges(counts)
        block_crcs = self._contributions(data, block_starts, block_starts + block_size)
        end_idx = np.cumsum(counts)
        block_idx = end_idx - counts
        while len(active_spans):
            registers[active_spans] = (
                self._after_a_block(registers[active_spans]) ^ block_crcs[block_idx]
            )
            has_next = block_idx + 1 < end_idx
            active_spans = active_spans[has_next]
            block_idx = block_idx[has_next] + 1
            end_idx = end_idx[has_next]
        return registers ^ _ALL_ONES

    def _contributions(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        lengths = ends - starts
        distances = positions_within_ranges(lengths)
        values = data.take(np.repeat(ends - 1, lengths) - distances)
        return np.bitwise_xor.reduceat(
            self._by_distance.take(distances << 8 | values),
            np.cumsum(lengths) - lengths,
        )

    def _after_a_block(self, registers: np.ndarray) -> np.ndarray:
        """Advance each register by one block, treating its four bytes as XORed into the block's first four."""
        parts = [
            self._by_distance[-1 - i, registers >> 8 * i & 255]
            for i in range(_REGISTER_BYTES)
        ]
        return np.bitwise_xor.reduce(parts)
