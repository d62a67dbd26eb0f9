"""Tokenize batches of texts and hash word n-grams without allocating a Python object per word."""

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

WORD = r"[^\x20\x09-\x0D]+"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(pattern.encode(), bytes([byte]))) for byte in range(256)
    )


NOT_BLANK = byte_class(WORD)
NOT_PUNCTUATION = byte_class(r"[0-9A-Za-z\x80-\xff]")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def coverage_mask(n_words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by any ``[start, end)`` range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=n_words + 1)
            - np.bincount(ends, minlength=n_words + 1)
        )[:-1]
        > 0
    )


class TokenizedTexts:
    """A batch of tokenized UTF-8 texts, with words indexed across the batch. ``lower`` lowercases A-Z only."""

    def __init__(
        self, texts: Sequence[bytes], word_bytes: bytes = NOT_BLANK, lower: bool = False
    ):
        self.texts = texts
        joined = b" ".join([b"", *texts, b" " * 8])
        self._data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.digests = self._word_digests()

    def ranges(self) -> list[tuple[int, int]]:
        """Return the ``[start, end)`` word index range of each text."""
        bounds = self.bounds.tolist()
        return list(zip(bounds, bounds[1:]))

    def windows(
        self, length: int, start: int = 0, end: int | None = None, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit digest of each ``length``-word n-gram. Callers must skip those that cross text boundaries."""
        word_digests = self.digests[start:end]
        n_windows = max(len(word_digests) - length + 1, 0)
        multiplier = _GOLDEN_GAMMA + np.uint64(2 * seed)
        digests = np.full(n_windows, length, np.uint64)
        for offset in range(length):
            digests *= multiplier
            digests += word_digests[offset : offset + n_windows]
        return mix64(digests)

    def phrase(self, start: int, end: int) -> bytes:
        """Join the words in ``[start, end)`` with single spaces."""
        spans = zip(self._starts[start:end].tolist(), self._ends[start:end].tolist())
        return b" ".join(
            self._data[byte_start:byte_end] for byte_start, byte_end in spans
        )

    def without(self, text_index: int, removal_mask: np.ndarray) -> bytes:
        """Return the text at ``text_index`` without the words in ``removal_mask`` or their trailing separators."""
        text = self.texts[text_index]
        starts = (
            self._starts[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self._text_starts[text_index]
        )
        transitions = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        slice_offsets = [
            0,
            *np.append(starts, len(text))[transitions].tolist(),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(slice_offsets[::2], slice_offsets[1::2])
        )

    def _word_digests(self) -> np.ndarray:
        """Hash each word in 8-byte blocks. Nearly all words fit in one or two blocks."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        digests = mix64(
            blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_blocks = (lengths[long_words] - 1) // 8
            tail_starts = np.cumsum(n_extra_blocks) - n_extra_blocks
            word_idx = np.repeat(long_words, n_extra_blocks)
            offsets = 8 * (
                np.arange(len(word_idx)) - np.repeat(tail_starts, n_extra_blocks) + 1
            )
            tails = (
                blocks[self._starts[word_idx] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            digests[long_words] += np.add.reduceat(
                mix64(tails + offsets.astype(np.uint64) * _GOLDEN_GAMMA), tail_starts
            )
        return mix64(digests)
