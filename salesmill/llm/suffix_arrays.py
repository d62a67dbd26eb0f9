"""Suffix array and longest-previous-factor (LPF) computation for the text within a single task."""

import numpy as np

from salesmill.llm.words import run_starts

_FIELD_BITS = 21
#: Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = (1 << _FIELD_BITS) - 256


class SuffixArray:
    """The suffixes of ``data`` at the ascending ``starts``, sorted by prefix doubling (Manber and Myers, 1993).

    The bytes at ``separators``, which must include the last byte, act as unique sentinels that no match can cross.
    ``order`` holds indices into ``starts`` in suffix order, and ``common`` is the longest common prefix (LCP) array:
    the number of leading bytes each suffix shares with its predecessor.
    """

    def __init__(self, data: np.ndarray, separators: np.ndarray, starts: np.ndarray):
        if len(data) > MAX_BYTES:
            raise ValueError(f"one suffix array holds {MAX_BYTES} bytes at most")
        symbols = data.astype(np.int32)
        symbols[separators] = 256 + np.arange(len(separators))
        levels, is_sorted = [symbols], False
        while not is_sorted:
            ranks, is_sorted = _double_prefix_ranks(levels[-1], 1 << len(levels) - 1)
            levels.append(ranks)

        self.order = np.argsort(levels.pop()[starts])
        prev_pos = starts[self.order[:-1]]
        curr_pos = starts[self.order[1:]]
        for level, ranks in reversed(list(enumerate(levels))):
            step = (ranks.take(prev_pos) == ranks.take(curr_pos)) << level
            prev_pos += step
            curr_pos += step
        self.common = np.append(0, curr_pos - starts[self.order[1:]])

    def previous_factors(self, min_length: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each start, return the length of its longest match with an earlier start, and that start's index.

        The best match is the nearest earlier start on either side in suffix order (Crochemore and Ilie, 2008).
        Matches shorter than ``min_length`` bytes are pruned and reported with length 0 and index -1.
        """
        left_length, left_source = _previous_smaller(
            self.order, self.common, min_length
        )
        reverse_scan = _previous_smaller(
            self.order[::-1], np.append(0, self.common[:0:-1]), min_length
        )
        right_length, right_source = (values[::-1] for values in reverse_scan)
        lengths, sources = np.empty((2, len(self.order)), np.int64)
        lengths[self.order] = np.maximum(left_length, right_length)
        sources[self.order] = np.where(
            left_length >= right_length, left_source, right_source
        )
        return lengths, sources


def _double_prefix_ranks(ranks: np.ndarray, length: int) -> tuple[np.ndarray, bool]:
    """Given the ranks of ``length``-byte prefixes, return ranks for twice that length and whether all are unique."""
    keys = ranks.astype(np.int64) << _FIELD_BITS
    keys[:-length] |= ranks[length:]
    keys <<= _FIELD_BITS
    keys |= np.arange(len(keys))
    keys.sort()
    sorted_ranks = np.cumsum(run_starts(keys >> _FIELD_BITS), dtype=np.int32)
    new_ranks = np.empty_like(ranks)
    new_ranks[keys & (1 << _FIELD_BITS) - 1] = sorted_ranks
    return new_ranks, sorted_ranks[-1] == len(keys)


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's LCP with its previous smaller value, and that value, using vectorized pointer jumping."""
    nearest = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (match_lengths[active] >= min_length)
            & (positions[nearest[active]] > positions[active])
        ]
        skipped = nearest[active]
        match_lengths[active], nearest[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            nearest[skipped],
        )
    is_match = match_lengths >= min_length
    return match_lengths * is_match, np.where(is_match, positions[nearest], -1)
