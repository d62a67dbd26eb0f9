"""Exact pairwise intersection sizes for two bounded lists of sets, and a spanning forest of the resulting edges."""

from collections.abc import Sequence

import numpy as np

from salesmill.llm.arrays import dictionary_encode, positions_within_ranges

_PAIRS_PER_PRODUCT = 512
_COLUMN_BATCH_SIZE = 2048


def count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between the left sets (rows) and the right sets (columns).

    Members shared by many pairs are counted by multiplying 0/1 indicator matrices; the rest use an inverted index.
    """
    codes, distinct_members = dictionary_encode(np.concatenate([*left, *right]))
    rows, columns = (
        np.repeat(np.arange(len(sets)), list(map(len, sets))) for sets in (left, right)
    )
    left_codes = codes[: len(rows)]
    right_codes = codes[len(rows) :]
    left_freqs, right_freqs = (
        np.bincount(side, minlength=len(distinct_members))
        for side in (left_codes, right_codes)
    )
    pair_counts = left_freqs * right_freqs
    is_frequent = pair_counts * _PAIRS_PER_PRODUCT >= len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int64)

    block_ids, block_offsets = np.divmod(
        np.where(is_frequent, np.cumsum(is_frequent) - 1, -1), _COLUMN_BATCH_SIZE
    )
    sides = [
        (len(left), rows, block_ids[left_codes], left_codes),
        (len(right), columns, block_ids[right_codes], right_codes),
    ]
    for block in range(block_ids.max(initial=-1) + 1):
        matrices = []
        for n_sets, set_idx, member_blocks, member_codes in sides:
            matrices.append(np.zeros((n_sets, _COLUMN_BATCH_SIZE), np.float32))
            matrices[-1][
                set_idx[member_blocks == block],
                block_offsets[member_codes[member_blocks == block]],
            ] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)

    is_rare = (pair_counts > 0) & ~is_frequent
    if is_rare.any():
        postings = columns[np.argsort(right_codes)]
        posting_starts = np.cumsum(right_freqs) - right_freqs
        for row, member_codes in zip(
            counts, np.split(left_codes, np.cumsum(list(map(len, left))))
        ):
            member_codes = member_codes[is_rare[member_codes]]
            matching_sets = postings[
                np.repeat(posting_starts[member_codes], right_freqs[member_codes])
                + positions_within_ranges(right_freqs[member_codes])
            ]
            row += np.bincount(matching_sets, minlength=len(right))
    return counts


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest that links each connected component's smallest id to its other ids."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(ids))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(ids))
    return ids[roots[has_parent]], ids[has_parent]
