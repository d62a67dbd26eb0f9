"""Remove passages that occur in an earlier document, found by iteratively doubling the length of repeated windows."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from salesmill.llm.batches import iter_chunks, make_text_udf, encode_utf8
from salesmill.llm.findings import KeyedResults
from salesmill.llm.words import TokenizedTexts, coverage_mask, run_starts, mix64
from salesmill.plans.names import private_name
from salesmill.plans.session import shuffle_partitions

_PACKED_ENTRIES_SCHEMA = (
    "bucket bigint, settled boolean, digests binary, doc_ids binary"
)
_REPEATS_SCHEMA = "doc_id bigint, digests binary"
_TRIMMED_SCHEMA = "n_words bigint, n_removed bigint, text string"
_ENTRY_BATCH_SIZE = 1 << 19
_BYTES_PER_WORD = 5
_DIGEST_BYTES = 8


def level_lengths(min_words: int, min_window_words: int) -> list[int]:
    """Return the window length for each level. Each is double the previous, minus one word if the halves overlap."""
    half = math.ceil(min_words / 2)
    return (
        [*level_lengths(half, min_window_words), min_words]
        if min_window_words <= half < min_words
        else [min_words]
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, min_window_words: int = 7
) -> DataFrame:
    """Remove from ``text`` every passage of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``. Words are split on ASCII whitespace and compared without normalization, always
    against the original input. Repeats within a document or between rows with the same id are kept, null text stays
    null, and rows with a null id are left intact and excluded from matching. Long text is never truncated, and empty
    input returns no rows.

    The search starts with windows of at least ``min_window_words`` words. Only those that also occur in another
    document advance to the next level, which doubles the length. It stops at ``min_words`` or when no candidates
    remain. At the shorter levels, a passage is represented by its minimizer, the window with the smallest digest.
    Equal passages have the same minimizer, so no match is missed, and adjacent passages usually share one, so only a
    fraction of the windows is shuffled.

    Both shuffles use packed digests in buckets of bounded size. A task sends at most two documents per digest to that
    digest's bucket and resolves the rest map-side, so even a passage shared by a third of the corpus causes no skew.
    """
    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")
    repeats_col = private_name("repeats")
    candidate_docs = texts.withColumn(repeats_col, lit(None).cast("binary"))
    estimated_windows = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    previous = None
    for length in level_lengths(min_words, min_window_words):
        windows_per_passage = min_words - length + 1
        buckets = max(
            shuffle_partitions(docs.sparkSession),
            math.ceil(
                estimated_windows * 2 / (windows_per_passage + 1) / _ENTRY_BATCH_SIZE
            ),
        )
        emit_candidates = partial(
            _emit_candidate_windows,
            previous=previous,
            length=length,
            min_words=min_words,
            buckets=buckets,
        )
        candidates_by_bucket = (
            candidate_docs.select(encode_utf8("text"), "doc_id", repeats_col)
            .mapInArrow(emit_candidates, _PACKED_ENTRIES_SCHEMA)
            .groupBy("bucket")
        )
        repeats_by_bucket = candidates_by_bucket.applyInArrow(
            _make_repeat_resolver(buckets, later_only=length == min_words),
            _PACKED_ENTRIES_SCHEMA,
        ).groupBy("bucket")
        repeats_by_doc = repeats_by_bucket.applyInArrow(
            _group_by_document, _REPEATS_SCHEMA
        ).toDF("doc_id", repeats_col)
        matches = KeyedResults(
            repeats_by_doc.withColumn(
                "doc_id", col("doc_id").cast(texts.schema["doc_id"].dataType)
            )
        )
        if not matches.size or length == min_words:
            break
        candidate_docs = matches.matched(texts)
        previous = length
        estimated_windows = min(
            estimated_windows, matches.size / _DIGEST_BYTES * windows_per_passage
        )

    trimmed_col = private_name("trimmed")
    trim_udf = make_text_udf(partial(_trim_repeats, length=min_words), _TRIMMED_SCHEMA)
    result = matches.attach(docs).withColumn(trimmed_col, trim_udf("text", repeats_col))
    counts = {name: col(trimmed_col)[name] for name in ("n_words", "n_removed")}
    return result.withColumns(
        {"text": coalesce(col(trimmed_col)["text"], "text"), **counts}
    ).drop(repeats_col, trimmed_col)


def _compute_minimizers(
    words: TokenizedTexts, length: int, min_words: int
) -> np.ndarray:
    """Return the minimum digest of the ``length``-word windows within each passage of ``min_words`` words."""
    digests = words.windows(length)
    n_passages = max(len(digests) - (min_words - length), 0)
    minimizers = digests[:n_passages].copy()
    for offset in range(1, min_words - length + 1):
        np.minimum(minimizers, digests[offset : offset + n_passages], out=minimizers)
    return minimizers


def _is_known_digest(digests: np.ndarray, packed: bytes) -> np.ndarray:
    known = np.sort(np.frombuffer(packed, np.uint64))
    return known.take(np.searchsorted(known, digests), mode="clip") == digests


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    previous: int | None,
    length: int,
    min_words: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield packed minimizers for the passages that are still candidates after the ``previous`` level."""
    pending, n_pending = [], 0
    for batch in batches:
        for texts, doc_ids, repeats in iter_chunks(*batch.columns):
            words = TokenizedTexts(texts)
            digests = _compute_minimizers(words, length, min_words)
            previous_digests = (
                _compute_minimizers(words, previous, min_words) if previous else None
            )
            is_candidate = np.zeros(len(digests), bool)
            for (start, end), packed in zip(words.ranges(), repeats):
                passages = slice(start, max(start, end - min_words + 1))
                is_candidate[passages] = (
                    _is_known_digest(previous_digests[passages], packed)
                    if previous
                    else True
                )
            passage_doc_ids = np.repeat(
                np.array(doc_ids, np.int64), np.diff(words.bounds)
            )[: len(digests)]
            # Bucket by a second hash at the last level, so a false match requires both hashes to collide.
            bucket_hashes = (
                words.windows(length, seed=1) if length == min_words else mix64(digests)
            )
            selected = np.flatnonzero(is_candidate)
            selected = selected[
                run_starts(digests[selected]) | run_starts(passage_doc_ids[selected])
            ]
            pending.append(
                (digests[selected], passage_doc_ids[selected], bucket_hashes[selected])
            )
            n_pending += len(selected)
            if n_pending >= _ENTRY_BATCH_SIZE:
                yield _build_shuffle_batch(*map(np.concatenate, zip(*pending)), buckets)
                pending, n_pending = [], 0
    if n_pending:
        yield _build_shuffle_batch(*map(np.concatenate, zip(*pending)), buckets)


def _rank_digest_owners(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the sorted distinct (digest, doc id) pairs, and each id's zero-based rank within its digest."""
    order = np.lexsort((doc_ids, digests))
    order = order[run_starts(digests[order]) | run_starts(doc_ids[order])]
    positions = np.arange(len(order))
    return order, positions - np.maximum.accumulate(
        np.where(run_starts(digests[order]), positions, 0)
    )


def _build_shuffle_batch(
    digests: np.ndarray, doc_ids: np.ndarray, bucket_hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    indices, ranks = _rank_digest_owners(digests, doc_ids)
    # Restore document order so that the ids compress well.
    order = np.argsort(indices)
    indices = indices[order]
    is_repeat = ranks[order] >= 2
    return _pack_entries(
        digests[indices], doc_ids[indices], bucket_hashes[indices], is_repeat, buckets
    )


def _pack_entries(
    digests: np.ndarray,
    doc_ids: np.ndarray,
    bucket_hashes: np.ndarray,
    is_repeat: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Pack entries into buckets: known repeats by document id, and all others by ``bucket_hashes``."""
    bucket = np.where(
        is_repeat, mix64(doc_ids.view(np.uint64)), bucket_hashes
    ) % np.uint64(buckets)
    group_keys = 2 * bucket.astype(np.int64) + is_repeat
    order = np.argsort(group_keys, kind="stable")
    starts = np.flatnonzero(run_starts(group_keys[order]))
    distinct_keys = group_keys[order[starts]]
    columns = [
        distinct_keys // 2,
        distinct_keys % 2 == 1,
        _pack_runs(digests[order], starts),
        _pack_runs(doc_ids[order], starts),
    ]
    return pa.record_batch(columns, ["bucket", "settled", "digests", "doc_ids"])


def _unpack_entries(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    digests, doc_ids = (parcels[name].to_pylist() for name in ("digests", "doc_ids"))
    is_repeat = np.repeat(
        parcels["settled"].to_numpy(),
        [len(packed) // _DIGEST_BYTES for packed in digests],
    )
    return (
        np.frombuffer(b"".join(digests), np.uint64),
        np.frombuffer(b"".join(doc_ids), np.int64),
        is_repeat,
    )


def _make_repeat_resolver(
    buckets: int, later_only: bool
) -> Callable[[pa.Table], pa.Table]:
    """Build a bucket filter for entries sharing a digest with another id (a smaller id, if ``later_only`` is set)."""

    def resolve(parcels: pa.Table) -> pa.Table:
        digests, doc_ids, is_repeat = _unpack_entries(parcels)
        indices, ranks = _rank_digest_owners(digests, doc_ids)
        is_repeat[indices[ranks > 0]] = True
        if not later_only:
            is_repeat[indices[np.flatnonzero(ranks == 1) - 1]] = True
        digests = digests[is_repeat]
        doc_ids = doc_ids[is_repeat]
        return pa.Table.from_batches(
            [
                _pack_entries(
                    digests, doc_ids, digests, np.ones(len(digests), bool), buckets
                )
            ]
        )

    return resolve


def _group_by_document(parcels: pa.Table) -> pa.Table:
    digests, doc_ids, _ = _unpack_entries(parcels)
    order = np.argsort(doc_ids)
    starts = np.flatnonzero(run_starts(doc_ids[order]))
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "digests": _pack_runs(digests[order], starts),
        }
    )


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the 64-bit ``values`` at ``starts`` and pack each run into one binary value."""
    offsets = (np.append(starts, len(values)) * _DIGEST_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _trim_repeats(
    texts: Sequence[bytes], repeats: Sequence[bytes | None], length: int
) -> list[tuple]:
    words = TokenizedTexts(texts)
    results = []
    for text_idx, ((start, end), packed) in enumerate(zip(words.ranges(), repeats)):
        match_starts = (
            np.flatnonzero(_is_known_digest(words.windows(length, start, end), packed))
            if packed
            else ()
        )
        if len(match_starts):
            is_removed = coverage_mask(end - start, match_starts, match_starts + length)
            results.append(
                (
                    end - start,
                    int(is_removed.sum()),
                    words.without(text_idx, is_removed).decode(errors="replace"),
                )
            )
        else:
            results.append((end - start, 0, None))
    return results
