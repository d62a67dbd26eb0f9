"""Deduplicate exact byte substrings across the corpus (Lee et al., 2022) using longest-previous-factor arrays.

A *window* is a substring of ``min_bytes`` bytes. The corpus's suffix array is built in parts: suffixes are partitioned
by their window's *anchor* (minimizer), the minimum hash of the shorter substrings within that window. Equal windows
have equal anchors, so each part can be processed independently. Adjacent windows usually share an anchor and are
shuffled as one *segment*. Hashes are only used for partitioning; matching always compares the actual bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from salesmill.llm.arrays import positions_within_ranges, unpack_binary
from salesmill.llm.batches import iter_chunks, make_text_udf, encode_utf8
from salesmill.llm.findings import KeyedResults
from salesmill.llm.suffix_arrays import SuffixArray
from salesmill.llm.words import run_starts, mix64
from salesmill.plans.lookup import Lookup
from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize, materialize_measured
from salesmill.plans.session import shuffle_partitions

# Documents are keyed by id and text hash, since ids may not be unique. Adding an offset gives a position's sort key.
_PLACE = ["doc_id", "version", "start"]
_SEGMENTS = "doc_id bigint, version bigint, start bigint, offset bigint, windows bigint, anchor bigint, recurs boolean"
_RUNS = "doc_id bigint, version bigint, start bigint, end bigint, bytes binary"
_CUT = "spans array<struct<start bigint, end bigint>>, kept_bytes binary, text string"

_STRETCH_BYTES = 1 << 18
_PART_BYTES = 1 << 18
_SMALL_PARTS_BYTES = 1 << 15
_SEGMENTS_PER_PART = 16
_NARROWING = 20
_FILTER_SIZE = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Remove from each ``text`` the UTF-8 bytes covered by a ``min_bytes`` substring that also occurs earlier.

    Earlier means in a document with a smaller id or at a lower offset in the same one, including overlapping matches.
    If ``keep_first`` is false, the first occurrence is removed too. Matches never span documents and are always
    evaluated against the original input.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges, end-exclusive) and ``kept_bytes``.
    ``text`` is replaced by the kept bytes, dropping any partially removed characters. Null text is treated as empty
    and stays null, long text is never truncated, and empty input returns no rows. Rows with the same id and text are
    treated as one document. Rows with a null id are left intact and excluded from matching.

    A segment with a unique anchor can't contain a duplicate, so its bytes are never sorted. An anchor with more than
    ``part_bytes`` of data is salted into parts of that size. Each part is deduplicated locally and emits only its
    first occurrences, which are searched again with longer anchors until no part is oversized. This handles skew:
    a passage shared by a third of all documents doesn't overload any task, and no match is missed.
    """
    if not 0 < 2 * min_bytes * _SEGMENTS_PER_PART <= part_bytes <= 2 * _PART_BYTES:
        raise ValueError(
            f"part_bytes must be from {2 * _SEGMENTS_PER_PART} times min_bytes to {2 * _PART_BYTES}"
        )
    chunks = _split_overlapping_chunks(docs, min_bytes)
    choices = min_bytes - min_bytes // 4
    duplicate_runs = []
    while True:
        segments = _find_candidate_segments(
            chunks, min_bytes, choices, part_bytes, seed=len(duplicate_runs)
        )
        find_runs = partial(
            _find_repeated_runs, min_bytes=min_bytes, keep_first=keep_first
        )
        runs, metrics = materialize_measured(
            segments.mapInArrow(find_runs, _RUNS), unsettled=count("bytes")
        )
        duplicate_runs.append(runs.where(isnull("bytes")))
        if not metrics["unsettled"]:
            return _remove_runs(docs, reduce(DataFrame.union, duplicate_runs))
        chunks = runs.where(isnotnull("bytes")).drop("end")
        choices = max(choices // _NARROWING, 1)


def _document_key() -> list[Column]:
    return [col("doc_id").cast("bigint"), xxhash64("text")]


def _split_overlapping_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split each text into ``bytes`` chunks that overlap so that every window falls in exactly one chunk."""
    texts = docs.where(isnotnull("doc_id") & (octet_length("text") >= min_bytes))
    texts = texts.select(*_document_key(), encode_utf8("text")).toDF(
        "doc_id", "version", "bytes"
    )
    starts = sequence(lit(0), F.length("bytes") - min_bytes, lit(_STRETCH_BYTES))
    chunk_bytes = substr("bytes", col("start") + 1, lit(_STRETCH_BYTES + min_bytes - 1))
    exploded = texts.withColumn("start", explode(starts))
    return exploded.withColumns(
        {"bytes": chunk_bytes, "start": col("start").cast("bigint")}
    )


def _find_candidate_segments(
    chunks: DataFrame, min_bytes: int, choices: int, part_bytes: int, seed: int
) -> DataFrame:
    """Return segments that may contain a duplicate, with their bytes, partitioned and sorted by ``part``."""
    segment_chunks = partial(
        _segment_by_anchor, min_bytes=min_bytes, choices=choices, seed=seed
    )
    segments = materialize(
        chunks.select("bytes", *_PLACE).mapInArrow(segment_chunks, _SEGMENTS)
    )
    size = col("windows") + (min_bytes - 1)
    anchor_stats = segments.groupBy("anchor").agg(
        ((count("*") > 1) | F.max("recurs")).alias("shared"),
        ceil(F.sum(size + 1) / part_bytes).alias("parts"),
    )
    shared_segments = Lookup(
        anchor_stats.where("shared").drop("shared"), "anchor"
    ).join(segments)

    part = xxhash64("anchor", pmod(xxhash64(*_PLACE, "offset"), "parts")).alias("part")
    slice_spec = struct(
        "offset", size.alias("size"), part, (col("parts") > 1).alias("is_split")
    )
    slices_by_chunk = KeyedResults(
        shared_segments.groupBy(*_PLACE).agg(collect_set(slice_spec).alias("wishes")),
        *_PLACE,
    )
    candidates = slices_by_chunk.matched(chunks).select(
        *_PLACE, "bytes", inline("wishes")
    )
    segment_bytes = substr(
        "bytes", (col("offset") + 1).cast("int"), col("size").cast("int")
    )
    candidates = candidates.withColumns(
        {"bytes": segment_bytes, "start": col("start") + col("offset")}
    ).drop("offset", "size")
    return candidates.repartition(
        shuffle_partitions(chunks.sparkSession), "part"
    ).sortWithinPartitions("part", *_PLACE)


def _segment_by_anchor(
    batches: Iterator[pa.RecordBatch], min_bytes: int, choices: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor, the minimum hash of a window's ``choices`` substrings."""
    for texts, *key_values in (
        chunk for batch in batches for chunk in iter_chunks(*batch.columns)
    ):
        digests = _hash_windows(b"".join(texts), min_bytes - choices + 1, seed)
        anchors = _reduce_windows(digests, choices, np.minimum)
        bounds = np.cumsum([0, *map(len, texts)])
        start_limits = bounds[1:] - min_bytes + 1
        split_points = np.unique(
            np.concatenate(
                [np.flatnonzero(run_starts(anchors)), bounds[:-1], start_limits]
            )
        )
        # Periodic text can produce arbitrarily long runs, so split them to bound the segment size.
        counts = -(-np.diff(split_points) // min_bytes)
        starts = np.repeat(
            split_points[:-1], counts
        ) + min_bytes * positions_within_ranges(counts)
        window_counts, text_idx = (
            np.diff(starts, append=split_points[-1]),
            np.searchsorted(bounds, starts, "right") - 1,
        )
        starts, window_counts, text_idx = (
            values[starts < start_limits[text_idx]]
            for values in (starts, window_counts, text_idx)
        )

        segment_cols = {
            "offset": starts - bounds[text_idx],
            "windows": window_counts,
            "anchor": anchors[starts].view(np.int64),
        }
        key_cols = {
            name: np.array(values, np.int64)[text_idx]
            for name, values in zip(_PLACE, key_values)
        }
        yield pa.record_batch(
            key_cols
            | segment_cols
            | {"recurs": _is_repeated_anchor(anchors[starts], digests)}
        )


def _hash_windows(data: bytes, length: int, seed: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    random_table = mix64(np.arange(1, 513, dtype=np.uint64) + np.uint64(seed << 10))
    multipliers = iter(random_table[256:] | np.uint64(1))

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * next(multipliers) + right

    return _reduce_windows(
        random_table.take(np.frombuffer(data, np.uint8)), length, combine
    )


def _reduce_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce every sliding window of ``length`` values by repeatedly combining two halves, which may overlap."""
    width = 1
    while step := min(width, length - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _is_repeated_anchor(anchors: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Flag anchors that occur more than once in ``digests``, which catches repeats within a single segment."""
    bitmask = np.uint64(_FILTER_SIZE - 1)
    may_be_anchor = np.zeros(_FILTER_SIZE, bool)
    may_be_anchor[anchors & bitmask] = True
    candidates = np.sort(
        digests[may_be_anchor.take((digests & bitmask).view(np.int64))]
    )
    return np.isin(anchors, candidates[~run_starts(candidates)])


def _find_repeated_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ranges to remove (null ``bytes``) and ranges that may still repeat in another part (with ``bytes``)."""
    for segments in _iter_complete_parts(batches):
        segments = segments.sort_by([(name, "ascending") for name in _PLACE])
        data, bounds = unpack_binary(
            pc.binary_join_element_wise(segments["bytes"], b"", b"\0")
        )
        window_counts = np.diff(bounds) - min_bytes
        segment_idx, offset = np.repeat(
            np.arange(len(segments)), window_counts
        ), positions_within_ranges(window_counts)
        lengths, sources = SuffixArray(
            data, bounds[1:] - 1, bounds[segment_idx] + offset
        ).previous_factors(min_bytes)

        is_first = lengths < min_bytes
        is_removed = ~is_first
        if not keep_first:
            is_removed[sources[is_removed]] = True
        is_unresolved = is_first & segments["is_split"].to_numpy()[segment_idx]
        for mask, include_bytes in ((is_removed, False), (is_unresolved, True)):
            run_offsets = np.flatnonzero(run_starts(mask) | (offset == 0))
            sizes = (np.diff(run_offsets, append=len(mask)) + min_bytes - 1)[
                mask[run_offsets]
            ]
            if len(run_offsets := run_offsets[mask[run_offsets]]):
                doc_id, version, start = (
                    segments[name].to_numpy()[segment_idx[run_offsets]]
                    for name in _PLACE
                )
                start, positions = (
                    start + offset[run_offsets],
                    bounds[segment_idx[run_offsets]] + offset[run_offsets],
                )
                texts = [
                    data[pos : pos + size].tobytes() if include_bytes else None
                    for pos, size in zip(positions, sizes)
                ]
                columns = [
                    doc_id,
                    version,
                    start,
                    start + sizes,
                    pa.array(texts, pa.binary()),
                ]
                yield pa.record_batch(columns, [*_PLACE, "end", "bytes"])


def _iter_complete_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deduplicate the sorted segments and yield them as one large part or several small parts at a time."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        rows = rows.filter(
            np.any([run_starts(rows[name].to_numpy()) for name in _PLACE], axis=0)
        )
        sizes = pc.binary_length(rows["bytes"]).to_numpy()
        part_starts = np.flatnonzero(run_starts(rows["part"].to_numpy()))
        split_points = part_starts[
            run_starts((np.cumsum(sizes) - sizes)[part_starts] // _SMALL_PARTS_BYTES)
        ].tolist()
        yield from (
            rows[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = [rows[split_points[-1] :]]
    yield from pending


def _remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the byte ranges in ``runs`` from ``docs``. Only affected texts are passed to the Python UDF."""
    doc_id, version, starts, ends, result = map(
        private_name, ("doc_id", "version", "starts", "ends", "result")
    )
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    runs_by_doc = runs.groupBy("doc_id", "version").agg(sorted_runs.alias("run"))
    runs_by_doc = runs_by_doc.select("doc_id", "version", "run.start", "run.end").toDF(
        doc_id, version, starts, ends
    )
    joined = KeyedResults(runs_by_doc, doc_id, version).attach(
        docs.withColumns(dict(zip((doc_id, version), _document_key())))
    )
    trimmed = joined.withColumn(
        result,
        make_text_udf(_cut_byte_ranges, _CUT)(
            when(isnotnull(starts), col("text")), starts, ends
        ),
    )
    kept_bytes = coalesce(col(result)["kept_bytes"], encode_utf8("text"))
    n_bytes = F.length(encode_utf8("text")).cast("bigint")
    columns = {
        "text": coalesce(col(result)["text"], "text"),
        "n_bytes": n_bytes,
        "n_removed": n_bytes - F.length(kept_bytes),
        "spans": col(result)["spans"],
        "kept_bytes": kept_bytes,
    }
    return trimmed.withColumns(columns).drop(doc_id, version, starts, ends, result)


def _cut_byte_ranges(
    texts: Sequence[bytes], all_starts: Sequence, all_ends: Sequence
) -> list[tuple]:
    results = []
    for text, starts, ends in zip(texts, all_starts, all_ends):
        if not starts:
            results.append(([], None, None))
            continue
        starts, ends = np.array(starts), np.maximum.accumulate(ends)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = (
            starts[np.append(0, gaps + 1)].tolist(),
            ends[np.append(gaps, -1)].tolist(),
        )
        fragments = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        # Decode each fragment separately so that two partial UTF-8 sequences can't combine into a new character.
        decoded = "".join(fragment.decode(errors="ignore") for fragment in fragments)
        results.append((list(zip(starts, ends)), b"".join(fragments), decoded))
    return results
