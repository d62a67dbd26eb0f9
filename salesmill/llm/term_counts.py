"""Count terms by language and source, pre-aggregating whitespace-delimited chunks so each is tokenized only once.

Stages exchange partial counts: one row per ``key`` (first a chunk, then a term) and ``lang``, where ``uses`` is an
encoded posting list of (document, group, count) triples. A key is marked ``common`` once it reaches the minimum
document frequency. Its document IDs are then dropped and its postings summed per group, so row size does not grow
with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from salesmill.llm.arrays import (
    coalesce_batches,
    dictionary_encode,
    pack_binary,
    positions_within_ranges,
    unpack_binary,
)
from salesmill.llm.words import distinct, run_starts
from salesmill.plans.lookup import Lookup

# Term delimiters: all non-letter ASCII characters.
_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_TALLIES = "key string, lang string, common boolean, uses binary"
_COUNTS = "lang string, group bigint, term string, count bigint, lang_count bigint"
_NO_ID = -(2**63)
_CHUNKS_AT_ONCE = 1 << 20
_TALLY_BYTES_AT_ONCE = 2 << 20
_DIGIT_BITS = 7
_LAST_DIGIT = 1 << _DIGIT_BITS


def source_groups(docs: DataFrame) -> Lookup:
    """Assign a ``group`` ID to each distinct (``lang``, ``source``) pair, treating nulls as empty strings."""
    pairs = _fill_nulls(docs).select("lang", "source").distinct()
    return Lookup(
        pairs.withColumn("group", monotonically_increasing_id()), "lang", "source"
    )


def count_terms(docs: DataFrame, groups: Lookup, min_docs: int) -> DataFrame:
    """Return each term's nonzero ``count`` per ``lang`` and ``group``, with its language total as ``lang_count``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A term is kept for a language if it
    appears in at least ``min_docs`` of its documents. Rows with the same ID (including null) count as one document,
    but all their occurrences are counted.
    """
    docs_with_group = groups.join(_fill_nulls(docs)).select(
        "text", "lang", "doc_id", "group"
    )
    chunks = docs_with_group.mapInArrow(
        partial(_count_chunks, min_docs=min_docs), _TALLIES
    )
    terms = _partition_and_sort_by_key(chunks).mapInArrow(
        partial(_tokenize_chunk_counts, min_docs=min_docs), _TALLIES
    )
    return _partition_and_sort_by_key(terms).mapInArrow(
        partial(_emit_common_term_counts, min_docs=min_docs), _COUNTS
    )


def _fill_nulls(docs: DataFrame) -> DataFrame:
    text_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("text", "lang", "source")
    )
    return docs.select(
        *text_cols, coalesce(col("doc_id").cast("bigint"), lit(_NO_ID)).alias("doc_id")
    )


def _partition_and_sort_by_key(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.repartition("key").sortWithinPartitions("key")


def _count_chunks(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Count chunk occurrences per document, processing a bounded number of chunks at a time."""
    for docs in batches:
        chunk_lists = pc.ascii_split_whitespace(docs["text"])
        chunks = chunk_lists.flatten()
        offsets = chunk_lists.offsets.to_numpy()
        doc_ids = docs["doc_id"].to_numpy()
        groups = docs["group"].to_numpy()
        lang_codes, langs = dictionary_encode(docs["lang"])
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            codes, keys = dictionary_encode(chunks[start : start + _CHUNKS_AT_ONCE])
            doc_indices = np.repeat(
                np.arange(len(docs)), np.diff(offsets.clip(start, start + len(codes)))
            )
            pairs, counts = np.unique(
                codes * len(docs) + doc_indices, return_counts=True
            )
            code, doc = np.divmod(pairs, len(docs))
            row, row_keys = _rows(code, keys, lang_codes[doc], langs)
            yield _aggregate_counts(
                row_keys,
                np.zeros(len(row_keys), bool),
                row,
                doc_ids[doc],
                groups[doc],
                counts,
                min_docs,
            )


def _tokenize_chunk_counts(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each distinct chunk and copy its postings to each resulting term."""
    for chunks in _merge_sorted_counts(batches, min_docs):
        codes, unique_chunks = dictionary_encode(chunks["key"])
        terms = pc.split_pattern_regex(
            pc.ascii_lower(unique_chunks), _BETWEEN_TERMS
        ).take(codes)
        exploded = (
            chunks.drop_columns("key")
            .take(pc.list_parent_indices(terms))
            .append_column("key", terms.flatten())
        )
        if len(exploded := exploded.filter(pc.not_equal(exploded["key"], ""))):
            yield _merge_counts(pa.table(exploded), min_docs)


def _emit_common_term_counts(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    for terms in _merge_sorted_counts(batches, min_docs):
        if len(common_terms := terms.filter(terms["common"])):
            row, _, groups, counts = _decode_postings(pa.table(common_terms))
            lang_counts = np.add.reduceat(counts, np.flatnonzero(run_starts(row)))[row]
            columns = [
                common_terms["lang"].take(row),
                groups,
                common_terms["key"].take(row),
                counts,
                lang_counts,
            ]
            yield pa.record_batch(
                columns, ["lang", "group", "term", "count", "lang_count"]
            )


def _merge_sorted_counts(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted partial counts incrementally, so a hot key's rows are never all held in memory."""
    pending = []
    for partial_counts in coalesce_batches(batches, _TALLY_BYTES_AT_ONCE):
        merged = _merge_counts(
            pa.Table.from_batches([*pending, *partial_counts.to_batches()]), min_docs
        )
        is_last_key = pc.equal(merged["key"], partial_counts["key"][-1])
        pending = [merged.filter(is_last_key).cast(partial_counts.schema)]
        yield merged.filter(pc.invert(is_last_key))
    yield from pending


def _merge_counts(partial_counts: pa.Table, min_docs: int) -> pa.RecordBatch:
    """Merge partial counts into one row per key and language."""
    merged_row, row_keys = _rows(
        *dictionary_encode(partial_counts["key"]),
        *dictionary_encode(partial_counts["lang"]),
    )
    is_common = np.bincount(merged_row, partial_counts["common"].to_numpy()) > 0
    row, doc_ids, groups, counts = _decode_postings(partial_counts)
    return _aggregate_counts(
        row_keys, is_common, merged_row[row], doc_ids, groups, counts, min_docs
    )


def _rows(
    key: np.ndarray, keys: pa.Array, lang: np.ndarray, langs: pa.Array
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return an output row index for each (key, language) code pair, and each output row's decoded key and language."""
    row, pairs = dictionary_encode(key * len(langs) + lang)
    key, lang = np.divmod(pairs.to_numpy(), len(langs))
    return row, pa.record_batch({"key": keys.take(key), "lang": langs.take(lang)})


def _aggregate_counts(
    row_keys: pa.RecordBatch,
    is_common: np.ndarray,
    row: np.ndarray,
    doc_ids: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    min_docs: int,
) -> pa.RecordBatch:
    """Count each row's distinct documents, then sum its postings per document, or per group if the key is common."""
    doc_codes, docs = dictionary_encode(doc_ids)
    is_common = is_common | (
        np.bincount(distinct(row * len(docs) + doc_codes) // len(docs)) >= min_docs
    )
    is_rare = ~is_common[row]
    posting_codes, posting_keys = dictionary_encode(
        dictionary_encode(groups)[0] * len(docs) + doc_codes * is_rare
    )
    agg_keys = row * len(posting_keys) + posting_codes
    order = np.argsort(agg_keys)
    starts = np.flatnonzero(run_starts(agg_keys[order]))
    first_idx = order[starts]
    postings = np.column_stack(
        [
            doc_ids[first_idx] * is_rare[first_idx],
            groups[first_idx],
            np.add.reduceat(counts[order], starts),
        ]
    )
    data, offsets = _encode_varints(postings.ravel())
    row_offsets = offsets[:: postings.shape[1]][
        np.append(0, np.cumsum(np.bincount(row[first_idx])))
    ]
    return row_keys.append_column("common", pa.array(is_common)).append_column(
        "uses", pack_binary(data, row_offsets)
    )


def _decode_postings(partial_counts: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the row index, document ID, group and count of each posting as parallel arrays."""
    data, row_offsets = unpack_binary(partial_counts["uses"])
    values, starts = _decode_varints(data)
    postings_per_row = np.diff(np.searchsorted(starts[::3], row_offsets))
    return (
        np.repeat(np.arange(len(partial_counts)), postings_per_row),
        *values.reshape(-1, 3).T,
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return base-128 varint bytes and their offsets. Most values fit in one byte, which keeps the shuffle small."""
    values = values.view(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(_DIGIT_BITS, int(values.max()).bit_length(), _DIGIT_BITS):
        sizes += values >= 1 << bits
    encoded = (
        np.repeat(values, sizes)
        >> (_DIGIT_BITS * positions_within_ranges(sizes)).view(np.uint64)
    ).astype(np.uint8)
    encoded &= _LAST_DIGIT - 1
    ends = np.cumsum(sizes)
    encoded[ends - 1] |= _LAST_DIGIT
    return encoded, np.append(0, ends)


def _decode_varints(encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, np.flatnonzero(encoded >= _LAST_DIGIT) + 1)
    values = (encoded & _LAST_DIGIT - 1) << _DIGIT_BITS * positions_within_ranges(
        np.diff(offsets)
    )
    return np.add.reduceat(values, offsets[:-1]), offsets[:-1]
