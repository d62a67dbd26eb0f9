"""Detect and remove benchmark contamination in training documents using a broadcast n-gram index."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    xxhash64,
)

from salesmill.llm.arrays import positions_within_ranges
from salesmill.llm.batches import iter_chunks, make_text_udf, encode_utf8, expand_struct
from salesmill.llm.findings import KeyedResults
from salesmill.llm.words import NOT_PUNCTUATION, TokenizedTexts, coverage_mask
from salesmill.plans.names import private_name
from salesmill.plans.scratch import materialize, materialize_measured

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HITS_SCHEMA = "n_words bigint, n_hit bigint, hit_words array<int>, item_ids array<string>, clean_text string"
# Index bytes per n-gram for its digest and offset, excluding the bytes of its first word.
_ENTRY_BYTES = 12
_MIN_TABLE_BITS = 20


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``(item_id, text)`` items of ``benchmark``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram of ``window`` words
    in an item is searched for; shorter items must match in full. The new columns are ``n_words``, ``hit_words``
    (the positions of the matched words), ``n_hit``, ``item_ids`` (as sorted strings), ``contaminated`` and
    ``clean_text`` (the text with the matched words removed).

    Null and empty texts have no words, and long texts are never truncated. An item without words matches nothing,
    and one with a null id still matches but isn't listed. Items are deduplicated, but documents are not. An empty
    benchmark produces no matches, and an empty corpus produces no rows.

    Digest matches are verified against the actual words to rule out hash collisions. Each n-gram takes about 20
    bytes. If the index exceeds ``broadcast_bytes``, it is split into shards of that size, the corpus is scanned once
    per shard, and only the hits are materialized.
    """
    items = benchmark.select(
        encode_utf8("text").alias("text"), col("item_id").cast("string")
    ).distinct()
    size = (
        F.length("text")
        + regexp_count(col("text").cast("string"), lit(_WORD)).cast("bigint")
        * _ENTRY_BYTES
    )
    items, metrics = materialize_measured(items, size=F.sum(size))
    n_shards = math.ceil((metrics["size"] or 1) / broadcast_bytes)

    def make_scanner(shard: int) -> tuple[Callable[..., Column], Broadcast]:
        shard_items = items.where(
            pmod(xxhash64("text", "item_id"), lit(n_shards)) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(shard_items, window)
        )
        return make_text_udf(partial(_scan, index=index), _HITS_SCHEMA), index

    hash_col, words_col, ids_col = map(private_name, ("digest", "words", "item_ids"))
    null_hits = {
        words_col: lit(None).cast("array<int>"),
        ids_col: lit(None).cast("array<string>"),
    }
    shard_hits = []
    for scan_udf, index in map(make_scanner, range(1, n_shards)):
        hits = docs.select(
            "text", scan_udf("text", *null_hits.values()).alias("hits")
        ).where("hits.n_hit > 0")
        shard_hits.append(
            materialize(
                hits.select(
                    sha2("text", 256).alias(hash_col), "hits.hit_words", "hits.item_ids"
                )
            )
        )
        index.unpersist()
    if shard_hits:
        aggs = (flatten(collect_set(name)) for name in ("hit_words", "item_ids"))
        text_hits = (
            reduce(DataFrame.union, shard_hits)
            .groupBy(hash_col)
            .agg(*aggs)
            .toDF(hash_col, words_col, ids_col)
        )
        docs = KeyedResults(text_hits, hash_col).attach(
            docs.withColumn(hash_col, sha2("text", 256))
        )
    else:
        docs = docs.withColumns(null_hits)
    annotated = expand_struct(
        docs, make_scanner(0)[0]("text", words_col, ids_col)
    ).drop(hash_col, words_col, ids_col)
    return annotated.withColumns(
        {"clean_text": coalesce("clean_text", "text"), "contaminated": col("n_hit") > 0}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **search_options
) -> DataFrame:
    """Remove contaminated ``documents``, or only the matched ``spans``, keeping the original columns of ``docs``."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_benchmark_passages(
        docs.select(struct("*").alias("row"), "text"), benchmark, **search_options
    )
    if remove == "documents":
        return annotated.where(~col("contaminated")).select("row.*")
    return annotated.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Build an index of sorted n-gram ``digests`` and their ``offsets`` into a buffer of space-terminated ``words``.

    The index also stores each item's id, start offset and n-gram length. ``table`` is a prefilter on the leading
    digest bits that rejects most non-matching n-grams.
    """
    buffer = bytearray()
    item_starts = []
    item_lengths = []
    digests = [np.zeros(0, np.uint64)]
    offsets = [np.zeros(0, np.uint32)]
    for (texts,) in iter_chunks(items["text"].combine_chunks()):
        words = TokenizedTexts(texts, NOT_PUNCTUATION, lower=True)
        base_offset = len(buffer)
        joined_words = words.phrase(0, len(words.digests)) + b" " * bool(
            len(words.digests)
        )
        word_starts = base_offset + np.append(
            0, np.flatnonzero(np.frombuffer(joined_words, np.uint8) == ord(" ")) + 1
        )
        first_word_idx = words.bounds[:-1]
        word_counts = np.diff(words.bounds)
        ngram_lengths = np.minimum(word_counts, window)
        for length in np.setdiff1d(ngram_lengths, 0).tolist():
            ngram_counts = (word_counts - length + 1) * (ngram_lengths == length)
            ngram_starts = np.repeat(
                first_word_idx, ngram_counts
            ) + positions_within_ranges(ngram_counts)
            digests.append(words.windows(length)[ngram_starts])
            offsets.append(word_starts[ngram_starts].astype(np.uint32))
        buffer += joined_words
        item_starts += word_starts[first_word_idx].tolist()
        item_lengths += ngram_lengths.tolist()

    digests = np.concatenate(digests)
    offsets = np.concatenate(offsets)
    order = np.argsort(digests)
    prefix_bits = max(len(digests).bit_length() + 1, _MIN_TABLE_BITS)
    prefilter = np.zeros(1 << prefix_bits, bool)
    prefilter[digests >> np.uint64(64 - prefix_bits)] = True
    return {
        "digests": digests[order],
        "offsets": offsets[order],
        "words": bytes(buffer),
        "table": prefilter,
        "unused_bits": np.uint64(64 - prefix_bits),
        "lengths": sorted(set(item_lengths) - {0}),
        "item_ids": items["item_id"].combine_chunks(),
        "item_starts": np.array(item_starts, np.uint32),
        "item_lengths": np.array(item_lengths, np.uint32),
    }


def _find_matching_items(
    index: dict, phrase: bytes, length: int, first: int, end: int
) -> frozenset:
    """Return the item ids of the index entries in ``[first, end)`` whose n-gram exactly matches ``phrase``."""
    offsets = [
        pos
        for pos in index["offsets"][first:end].tolist()
        if index["words"].startswith(phrase + b" ", pos)
    ]
    item_idx = (
        np.searchsorted(index["item_starts"], np.array(offsets, np.uint32), "right") - 1
    )
    return frozenset(
        index["item_ids"]
        .take(item_idx[index["item_lengths"][item_idx] == length])
        .to_pylist()
    )


def _scan(
    texts: Sequence[bytes],
    earlier_words: Sequence,
    earlier_items: Sequence,
    index: Broadcast,
) -> list[tuple]:
    index = index.value
    words = TokenizedTexts(texts, NOT_PUNCTUATION, lower=True)
    find_items = cache(partial(_find_matching_items, index))
    doc_ranges = words.ranges()
    spans_by_doc = defaultdict(list)
    ids_by_doc = defaultdict(set)
    for length in index["lengths"]:
        digests = words.windows(length)
        starts = np.flatnonzero(index["table"][digests >> index["unused_bits"]])
        bounds = np.array(
            [
                np.searchsorted(index["digests"], digests[starts], side)
                for side in ("left", "right")
            ]
        )
        candidates = np.vstack(
            [starts, np.searchsorted(words.bounds, starts, "right") - 1, bounds]
        )
        for start, doc_idx, *bounds in candidates[:, bounds[0] < bounds[1]].T.tolist():
            doc_start, doc_end = doc_ranges[doc_idx]
            if start + length <= doc_end and (
                ids := find_items(words.phrase(start, start + length), length, *bounds)
            ):
                spans_by_doc[doc_idx].append(
                    (start - doc_start, start - doc_start + length)
                )
                ids_by_doc[doc_idx].add(ids)

    results = []
    for doc_idx, (doc_start, doc_end) in enumerate(doc_ranges):
        hit_spans = spans_by_doc[doc_idx] + [
            (pos, pos + 1) for pos in earlier_words[doc_idx] or ()
        ]
        if not hit_spans:
            results.append((doc_end - doc_start, 0, [], [], None))
            continue
        is_hit = coverage_mask(doc_end - doc_start, *np.array(hit_spans).T)
        ids = set(earlier_items[doc_idx] or ()).union(*ids_by_doc[doc_idx])
        hit_words = np.flatnonzero(is_hit).tolist()
        clean_text = words.without(doc_idx, is_hit).decode(errors="replace")
        results.append(
            (
                doc_end - doc_start,
                len(hit_words),
                hit_words,
                sorted(ids - {None}),
                clean_text,
            )
        )
    return results
