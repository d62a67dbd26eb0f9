"""Sample documents similar to a target corpus using importance resampling on hashed n-grams (Xie et al., 2023)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from salesmill.llm.batches import iter_chunks, make_text_udf, encode_utf8, expand_struct
from salesmill.llm.crc import SpanCrc
from salesmill.llm.findings import KeyedResults
from salesmill.llm.words import NOT_PUNCTUATION
from salesmill.plans.running import with_running_totals
from salesmill.plans.scratch import materialize
from salesmill.plans.session import run_concurrently

# Log values are stored as fixed-point integers (thousandths) so that sums are independent of summation order.
_UNITS_PER_NAT = 1000
_FEATURE_BATCH_SIZE = 1 << 15
_SEPARATORS_TO_SPACES = bytes(
    byte if is_word else ord(" ") for byte, is_word in enumerate(NOT_PUNCTUATION)
).lower()


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to ``max_words`` words, joined by single spaces and hashed into ``buckets`` with CRC-32.

    Words are sequences of letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def of_texts(
        self, texts: Sequence[bytes], crc: SpanCrc
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of features as (n-gram length, text indices, bucket ids)."""
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(_SEPARATORS_TO_SPACES), np.uint8
        )
        keep_mask = data != ord(" ")
        word_bounds = np.flatnonzero(np.diff(keep_mask, prepend=False))
        word_counts = np.diff(
            np.searchsorted(
                word_bounds[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
            )
        )
        text_idx = np.repeat(np.arange(len(texts)), word_counts)

        # Keep exactly one space after each word so that every n-gram is a contiguous slice of the buffer.
        keep_mask[word_bounds[1::2]] = True
        data = data[keep_mask]
        lengths = word_bounds[1::2] - word_bounds[::2]
        ends = np.cumsum(lengths + 1) - 1
        for extra_words in range(self.max_words):
            for start in range(0, len(ends) - extra_words, _FEATURE_BATCH_SIZE):
                ngram_starts = np.arange(
                    start, min(start + _FEATURE_BATCH_SIZE, len(ends) - extra_words)
                )
                ngram_starts = ngram_starts[
                    text_idx[ngram_starts] == text_idx[ngram_starts + extra_words]
                ]
                checksums = crc.of_spans(
                    data,
                    ends[ngram_starts] - lengths[ngram_starts],
                    ends[ngram_starts + extra_words],
                )
                yield extra_words + 1, text_idx[ngram_starts], checksums % self.buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of smoothed target probability to smoothed corpus probability, in thousandths."""

    features: HashedNgramFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: HashedNgramFeatures = HashedNgramFeatures(),
    ) -> "ImportanceModel":
        """Fit on feature counts from the full ``text`` of both tables. Each task emits at most one count per bucket.

        Null and empty texts are ignored, duplicate rows are all counted, and an empty table has a uniform distribution.
        """
        bucket_counts = run_concurrently(
            docs.sparkSession,
            *(partial(_bucket_counts, df, features) for df in (docs, target)),
        )
        corpus_counts, target_counts = (counts + 1.0 for counts in bucket_counts)
        corpus_total, target_total = (
            float(counts.sum() + features.buckets) for counts in bucket_counts
        )
        ratios = target_counts * corpus_total / (corpus_counts * target_total)
        return cls(
            features,
            np.array(
                [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios],
                np.int64,
            ),
        )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature log ratio, rounded down) without a shuffle.

    Long text is never truncated. Text that is null or has no words gets a weight of 0.
    """
    compute_weights = partial(
        _compute_weights, features=model.features, gains=model.gains, crc=SpanCrc()
    )
    return expand_struct(
        docs,
        make_text_udf(
            compute_weights, "n_words bigint, n_features bigint, weight bigint"
        )("text"),
    )


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return only ``doc_id``, the :func:`add_importance_weights` columns, ``score`` and ``rank`` for every row.

    The score is the weight plus Gumbel noise, so the top scores form a weighted sample without replacement. The noise
    is derived from a hash of ``seed`` and ``doc_id``, so it is deterministic across reruns and task retries. Of the
    rows with at least ``min_words`` words, the top ``percent`` percent (rounded down) are sampled and ranked from 1,
    with ties broken by the smaller id. All other rows have a null rank. Rows with a null id have a null score and
    aren't counted. Duplicate rows are counted and ranked separately. Empty input returns no rows.

    Only rows at or above the score cutoff are sorted, using range partitioning. Scores are log values in thousandths,
    so the collected histogram has at most about 100,000 rows regardless of corpus size.
    """
    weighted = add_importance_weights(docs.select("doc_id", "text"), model).drop("text")
    scored = materialize(
        weighted.withColumns(
            {
                "score": col("weight") + _gumbel_noise(seed),
                "row": monotonically_increasing_id(),
            }
        )
    )
    score = col("score")
    is_eligible = (col("n_words") >= min_words) & score.isNotNull()
    histogram = sorted(
        scored.where(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    cumulative_counts = list(accumulate(count for _, count in histogram))
    sample_size = percent * max(cumulative_counts, default=0) // 100
    cutoff = min(
        (
            value
            for (value, count), total in zip(histogram, cumulative_counts)
            if total - count < sample_size
        ),
        default=None,
    )

    is_candidate = is_eligible & coalesce(score >= lit(cutoff), lit(False))
    ranked = with_running_totals(
        scored.where(is_candidate),
        [score.desc(), "doc_id", "weight", "row"],
        rank=lit(1),
    )
    ranked = ranked.select(
        *scored.columns, when(col("rank") <= sample_size, col("rank")).alias("rank")
    )
    return ranked.unionByName(
        scored.where(~is_candidate), allowMissingColumns=True
    ).drop("row")


def resample(docs: DataFrame, model: ImportanceModel, **sampling_options) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance`, with ``rank``. Rows sharing an id are sampled together."""
    sampled = rank_by_importance(docs, model, **sampling_options).where(
        col("rank").isNotNull()
    )
    ranks = KeyedResults(sampled.groupBy("doc_id").agg(F.min("rank").alias("rank")))
    return ranks.matched(docs.drop("rank"))


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))


def _bucket_counts(table: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    count_features = partial(_count_features, features=features, crc=SpanCrc())
    partial_counts = table.select(encode_utf8("text")).mapInArrow(
        count_features, "bucket bigint, count bigint"
    )
    counts = np.zeros(features.buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        counts[bucket] = total
    return counts


def _count_features(
    batches: Iterator[pa.RecordBatch], features: HashedNgramFeatures, crc: SpanCrc
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for (texts,) in (
        chunk for batch in batches for chunk in iter_chunks(*batch.columns)
    ):
        for _, _, buckets in features.of_texts(texts, crc):
            np.add.at(counts, buckets, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compute_weights(
    texts: Sequence[bytes],
    features: HashedNgramFeatures,
    gains: np.ndarray,
    crc: SpanCrc,
) -> list[tuple]:
    word_counts, feature_counts, log_ratio_sums = np.zeros((3, len(texts)), np.int64)
    for length, text_idx, buckets in features.of_texts(texts, crc):
        batch_counts = np.bincount(text_idx, minlength=len(texts))
        word_counts += batch_counts * (length == 1)
        feature_counts += batch_counts
        np.add.at(log_ratio_sums, text_idx, gains[buckets])
    return list(
        zip(
            word_counts.tolist(),
            feature_counts.tolist(),
            (log_ratio_sums // np.maximum(feature_counts, 1)).tolist(),
        )
    )
