"""Score document quality by count-based heuristics and similarity to trusted text, using only DataFrame expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesmill.llm.words import WORD, split_words
from salesmill.plans.barrier import with_column_barrier
from salesmill.plans.names import private_name

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 8
_SUFFIX_CHARS = 2
# Log ratios are stored as fixed-point integers at this scale, so each document's sum is exact.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityModel:
    """Log-probability ratios of trusted text to the raw corpus, one per bucket of hashed n-grams.

    The features are word unigrams, word bigrams and two-character word suffixes (Xie et al., "Data selection for
    language models via importance resampling", 2023, use the first two).
    """

    log_ratios: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_ids: DataFrame,
        buckets: int = 1 << 15,
        max_trusted: int = 100_000,
        prior_count: float = 5.0,
    ) -> "QualityModel":
        """Fit the model in one scan, counting n-grams in all ``docs`` and in those listed in ``trusted_ids``.

        At most ``max_trusted`` ids are sampled by hash to bound the broadcast size. ``prior_count`` is added to each
        bucket's trusted count and to the count expected from the raw corpus, which smooths rare buckets towards 0.
        If there is no trusted text, all log ratios are 0.
        """
        sampled_ids = (
            trusted_ids.select("doc_id")
            .distinct()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        trusted = broadcast(sampled_ids.withColumn("trusted", lit(1)))
        flagged = docs.select("doc_id", "text").join(trusted, "doc_id", "left")
        tokenized = with_column_barrier(flagged, "words", split_words(col("text")))
        words = tokenized.select(
            "trusted", "words", posexplode("words").alias("place", "word")
        )
        features = _feature_buckets(
            col("word"), get("words", col("place") + 1), buckets
        )
        ngrams = words.select("trusted", explode(array(*features)).alias("bucket"))
        counts = ngrams.groupBy("bucket").agg(
            F.count("*").alias("raw"), F.count("trusted").alias("trusted")
        )

        corpus_stats = counts.agg(
            collect_list(struct("bucket", "raw", "trusted")).alias("counts"),
            _trusted_share(),
        )
        expected_count = col("raw") * col("share")
        log_ratio = F.round(
            _UNITS_PER_NAT
            * log((col("trusted") + prior_count) / (expected_count + prior_count))
        )
        log_ratios = dict(
            corpus_stats.select("share", inline("counts"))
            .select("bucket", log_ratio.cast("int"))
            .collect()
        )
        return cls([log_ratios.get(bucket, 0) for bucket in range(buckets)])

    def score(self, words: Column) -> Column:
        """Return the mean log-likelihood ratio per n-gram in nats, or 0 if there are no words.

        ``words`` must be a precomputed column.
        """
        lookup = split(lit(",".join(map(str, self.log_ratios))), ",").cast("array<int>")

        def score_word(word: Column, pos: Column) -> Column:
            buckets = _feature_buckets(word, get(words, pos + 1), len(self.log_ratios))
            unigram_score, bigram_score, suffix_score = (
                lookup[bucket] for bucket in buckets
            )
            return unigram_score + bigram_score + suffix_score

        return _array_sum(transform(words, score_word)) / (
            greatest(size(words), lit(1)) * (3.0 * _UNITS_PER_NAT)
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_log_ratio: float = -0.25,
) -> DataFrame:
    """Add quality metrics, a model score and filter flags for each ``text``, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    8-grams that occur more than once, compared by 64-bit hash). ``base_failed`` is true if the text has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. ``kept`` is true if the text passes
    both checks and its ``log_ratio`` is at least ``min_log_ratio``.

    Null text is treated as empty and therefore fails. Each row, including duplicates, is scored independently and
    without truncation. Existing columns with the same names are overwritten, and empty input returns no rows.
    """
    words_col, bigrams_col, windows_col = (
        private_name(name) for name in ("words", "pairs", "windows")
    )
    text = coalesce("text", lit(""))
    df = with_column_barrier(docs, words_col, split_words(text))
    df = with_column_barrier(df, bigrams_col, _hash_windows(col(words_col), (0, 1)))
    df = with_column_barrier(
        df, windows_col, _hash_windows(col(bigrams_col), range(0, _REPEAT_WINDOW, 2))
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOLS)),
        "n_dup_lines": _evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(col(windows_col)),
    }
    scored = df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    scored = scored.withColumn("log_ratio", model.score(col(words_col))).drop(
        words_col, bigrams_col, windows_col
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def _feature_buckets(word: Column, next_word: Column, buckets: int) -> list[Column]:
    suffix = substring(word, -_SUFFIX_CHARS, _SUFFIX_CHARS)
    digests = [F.hash(word), F.hash(lit(1), word, next_word), F.hash(lit(2), suffix)]
    return [pmod(digest, lit(buckets)) for digest in digests]


def _trusted_share() -> Column:
    return try_divide(F.sum("trusted"), F.sum("raw")).alias("share")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _hash_windows(items: Column, offsets: Sequence[int]) -> Column:
    """Hash the items at ``offsets`` within each sliding window that fits inside the array."""
    positions = when(
        size(items) > offsets[-1], sequence(lit(0), size(items) - offsets[-1] - 1)
    )
    digests = transform(
        positions, lambda pos: xxhash64(*(items[pos + offset] for offset in offsets))
    )
    return coalesce(digests, array().cast("array<bigint>"))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts with no duplicates."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_digest, next_digest = (
                get(sorted_windows, i + offset)["digest"] for offset in (-1, 1)
            )
            return window["digest"].eqNullSafe(prev_digest) | window[
                "digest"
            ].eqNullSafe(next_digest)

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        window_size = lit(_REPEAT_WINDOW)
        return _array_sum(
            transform(
                positions,
                lambda pos, i: least(get(positions, i + 1) - pos, window_size),
            )
        )

    indexed_windows = transform(
        windows, lambda digest, pos: struct(digest.alias("digest"), pos.alias("place"))
    )
    word_count = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_positions),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), word_count).otherwise(0)
