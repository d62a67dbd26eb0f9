"""Identify languages by cross-parsing (Ziv and Merhav, 1993) against a reference sample of each language."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from salesmill.llm.automata import SuffixAutomaton
from salesmill.llm.batches import make_text_udf, expand_struct
from salesmill.plans.lookup import Lookup
from salesmill.plans.session import shuffle_partitions

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_BINS_PER_E_FOLD = 16
_LAST_RESORT = 100
_MAX_SAMPLED_BYTES = 32 << 20
_HELD_OUT = slice(3, None, 8)
# Fraction of the gap between a language's typical phrase rate and its noise rate tolerated before the score drops.
_FREE_SHARE = 0.25


class LanguageProfile:
    """A suffix automaton over a ``sample`` of normalised text, with baseline phrase rates (phrases per byte).

    Every eighth text is held out to estimate ``usual_rate`` and, with the bytes shuffled, ``noise_rate``. With fewer
    than four texts the rates cannot be estimated, and any text is treated as a perfect fit.
    """

    def __init__(self, texts: Sequence[bytes]):
        texts = [normalize(text) for text in texts]
        held_out = np.frombuffer(bytearray(b" ").join(texts[_HELD_OUT]), np.uint8)
        del texts[_HELD_OUT]
        self.sample = b" ".join(texts)
        self.automaton = SuffixAutomaton(self.sample)
        calibration_texts = [
            held_out.tobytes(),
            np.random.default_rng(0).permutation(held_out).tobytes(),
        ]
        rates = (
            self.automaton.count_phrases(calibration_texts) / len(held_out)
            if len(held_out)
            else (1, 1)
        )
        self.usual_rate, self.noise_rate = rates

    def fit_of(self, n_phrases: int, n_bytes: int) -> float:
        """Score goodness of fit from 0 (noise) to 1 (typical of the language), with extra tolerance for short texts."""
        rate = (n_phrases - 1 - math.sqrt(n_phrases)) / n_bytes
        rate_gap = self.noise_rate - self.usual_rate
        return (
            min(max((self.noise_rate - rate) / ((1 - _FREE_SHARE) * rate_gap), 0), 1)
            if rate_gap > 0
            else 1
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: dict[str, LanguageProfile]

    @classmethod
    def fit(cls, labelled: DataFrame, sample_bytes: int = 100_000) -> "LanguageModel":
        """Fit a profile for each ``lang`` on a sample of whole texts totalling at most ``sample_bytes``.

        Rows with a null ``text`` or ``lang``, or with no letters, are skipped, and texts are deduplicated. Sampling
        is hash-based and downweights long texts so that no single text dominates. A text longer than ``sample_bytes``
        is truncated, and used only if its language has no other. Automata are built on the executors. To bound the
        broadcast size, a ``ValueError`` is raised if the samples of all languages exceed 32 MiB in total.
        """
        samples = _sample_texts(labelled, sample_bytes)
        rows = (
            samples.groupBy("lang")
            .applyInArrow(_build_language_profile, "lang string, language binary")
            .collect()
        )
        return cls(
            {
                lang: cloudpickle.loads(pickled_profile)
                for lang, pickled_profile in sorted(rows)
            }
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on ``text``, without truncation or a shuffle.

    The text is greedily parsed into the longest phrases that occur in a language's sample. The phrase count times
    the log of the sample length estimates the cross-entropy. The language with the lowest is predicted, with ties
    broken by name. ``score`` is its softmax probability at a cost of one nat per extra phrase, multiplied by
    :meth:`LanguageProfile.fit_of`, so it is low both for ambiguous texts and for texts that fit no language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Duplicate
    rows are scored independently, and empty input produces no rows.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        _PickledByValue(model.languages)
    )
    predict_udf = make_text_udf(
        partial(_predict, languages=broadcast_profiles),
        "lang_pred string, score double",
    )
    return expand_struct(docs, predict_udf("text", col("text").rlike(_LETTER)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, and set ``lang`` to the prediction.

    If ``wanted`` is given, only those languages are kept. Otherwise, an empty model drops only the texts without
    letters and leaves ``lang`` unchanged.
    """
    if not model.languages and not wanted:
        return docs.where(col("text").rlike(_LETTER))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_wanted = (
        col("lang_pred").isin(*wanted) if wanted else col("lang_pred") != UNDETERMINED
    )
    filtered = predictions.where(is_wanted & (col("score") >= min_score))
    return filtered.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")


def normalize(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of non-letter ASCII characters into a single space."""
    letters = np.frombuffer(
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACES),
        np.uint8,
    )
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    return letters[keep_mask].tobytes()


class _PickledByValue:
    """Wrapper that serializes a value together with its class definitions and unpickles as the value itself.

    A plain broadcast would require those classes to be importable on the executors.
    """

    def __init__(self, value: object):
        self._image = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._image,)


def _sample_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample up to ``sample_bytes`` of text per language.

    A histogram of the random ranks gives an approximate cutoff, so little more than the sampled text is shuffled.
    """
    length = octet_length("text")
    rank = col("rank")
    size = col("size")
    uniform = (shiftrightunsigned(xxhash64("text"), 12) + 0.5) / float(2**52)
    ranked = labelled.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string"),
        substring(col("text").cast("binary"), 1, sample_bytes).alias("text"),
        least(length, lit(sample_bytes)).alias("size"),
        (
            log(uniform * length)
            + when(length > sample_bytes, _LAST_RESORT).otherwise(0)
        ).alias("rank"),
    )
    rank_bin = floor(rank * _BINS_PER_E_FOLD)
    lang_window = Window.partitionBy("lang")
    histogram = (
        ranked.drop("text")
        .distinct()
        .groupBy("lang", rank_bin.alias("bin"))
        .agg(F.sum(size).alias("size"))
    )
    selected_bins = histogram.withColumn(
        "before", F.sum(size).over(lang_window.orderBy("bin")) - size
    )
    selected_bins = selected_bins.where(col("before") < sample_bytes).groupBy("lang")
    cutoff_bins = Lookup(
        selected_bins.agg(F.max("bin").alias("last_bin"), F.sum(size).alias("found")),
        "lang",
    )
    if (
        cutoff_bins.table.agg(F.sum(least("found", lit(sample_bytes)))).first()[0] or 0
    ) > _MAX_SAMPLED_BYTES:
        raise ValueError(
            "the samples of all languages are too large to broadcast; lower sample_bytes"
        )

    candidates = cutoff_bins.join(ranked).where(rank_bin <= col("last_bin")).distinct()
    candidates = candidates.repartition(
        shuffle_partitions(labelled.sparkSession), "lang"
    )
    with_running_total = candidates.withColumn(
        "reached", F.sum(size).over(lang_window.orderBy(rank, "text"))
    )
    return with_running_total.where(col("reached") <= sample_bytes)


def _build_language_profile(texts: pa.Table) -> pa.Table:
    profile = LanguageProfile(texts.sort_by("reached")["text"].to_pylist())
    return pa.table(
        {"lang": texts["lang"][:1], "language": [cloudpickle.dumps(profile)]}
    )


def _predict(
    texts: Sequence[bytes], has_letters: Sequence[bool | None], languages: Broadcast
) -> list[tuple]:
    if not languages.value:
        return [(UNDETERMINED, 0.0)] * len(texts)
    names, profiles = zip(*languages.value.items())
    texts = [normalize(text) for text in texts]
    n_phrases = np.column_stack(
        [profile.automaton.count_phrases(texts) for profile in profiles]
    )
    phrase_costs = np.log([len(profile.sample) + 2 for profile in profiles])
    costs = n_phrases * phrase_costs / phrase_costs.mean()
    probs = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    return [
        (
            (names[best], prob * profiles[best].fit_of(counts[best], len(text)))
            if has_letter
            else (UNDETERMINED, 0.0)
        )
        for text, counts, best, prob, has_letter in zip(
            texts, n_phrases.tolist(), costs.argmin(1), probs, has_letters
        )
    ]
