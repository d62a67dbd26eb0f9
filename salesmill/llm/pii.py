"""Detect and mask PII with a span classifier trained by weak supervision from noisy labelers."""

import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, xxhash64

from salesmill.llm.batches import match_pattern, make_text_udf, expand_struct
from salesmill.llm.pii_labelers import (
    KINDS,
    LABELERS,
    LISTED_WORDS,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
    find_rule_spans,
)
from salesmill.llm.spans import SPANS_TYPE, SpanFinder, Span, mask
from salesmill.plans.scratch import materialize

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)
_EM_STEPS = 100
_FEATURES = 1 << 16
_TRAINING_STEPS = 60
_L2_PENALTY = 2.0
# Sample weight for candidates on which every labeler abstains. They are treated as negative examples.
_UNVOTED_WEIGHT = 0.05
_MARGIN = 0.5


@dataclass(frozen=True)
class PiiModel:
    """The estimated accuracy of each labeler, by name, and the weights of the logistic span classifier."""

    accuracies: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 20_000) -> "PiiModel":
        """Fit the model on the unlabeled candidate spans in ``docs``.

        Labeler accuracies are estimated from all candidates, aggregated in Spark into counts of the 3^4 vote patterns.
        The weighted votes then label up to ``max_examples`` distinct candidates, sampled by hash, to train the
        classifier. Its features are the span's characters and surrounding words rather than the votes, so it can
        classify spans on which every labeler abstains.
        """
        featurize_udf = make_text_udf(
            _descriptions, "array<struct<votes array<tinyint>, features array<int>>>"
        )
        candidates = materialize(
            docs.select(featurize_udf("text").alias("found")).select(inline("found"))
        )
        pattern_counts = sorted(candidates.groupBy("votes").count().collect())
        accuracies = estimate_accuracies(
            _build_vote_matrix(pattern_counts),
            np.array([count for _, count in pattern_counts], float),
        )

        examples = (
            candidates.distinct()
            .orderBy(xxhash64("votes", "features"))
            .limit(max_examples)
            .collect()
        )
        weights = _train_classifier(
            [row.features for row in examples],
            _build_vote_matrix(examples),
            _logit(accuracies),
        )
        return cls(
            {
                labeler.__name__: float(accuracy)
                for labeler, accuracy in zip(LABELERS, accuracies)
            },
            weights,
        )

    def judge(self) -> Callable[[Candidate], bool]:
        """Return a predicate that accepts a span if the summed classifier and vote log odds exceed the margin.

        Only this predicate is serialized to Spark tasks.
        """
        vote_weights = _logit(np.array(list(self.accuracies.values())))
        weights = self.weights
        return (
            lambda candidate: _apply_labelers(candidate) @ vote_weights
            + weights[_extract_features(candidate)].sum()
            > _MARGIN
        )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per vote pattern, with -1, 0 or 1 for each labeler, and ``counts`` holds each pattern's
    frequency. Labelers are assumed to make independent errors and to be better than random. A weak prior regularises
    the estimates for labelers that rarely overlap with another.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        pii_probs = _sigmoid(votes @ _logit(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = estimate.clip(*_ACCURACY_RANGE)
    return accuracies


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` (sorted by kind, then start offset) and ``masked_text`` columns without a shuffle.

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers are detected
    by fixed rules and always reported. Looser candidates are reported only if the model accepts them. These include
    obfuscated email addresses, other long card-like numbers, national phone numbers, bank accounts and any run of
    capitalised words as a possible name. Null and empty texts have no spans and are left unchanged. Each row,
    including duplicates, is scanned independently and without truncation. Empty input returns no rows.
    """
    scan_udf = make_text_udf(
        partial(_scan, accepts=model.judge()), f"spans {SPANS_TYPE}, masked_text string"
    )
    return expand_struct(docs, scan_udf("text")).withColumn(
        "masked_text", coalesce("masked_text", "text")
    )


def mask_personal_data(
    docs: DataFrame, model: PiiModel, also: SpanFinder | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, without adding columns.

    Spans found by ``also`` are masked in the same pass, so neither scan's tags hide part of a span from the other.
    """
    accepts = model.judge()

    def mask_batch(texts: Sequence[bytes]) -> list[str | None]:
        results = zip(
            texts, _scan(texts, accepts), also(texts) if also else [()] * len(texts)
        )
        return [
            mask(raw.decode(errors="replace"), [*spans, *extra]) if extra else masked
            for raw, (spans, masked), extra in results
        ]

    return docs.withColumn(
        "text", coalesce(make_text_udf(mask_batch, "string")("text"), "text")
    )


def _prefilter_texts(texts: Sequence[bytes]) -> list[str]:
    """Decode the texts, substituting an empty string for those that cannot contain a span."""
    return [
        text.decode(errors="replace") if matched else ""
        for text, matched in zip(texts, match_pattern(texts, PREFILTER_PATTERN))
    ]


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _build_vote_matrix(rows: Sequence) -> np.ndarray:
    return np.array([row.votes for row in rows], int).reshape(-1, len(LABELERS))


def _extract_features(candidate: Candidate) -> list[int]:
    """Return hashed features for the span's shape, prefix, letter trigrams and neighbouring tokens by offset.

    ``LISTED_WORDS`` are excluded to avoid label leakage: they alone would predict the labels, and the classifier would
    learn nothing else.
    """
    text = candidate.text.lower()
    before, after = (
        re.findall(r"\w+|\S", side.lower())
        for side in (candidate.before, candidate.after)
    )
    filtered_text = " ".join(word for word in text.split() if word not in LISTED_WORDS)
    neighbours = [*zip((-1, -2, -3), reversed(before)), *zip((1, 2, 3), after)]
    features = [
        ("shape", re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", text))),
        ("start", filtered_text[:2]),
    ]
    features += [
        ("letters", trigram)
        for trigram in re.findall(r"(?=([^\W\d]{3}))", filtered_text)
    ]
    features += [
        (offset, word) for offset, word in neighbours if word not in LISTED_WORDS
    ]
    return sorted(
        {
            zlib.crc32(f"{candidate.kind} {name} {value}".encode()) % _FEATURES
            for name, value in features
        }
    )


def _descriptions(texts: Sequence[bytes]) -> list[list[tuple]]:
    return [
        (
            [
                (_apply_labelers(candidate), _extract_features(candidate))
                for candidate in find_candidates(text)
            ]
            if text
            else []
        )
        for text in _prefilter_texts(texts)
    ]


def _scan(texts: Sequence[bytes], accepts: Callable[[Candidate], bool]) -> list[tuple]:
    results = []
    for text in _prefilter_texts(texts):
        spans = _find_spans(text, accepts) if text else []
        results.append((spans, mask(text, spans) if spans else None))
    return results


def _find_spans(text: str, accepts: Callable[[Candidate], bool]) -> list[Span]:
    spans = list(find_rule_spans(text))
    is_covered = bytearray(len(text))
    for span in spans:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for candidate in find_candidates(text):
        if not all(is_covered[candidate.start : candidate.end]) and accepts(candidate):
            spans.append(
                Span(candidate.kind, candidate.start, candidate.end, base=False)
            )
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _train_classifier(
    examples: Sequence[Sequence[int]], votes: np.ndarray, vote_weights: np.ndarray
) -> np.ndarray:
    """Train logistic regression with AdaGrad on the weighted-vote labels, weighting each example by its confidence."""
    feature_ids = np.array(
        [feature for example in examples for feature in example], int
    )
    example_ids = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    pii_probs = _sigmoid(votes @ vote_weights)
    labels = pii_probs > 0.5
    sample_weights = np.where(
        votes.any(axis=1), abs(2 * pii_probs - 1), _UNVOTED_WEIGHT
    )
    weights = np.zeros(_FEATURES)
    squared_grad_sum = np.ones(_FEATURES)
    for _ in range(_TRAINING_STEPS):
        errors = sample_weights * (
            _sigmoid(np.bincount(example_ids, weights[feature_ids], len(examples)))
            - labels
        )
        gradient = (
            np.bincount(feature_ids, errors[example_ids], _FEATURES)
            + _L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum) / (2 * _L2_PENALTY)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
