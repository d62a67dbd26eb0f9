import math
from collections import Counter

import pytest

from salesmill.llm.quality import QualityModel, score_quality
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HASH_EXPRESSIONS = ("hash(word)", "hash(1, word, following)", "hash(2, ending)")


def test_counts_match_brute_force(spark):
    texts = [generate_text(seed, seed * 3, vocabulary=2) for seed in range(40)]
    texts += [
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \n\nx \nx",
        "<#é|$>" * 3,
        generate_text(1, 15) + " " + generate_text(2, 70) + " " + generate_text(1, 15),
    ]
    docs = list(enumerate(texts)) + edge_case_rows()
    docs_df = with_conflicting_columns(make_documents(spark, docs))
    scored_df = score_quality(
        docs_df, QualityModel.fit(docs_df, docs_df.limit(0), buckets=64)
    )
    expected = [(doc_id, *quality_counts(text)) for doc_id, text in docs]
    assert_same_rows(
        scored_df.select("doc_id", *COUNT_COLUMNS, "kept", "words"),
        [(*row, not row[-1], "mine") for row in expected],
    )
    assert "Python" not in explain_plan(scored_df)


def test_model_rejects_junk_that_passes_heuristics_and_keeps_unseen_clean_text(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, vocabulary=300)) for doc_id in range(300)
    ]
    # Synthetic junk: clean text with exclamation marks or table separators between words.
    junk_rows = [
        (
            1000 + n,
            ("!! ", " | ")[n % 2].join(
                generate_text(-n - 1, 150, vocabulary=300).split()
            ),
        )
        for n in range(40)
    ]
    docs = make_documents(spark, clean_rows + junk_rows)
    scored_df = score_quality(
        docs, QualityModel.fit(docs, docs.where("doc_id < 150"), max_trusted=100)
    )
    assert_same_rows(
        scored_df.select("doc_id", "base_failed", "kept"),
        [(n, False, n < 1000) for n, _ in clean_rows + junk_rows],
    )


def test_scores_match_brute_force_multinomial_log_ratio(spark):
    trusted_docs = [
        (doc_id, generate_text(doc_id, 80, vocabulary=12)) for doc_id in range(20)
    ]
    docs = (
        trusted_docs
        + [
            (doc_id, generate_text(doc_id, 80, vocabulary=400))
            for doc_id in range(20, 60)
        ]
        + [(60, None), (61, "é")]
    )
    ngrams = [
        (doc_id, word, next_word, word[-2:])
        for doc_id, text in docs
        for word, next_word in zip(split_words(text), [*split_words(text)[1:], None])
    ]
    ngrams_df = make_documents(
        spark, ngrams, "doc_id bigint, word string, following string, ending string"
    )
    features = {doc_id: [] for doc_id, _ in docs}
    for doc_id, *digests in collect_rows(
        ngrams_df.selectExpr("doc_id", *HASH_EXPRESSIONS)
    ):
        features[doc_id] += [digest % 512 for digest in digests]
    raw_counts, trusted_counts = (
        Counter(bucket for doc_id, _ in corpus for bucket in features[doc_id])
        for corpus in (docs, trusted_docs)
    )
    log_ratios = {
        bucket: math.log(
            (trusted_counts[bucket] + 5)
            / (raw_counts[bucket] * trusted_counts.total() / raw_counts.total() + 5)
        )
        for bucket in raw_counts
    }
    expected = {
        doc_id: sum(map(log_ratios.get, buckets)) / max(len(buckets), 1)
        for doc_id, buckets in features.items()
    }

    docs_df = make_documents(spark, docs)
    scored_df = score_quality(
        docs_df, QualityModel.fit(docs_df, docs_df.where("doc_id < 20"), buckets=512)
    )
    assert min(expected.values()) < -0.25 and max(expected.values()) > 0.25
    assert dict(collect_rows(scored_df, "doc_id", "log_ratio")) == pytest.approx(
        expected, abs=5e-4
    )
    assert sorted(collect_rows(scored_df.where("kept"), "doc_id")) == [
        (n,) for n in range(60) if expected[n] >= -0.25
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert collect_rows(score_quality(docs, QualityModel.fit(docs, docs))) == []
