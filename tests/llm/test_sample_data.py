"""Check the predefined queries on the smallest sample dataset against brute-force results or its labels."""

import hashlib
from collections import Counter

import pytest

from salesmill.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import sha256, split_words


@pytest.fixture(scope="module")
def data_dir(dataset):
    return dataset("sf0.001")


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return lambda name, *columns: collect_rows(
        queries.read_corpus_table(spark, data_dir, name), *columns
    )


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


def summarize_spans(spans: list[tuple], kinds: str) -> tuple:
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds.split()), sha256(
        ",".join("{}:{}:{}".format(*span) for span in spans)
    )


def test_url_verdicts(spark, data_dir, table):
    expected = [
        (page_id, *brute_force.url_verdict(url, queries.URL_RULES))
        for page_id, url in table("pages", "page_id", "url")
    ]
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)


def test_source_mix(spark, data_dir, docs):
    mixed_rows = queries.source_mix(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in mixed_rows],
        [(doc_id, len(split_words(text))) for doc_id, text in docs],
    )
    for source in {row.source for row in mixed_rows}:
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_benchmark_overlap(spark, data_dir, table, docs):
    hits = brute_force.benchmark_hits(docs, table("benchmark"))
    expected = [
        (*row, len(items), sha256(",".join(items)), row[2] > 0) for *row, items in hits
    ]
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_near_duplicates(spark, data_dir, docs):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        brute_force.near_duplicate_groups(docs, 2),
    )


def test_quality_verdicts(spark, data_dir, table, docs):
    verdicts = collect_rows(queries.quality_verdicts(spark, data_dir))
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs],
    )
    labels = dict(table("labels", "doc_id", "quality"))
    is_correct = [
        row[7] == labels[row[0]] for row in verdicts if row[0] in labels and not row[6]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_repeated_passages(spark, data_dir, docs):
    expected = [
        (*row, sha256(kept_text))
        for *row, kept_text in brute_force.remove_repeated_spans(docs, 13)
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_personal_data_spans(spark, data_dir, docs):
    expected = [
        (doc_id, *summarize_spans(brute_force.pii_spans(text), "email ip card phone"))
        for doc_id, text in docs
    ]
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, table):
    labels = dict(table("documents", "doc_id", "lang"))
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in queries.languages(spark, data_dir).where("held_out").collect()
    ]
    assert len(is_correct) > len(labels) / 5 and sum(is_correct) >= 0.95 * len(
        is_correct
    )


def test_source_divergence(spark, data_dir, table):
    expected = brute_force.source_divergence(
        table("documents", "doc_id", "text", "lang", "source")
    )
    assert_same_rows(queries.source_divergence(spark, data_dir), expected)


def test_repeated_bytes(spark, data_dir, docs):
    deduplicated_rows = brute_force.without_repeated_bytes(docs, 400, keep_first=False)
    expected = [
        (*row, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *row, spans, kept_bytes in deduplicated_rows
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_importance_sample(spark, data_dir, table, docs):
    expected = brute_force.importance_ranks(
        docs, [text for text, in table("benchmark", "text")], max_words=1
    )
    assert_same_rows(queries.importance_sample(spark, data_dir), expected)


def test_chat_digests(spark, data_dir, table):
    digests_df = queries.chat_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )
    expected = brute_force.chat_digests(
        table("conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(digests_df.select(digests_df.columns[:5]), expected)
