import random

import pytest
from pyspark.sql.functions import col

from salesmill.llm import divergence, term_counts
from salesmill.llm.divergence import audit_sources
from salesmill.llm.term_counts import count_terms, source_groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import source_divergence
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def small_portions(monkeypatch, settings):
    """Reduce batch sizes so that keys and documents span batch boundaries within a task."""
    monkeypatch.setattr(term_counts, "_CHUNKS_AT_ONCE", 500)
    monkeypatch.setattr(term_counts, "_TALLY_BYTES_AT_ONCE", 2000)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "23")


@pytest.mark.parametrize("min_docs, top_terms", [(10, 10), (1, 3)])
def test_audit_matches_brute_force(
    spark, small_portions, no_broadcast, min_docs, top_terms
):
    rng = random.Random(3)

    def add_punctuation(text):
        return "".join(
            word + rng.choice([" ", " ", ", ", "-", "7", "_\x1f", ".\n", " "])
            for word in text.split()
        )

    lang_source_pairs = [
        (lang, source)
        for lang in ("en", "de", None)
        for source in ("web", "web", "é", "", None, "\U0001f381")
    ]
    docs = [
        (
            n * 2**50 - 99,
            add_punctuation(generate_text(n, 50, 60 + 40 * (n % 7))),
            *rng.choice(lang_source_pairs),
        )
        for n in range(200)
    ]
    docs += [(*row, "en", "odd") for row in edge_case_rows()] + [
        docs[0],
        (1, "12 !", "en", "no terms"),
    ]
    docs += [
        (2, "", "no terms", "a"),
        (3, None, "no terms", "b"),
        (4, "one source", "alone", "a"),
    ]
    audit = audit_sources(
        with_conflicting_columns(make_documents(spark, docs, DOCS_SCHEMA)),
        min_docs,
        top_terms,
    )
    assert audit.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert_same_rows(audit, source_divergence(docs, min_docs, top_terms))


def test_document_frequency_counts_each_document_once_across_chunks(spark):
    rows = [
        (1, "Few few, few-few (many", "en", "a"),
        (2, "FEW! many)", "en", "b"),
        (3, "Many", "en", "b"),
    ]
    docs = make_documents(
        spark, [*rows, rows[1], (4, "few many", "de", "a")], DOCS_SCHEMA
    )
    groups = source_groups(docs)
    counts = (
        count_terms(docs, groups, min_docs=3)
        .join(groups.table, ["lang", "group"])
        .drop("group")
    )
    assert_same_rows(counts, [("en", "many", 1, 4, "a"), ("en", "many", 3, 4, "b")])


def test_breaks_ties_by_item_byte_order(spark):
    docs = [
        (1, "\U0001f381 ￮ z", "en", "a"),
        (2, "other", "en", "\U0001f381"),
        (3, "other", "en", "￮"),
    ]
    audit = (
        audit_sources(make_documents(spark, docs, DOCS_SCHEMA), min_docs=1)
        .where("source = 'a'")
        .orderBy("part", "rank")
    )
    assert [item for item, in collect_rows(audit, "item")] == [
        "￮",
        "\U0001f381",
        "z",
        "￮",
        "\U0001f381",
    ]


def test_scaled_proportion_is_exact_for_large_counts(spark):
    rows = [
        (count, 3 * count + 1, 10**7)
        for count in (0, 9_223_372_034, 9_223_372_035, 7 * 10**15 + 1)
    ]
    counts_df = make_documents(spark, rows, "count bigint, total bigint, terms bigint")
    expected = [
        (1 + 10**9 * (count + 2) // (total + 2 * vocab_size),)
        for count, total, vocab_size in rows
    ]
    assert_same_rows(
        counts_df.select(divergence._scaled_proportion(col("count"), "total")), expected
    )


def test_empty_table(spark):
    assert collect_rows(audit_sources(make_documents(spark, [], DOCS_SCHEMA))) == []
