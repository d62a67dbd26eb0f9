import pytest

from salesmill.llm.decontamination import decontaminate, find_benchmark_passages
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_hits_match_brute_force(spark, broadcast_bytes):
    items = [(item_id, generate_text(item_id, 30)) for item_id in (1, 2, 10)]
    items += [
        items[0],
        (3, items[1][1]),
        (4, "Short, item!"),
        (5, None),
        (6, "?!"),
        (None, "no id here"),
    ]
    first_item_words = items[0][1].split()
    docs = [
        (1, f"{generate_text(20, 40)} {items[1][1]} {items[2][1]}"),
        (2, "--".join(first_item_words[5:15]).replace("k", "K")),
        (3, " ".join(first_item_words[5:14])),
        (4, first_item_words[14]),
        (5, "a SHORT item; no id here, and shortitem"),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, docs).coalesce(1).sortWithinPartitions("doc_id")
    )
    hits_df = find_benchmark_passages(
        docs_df,
        make_documents(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        hits_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        benchmark_hits(docs, items),
    )


def test_removes_spans_or_documents_without_shuffle(spark):
    rows = [
        (1, "Before. What is é? After"),
        (2, "What is e?"),
        (3, None),
        (4, "what, IS é"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    benchmark = make_documents(spark, [(1, "what is é")], ITEMS_SCHEMA)
    trimmed_df = decontaminate(docs, benchmark, "spans")
    filtered_df = decontaminate(docs, benchmark)
    assert trimmed_df.columns == filtered_df.columns == docs.columns
    assert collect_rows(trimmed_df, "text") == [
        ("Before. After",),
        ("What is e?",),
        (None,),
        ("",),
    ]
    assert collect_rows(filtered_df, "doc_id", "row") == [(2, "mine"), (3, "mine")]
    assert "Exchange" not in explain_plan(filtered_df)


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b")])
    benchmark = make_documents(spark, [(1, "a")], ITEMS_SCHEMA)
    assert collect_rows(
        find_benchmark_passages(docs, benchmark.limit(0)), "n_words", "contaminated"
    ) == [(2, False)]
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
