import zlib

import numpy as np
import pytest

from salesmill.llm.crc import SpanCrc
from salesmill.llm.resampling import (
    HashedNgramFeatures,
    ImportanceModel,
    add_importance_weights,
    rank_by_importance,
    resample,
)
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.brute_force import importance_ranks
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RANK_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


@pytest.mark.parametrize("block_bytes", [4, 7, 256])
def test_span_crc_matches_zlib_for_any_length(block_bytes):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 6000, np.uint8)
    lengths = np.array([*range(1, 30), 255, 256, 257, 511, 512, 513, 5000])
    starts = rng.integers(0, 1000, len(lengths))
    expected = [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert (
        SpanCrc(block_bytes).of_spans(data, starts, starts + lengths).tolist()
        == expected
    )
    assert len(SpanCrc(block_bytes).of_spans(data, starts[:0], starts[:0])) == 0


@pytest.mark.parametrize(
    "max_words, buckets, percent", [(1, 10_000, 10), (3, 97, 100), (2, 1, 50)]
)
def test_ranks_match_brute_force(spark, max_words, buckets, percent):
    # Use enough documents to produce tied scores.
    docs = [(i - 50, generate_text(i, i % 45)) for i in range(600)] + edge_case_rows()
    docs += [*3 * [docs[40]], (None, generate_text(1, 30)), (700, "A-b_c,,É é 1.5" * 9)]
    target_texts = [generate_text(1, 200, vocabulary=40), None, ""]
    docs_df = with_conflicting_columns(make_documents(spark, docs))
    model = ImportanceModel.fit(
        docs_df,
        make_documents(spark, list(enumerate(target_texts))),
        HashedNgramFeatures(max_words, buckets),
    )
    ranked_df = rank_by_importance(docs_df, model, percent)
    assert_same_rows(
        ranked_df.select(*RANK_COLUMNS),
        importance_ranks(docs, target_texts, max_words, buckets, percent),
    )


def test_sample_favors_target_distribution_and_preserves_columns(spark, no_broadcast):
    rows = [
        (n, generate_text(n, 60, vocabulary=30 if n % 5 == 0 else 30_000))
        for n in range(500)
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    model = ImportanceModel.fit(
        docs, make_documents(spark, [(0, generate_text(-1, 50_000, vocabulary=30))])
    )
    sample_df = resample(docs, model, percent=8)
    assert sorted(sample_df.columns) == sorted(docs.columns)
    sampled_rows = sorted(collect_rows(sample_df, "rank", "doc_id", "text", "score"))
    assert [row[0] for row in sampled_rows] == list(range(1, 41))
    assert all(row[1:] == (*rows[row[1]], "mine") for row in sampled_rows)
    assert sum(row[1] % 5 == 0 for row in sampled_rows) > 25
    assert sampled_rows != sorted(
        collect_rows(
            resample(docs, model, percent=8, seed=1), "rank", "doc_id", "text", "score"
        )
    )


def test_adding_importance_weights_does_not_shuffle(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    weighted_df = add_importance_weights(docs, ImportanceModel.fit(docs, docs))
    assert collect_rows(weighted_df) == [(1, "a b", 2, 3, 0), (2, None, 0, 0, 0)]
    assert "Exchange" not in explain_plan(weighted_df)


def test_handles_empty_inputs_and_zero_sample_size(spark):
    docs = [(doc_id, generate_text(doc_id, 25)) for doc_id in range(9)]
    docs_df = make_documents(spark, docs)
    empty_df = make_documents(spark, [])
    ranked_df = rank_by_importance(docs_df, ImportanceModel.fit(docs_df, empty_df))
    assert_same_rows(
        ranked_df.select(*RANK_COLUMNS), importance_ranks(docs, [], max_words=2)
    )
    assert (
        collect_rows(
            rank_by_importance(empty_df, ImportanceModel.fit(empty_df, docs_df))
        )
        == []
    )
