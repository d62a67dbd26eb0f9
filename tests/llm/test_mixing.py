import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from salesmill.llm.mixing import assign_cyclic_weights, mix_sources, repeat_copies
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    split_words,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_each_source_is_within_half_a_document_of_its_target(spark, no_broadcast):
    rng = random.Random(3)
    sources = ["", "B", "a", "hot", "é", "🎁", None]
    rows = [
        (n, "w " * rng.randrange(60), rng.choices(sources, [1, 5, 2, 20, 1, 3, 4])[0])
        for n in range(1500)
    ]
    rows += [(*row, "hot") for row in edge_case_rows() if len(row[1] or "") < 100] + [
        (-1, None, "🎁 empty")
    ]
    docs = with_conflicting_columns(make_documents(spark, rows, DOCS_SCHEMA))
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    result = mixed_df.collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.mixture_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert_same_rows(
        [
            (row.doc_id, row["size"], row.source_size, row.target, row.key)
            for row in result
        ],
        [
            (doc_id, len(split_words(text)), sizes[source], targets[source], "mine")
            for doc_id, text, source in rows
        ],
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row["size"]
        for row in result
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target) <= 30
        )
    assert repeat_copies(mixed_df).count() == sum(row.copies for row in result)
    assert "Python" not in explain_plan(mixed_df)


def test_sampling_is_deterministic_and_inclusion_odds_scale_with_size(spark):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"),
        lit("s").alias("source"),
        (1 + col("id") % 2 * 3).alias("n"),
    )
    weights = make_documents(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    first_run, second_run = (
        collect_rows(mix_sources(df, weights, 0.5, size=col("n")), "doc_id", "copies")
        for df in (docs, docs.repartition(5))
    )
    assert sorted(first_run) == sorted(second_run)
    p_short, p_long = (
        sum(copies for doc_id, copies in first_run if doc_id % 2 == parity) / 3000
        for parity in (0, 1)
    )
    assert (p_long / (1 - p_long)) / (p_short / (1 - p_short)) == pytest.approx(
        4, rel=0.2
    )


@pytest.mark.parametrize("size_power", [0, 1])
def test_sample_is_prefix_of_documents_sorted_by_odds(spark, size_power):
    rng = random.Random(5)
    rows = [
        (doc_id, rng.choice("aab"), int(rng.paretovariate(1.5) * 10))
        for doc_id in range(3000)
    ]
    docs = make_documents(spark, rows, "doc_id bigint, source string, n bigint")
    weights = make_documents(spark, [("a", 3.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mix_sources(
        docs, weights, 1.2, size=col("n"), size_power=size_power, seed=7
    )

    digests = dict(docs.selectExpr("doc_id", "xxhash64(7, doc_id, n)").collect())
    uniform = {doc_id: digest % 2**64 / 2**64 for doc_id, digest in digests.items()}
    expected = []
    for source_name, share in (("a", 0.75), ("b", 0.25)):
        sizes = {doc_id: size for doc_id, source, size in rows if source == source_name}
        full_copies, remaining = divmod(
            1.2 * share * sum(size for *_, size in rows), sum(sizes.values())
        )
        for doc_id in sorted(
            sizes,
            key=lambda doc: uniform[doc]
            / (1 - uniform[doc])
            / sizes[doc] ** size_power,
        ):
            expected.append(
                (doc_id, int(full_copies) + (sizes[doc_id] / 2 <= remaining))
            )
            remaining -= sizes[doc_id]
    assert {copies for _, copies in expected} == {0, 1, 2}
    assert_same_rows(mixed_df.select("doc_id", "copies"), expected)


def test_handles_zero_or_missing_weights_and_empty_input(spark):
    docs = make_documents(
        spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")], DOCS_SCHEMA
    )
    weights = make_documents(
        spark, [("x", 1.0), ("y", 0.0), ("unknown", 5.0)], WEIGHTS_SCHEMA
    )
    assert_same_rows(
        mix_sources(docs, weights).select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )
    assert mix_sources(docs.limit(0), weights).count() == 0
