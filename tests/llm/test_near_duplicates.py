import random

import numpy as np

from salesmill.llm import near_duplicates
from salesmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from salesmill.llm.set_overlap import count_overlaps, spanning_links
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_groups_match_brute_force(spark, no_broadcast):
    texts = [
        perturb_text(generate_text(seed % 6, 100), seed, seed % 11)
        for seed in range(150)
    ]
    chain = [generate_text(50, 100)]
    for step in range(12):
        chain.append(perturb_text(chain[-1], step, 4))
    boundary_texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i k",
        "A B C D E F G H l m",
        "ONE",
        "one two",
        "É",
        "é",
    ]
    docs = [
        ((i * 37) % 1009, text)
        for i, text in enumerate([*texts, *chain, *boundary_texts])
    ] + edge_case_rows()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, docs)),
        SimilarityConfig(shingle_words=2),
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 2))


def test_finds_pair_when_first_document_in_each_bucket_is_dissimilar(spark):
    # With one MinHash per half key, the first document, which has 70% of the others' words, shares most buckets.
    words = [f"w{i}" for i in range(100)]
    docs = [(n, " ".join(words[n * 7 : n * 7 + 70])) for n in range(5)] + [
        (10, " ".join(words)),
        (11, " ".join(words[:99])),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, docs), SimilarityConfig(1, half_keys=8, half_size=1)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 1))


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(1, 300)
    rows = [
        (doc_id, perturb_text(original, doc_id, doc_id % 2)) for doc_id in range(5, 400)
    ]
    rows += [
        (1, generate_text(2, 50)),
        (1, generate_text(2, 50)),
        (2, None),
        (3, None),
        (None, original),
        (4, perturb_text(original, 0, 30)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in (1, 2, 3, 4, 5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(make_documents(spark, []))) == []


def test_finds_pairs_at_similarity_threshold(spark):
    pair_words = [[f"p{pair}w{word}" for word in range(50)] for pair in range(500)]
    docs = [
        (2 * n + side, " ".join(words[5 * side :][:45]))
        for n, words in enumerate(pair_words)
        for side in (0, 1)
    ]
    assert (
        find_near_duplicate_groups(make_documents(spark, docs), SimilarityConfig(1))
        .where("NOT kept")
        .count()
        >= 498
    )
    assert SimilarityConfig().miss_probability < 1e-4


def test_templated_pages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CHUNK_SHINGLES", 30_000)
    rng = random.Random(1)
    passages = [generate_text(seed, 7) for seed in range(30)]
    docs = [
        (n, " ".join(f"{text} choice{rng.randrange(4)}" for text in passages))
        for n in range(600)
    ]
    expected = brute_force.near_duplicate_groups(docs, 2)
    assert 10 < sum(not row[3] for row in expected) < 300
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents(spark, docs), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )


def test_overlap_counts_and_spanning_forests_match_brute_force():
    rng = np.random.default_rng(2)
    sets = [
        np.unique(rng.zipf(1.1, size) % 9000) for size in rng.integers(1, 3000, 130)
    ]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[60:]] for left in sets[:60]
    ]
    assert count_overlaps(sets[:60], sets[60:]).tolist() == expected
    chain = rng.permutation(100) + 10
    roots, nodes = spanning_links(
        np.array([*chain[1:], 5, 3, 7]), np.array([*chain[:-1], 3, 5, 7])
    )
    assert list(zip(roots, nodes)) == [(3, 5), *((10, node) for node in range(11, 110))]
