import pytest

from salesmill.llm.substrings import level_lengths, remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    edge_case_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def test_level_lengths_roughly_double():
    assert level_lengths(13, 7) == [7, 13]
    assert level_lengths(50, 4) == [4, 7, 13, 25, 50]
    assert level_lengths(1, 1) == [1]


@pytest.mark.parametrize("min_words, shortest", [(13, 7), (16, 2)])
def test_removed_words_match_brute_force(spark, no_broadcast, min_words, shortest):
    shared_words = generate_text(1, 60).split()
    texts = [generate_text(seed, 80, vocabulary=2) for seed in range(25)]
    for seed in range(100, 200):
        texts.append(
            f"{generate_text(seed, seed % 9)} {' '.join(shared_words[seed % 7 :][: seed % 30])} {generate_text(-seed, 3)}"
        )
    texts += [perturb_text(generate_text(7, 200), seed, seed) for seed in range(8)] + [
        "la " * 50,
        "la " * 13,
        generate_text(8, 20) * 3,
    ]
    docs = [
        ((i * 37) % 211 - 50, text) for i, text in enumerate(texts)
    ] + edge_case_rows()
    docs += [
        docs[30],
        (docs[31][0], generate_text(7, 200)),
        (None, generate_text(7, 200)),
        (9999, generate_text(9000, 30_000)),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, docs)), min_words, shortest
    )
    result = [
        (*row[:3], " ".join(split_words(row[3])))
        for row in collect_rows(
            deduplicated_df, "doc_id", "n_words", "n_removed", "text"
        )
    ]
    assert_same_rows(result, remove_repeated_spans(docs, min_words))


def test_preserves_whitespace_in_remaining_text(spark, no_broadcast):
    docs = make_documents(
        spark,
        [(1, "a b c"), (2, " x\ta b  c\n\ny "), (3, None)],
        "doc_id int, text string",
    )
    assert_same_rows(
        remove_repeated_passages(docs, 3, 2).select("text"),
        [("a b c",), (" x\ty ",), (None,)],
    )


def test_handles_no_repeats_and_empty_input(spark):
    docs = make_documents(spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))])
    assert collect_rows(remove_repeated_passages(docs), "n_words", "n_removed") == [
        (30, 0),
        (30, 0),
    ]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
