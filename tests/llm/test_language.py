import math
import random

import pytest

from salesmill.llm.automata import SuffixAutomaton
from salesmill.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    normalize,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import count_phrases
from tests.llm.corpus import make_documents, edge_case_rows, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages; the first two share an alphabet.
SYLLABLES = {"aa": "ta ri no ke su", "bb": "at ir on ek us", "cc": "жи ло ма ту"}


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_phrase_counts_match_brute_force_for_any_alphabet_and_length():
    rng = random.Random(8)
    alphabets = (
        (b"ab", 500),
        (b"abc ", 900),
        (b"a", 3),
        (b"a", 0),
        (range(1, 256), 5000),
    )
    samples = [bytes(rng.choices(letters, k=size)) for letters, size in alphabets]
    texts = [
        bytes(rng.choices(b"aaabbc ", k=size)) for size in (0, 1, 40, 511, 512, 3000)
    ]
    texts += [samples[0], samples[-1][7:4000], b"a" * 2000, b"\xff" + 2 * samples[-1]]
    for sample in samples:
        assert SuffixAutomaton(sample).count_phrases(texts).tolist() == [
            count_phrases(text, sample) for text in texts
        ]


def test_fit_samples_whole_texts_up_to_size_limit(spark):
    rows = [(n, generate_language_text("aa", n, 20 + n), "aa") for n in range(200)] + [
        (200, generate_language_text("bb", 1, 3000), "bb")
    ]
    train_df = make_documents(spark, rows + 50 * rows[:1], DOCS_SCHEMA)
    texts = [text.encode() for _, text, _ in rows]
    uncapped, capped = (
        LanguageModel.fit(train_df, size).languages for size in (10**7, 3000)
    )
    # One eighth of the sampled texts is held out.
    assert (
        sum(text in uncapped["aa"].sample for text in texts) == 175
        and uncapped["bb"].sample == texts[-1]
    )
    assert (
        1500
        < sum(len(text) + 1 for text in texts if text in capped["aa"].sample)
        == len(capped["aa"].sample) + 1
    )
    assert len(capped["aa"].sample) <= 3000 == len(capped["bb"].sample)


def test_predictions_match_brute_force_and_break_ties_alphabetically(spark):
    train_rows = [
        (n, generate_language_text(lang, n, 60), lang)
        for lang in SYLLABLES
        for n in range(12)
    ]
    model = LanguageModel.fit(
        make_documents(
            spark,
            train_rows + [(n, text, "zz") for n, text, _ in train_rows[:12]],
            DOCS_SCHEMA,
        )
    )
    texts = [
        f"{generate_language_text('aa', -n, n % 5)} {generate_language_text('bb', -n, n % 7)} {generate_language_text('cc', -n, n % 3)}x"
        for n in range(60)
    ]

    def compute_cost(text, lang):
        sample = model.languages[lang].sample
        return count_phrases(normalize(text.encode()), sample) * math.log(
            len(sample) + 2
        )

    predictions = identify_language(
        make_documents(spark, list(enumerate(texts))), model
    )
    expected = [
        (text, min(sorted(model.languages), key=lambda lang: compute_cost(text, lang)))
        for text in texts
    ]
    assert_same_rows(predictions.select("text", "lang_pred"), expected)
    tied_text = generate_language_text("aa", 99, 50)
    random_text = "".join(random.Random(1).choices("жилоамту ", k=300))
    scores = dict(
        collect_rows(
            identify_language(
                make_documents(spark, [(1, tied_text), (2, random_text)]), model
            ),
            "text",
            "score",
        )
    )
    assert scores[tied_text] == pytest.approx(0.5) and scores[random_text] < 0.9


def test_normalize_keeps_only_letters():
    assert normalize("  ÉTÉ!! 12, Ok\x00".encode()) == "été ok ".encode()


def test_classifies_unseen_documents_using_full_text(spark):
    langs = ["aa"] * 60 + ["bb"] * 6 + ["cc"] * 6
    train_rows = [
        (n, generate_language_text(lang, n, 80), lang) for n, lang in enumerate(langs)
    ] + [(0, "ta", None), (0, None, "dd"), (0, "1", "dd")]
    model = LanguageModel.fit(make_documents(spark, train_rows, DOCS_SCHEMA))
    assert set(model.languages) == set(SYLLABLES)
    test_rows = [
        (n, generate_language_text(lang, 1000 + n, 12).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    test_rows += [
        (
            100,
            generate_language_text("aa", 1, 3000)
            + generate_language_text("bb", 1, 20_000),
            "bb",
        ),
        (101, None, "und"),
        (102, "12 ?! 🎁", "und"),
    ]
    predictions = identify_language(
        with_conflicting_columns(make_documents(spark, test_rows, DOCS_SCHEMA)), model
    )
    assert all(
        row.lang_pred == row.lang and (row.score > 0.9) == (row.lang != "und")
        for row in predictions.collect()
    )
    assert all(
        0 <= score <= 1
        for score, in collect_rows(
            identify_language(make_documents(spark, edge_case_rows()), model), "score"
        )
    )

    mixed_df = make_documents(
        spark,
        [
            (1, generate_language_text("cc", 1, 9), None),
            (2, "qqq", "aa"),
            (3, "", "aa"),
            (4, generate_language_text("aa", 1, 9), "cc"),
        ],
        DOCS_SCHEMA,
    )
    assert_same_rows(
        filter_by_language(mixed_df, model).select("doc_id", "lang"),
        [(1, "cc"), (4, "aa")],
    )
    assert collect_rows(
        filter_by_language(mixed_df, model, wanted=["aa"]), "doc_id"
    ) == [(4,)]


def test_empty_training_set_and_empty_input(spark):
    model = LanguageModel.fit(make_documents(spark, [], DOCS_SCHEMA))
    assert collect_rows(
        identify_language(make_documents(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert identify_language(make_documents(spark, []), model).count() == 0
    assert collect_rows(
        filter_by_language(make_documents(spark, [(1, "text"), (2, "?")]), model)
    ) == [(1, "text")]
