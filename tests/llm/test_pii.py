import random

import numpy as np
import pytest

from salesmill.llm.pii import (
    PiiModel,
    estimate_accuracies,
    find_personal_data,
    mask_personal_data,
)
from salesmill.llm.pii_labelers import LABELERS, find_candidates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import pii_spans
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# All names, numbers and addresses in this file are synthetic test data.
EXPECTED_REDACTIONS = {
    "é write to jo.7@mail.example.com, thanks": "é write to [EMAIL], thanks",
    "reach jo [at] example [dot] org now": "reach [EMAIL] now",
    "from 10.2.3.4 4111 1111 1111 1111.": "from [IP] [CARD].",
    "paid with 9807915762804490 today": "paid with [CARD] today",
    "call (555) 010-7713 or +1 (017) 555-7713": "call [PHONE] or [PHONE]",
    "SSN 123-45-6789": "SSN [NATIONAL_ID]",
    "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
    "Dear Dr. Okafor and Maria Garcia": "Dear [NAME] and [NAME]",
    "My name is Priya Natarajan.": "My name is [NAME].",
    "Dear Ahmed Khan, welcome": "Dear [NAME], welcome",
}
NON_PII_TEXTS = [
    "tracking 1234567890123",
    "at John Rylands University",
    "see 300.1.2.999",
    "CC BY-NC 4.0",
    "John John",
]
NON_PII_TEXTS += [
    "created at 1700000000123457",
    "seen 1700000000123457",
    "Dear Customer",
    "All Rights Reserved",
]


def test_rule_spans_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "@b.c",
        "@",
        ".",
        "+",
        "+1",
        "-",
        " ",
        "(",
        "0",
        "25",
        "300",
        ".1.2",
        "4111",
        "1111",
        "é",
        "\n",
    ]
    docs = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1500)]
    docs_df = with_conflicting_columns(make_documents(spark, docs))
    detections = collect_rows(
        find_personal_data(docs_df, PiiModel.fit(docs_df)), "doc_id", "spans"
    )
    rule_spans = [
        (doc_id, [tuple(span[:3]) for span in spans if span.base])
        for doc_id, spans in detections
    ]
    assert_same_rows(rule_spans, [(doc_id, pii_spans(text)) for doc_id, text in docs])
    assert {span[0] for _, spans in rule_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_masks_pii_and_leaves_other_text_unchanged(spark):
    long_runs = ["a" * 300_000 + "@", "1" * 300_000 + ".1.1.1", "1 " * 100_000]
    unchanged = [*NON_PII_TEXTS, *long_runs, *(text for _, text in edge_case_rows())]
    docs = with_conflicting_columns(
        make_documents(spark, list(enumerate([*EXPECTED_REDACTIONS, *unchanged])))
    )
    masked_df = mask_personal_data(docs, PiiModel.fit(docs))
    assert masked_df.columns == docs.columns
    assert [text for _, text in sorted(collect_rows(masked_df, "doc_id", "text"))] == [
        *EXPECTED_REDACTIONS.values(),
        *unchanged,
    ]


def test_classifier_outperforms_majority_vote_on_held_out_spans(spark):
    rng = random.Random(8)
    templates = {
        True: [
            "dear {} replied quickly",
            "nurse {} replied quickly",
            "witness {} testified today",
        ],
        False: [
            "in {} flooded again",
            "beyond {} flooded again",
            "toward {} was paved",
        ],
    }

    def make_example(doc_id: int, known_word_rate: float) -> tuple[int, str, bool]:
        is_name = doc_id % 2 == 0
        words = generate_text(doc_id, 2).title().split()
        if rng.random() < known_word_rate:
            words[1] = rng.choice(
                ["Smith", "Weber", "Lopez"] if is_name else ["Park", "Bridge", "Road"]
            )
        return (
            doc_id,
            f"{generate_text(-doc_id, 4).lower()} {rng.choice(templates[is_name]).format(' '.join(words))}",
            is_name,
        )

    model = PiiModel.fit(
        make_documents(spark, [make_example(doc_id, 0.3)[:2] for doc_id in range(3000)])
    )
    held_out = [make_example(doc_id, 0) for doc_id in range(3000, 3400)]
    spans_by_doc = dict(
        collect_rows(
            find_personal_data(
                make_documents(spark, [row[:2] for row in held_out]), model
            ),
            "doc_id",
            "spans",
        )
    )
    model_hit_labels = [
        is_name for doc_id, _, is_name in held_out if spans_by_doc[doc_id]
    ]
    vote_hit_labels = [
        row[2]
        for row in held_out
        for candidate in find_candidates(row[1])
        if sum(labeler(candidate) for labeler in LABELERS) > 0
    ]
    assert sum(model_hit_labels) >= 0.9 * 200 and sum(model_hit_labels) >= 0.9 * len(
        model_hit_labels
    )
    assert sum(vote_hit_labels) < 0.5 * 200


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert collect_rows(find_personal_data(docs, PiiModel.fit(docs))) == []
