import random
from os.path import commonprefix

import numpy as np
import pytest

from salesmill.llm import repeated_bytes
from salesmill.llm.repeated_bytes import remove_repeated_bytes
from salesmill.llm.suffix_arrays import SuffixArray
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, docs, min_bytes, keep_first, **kwargs):
    deduplicated_df = remove_repeated_bytes(
        with_conflicting_columns(make_documents(spark, docs)),
        min_bytes,
        keep_first,
        **kwargs,
    )
    rows = collect_rows(
        deduplicated_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    )
    actual = [
        (*counts, list(map(tuple, spans)), bytes(kept_bytes))
        for *counts, spans, kept_bytes in rows
    ]
    assert_same_rows(actual, without_repeated_bytes(docs, min_bytes, keep_first))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00a\xff"])
def test_suffix_order_and_previous_factors_match_brute_force(letters):
    rng = random.Random(len(letters))
    data = b"".join(
        bytes(rng.choices(letters, k=size)) + b"|" for size in (40, 1, 150, 40, 0, 9)
    )
    starts = [
        offset
        for offset, byte in enumerate(data)
        if byte != ord("|") and rng.random() < 0.8
    ]
    suffixes = [data[start:].partition(b"|")[0] for start in starts]
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = SuffixArray(
        symbols, np.flatnonzero(symbols == ord("|")), np.array(starts)
    )
    # A separator sorts after every byte.
    assert [suffixes[i] for i in suffix_array.order] == sorted(
        suffixes, key=lambda suffix: [*suffix, 256]
    )

    for i, (length, source) in enumerate(zip(*suffix_array.previous_factors())):
        lcp_lengths = [
            len(commonprefix([suffixes[i], previous])) for previous in suffixes[:i]
        ]
        assert length == max(lcp_lengths, default=0)
        assert lcp_lengths[source] == length if length else source == -1


@pytest.mark.parametrize("keep_first", [True, False])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, no_broadcast, keep_first
):
    passage = generate_text(1, 90)
    boundary_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    texts = [
        generate_text(2, 300),
        generate_text(2, 300),
        *(perturb_text(generate_text(3, 400), seed, 5) for seed in range(6)),
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage[seed:]} {generate_text(-seed, 30)}"
        for seed in range(10, 20)
    ]
    texts += [
        f"<{boundary_text}>",
        f"[{boundary_text}]",
        f"({boundary_text[:399]})",
        boundary_text[:200],
        boundary_text[200:],
        2 * f"{passage[::-1]}!",
    ]
    texts += ["0123456789" * 41, "9876543210" * 40 + "987654321", "y" * 400, "z" * 401]
    docs = (
        [((i * 37) % 101, text) for i, text in enumerate(texts)]
        + edge_case_rows()
        + [(None, texts[2])]
    )
    assert_matches_brute_force(
        spark,
        [*docs, docs[2], (500, generate_text(4, 99)), (500, generate_text(4, 99))],
        400,
        keep_first,
    )


@pytest.mark.parametrize(
    "min_bytes, keep_first", [(1, True), (12, False), (60, True), (60, False)]
)
def test_finds_all_matches_in_oversized_partitions(
    spark, monkeypatch, settings, min_bytes, keep_first
):
    monkeypatch.setattr(repeated_bytes, "_STRETCH_BYTES", 100)
    monkeypatch.setattr(repeated_bytes, "_SMALL_PARTS_BYTES", 1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(min_bytes)

    def generate_noise(length_limit):
        return "".join(rng.choices("aé", k=rng.randrange(length_limit)))

    shared_text = generate_text(5, 20)[: min_bytes - 4]
    docs = [
        (doc_id, generate_noise(40) + shared_text + generate_noise(40))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(
        spark, docs, min_bytes, keep_first, part_bytes=max(32 * min_bytes, 500)
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "ãbcdé"), (2, "x£bcdèy"), (3, None)])
    )
    deduplicated_df = remove_repeated_bytes(docs, min_bytes=5)
    assert deduplicated_df.columns == [
        *docs.columns,
        "n_bytes",
        "n_removed",
        "kept_bytes",
    ]
    expected = [
        ("ãbcdé", "ãbcdé".encode(), "mine"),
        ("xy", b"x\xc2\xa8y", "mine"),
        (None, b"", "mine"),
    ]
    assert_same_rows(deduplicated_df.select("text", "kept_bytes", "size"), expected)


def test_handles_empty_input_and_rejects_too_small_part_bytes(spark):
    assert collect_rows(remove_repeated_bytes(make_documents(spark, []))) == []
    with pytest.raises(ValueError, match="part_bytes"):
        remove_repeated_bytes(make_documents(spark, []), part_bytes=1000)
