"""Small synthetic corpora, including edge cases that every operator must handle."""

import hashlib
import random
import re

from pyspark.sql import DataFrame

from salesmill.sources.tables import create_dataframe

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "words",
    "size",
    "spans",
    "score",
    "kept",
    "component_id",
    "n_words",
    "rank",
    "key",
    "row",
    "_salt",
    "a.b",
)


def make_documents(
    spark, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words of one to five syllables, separated by mixed whitespace."""
    rng = random.Random(seed)
    syllables = ["ka", "Lo", "mé", "nu", "pri", "sto", "ve", "zu"]
    words = [
        "".join(syllables[int(digit)] for digit in f"{rng.randrange(vocabulary):o}")
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 8 + ["\n", " \t"]) for word in words
    ).strip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null and blank text, a very long word, a very long text, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "x" * 200_000,
        generate_text(first_id, 30_000),
        "🎁 a\u00a0b \x00 c",
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[3], (None, "nobody's text")]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
