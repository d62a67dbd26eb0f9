"""Predefined queries that run the operators on a dataset directory, returning hashes in place of long text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)
from salesmill.llm.chat import ChatTemplate, format_chats
from salesmill.llm.decontamination import find_benchmark_passages
from salesmill.llm.divergence import audit_sources
from salesmill.llm.language import LanguageModel, identify_language
from salesmill.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from salesmill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from salesmill.llm.pii import PiiModel, find_personal_data
from salesmill.llm.pii_labelers import RULE_KINDS
from salesmill.llm.quality import QualityModel, score_quality
from salesmill.llm.repeated_bytes import remove_repeated_bytes
from salesmill.llm.resampling import (
    HashedNgramFeatures,
    ImportanceModel,
    rank_by_importance,
)
from salesmill.llm.spans import format_spans
from salesmill.llm.substrings import remove_repeated_passages
from salesmill.llm.urls import UrlRules
from salesmill.llm.words import split_words
from salesmill.plans.scratch import materialize
from salesmill.sources.tables import create_dataframe, table_path

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Hash each conversation's turns and training text, both parsed back from the formatted example."""
    chats = format_chats(turns, template)
    parsed = chats.withColumns(
        {
            "turns": template.parse(col("text")),
            "trained": template.trained_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "n_out_of_order",
        "well_formed",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`. Pages that match no rule are allowed."""
    rules = UrlRules(
        create_dataframe(spark, URL_RULES, "host string, path string, verdict string")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return rules.judge(pages).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, cycling through :data:`SOURCE_WEIGHTS`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mixed = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    matches = find_benchmark_passages(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, score and verdict per document, using those labelled as good as the reference set."""
    docs = _texts(spark, data_dir)
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(col("quality") == 1)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and return counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir))
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in each document using the fixed rules and a model trained on the corpus."""
    docs = _texts(spark, data_dir)
    return find_personal_data(docs, PiiModel.fit(docs)).select(
        "doc_id", *_span_summary(RULE_KINDS)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third, chosen by id hash, is held out of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = LanguageModel.fit(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's word divergence from other sources in its language, and its ten most distinctive words."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings, and return counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(_texts(spark, data_dir), keep_first=False)
    n_spans = size("spans").cast("bigint")
    digest = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by unigram similarity to the benchmark and rank a 10% importance sample."""
    docs = _texts(spark, data_dir)
    model = ImportanceModel.fit(
        docs,
        read_corpus_table(spark, data_dir, "benchmark"),
        HashedNgramFeatures(max_words=1),
    )
    return rank_by_importance(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _span_summary(kinds: Sequence[str]) -> list[Column]:
    rule_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
