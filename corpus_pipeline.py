"""Five-stage pipeline that builds a training mix from raw documents. Each stage consumes the previous one's full output.

Every stage processes untruncated texts, passes other columns through, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salesmill.llm.decontamination import decontaminate
from salesmill.llm.language import LanguageModel, filter_by_language
from salesmill.llm.mixing import assign_cyclic_weights, mix_sources, repeat_copies
from salesmill.llm.near_duplicates import drop_near_duplicates
from salesmill.llm.pii import PiiModel, mask_personal_data
from salesmill.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from salesmill.llm.secret_scan import secret_finder
from salesmill.plans.scratch import releasing_scratch, scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their detected language, dropping those with no letters or no confident prediction.

    The model is fitted on the labelled documents; if there are none, every text with a letter passes through unchanged.
    Null and empty texts are dropped. Duplicate rows, null ids and text length get no special handling.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Rows that share an id are deduplicated. Texts without words and rows with a null id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the dataset's benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with placeholder tags, and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    masked_df = mask_personal_data(docs, PiiModel.fit(docs), also=secret_finder())
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to 150% of the word count, with one row per copy and at most two copies per document.

    Null is treated as its own source, texts without words have size zero, and duplicate rows are sampled separately.
    Columns added by mixing, such as ``size`` and ``copy``, overwrite input columns with the same names.
    """
    return repeat_copies(mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored as Parquet under ``spark.checkpoint.dir``.

    Once a stage's result is complete, its working tables and the result before it go. So at most two copies of the
    corpus are stored at any time, and only the last stays until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        path = (folder / "rows").path
        with releasing_scratch():
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(output_df.schema).parquet(path)
        previous_folder = folder
    return docs
