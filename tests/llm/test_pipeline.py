from collections import Counter

import corpus_pipeline
from salesmill.sources.files import Folder
from tests.llm.corpus import (
    make_documents,
    perturb_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_dataset(spark, data_dir, rows, benchmark_rows):
    with_conflicting_columns(
        make_documents(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(str(data_dir / "documents.parquet"))
    make_documents(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(100, 25)
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(12)}
    dirty_texts = {
        20: "12345 !!!",
        21: clean_texts[0],
        22: perturb_text(clean_texts[1], 1, 2),
        23: f"{generate_text(23, 80)} {benchmark_text}",
        # The email address and credential are synthetic test data.
        24: f"{generate_text(24, 80)} jo@example.org token=ab4111111111111111cd",
    }
    rows = [
        (doc_id, text, "xx", "web", None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*edge_case_rows(), (25, "xkq zzv qwj pfk vvx " * 8)]
    ]
    write_dataset(spark, tmp_path, rows, [(1, benchmark_text)])

    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = {folder.name for folder in checkpoint_dir.subfolders()}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    (new_checkpoint,) = {
        folder.name for folder in checkpoint_dir.subfolders()
    } - existing_checkpoints
    assert new_checkpoint.startswith("mixing")

    copy_counts = Counter(row.doc_id for row in result if row.source == "web")
    assert copy_counts == dict.fromkeys([*clean_texts, 24], 2)
    masked_text = f"{generate_text(24, 80)} [EMAIL] token=[ASSIGN]"
    assert {row.text for row in result if row.source == "web"} == {
        *clean_texts.values(),
        masked_text,
    }
    # Of the edge cases, the very long text and one copy of the duplicated single word have a detected language.
    edge_case_counts = Counter(
        row.doc_id for row in result if row.source is None and row.copy == 1
    )
    assert [edge_case_counts[doc_id] for doc_id in range(9000, 9006)] == [
        0,
        0,
        0,
        1,
        0,
        1,
    ]
    assert all(
        row.text.strip()
        and row.n_chars == len(row.text)
        and row.lang == "xx"
        and row.kept == "mine"
        for row in result
    )


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    write_dataset(spark, tmp_path, [], [])
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, str(tmp_path))
        assert result_df.dtypes == docs.dtypes and result_df.isEmpty()
    assert corpus_pipeline.mixing(spark, docs, str(tmp_path)).isEmpty()
