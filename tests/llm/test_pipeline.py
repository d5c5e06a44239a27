"""Tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, make_documents, generate_text
from tests.support import make_df, values
from tickerloom import files
from tickerloom.llm.queries import DOCUMENT_COLUMNS
from tickerloom.workspace import WorkTable


def write_inputs(spark, input_dir, rows, items=()):
    make_documents(spark, rows).write.parquet(
        str(input_dir / "documents.parquet"), "append"
    )
    benchmark = make_df(spark, "item_id long, text string", items)
    benchmark.write.parquet(str(input_dir / "benchmark.parquet"), "append")
    return str(input_dir)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_does_not_modify_edge_case_rows(spark, small_dir, odd_docs, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, small_dir)
    added_columns = ["shard", "slot"] if name == "sharding" else []
    assert result_df.columns == [*DOCUMENT_COLUMNS, *added_columns]
    before, after = (
        set(df.select(*DOCUMENT_COLUMNS).collect()) for df in (odd_docs, result_df)
    )
    assert after <= before
    assert bool(after) == bool(before)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, "a")
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    question = generate_text(100, 12)
    rejected_rows = [
        (100, "4 8 15 16 23 42", "xa", "a"),
        (101, clean_rows[0][1].upper(), "xa", "a"),
        (102, f"{generate_text(101, 50)} {question}", "xa", "a"),
    ]
    input_dir = write_inputs(
        spark, tmp_path, clean_rows + rejected_rows, [(1, question)]
    )

    shards_df = corpus_pipeline.run(spark, input_dir)
    doc_counts = Counter(values(shards_df, "doc_id"))
    assert sorted(doc_counts) == list(range(60))
    assert Counter(doc_counts.values()) == {1: 30, 2: 30}
    assert set(Counter(values(shards_df, "shard")).values()) == {11, 12}


def test_fully_filtered_corpus_produces_no_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, [(1, "123"), (2, None)])
    )
    assert shards_df.columns == [*DOCUMENT_COLUMNS, "shard", "slot"]
    assert shards_df.isEmpty()


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    work_tables = []
    fail_conditions = ["doc_id = 2", "false"]

    def drop_first(spark, docs, sf_dir):
        work_tables.append(WorkTable(docs, "helper"))
        return work_tables[-1].rows.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        return docs.filter(
            f"IF({fail_conditions.pop(0)}, raise_error('made up for the test'), true)"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("fail", fail_once)]
    )
    input_dir = write_inputs(spark, tmp_path, [(n, "text") for n in range(4)])
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.prepare_corpus(spark, input_dir, tmp_path / "out")
    stage_paths = corpus_pipeline.prepare_corpus(spark, input_dir, tmp_path / "out")

    assert values(spark.read.parquet(stage_paths["fail"]), "doc_id") == [1, 2, 3]
    assert (
        corpus_pipeline.prepare_corpus(spark, input_dir, tmp_path / "out")
        == stage_paths
    )
    assert [files.exists(spark, table.folder) for table in work_tables] == [False]


@pytest.mark.parametrize(
    ("rows", "items"), [([(2, "more")], []), ([], [(1, "question")])]
)
def test_resume_fails_when_input_files_change(
    spark, tmp_path, monkeypatch, rows, items
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    input_dir = write_inputs(spark, tmp_path, [(1, "text")])
    corpus_pipeline.prepare_corpus(spark, input_dir, tmp_path / "out")
    write_inputs(spark, tmp_path, rows, items)
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.prepare_corpus(spark, input_dir, tmp_path / "out")
