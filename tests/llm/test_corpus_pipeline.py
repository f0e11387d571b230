"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

import json
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df, records
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_prose

FIELDS = "lang string, source string, n_chars bigint"


def run_pipeline_stages(spark, data_dir, rows, labels):
    make_corpus_df(spark, rows, FIELDS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "stages"))
    return [
        spark.read.parquet(str(data_dir / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id + 10, 100) for doc_id in range(40)}
    # Text deliberately corrupted for the test.
    low_quality = {
        doc_id: generate_prose(doc_id, 100).replace(" ", "### ")
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0].replace(" ", "", 1), 201: clean[1].capitalize()}
    rows = [
        (n, text, None, "a" if n < 20 else None, None)
        for n, text in (clean | low_quality | duplicates).items()
    ]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(30), *range(100, 115)]
    ]
    *stage_dfs, sequences_df = run_pipeline_stages(
        spark, tmp_path, rows + rows[2:3], labels
    )

    assert all(
        df.columns == make_corpus_df(spark, [], FIELDS).columns for df in stage_dfs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row["doc_id"] for row in records(df)) for df in stage_dfs
    )
    assert filtered == Counter([*clean, *duplicates, 2])
    assert exact_deduped == Counter([*clean, 201])
    assert near_deduped == Counter(list(clean))
    assert set(mixed) <= set(clean) and [
        sum(mixed[n] for n in ids) for ids in (range(20), range(20, 40))
    ] == [13, 27]
    packed_df = (
        sequences_df.select(F.inline("pieces"))
        .groupBy("doc_id")
        .agg(F.sum("length") / F.max("doc_tokens"))
    )
    assert dict(packed_df.collect()) == mixed


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    filtered_df, deduped_df, *_, sequences_df = run_pipeline_stages(
        spark, tmp_path, [(*row, None, None, None) for row in EDGE_CASE_ROWS], []
    )
    assert (filtered_df.count(), deduped_df.count()) == (
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS) - 4,
    )
    assert (
        sequences_df.select(F.inline("pieces")).filter("start = 0").count()
        == len(EDGE_CASE_ROWS) - 5
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert all(df.isEmpty() for df in run_pipeline_stages(spark, tmp_path, [], []))


def test_interrupted_run_resumes_after_its_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], set()

    def fake_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        if name in failing_stages:
            raise OSError("made-up power cut")
        return docs.filter(F.col("text") != name)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(fake_stage, name)) for name in "ab"]
    )
    documents = make_df(spark, enumerate("abc"), "doc_id bigint, text string")
    documents.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    run = partial(corpus_pipeline.run, spark, output_folder=str(tmp_path / "stages"))
    run(str(tmp_path), resume=True)
    failing_stages.add("b")
    with pytest.raises(OSError, match="power cut"):
        run(str(tmp_path))
    failing_stages.clear()

    assert run(str(tmp_path), resume=True).collect() == [(2, "c")]
    assert started_stages == ["a", "b", "a", "b", "b"]
    assert json.loads(
        (tmp_path / "stages" / corpus_pipeline.PROGRESS_FILE).read_text()
    )["rows"] == {"a": 2, "b": 1}
    with pytest.raises(ValueError, match="cannot be resumed"):
        run(str(tmp_path / "other"), resume=True)
