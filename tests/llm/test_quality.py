"""Tests for the quality classifier: training, label leakage, scoring and filtering."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurescope.llm import queries, recipe
from lurescope.llm.examples import SampleLimits, sample_examples, with_sampling_keys
from lurescope.llm.quality import (
    QualitySettings,
    classify_quality,
    drop_low_quality,
    fit_quality_model,
)
from tests.helpers import make_df, collect_by_key, physical_plan, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    count_rows_by,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_SETTINGS = QualitySettings(min_steps=500)


def generate_low_quality_text(seed, length=60):
    """Generate prose deliberately corrupted with junk symbols."""
    return generate_prose(seed, length).replace(" ", "$$$ ")


def make_training_tables(spark):
    rows = [
        (i, generate_prose(i, 60) if i % 2 else generate_low_quality_text(i))
        for i in range(40)
    ]
    labels = [
        *((i, i % 2) for i in range(40)),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (9001, 0),
        (99, 1),
    ]
    return make_corpus_df(spark, rows + EDGE_CASE_ROWS), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_training_tables(spark), FAST_SETTINGS)


def test_held_out_documents_are_classified_correctly(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    confusion_matrix = count_rows_by(
        held_out_df.join(recipe.table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 50 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= max(9 * confusion_matrix[0, 1], 5)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents, labels = make_training_tables(spark)
    models = []
    for name, held_out_label in (
        ("plain", F.col("quality")),
        ("flipped", 1 - F.col("quality")),
    ):
        quality = F.when(recipe.is_quality_holdout(), held_out_label).otherwise(
            F.col("quality")
        )
        labels.withColumn("quality", quality).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        models.append(
            recipe.quality_model(documents.repartition(len(name)), str(tmp_path / name))
        )
    assert np.array_equal(models[0].embeddings, models[1].embeddings)


def test_classification_uses_full_text(spark, model):
    rows = [
        (1, generate_prose(100, 3_000)),
        (2, f"{generate_prose(100, 3_000)} {generate_low_quality_text(101, 30_000)}"),
    ]
    assert count_rows_by(
        classify_quality(make_corpus_df(spark, rows), model), "doc_id", "predicted"
    ) == {(1, 1): 1, (2, 0): 1}


def test_edge_case_scores_are_independent_of_batching(spark, model, tiny_batches):
    forward, backward = (
        records(classify_quality(make_corpus_df(spark, rows), model))
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    assert len(forward) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in forward
    )
    assert (
        len({row["score"] for row in forward if row["doc_id"] in (9001, 9002, 9003)})
        == 1
    )
    assert sorted(row["score"] for row in forward) == sorted(
        row["score"] for row in backward
    )


def test_filtering_preserves_columns_and_avoids_shuffle(spark, model):
    documents = make_corpus_df(
        spark,
        [
            (1, generate_prose(200, 50)),
            (1, generate_prose(200, 50)),
            (2, generate_low_quality_text(201)),
        ],
    )
    filtered_df = drop_low_quality(documents, model)
    assert (filtered_df.columns, count_rows_by(filtered_df, "doc_id")) == (
        documents.columns,
        {(1,): 2},
    )
    assert "Exchange" not in physical_plan(filtered_df)


def test_untrained_model_scores_one_half(spark):
    untrained_model = fit_quality_model(
        make_corpus_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_key(
        classify_quality(make_corpus_df(spark, [(1, "any")]), untrained_model), "doc_id"
    )[1]["score"] == pytest.approx(0.5)
    assert classify_quality(make_corpus_df(spark, []), untrained_model).collect() == []


def test_sampling_deduplicates_and_respects_document_and_byte_limits(spark):
    rows = (
        [("copy", "common")] * 200
        + [(f"{i:04}", "common") for i in range(200)]
        + [("solo", "rare")]
    )
    texts_df = with_sampling_keys(
        make_df(spark, [*rows, ("x" * 500, "rare")], "text string, label string"),
        seed=1,
    )
    sample = sample_examples(
        texts_df, texts_df, SampleLimits(documents=20, text_bytes=10_000), balanced=True
    )
    assert len(set(sample.texts.to_pylist())) == 20 and sample.labels.count("rare") == 2
    assert (
        len(
            sample_examples(
                texts_df, texts_df, SampleLimits(documents=1_000, text_bytes=42)
            ).texts
        )
        == 10
    )
