"""Deterministic, size-limited sampling of labelled texts for model training."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import scratch_scope, stage


class SampleLimits(NamedTuple):
    """Maximum document count and total UTF-8 bytes of a training sample. Texts are never truncated."""

    documents: int
    text_bytes: int


class LabeledExamples(NamedTuple):
    """Full texts and their labels."""

    texts: pa.Array
    labels: list


def with_sampling_keys(texts: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash (``ticket``) and ``text_bytes``, so that sampling does not need to shuffle the text."""
    return texts.withColumns(
        {
            "ticket": F.xxhash64(F.lit(seed), "text"),
            "text_bytes": F.octet_length("text"),
        }
    )


def sample_examples(
    candidates: DataFrame,
    texts: DataFrame,
    limits: SampleLimits,
    *,
    balanced: bool = False,
) -> LabeledExamples:
    """Sample from ``candidates``, which must have a ``label`` column, and fetch the selected texts from ``texts``.

    Both DataFrames come from ``with_sampling_keys``. Texts are deduplicated per label, so that a large
    group of duplicates cannot fill the sample. ``balanced`` gives rare labels the same quota as common ones.
    """
    spark = texts.sparkSession
    with scratch_scope(spark):
        distinct_keys = stage(
            candidates.select("ticket", "label", "text_bytes")
            .filter("label IS NOT NULL")
            .distinct()
        )
        if balanced:
            with_counts = lookup(
                distinct_keys,
                ["ticket"],
                label=stage(distinct_keys.groupBy("label").count()),
            )
        else:
            with_counts = distinct_keys.withColumn(
                "count", F.lit(distinct_keys.count())
            )
        expected_rank = (F.col("ticket") / 2.0**64 + 0.5) * F.col("count")
        # Pre-filter so that tasks do not each return a full top-N of rows that will not be selected.
        eligible = with_counts.filter(expected_rank < 2 * limits.documents + 100)
        sampled_rows = eligible.orderBy(expected_rank, "ticket", "label").take(
            limits.documents
        )

    selected, remaining_bytes = [], limits.text_bytes
    for candidate in sampled_rows:
        if candidate.text_bytes <= remaining_bytes:
            selected.append(candidate)
            remaining_bytes -= candidate.text_bytes
    join_keys = literal_table(
        spark,
        [(row.ticket, row.text_bytes) for row in selected],
        "ticket bigint, text_bytes int",
    )
    matched = (
        texts.join(F.broadcast(join_keys), join_keys.columns, "left_semi")
        .select("ticket", "text")
        .distinct()
    )
    text_by_key = dict(matched.collect())
    return LabeledExamples(
        pa.array([text_by_key[row.ticket] for row in selected], pa.string()),
        [row.label for row in selected],
    )
