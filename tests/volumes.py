"""Test helpers for recording a job's writes and generating posts with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.helpers import at, physical_plan, make_posts_df


class WriteRecord(NamedTuple):
    path: str
    rows: DataFrame
    plan: str


@contextmanager
def recorded_writes() -> Iterator[list[WriteRecord]]:
    """Record every ``DataFrameWriter.parquet`` call made inside the ``with`` block."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        writes.append(WriteRecord(path, writer._df, physical_plan(writer._df)))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield writes


def make_skewed_posts(spark: SparkSession) -> DataFrame:
    # Synthetic skew: one author writes a third of the posts, and a quarter of all posts share one narrative.
    rows = [
        {
            "author_hash": "bot" if i % 3 == 0 else f"u{i % 41}" if i % 7 else None,
            "english_keywords": f"harbour, story{i % 23 if i % 4 else ''}",
            "original_text": f"The harbour notice{i % 90} is posted on the board",
            "date": at(i // 5 * 100 + i % 2 * 90_000) if i % 11 else None,
            "url": f"site{i % 5}.example",
        }
        for i in range(300)
    ]
    return make_posts_df(spark, rows)
