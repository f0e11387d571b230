"""Streaming jobs match batch results regardless of how the input is split or where they are interrupted."""

from __future__ import annotations

import random
from datetime import UTC, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescope.queries import inputs
from lurescope.reports.timeline import burst_baseline, hourly_risk
from lurescope.sources.tables import MESSAGES_SCHEMA
from lurescope.streaming.posts import AuthorBursts
from lurescope.streaming.uploads import UploadProcessor
from tests.helpers import (
    START,
    assert_same_rows,
    at,
    make_posts_df,
    records,
)


def make_batches_with_duplicates(table: pa.Table) -> list[pa.Table]:
    """Shuffle the rows into three batches; for message tables, add duplicates to the later batches."""
    shuffled_indices = random.Random(6).sample(range(len(table)), len(table))
    first, second, third = (shuffled_indices[start::3] for start in range(3))
    if "message_id" in table.column_names:
        second, third = second + first[:9], third + first[5:15] + second[:9] * 3
    return [table.take(indices) for indices in (first, second, third)]


def test_late_post_rewrites_only_session_end_hour_partition(spark, tmp_path):
    def make_author_posts(**seconds_by_author):
        rows = [
            {"author_hash": author, "date": at(offset)}
            for author, offsets in seconds_by_author.items()
            for offset in offsets
        ]
        return make_posts_df(spark, rows)

    job = AuthorBursts(spark, str(tmp_path))
    job.process(
        make_author_posts(
            tireless=range(0, 3 * 3_600 + 1, 300),
            brief=[0, 1, 3_600, 3_601, 20_000, 20_001],
        ),
        0,
    )
    files_before = set(tmp_path.glob("sessions/*/*/*.parquet"))
    job.process(make_author_posts(tireless=[-300]), 1)
    assert {
        file.parent.name
        for file in files_before ^ set(tmp_path.glob("sessions/*/*/*.parquet"))
    } == {"hour=3"}
    assert sorted(job.result().select("author_hash", "posts").collect()) == [
        ("brief", 2)
    ] * 3 + [("tireless", 38)]


def make_messages(ids, posted_hour, received_hour, text=None):
    """Build messages posted in the same hour. Messages without text score High."""
    received_at = START.replace(tzinfo=UTC) + timedelta(hours=received_hour)
    rows = [
        {
            "message_id": n,
            "received_at": received_at,
            "date": at(hours=posted_hour),
            "text": text,
        }
        for n in ids
    ]
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(MESSAGES_SCHEMA))
    )


def test_upload_results_match_submissions_and_are_compacted(
    spark, small_data, rules, tmp_path
):
    base_dir = str(tmp_path)
    uploads_df = inputs.table(spark, small_data, "upload_files")
    processor = UploadProcessor(spark, base_dir, rules, base_dir)
    for batch_id in (0, 1, 1, 2, 3):
        processor.process(
            uploads_df.where(f"pmod(hash(file_id), 4) = {batch_id}"), batch_id
        )
    scored_df = (
        processor.result()
        .where("texts_scored > 0")
        .selectExpr("file_id", "texts_scored AS count")
    )
    assert_same_rows(processor.submissions().groupBy("file_id").count(), scored_df)
    rejected_df = processor.result().where("status != 'ok'").select("file_id", "status")
    assert_same_rows(processor.rejections().select(*rejected_df.columns), rejected_df)
    assert (
        processor.result().count() == uploads_df.count()
        and len({Path(file).parent for file in scored_df.inputFiles()}) < 4
    )
