"""Publish scored posts to a day-partitioned table that supports idempotent backfills."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.times import utc_day
from lurescope.operators.verdict import SCORE_COLUMNS
from lurescope.sources.day_tables import DayPartitionedTable

DAILY_SCORES = "daily_scores"
UNDATED = "undated"


def publish_by_day(
    scored: DataFrame,
    output_folder: str,
    *,
    days: Collection[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write the scores partitioned by each post's UTC day, or ``undated``, and return the full table.

    Partitions are overwritten in full, and truncated if they no longer have any posts, so reruns
    cannot create duplicates. ``days`` limits the write to those partitions and leaves the others unchanged.
    ``resume`` skips partitions already written by an interrupted run; a partition is visible only once complete.
    """
    scores = scored.select(
        "post_id",
        *SCORE_COLUMNS,
        F.coalesce(utc_day("date_ts"), F.lit(UNDATED)).alias("post_day"),
    )
    table = DayPartitionedTable(
        scored.sparkSession,
        f"{output_folder}/{DAILY_SCORES}",
        scores.schema.toDDL(),
        "post_day",
    )
    existing_days = [day for day in table.days() if days is None or day in days]
    if days is not None:
        scores = scores.filter(F.col("post_day").isin(list(days)))
    if resume:
        scores = scores.filter(
            ~F.col("post_day").isin(table.days_of(table.read(existing_days)))
        )
    elif existing_days:
        for stale_day in set(existing_days).difference(table.days_of(scores)):
            table.empty_day(stale_day)
    table.replace_days(scores)
    return table.read()
