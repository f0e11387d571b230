"""Streaming detection of posting bursts by author."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns
from lurescope.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    epoch_hours,
    shift_timestamp,
    utc_day,
)
from lurescope.operators.authors import BURST_SECONDS, merge_sessions, posting_spans
from lurescope.operators.prepare import clean_attributes
from lurescope.sources.tables import POSTS_SCHEMA
from lurescope.streaming.base import StreamJob
from lurescope.streaming.state import Journal, Memo, RevisedTable
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

_SESSIONS_SCHEMA = (
    "author_hash string, session_start timestamp, session_end timestamp, posts bigint"
)


class _SessionBounds(NamedTuple):
    """The maximum session duration (in hours) and latest session end (in epoch hours) seen so far."""

    longest_hours: int = 0
    last_hour: int | None = None

    def including(self, sessions: DataFrame) -> _SessionBounds:
        """Return the bounds extended to cover ``sessions``."""
        max_duration = F.greatest(
            F.max(F.ceil(elapsed("session_start", "session_end", HOUR))),
            F.lit(self.longest_hours),
        )
        max_end_hour = F.greatest(
            F.max(epoch_hours("session_end")), F.lit(self.last_hour)
        )
        return _SessionBounds(*sessions.select(max_duration, max_end_hour).first())

    def possible_ends(self, timestamps: DataFrame) -> DataFrame:
        """Return a ``session_end`` for each hour in which a stored session overlapping an ``instant``'s hour could end."""
        first_hour = F.col("first")
        last_hour = F.least(first_hour + self.longest_hours, F.lit(self.last_hour))
        start_hours = (
            timestamps.select(epoch_hours("instant").alias("first"))
            .filter(first_hour <= last_hour)
            .distinct()
        )
        candidate_hours = start_hours.select(
            F.explode(F.sequence(first_hour, last_hour)).alias("hour")
        )
        return candidate_hours.select(
            F.timestamp_micros(F.col("hour") * HOUR).alias("session_end")
        )


class AuthorBursts(StreamJob):
    """Sessionize posts by author to detect bursts. A late post may extend a session or merge two sessions.

    Most posts are singletons, but a later post may turn them into a burst. They are kept in the
    append-only ``spans`` table so that ``sessions``, which gets rewritten, stays small. Sessions are
    partitioned by end hour. A lookup therefore reads only the hours that the longest session could
    span, and only partitions with a changed session are overwritten.
    """

    FEED_SCHEMA = POSTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._spans = Journal(self, "spans", _SESSIONS_SCHEMA)
        self._sessions = RevisedTable(self, "sessions", _SESSIONS_SCHEMA, "hour")
        self._extent = Memo(self, "session_extent")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spans = stage(posting_spans(clean_attributes(batch)))
        run_concurrently(
            self.spark,
            lambda: self._spans.append(
                spans.withColumns(_hour_bucket_columns("session_end")), batch_id
            ),
            lambda: self._sessions.revise(
                batch_id, lambda: self._merged(spans, batch_id)
            ),
        )

    def result(self) -> DataFrame:
        return (
            self._sessions.table.read()
            .drop("day", "hour")
            .withColumn("burst_pairs", F.expr("posts - 1"))
        )

    def _merged(
        self, new_spans: DataFrame, batch_id: int
    ) -> tuple[list[str], DataFrame]:
        bounds = _SessionBounds(*self._extent.before(batch_id, _SessionBounds()))

        def sessionize_and_save_bounds(spans: DataFrame) -> DataFrame:
            sessions = stage(merge_sessions(spans).filter("posts > 1"))
            self._extent.leave(batch_id, bounds.including(sessions))
            return sessions

        if batch_id == 0:
            return [], _with_day_and_hour(sessionize_and_save_bounds(new_spans))

        stored_sessions, prior_spans = self._neighbourhood(new_spans, bounds, batch_id)
        # Avoid double counting: a prior span is either already counted in a stored session or a singleton post.
        zeroed_spans = prior_spans.withColumn("posts", F.lit(0))
        prior_sessions = derive_columns(
            merge_sessions(stored_sessions.unionByName(zeroed_spans)),
            {"posts": "greatest(posts, 1)"},
        )
        updated_sessions = sessionize_and_save_bounds(
            prior_sessions.unionByName(new_spans)
        )

        deletes = stored_sessions.join(
            updated_sessions, updated_sessions.columns, "left_anti"
        )
        inserts = updated_sessions.join(
            stored_sessions, updated_sessions.columns, "left_anti"
        )
        partitions, target_df = self._sessions.around(
            _with_day_and_hour(deletes.unionByName(inserts))
        )
        return partitions, target_df.join(
            deletes, updated_sessions.columns, "left_anti"
        ).unionByName(_with_day_and_hour(inserts))

    def _neighbourhood(
        self, new_spans: DataFrame, bounds: _SessionBounds, batch_id: int
    ) -> list[DataFrame]:
        """Return the same authors' stored sessions and prior spans that could merge with ``new_spans``."""
        gap = BURST_SECONDS * SECOND
        padded_endpoints = F.explode(
            F.array(
                shift_timestamp("session_start", -gap),
                shift_timestamp("session_end", gap),
            )
        )
        lookup_buckets = new_spans.select(
            padded_endpoints.alias("instant")
        ).withColumns(_hour_bucket_columns("instant"))
        _, candidate_sessions = self._sessions.around(
            _with_day_and_hour(bounds.possible_ends(lookup_buckets))
        )
        authors = new_spans.select("author_hash").distinct()

        def filter_to_batch_authors(df: DataFrame) -> DataFrame:
            return stage(
                bitmap_prefilter(df, authors, "author_hash").join(
                    authors, "author_hash", "left_semi"
                )
            )

        return run_concurrently(
            self.spark,
            lambda: filter_to_batch_authors(candidate_sessions.drop("day", "hour")),
            lambda: filter_to_batch_authors(
                self._spans.earlier(batch_id, lookup_buckets)
            ),
        )


def _with_day_and_hour(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "day": utc_day("session_end"),
            "hour": F.pmod(epoch_hours("session_end"), F.lit(24)),
        }
    )


def _hour_bucket_columns(timestamp_column: str) -> dict[str, Column]:
    return {"day": utc_day(timestamp_column), "shelf": epoch_hours(timestamp_column)}
