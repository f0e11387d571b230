"""Streaming job that processes incoming CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.context import ScoringContext
from lurescope.operators.uploads import (
    TEXT_ID_COLUMNS,
    parse_uploads,
    rejections,
    score_uploads,
    summarize_uploads,
)
from lurescope.rulebook import RuleBook
from lurescope.sources.context_store import resolve_context
from lurescope.sources.layers import AppendOnlyTable
from lurescope.sources.releases import Catalog, drafting
from lurescope.sources.tables import UPLOADS_SCHEMA
from lurescope.streaming.base import StreamJob
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import stage

_SUBMISSIONS = AppendOnlyTable("submissions", "file_id bigint")
_REJECTIONS = AppendOnlyTable("rejections", "file_id bigint, status string")
_LEDGER = AppendOnlyTable(
    "ledger",
    "file_id bigint, status string, rows_read bigint, texts_scored bigint, review_count bigint, high_count bigint, "
    "risk_score_mean double",
)


class UploadProcessor(StreamJob):
    """Write each upload to ``submissions`` or ``rejections``, and record its outcome in ``ledger``.

    Each micro-batch commits all three tables in a single release, so writes are atomic and replays
    are idempotent. ``context`` is either a fixed context or a folder whose current release is used.
    """

    FEED_SCHEMA = UPLOADS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleBook,
        context: ScoringContext | str,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.context = context

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with drafting(self.spark, self.folder) as draft:
            last_batch_id = draft.notes.get("batch_id", -1)
            if last_batch_id == batch_id:
                return
            if last_batch_id != batch_id - 1:
                raise RuntimeError(
                    f"{self.folder} does not fit the stream's checkpoint; start in a new folder"
                )
            uploads = parse_uploads(batch_df)
            scored = stage(
                score_uploads(
                    uploads, self.rules, resolve_context(self.spark, self.context)
                )
            )
            run_concurrently(
                self.spark,
                lambda: _SUBMISSIONS.add(draft, scored, sort_by=TEXT_ID_COLUMNS),
                lambda: _REJECTIONS.add(draft, rejections(uploads)),
                lambda: _LEDGER.add(draft, summarize_uploads(uploads, scored)),
            )
            draft.notes["batch_id"] = batch_id

    def result(self) -> DataFrame:
        return self._read(_LEDGER)

    def submissions(self) -> DataFrame:
        """Return the scores of accepted uploads. Each data file is sorted by upload and position."""
        return self._read(_SUBMISSIONS)

    def rejections(self) -> DataFrame:
        """Return the uploads that could not be scored, with the rejection reason."""
        return self._read(_REJECTIONS)

    def _read(self, table: AppendOnlyTable) -> DataFrame:
        return table.read(Catalog(self.spark, self.folder).in_force())
