"""Enforce a retention period: remove expired posts from the store and rescore the rest without their evidence.

Only ledger parts that contain expired posts are rewritten, and no text is reanalysed. The context is
then rebuilt from the remaining posts, since its state must not retain data from expired ones. These
changes are published as one release that invalidates all earlier ones, and any full-run outputs that
quote posts are regenerated. The library never deletes files written by an earlier run, so the job
ends by listing the files that the storage owner must delete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.times import Instant, to_micros
from lurescope.plans import refresh, rescoring
from lurescope.plans.rescoring import BAND_CHANGES, SCORES
from lurescope.plans.scoring_run import SCORED_POSTS, rewrite_example_reports
from lurescope.rulebook import RuleBook
from lurescope.sources import ledger
from lurescope.sources.ledger import LEDGER
from lurescope.sources.releases import ALWAYS, CATALOG, Draft, Part
from lurescope.sources.sinks import write_csv
from lurescope.toolkit.files import exists, read_state_file, write_state_file
from lurescope.toolkit.frames import empty_table
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_scope, stage

FILES_TO_DELETE = "files_to_delete"

_EXPIRED_IN = "expired_in"
_DERIVED_TABLES = (
    *(table for tables in refresh.STATE.values() for table in tables),
    refresh.CHANGED_AUTHORS,
    refresh.CHANGED_CLUSTERS,
    SCORES,
    BAND_CHANGES,
)


def expire_posts(
    spark: SparkSession, folder: str, cutoff: Instant, rules: RuleBook
) -> None:
    """Permanently remove posts dated before ``cutoff`` from the store of a full run or a merge.

    Undated posts are retained. Afterwards the context and any scores reflect only the remaining posts,
    and later merges ignore posts dated before the cutoff. An expiry is not a load, so it adds nothing
    to the change log. The text model and aggregate-only reports are unchanged.

    Earlier releases can no longer be loaded. Their files still contain expired posts: files written by
    this run are deleted, and the CSV table ``files_to_delete`` lists the ``path`` of each remaining one.
    File names are never reused, so the listed files are still safe to delete after further merges.

    The job is idempotent: a rerun completes an interrupted expiry and is a no-op after a completed one.
    """
    with scratch_scope(spark):
        draft = Draft(spark, folder)
        refresh.require_ledger(draft)
        if LEDGER not in draft.parts:
            raise FileNotFoundError(f"{folder} holds no posts that could expire")
        cutoff_micros = to_micros(cutoff)
        if cutoff_micros > draft.notes.get(refresh.RETAINED_FROM, ALWAYS):
            draft.notes |= {
                refresh.RETAINED_FROM: cutoff_micros,
                _EXPIRED_IN: draft.number,
            }
            is_expired = F.col("date_ts") < F.timestamp_micros(F.lit(cutoff_micros))
            if affected_parts := _find_expired_parts(draft, is_expired):
                _delete_expired_posts(draft, affected_parts, is_expired)
            if SCORES.is_in(draft) or _is_full_run(spark, folder):
                rescoring.process_pending_loads(draft, rules)
            draft.publish(withdraw_others=True)
        _finalize_expiry(spark, folder, rules)


def _find_expired_parts(draft: Draft, is_expired: Column) -> list[Part]:
    """Return the ledger parts that contain expired posts, reading only the timestamp column."""
    slot = F.try_element_at(F.split("_metadata.file_path", "/"), F.lit(-2)).cast("int")
    parts = draft.parts[LEDGER]
    affected_slots = (
        draft.scan(LEDGER).filter(is_expired).select(slot).distinct().collect()
        if parts
        else []
    )
    return [part for part in parts if (part.slot,) in affected_slots]


def _delete_expired_posts(
    draft: Draft, affected_parts: list[Part], is_expired: Column
) -> None:
    is_retained = ~is_expired.eqNullSafe(True)

    def rewrite_part(part: Part) -> Part | None:
        remaining = draft.scan(LEDGER, [part]).filter(is_retained)
        return (
            None
            if remaining.isEmpty()
            else draft.write_part(LEDGER, remaining)._replace(added_in=part.added_in)
        )

    expired_ids = (
        draft.scan(LEDGER, affected_parts).filter(is_expired).select("post_id")
    )
    rewritten_parts = run_concurrently(
        draft.spark, *(partial(rewrite_part, part) for part in affected_parts)
    )
    replacements = dict(zip(affected_parts, rewritten_parts, strict=True))
    draft.parts[LEDGER] = [
        retained
        for part in draft.parts[LEDGER]
        if (retained := replacements.get(part, part))
    ]

    # All posts are about to be rescored, so there is no need to track changed keys.
    draft.notes.pop(refresh.KEEPS_SCORES, None)
    for table in refresh.STATE:
        ledger.mark_for_rebuild(draft, table)
    refresh.update_context(draft)
    if SCORES.is_in(draft):
        scores = SCORES.read(draft).filter(is_retained)
        has_multiple_parts = len(draft.parts[SCORES.name]) > 1
        run_concurrently(
            draft.spark,
            lambda: rescoring.rescore_all(
                draft, stage(scores) if has_multiple_parts else scores
            ),
            lambda: draft.put(
                BAND_CHANGES.name,
                BAND_CHANGES.read(draft).join(expired_ids, "post_id", "left_anti"),
            ),
        )


def _finalize_expiry(spark: SparkSession, folder: str, rules: RuleBook) -> None:
    """Run the cleanup for the latest expiry, unless the state file marks it as finished."""
    draft = Draft(spark, folder)
    state_path = f"{folder}/{CATALOG}/expiry.json"
    if draft.notes.get(_EXPIRED_IN) in (
        None,
        read_state_file(spark, state_path).get("finished"),
    ):
        return
    if _is_full_run(spark, folder):
        rewrite_example_reports(rescoring.load_scored_history(draft, rules), folder)
    tables = [LEDGER, *(table.name for table in _DERIVED_TABLES)]
    orphan_paths = [
        path for table in tables for path in draft.discard_retired_parts(table)
    ]
    orphan_files = (
        spark.read.format("binaryFile").load(orphan_paths)
        if orphan_paths
        else empty_table(spark, "path string")
    )
    write_csv(orphan_files.select("path"), folder, FILES_TO_DELETE)
    write_state_file(spark, state_path, {"finished": draft.notes[_EXPIRED_IN]})


def _is_full_run(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SCORED_POSTS}")
