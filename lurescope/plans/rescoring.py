"""Incrementally update a full run's scores after each load, and log every risk band change.

New posts change the author and narrative context, and therefore the scores of existing posts. A merge
records the authors and clusters whose evidence changed, and only their posts are rescored. The score
table holds all required inputs, so no historical text is read and no two large tables are joined.
The ledger, context, scores and change log of a load are committed atomically as one release.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lurescope.functions.formula import derive_columns
from lurescope.operators.content import assess_content
from lurescope.operators.context import CONTENT_COLUMNS, FACT_COLUMNS
from lurescope.operators.history import (
    ScoredHistory,
    score_post_facts,
    with_scores_and_reasons,
)
from lurescope.plans.refresh import (
    CHANGED_AUTHORS,
    CHANGED_CLUSTERS,
    KEEPS_SCORES,
    record_new_posts,
    update_context,
)
from lurescope.plans.scoring_run import SCORED_POSTS
from lurescope.reports.examples import EXPORT_COLUMNS, analyst_export
from lurescope.rulebook import RuleBook
from lurescope.sources import ledger
from lurescope.sources.context_store import load_release_context
from lurescope.sources.layers import AppendOnlyTable, KeyedTable
from lurescope.sources.releases import Catalog, Draft, Release, drafting
from lurescope.sources.sinks import write_table
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_scope, stage

SCORES = KeyedTable(
    "current_scores",
    "post_id bigint, date_ts timestamp, author_hash string, narrative_signature string, content_reasons string, "
    "content_risk double, author_risk double, coordination_risk double, risk_score double, organic_score double, "
    "risk_band string, label string, reason_codes string",
    "post_id",
)
BAND_CHANGES = AppendOnlyTable(
    "band_changes",
    "post_id bigint, load_no int, previous_risk double, previous_band string, risk_score double, risk_band string",
)

# Score table columns that are unaffected by later posts.
_POST_COLUMNS = (
    "post_id",
    "date_ts",
    "author_hash",
    "narrative_signature",
    "content_reasons",
    "content_risk",
)
_VERDICT_STRUCT = (
    "struct(author_risk, coordination_risk, risk_score, risk_band, reason_codes)"
)


def merge_and_rescore(
    posts: DataFrame, rules: RuleBook, folder: str, *, load_no: int | None = None
) -> None:
    """Merge one load of posts into the store of a full run or an earlier merge, creating the store if needed.

    Afterwards the context and ``read_scores`` reflect all posts ingested so far; the reports and the text
    model are unchanged. New posts, and existing posts whose band changed, are appended to the change log
    under ``load_no``. By default, non-empty loads are numbered sequentially, from 0 for the initial build.
    Posts from a full run or a context-only refresh are logged under their own load when first scored here.
    """
    spark = posts.sparkSession
    with scratch_scope(spark):
        with drafting(spark, folder) as draft:
            process_pending_loads(draft, rules)
        with drafting(spark, folder) as draft:
            record_new_posts(
                draft, posts, partial(assess_content, rules=rules), load_no
            )
            process_pending_loads(draft, rules)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per post, with its scores and reasons as of the last ``merge_and_rescore`` or expiry."""
    release = Catalog(spark, folder).in_force()
    if not SCORES.is_in(release):
        raise FileNotFoundError(
            f"{folder} has had no load rescored; a full run's own scores are in {SCORED_POSTS}"
        )
    return SCORES.read(release)


def read_band_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log since the last full run: one row per ingested post and one per later band change."""
    return BAND_CHANGES.read(Catalog(spark, folder).in_force())


def export_current_scores(
    spark: SparkSession, folder: str, rules: RuleBook
) -> DataFrame:
    """Overwrite the ``scored_posts`` export with all posts so far. Unlike an incremental load, this sorts the full history."""
    with scratch_scope(spark):
        history = load_scored_history(Catalog(spark, folder).in_force(), rules)
        return write_table(analyst_export(history.posts), folder, SCORED_POSTS)


def load_scored_history(release: Release, rules: RuleBook) -> ScoredHistory:
    """Score all posts in a release's ledger against its context, as input for the reports."""
    if ledger.LEDGER not in release.parts:
        raise FileNotFoundError(
            f"{release.folder} keeps no posts; a full run on all posts, or a merge, stores them"
        )
    facts = _with_content_scores(release.scan(ledger.LEDGER), rules)
    context = load_release_context(release)
    scored = score_post_facts(
        facts.select(*FACT_COLUMNS, *CONTENT_COLUMNS, *EXPORT_COLUMNS), context, rules
    )
    return ScoredHistory(facts, scored, context, rules).stored()


def process_pending_loads(draft: Draft, rules: RuleBook) -> None:
    """Apply the ledger's unprocessed loads to the context, scores and change log."""
    new_posts = ledger.read_pending_loads(draft, SCORES.name)
    if new_posts is None:
        return
    new_posts, _ = run_concurrently(
        draft.spark,
        lambda: _with_content_scores(new_posts, rules),
        lambda: update_context(draft),
    )
    affected_scores = SCORES.search(
        draft, CHANGED_AUTHORS.read(draft), CHANGED_CLUSTERS.read(draft)
    )
    existing_posts = affected_scores.selectExpr(
        *_POST_COLUMNS,
        f"int({ledger.get_last_load_number(draft)}) AS load_no",
        f"{_VERDICT_STRUCT} AS previous",
    )
    pending = union_all([existing_posts, new_posts.select(*_POST_COLUMNS, "load_no")])
    # Skip staging if there are no existing scores: the new posts are already materialized in the ledger.
    scored = with_scores_and_reasons(
        stage(pending) if SCORES.is_in(draft) else pending, load_release_context(draft)
    )
    with_previous = derive_columns(
        scored,
        {"previous_risk": "previous.risk_score", "previous_band": "previous.risk_band"},
    )
    columns = dict.fromkeys([*_column_names(SCORES), *_column_names(BAND_CHANGES)])
    changed = stage(
        with_previous.filter(f"NOT previous <=> {_VERDICT_STRUCT}").select(*columns)
    )
    band_changes = changed.filter("NOT risk_band <=> previous_band")
    run_concurrently(
        draft.spark,
        lambda: SCORES.add(draft, changed.select(*_column_names(SCORES))),
        lambda: BAND_CHANGES.add(
            draft, band_changes.select(*_column_names(BAND_CHANGES))
        ),
    )
    _mark_as_scored(draft)
    ledger.mark_up_to_date(draft, SCORES.name)


def rescore_all(draft: Draft, scores: DataFrame) -> None:
    """Rescore the given materialized score rows against the draft's context and overwrite the score table."""
    draft.put(
        SCORES.name,
        with_scores_and_reasons(
            scores.select(*_POST_COLUMNS), load_release_context(draft)
        ).select(*_column_names(SCORES)),
    )
    _mark_as_scored(draft)


def _mark_as_scored(draft: Draft) -> None:
    draft.drop(CHANGED_AUTHORS.name, CHANGED_CLUSTERS.name)
    draft.notes[KEEPS_SCORES] = True


def _with_content_scores(facts: DataFrame, rules: RuleBook) -> DataFrame:
    """Fill in missing content scores on ledger rows; a context-only refresh records posts without them."""
    unscored = facts.filter("content_risk IS NULL")
    if unscored.isEmpty():
        return facts
    backfilled = stage(
        assess_content(unscored.drop(*CONTENT_COLUMNS), rules).select(*facts.columns)
    )
    return facts.filter("content_risk IS NOT NULL").unionByName(backfilled)


def _column_names(table: AppendOnlyTable) -> list[str]:
    return StructType.fromDDL(table.schema).names
