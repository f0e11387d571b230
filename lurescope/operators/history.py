"""Batch scoring of historical posts, using author and narrative statistics from the same dataset."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lurescope.functions.formula import at_least, derive_columns
from lurescope.functions.reasons import (
    build_reason_codes,
    has_any_reason,
    merge_reasons,
)
from lurescope.operators import authors
from lurescope.operators.content import assess_content
from lurescope.operators.context import (
    CONTENT_COLUMNS,
    FACT_COLUMNS,
    SOURCE_COLUMNS,
    ScoringContext,
    build_context_from_facts,
)
from lurescope.operators.prepare import text_preview
from lurescope.operators.verdict import with_verdict
from lurescope.rulebook import RuleBook
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import repartition_unless_balanced
from lurescope.toolkit.scratch import stage

# An author with few sampled posts still qualifies if they have at least this many in the full table.
_MIN_FULL_POSTS = 5
_LOW_OVERALL_RISK = 0.35

# The author and narrative context fields that a post's scores and reason codes depend on.
AUTHOR_EVIDENCE = (
    "author_risk",
    "author_reasons",
    f"post_count >= {authors.MIN_POSTS} AS counts",
)
CLUSTER_EVIDENCE = ("coordination_risk", "coordination_reasons")


@dataclass(frozen=True)
class ScoredHistory:
    """Batch scoring result. ``posts`` omits the full text; reports fetch the few texts they display from ``source``."""

    source: DataFrame
    posts: DataFrame
    context: ScoringContext
    rules: RuleBook

    def stored(self) -> ScoredHistory:
        """Stage the scored posts so that multiple reports can read them without recomputing the joins."""
        return replace(self, posts=stage(self.posts))


def score_history(
    posts: DataFrame,
    rules: RuleBook,
    *,
    keep: Sequence[str] = (),
    full_author_counts: DataFrame | None = None,
    for_analysts: bool = False,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> ScoredHistory:
    """Compute a 0..1 risk score and reason codes for each post from its content, author and narrative.

    ``posts`` must have a unique ``post_id``. Texts are analysed once into a narrow staged fact table,
    which feeds the author and narrative statistics and the final join; ``keep`` lists extra per-post
    columns to pass through. Pass ``full_author_counts`` when scoring a sample.
    ``for_analysts`` adds context data that does not affect scores, as in ``build_context``.
    ``store`` writes the fact table and reads it back; override it to retain the table.
    """
    scoring_columns = dict.fromkeys([*FACT_COLUMNS, *CONTENT_COLUMNS, *keep])
    stored_columns = scoring_columns | dict.fromkeys(
        SOURCE_COLUMNS if for_analysts else ()
    )
    facts = store(
        assess_content(repartition_unless_balanced(posts, "post_id"), rules).select(
            *stored_columns
        )
    )
    context = build_context_from_facts(
        facts, for_analysts=for_analysts, full_author_counts=full_author_counts
    )
    scored = score_post_facts(facts.select(*scoring_columns), context, rules)
    return ScoredHistory(facts if for_analysts else posts, scored, context, rules)


def score_post_facts(
    facts: DataFrame, context: ScoringContext, rules: RuleBook
) -> DataFrame:
    """Score staged, content-assessed posts against a context, replacing any ``original_text`` with a preview."""
    if "original_text" in facts.columns:
        facts = facts.withColumn(
            "original_text_preview", text_preview("original_text")
        ).drop("original_text")
    pruned_facts = derive_columns(
        facts, {"has_text_signature": "text_signature != ''"}
    ).drop("text_signature", "keyword_signature")
    has_strong_reason = has_any_reason("reason_codes", rules.strong_reasons)
    return derive_columns(
        with_scores_and_reasons(pruned_facts, context),
        {"has_strong_reason": has_strong_reason},
    )


def with_scores_and_reasons(posts: DataFrame, context: ScoringContext) -> DataFrame:
    """Add scores and reason codes to staged posts that already have join keys, content risk and content reasons."""
    scoped_context = context.about(posts)
    enriched = lookup(
        posts,
        ["post_id"],
        seldom_listed="narrative_signature",
        author_hash=scoped_context.authors.selectExpr(
            "author_hash",
            "post_count AS author_post_count",
            "author_post_count_full",
            "author_risk",
            "author_reasons",
        ),
        narrative_signature=scoped_context.clusters.selectExpr(
            "narrative_signature",
            "coordination_risk",
            "coordination_reasons",
            "cluster_confidence_score",
            "cluster_size",
            "authors AS cluster_authors",
            "platforms AS cluster_platforms",
            "window_hours AS cluster_window_hours",
            "first_seen AS cluster_first_seen",
        ),
    )
    # The other cluster columns stay null for unclustered posts: their cluster size is undefined rather than 0.
    null_defaults = {
        "author_post_count": "0",
        "author_post_count_full": "0",
        "author_risk": "0",
        "coordination_risk": "0",
        "author_reasons": "''",
        "coordination_reasons": "''",
    }
    scored = with_verdict(
        derive_columns(
            enriched,
            {
                name: f"coalesce({name}, {default})"
                for name, default in null_defaults.items()
            },
        ),
        author_counts=f"author_post_count >= {authors.MIN_POSTS} OR author_post_count_full >= {_MIN_FULL_POSTS}",
    )
    is_low_risk_with_reasons = f"NOT {at_least('risk_score', _LOW_OVERALL_RISK)} AND content_reasons != 'LOW_CONTENT_RISK'"
    overall_reasons = build_reason_codes({"LOW_OVERALL_RISK": is_low_risk_with_reasons})
    reasons = merge_reasons(
        "content_reasons", "author_reasons", "coordination_reasons", overall_reasons
    )
    return derive_columns(scored, {"reason_codes": reasons})
