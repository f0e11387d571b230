"""Scoring context: a reusable snapshot of author and narrative statistics from historical posts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lurescope.functions.formula import derive_columns
from lurescope.operators.authors import (
    FULL_COUNT_COLUMNS,
    author_activity,
    author_profiles,
    score_authors,
)
from lurescope.operators.clusters import VARIETIES, find_clusters, with_example_text
from lurescope.operators.prepare import prepare_posts
from lurescope.operators.text_model import TextModel
from lurescope.rulebook import Lexicon
from lurescope.toolkit.parallel import run_concurrently, repartition_unless_balanced
from lurescope.toolkit.scratch import stage

# Post columns required by the author and narrative statistics.
FACT_COLUMNS = (
    "post_id",
    "author_hash",
    "date_ts",
    "language",
    "platform_domain",
    "primary_theme",
    "text_signature",
    "keyword_signature",
    "narrative_signature",
    "signature_term_count",
    "is_weak",
)
# Additional columns needed to display a post or score its content, and the columns that scoring adds.
SOURCE_COLUMNS = ("original_text", "english_keywords", "sentiment", "url", "date")
CONTENT_COLUMNS = ("stripped_char_len", "content_risk", "content_reasons")


@dataclass(frozen=True)
class ScoringContext:
    """Scored authors and coordinated clusters, one row per key, with an optional text model.

    ``facts`` holds the analysed posts of the full history. Persisting it with the context enables incremental merges.
    """

    authors: DataFrame
    clusters: DataFrame
    model: TextModel | None = None
    facts: DataFrame | None = None

    def about(self, posts: DataFrame) -> ScoringContext:
        """Return a context that is cheap to join and covers at least these staged posts' authors and narratives."""
        return self

    def as_sampled(self) -> ScoringContext:
        """Return a non-mergeable context for a sample, defaulting missing full-table counts to the sample counts."""
        fallbacks = {
            full_col: sample_col
            for full_col, sample_col in FULL_COUNT_COLUMNS.items()
            if full_col not in self.authors.columns
        }
        return replace(
            self, authors=derive_columns(self.authors, fallbacks), facts=None
        )


def build_post_facts(
    posts: DataFrame, lexicon: Lexicon, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Prepare raw posts once and stage the columns used by the statistics."""
    return stage(
        prepare_posts(repartition_unless_balanced(posts, "post_id"), lexicon).select(
            *columns
        )
    )


def build_context(
    posts: DataFrame,
    lexicon: Lexicon,
    *,
    for_analysts: bool = True,
    full_author_counts: DataFrame | None = None,
) -> ScoringContext:
    """Score authors and find clusters in historical posts. Content scoring is not required.

    ``for_analysts=False`` omits data that does not affect scores: median gaps, example texts, and the
    facts needed for incremental merges. Pass ``full_author_counts`` when ``posts`` is a sample.
    """
    facts = build_post_facts(
        posts, lexicon, [*FACT_COLUMNS, *(SOURCE_COLUMNS if for_analysts else ())]
    )
    return build_context_from_facts(
        facts, for_analysts=for_analysts, full_author_counts=full_author_counts
    )


def build_context_from_facts(
    facts: DataFrame, *, for_analysts: bool, full_author_counts: DataFrame | None = None
) -> ScoringContext:
    """Like ``build_context``, but read staged ``FACT_COLUMNS``, plus ``SOURCE_COLUMNS`` if ``for_analysts`` is set."""

    def build_author_scores() -> DataFrame:
        return score_authors(
            author_profiles(facts) if for_analysts else author_activity(facts),
            full_author_counts,
        )

    def build_clusters() -> DataFrame:
        if for_analysts:
            return stage(
                with_example_text(find_clusters(facts, tuple(VARIETIES)), facts)
            )
        return find_clusters(facts)

    tables = run_concurrently(facts.sparkSession, build_author_scores, build_clusters)
    return ScoringContext(
        *tables, facts=facts if for_analysts and full_author_counts is None else None
    )
