"""Coordination risk: detect narratives posted by several authors within a short time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    at_least,
    clip01,
    derive_columns,
    summarize,
    weighted_sum,
)
from lurescope.functions.reasons import build_reason_codes
from lurescope.functions.text import trim_column
from lurescope.functions.times import HOUR, elapsed
from lurescope.operators.prepare import conform_to_schema
from lurescope.toolkit.lookup import inner_lookup
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

# Thresholds for classifying a narrative as coordinated.
MIN_POSTS = 4
MIN_AUTHORS = 3
MIN_TERMS = 2
WINDOW_HOURS = 72

# Per-narrative distinct counts: output column -> source column.
VARIETIES = {
    "authors": "known_author",
    "platforms": "platform_domain",
    "languages": "language",
    "themes": "primary_theme",
}
SCORED_DISTINCT_COUNTS = ("authors", "platforms")

IS_CREDIBLE = at_least("cluster_confidence_score", 0.80)
IS_CONFIDENT = f"{IS_CREDIBLE} AND {at_least('coordination_risk', 0.65)}"

_IS_CANDIDATE = f"cluster_size >= {MIN_POSTS} AND signature_term_count >= {MIN_TERMS} AND window_hours <= {WINDOW_HOURS}"
IS_COORDINATED = f"{_IS_CANDIDATE} AND authors >= {MIN_AUTHORS}"

_EXAMPLE_LENGTH = 220

_SIGNALS = {
    "size_signal": "ln((cluster_size + 1) / 3) / ln((large_size + 1) / 3)",
    "spread_signal": "(authors - 1) / 4",
    "reach_signal": "(platforms - 1) / 3",
    "compact_signal": "24 / (window_hours + 1)",
    "richness_signal": "(signature_term_count - 1) / 5",
    "sameness_signal": "1",
}
_RISK_WEIGHTS = {
    "size_signal": 0.40,
    "spread_signal": 0.35,
    "reach_signal": 0.15,
    "compact_signal": 0.10,
}
_CONFIDENCE_WEIGHTS = {
    "spread_signal": 0.35,
    "compact_signal": 0.25,
    "size_signal": 0.20,
    "richness_signal": 0.10,
    "sameness_signal": 0.10,
}
_REASONS = {
    "COORDINATED_NARRATIVE_CLUSTER": at_least("coordination_risk", 0.35),
    "MULTI_AUTHOR_SAME_NARRATIVE": "true",
    "CROSS_PLATFORM_SPREAD": "platforms >= 2",
    "SHORT_TIME_WINDOW_CLUSTER": "true",
}


def known_author() -> Column:
    """Return the author hash for distinct counts, or null if it is empty or blank."""
    return F.when(trim_column("author_hash") != "", F.col("author_hash"))


def narrative_sizes(posts: DataFrame) -> DataFrame:
    """Compute the size and time span of each non-weak narrative, without costly distinct counts."""
    return merge_narrative_sizes(to_size_rows(posts))


def narrative_profiles(
    posts: DataFrame, distinct_counts: Sequence[str] = tuple(VARIETIES)
) -> DataFrame:
    """Compute ``narrative_sizes`` plus the exact counts named in ``distinct_counts``."""
    count_exprs = {
        name: f"count(DISTINCT {VARIETIES[name]})" for name in distinct_counts
    }
    return merge_narrative_sizes(
        to_size_rows(posts).withColumn("known_author", known_author()), **count_exprs
    )


def merge_narrative_sizes(sizes: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge partial size aggregates into one row per narrative."""
    merged = summarize(
        sizes,
        ["narrative_signature"],
        cluster_size="sum(cluster_size)",
        **extra_aggs,
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        signature_term_count="max(signature_term_count)",
        first_post_id="min(first_post_id)",
    )
    return with_window_hours(merged)


def with_window_hours(sizes: DataFrame) -> DataFrame:
    """Add the hours between a narrative's first and last post, or 0 if no post has a timestamp."""
    return sizes.withColumn(
        "window_hours", F.coalesce(elapsed("first_seen", "last_seen", HOUR), F.lit(0.0))
    )


def find_clusters(
    posts: DataFrame, distinct_counts: Sequence[str] = SCORED_DISTINCT_COUNTS
) -> DataFrame:
    """Find coordinated narratives in staged, prepared posts and add their risk, confidence and reason codes."""
    histogram = build_size_histogram(narrative_sizes(posts))
    clusters, large_size = run_concurrently(
        posts.sparkSession,
        lambda: find_coordinated_narratives(posts, histogram, distinct_counts),
        lambda: narrative_size_p95(histogram),
    )
    return score_clusters(clusters, large_size)


def build_size_histogram(sizes: DataFrame) -> DataFrame:
    """Stage the count of ``narratives`` per size, keeping signatures only for coordination candidates.

    Nearly all narratives have too few posts or too long a time span to qualify, so the result is small.
    """
    masked = derive_columns(
        sizes,
        {"narrative_signature": f"if({_IS_CANDIDATE}, narrative_signature, NULL)"},
    )
    return stage(
        summarize(
            masked, ["narrative_signature", "cluster_size"], narratives="count(*)"
        )
    )


def find_coordinated_narratives(
    posts: DataFrame, histogram: DataFrame, distinct_counts: Sequence[str]
) -> DataFrame:
    """Profile the histogram's candidate narratives and keep those with at least ``MIN_AUTHORS`` authors."""
    candidates = histogram.select("narrative_signature").filter(
        "narrative_signature IS NOT NULL"
    )
    candidate_posts = inner_lookup(posts, ["post_id"], narrative_signature=candidates)
    return stage(
        narrative_profiles(candidate_posts, distinct_counts).filter(
            f"authors >= {MIN_AUTHORS}"
        )
    )


def narrative_size_p95(histogram: DataFrame) -> float:
    """Return the exact 95th percentile of all narrative sizes."""
    # Spark keeps one counter per distinct size, so there are fewer than sqrt(2 * posts) counters.
    return histogram.selectExpr(
        "zeroifnull(percentile(cluster_size, 0.95, narratives))"
    ).collect()[0][0]


def score_clusters(clusters: DataFrame, large_size: float) -> DataFrame:
    """Score coordinated narratives. The size signal saturates at ``large_size``."""
    return derive_columns(
        clusters,
        {"large_size": f"{max(large_size, MIN_POSTS)}D"},
        {name: clip01(formula) for name, formula in _SIGNALS.items()},
        {
            "coordination_risk": clip01(weighted_sum(_RISK_WEIGHTS)),
            "cluster_confidence_score": clip01(weighted_sum(_CONFIDENCE_WEIGHTS)),
            "coordination_reasons": build_reason_codes(_REASONS),
        },
    ).drop("large_size")


def example_text() -> Column:
    """Return a post's trimmed, truncated text for display as an example of its narrative or author."""
    return F.substring(trim_column("original_text"), 1, _EXAMPLE_LENGTH).alias(
        "example_text"
    )


def with_example_text(groups: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the example text for each staged group's ``first_post_id``.

    Joining it afterwards keeps text out of the aggregation and avoids shuffling unused texts.
    """
    return groups.join(get_candidate_examples(groups, posts), "first_post_id")


def get_candidate_examples(groups: DataFrame, posts: DataFrame) -> DataFrame:
    """Prefilter example texts by the staged groups' ``first_post_id`` without shuffling text; may keep false positives."""
    texts = conform_to_schema(posts).select(
        F.col("post_id").alias("first_post_id"), "original_text"
    )
    return bitmap_prefilter(texts, groups, "first_post_id").select(
        "first_post_id", example_text()
    )


def to_size_rows(posts: DataFrame) -> DataFrame:
    """Convert each post of a non-weak narrative to a partial aggregate for ``merge_narrative_sizes``."""
    size_exprs = {
        "cluster_size": "1L",
        "first_seen": "date_ts",
        "last_seen": "date_ts",
        "first_post_id": "post_id",
    }
    return derive_columns(posts.filter("NOT is_weak"), size_exprs)
