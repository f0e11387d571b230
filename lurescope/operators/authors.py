"""Score author risk from high volume, burst posting, repetition and low topic diversity.

Most authors' metrics are computed in a single shuffle. However, one account may have written a third of
all posts, so hot authors are handled separately to avoid skewing one task: their counts are pre-aggregated
before the shuffle, and their timelines are split into chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    Signal,
    at_least,
    clip01,
    derive_columns,
    safe_divide,
    summarize,
    weighted_sum,
)
from lurescope.functions.reasons import build_reason_codes
from lurescope.functions.sketches import estimated_distinct
from lurescope.functions.times import SECOND, elapsed, floor_timestamp
from lurescope.toolkit.ordering import with_row_number, with_running_aggregates
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.skew import split_hot_keys

BURST_SECONDS = 300
# Minimum number of posts for an author's behaviour to be a reliable signal.
MIN_POSTS = 3

# Maps each per-author distinct count to the post column it counts.
DISTINCT_COUNT_COLUMNS = {
    "platforms": "platform_domain",
    "themes": "primary_theme",
    "languages": "language",
    "text_signatures": "text_signature",
    "keyword_signatures": "keyword_signature",
}
# Maps each full-table author count to the sample count used as its fallback.
FULL_COUNT_COLUMNS = {
    "author_post_count_full": "post_count",
    "author_url_nunique_full": "platforms",
    "author_theme_nunique_full": "themes",
    "author_language_nunique_full": "languages",
}
SCORED_DISTINCT_COUNTS = ("themes", "text_signatures", "keyword_signatures")
AUTHOR_FACT_COLUMNS = (
    "post_id",
    "author_hash",
    "date_ts",
    *DISTINCT_COUNT_COLUMNS.values(),
)

RISK_COMPONENTS = {
    "author_volume_risk": Signal(
        0.35, "(author_post_count_full - usual_posts) / (extreme_posts - usual_posts)"
    ),
    "author_burst_risk": Signal(0.25, safe_divide("burst_pairs", "post_count - 1")),
    "author_repeat_risk": Signal(
        0.25, "1 - least(text_signatures, keyword_signatures) / post_count"
    ),
    "author_low_theme_diversity_risk": Signal(0.15, "1 - themes / post_count"),
}
_FEW_POSTS_DAMPING = 0.6
# Spark's exact median holds all of a group's values in memory, so use it only for authors with up to this many posts.
_MEDIAN_SKEW_THRESHOLD = 50_000

_REASONS = {
    "HIGH_AUTHOR_VOLUME": at_least("author_volume_risk", 0.6),
    "BURST_POSTING_WITHIN_5_MIN": at_least("author_burst_risk", 0.4),
    "AUTHOR_REPEATS_TEXT_OR_KEYWORDS": at_least("author_repeat_risk", 0.5),
    "LOW_AUTHOR_TOPIC_DIVERSITY": at_least("author_low_theme_diversity_risk", 0.7),
}


def filter_authored_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a non-empty ``author_hash``. Hashes are not trimmed, so whitespace counts as an author."""
    return posts.filter("author_hash != ''")


def post_gaps(posts: DataFrame) -> DataFrame:
    """Return each post's position in its author's timeline and the seconds since the previous post."""
    timeline = with_running_aggregates(
        filter_authored_posts(posts).select("post_id", "author_hash", "date_ts"),
        keys=["author_hash"],
        order=[F.asc_nulls_last("date_ts"), "post_id"],
        sums={"post_no": F.lit(1)},
        earlier_max={"previous_ts": "date_ts"},
    )
    gaps = timeline.withColumn(
        "gap_seconds", elapsed("previous_ts", "date_ts", SECOND)
    ).drop("previous_ts")
    return derive_columns(
        gaps, {"is_burst": f"coalesce(gap_seconds <= {BURST_SECONDS}, false)"}
    )


def median_gaps(posts: DataFrame, max_posts: int = _MEDIAN_SKEW_THRESHOLD) -> DataFrame:
    """Compute the exact ``median_gap_seconds`` per author from materialized posts.

    Authors with no gaps get a null or no row. To avoid skew, authors with more than ``max_posts`` posts
    have their timelines and then their gaps ranked in chunks, and only the one or two middle gaps are aggregated.
    """
    dated_posts = (
        filter_authored_posts(posts)
        .filter("date_ts IS NOT NULL")
        .select("post_id", "author_hash", "date_ts")
    )
    hot_authors = summarize(dated_posts, ["author_hash"], gaps="count(*) - 1").filter(
        F.col("gaps") >= max_posts
    )
    if hot_authors.isEmpty():
        return _simple_median_gaps(dated_posts)
    hot_authors = stage(hot_authors)
    gaps = post_gaps(dated_posts.join(hot_authors, "author_hash", "left_semi")).filter(
        "post_no > 1"
    )
    staged_gaps = stage(gaps.select("author_hash", "gap_seconds", "post_id"))
    ranked_gaps = with_row_number(
        staged_gaps, ["author_hash"], ["gap_seconds", "post_id"], "rank"
    ).join(hot_authors, "author_hash")
    middle_gaps = ranked_gaps.filter("2 * rank BETWEEN gaps AND gaps + 2")
    ordinary_medians = _simple_median_gaps(
        dated_posts.join(hot_authors, "author_hash", "left_anti")
    )
    return ordinary_medians.union(
        summarize(middle_gaps, ["author_hash"], median_gap_seconds="avg(gap_seconds)")
    )


def posting_spans(posts: DataFrame) -> DataFrame:
    """Aggregate timestamped posts to one row per author and five-minute bucket.

    Posts in the same bucket are always within the burst gap of each other, so their count and their
    first and last timestamps are sufficient. This limits each author to 288 rows per day.
    """
    time_bucket = floor_timestamp("date_ts", BURST_SECONDS * SECOND).alias("slot")
    spans = summarize(
        filter_authored_posts(posts),
        ["author_hash", time_bucket],
        session_start="min(date_ts)",
        session_end="max(date_ts)",
        posts="count(*)",
    )
    return spans.filter("session_start IS NOT NULL").drop("slot")


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each author's spans or existing sessions that overlap or fall within the burst gap."""
    running_window = Window.partitionBy("author_hash").orderBy("session_start")
    return (
        spans.withColumn("opens", ~_continues_session())
        .withColumn("session_no", F.count_if("opens").over(running_window))
        .groupBy("author_hash", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("posts").alias("posts"),
        )
        .drop("session_no")
    )


def author_activity(
    posts: DataFrame,
    varieties: Sequence[str] = SCORED_DISTINCT_COUNTS,
    *,
    exact: bool = True,
) -> DataFrame:
    """Compute ``post_count``, ``burst_pairs`` and the distinct counts named in ``varieties`` per author.

    With ``exact=False`` the distinct counts come from HyperLogLog sketches (about 2% error), which
    shuffle one row per author and task instead of one per distinct value.
    """
    if not exact:
        return _aggregate_skewed_activity(posts, varieties, estimated_distinct)
    split = split_hot_keys(filter_authored_posts(posts), "author_hash")
    activity = _single_shuffle_profiles(split.ordinary, varieties).drop(
        "median_gap_seconds"
    )
    return (
        activity.unionByName(_aggregate_skewed_activity(split.hot, varieties))
        if split.any_hot
        else activity
    )


def author_profiles(posts: DataFrame) -> DataFrame:
    """Compute author activity plus the metrics only analysts use: all distinct counts and the exact median gap."""
    split = split_hot_keys(filter_authored_posts(posts), "author_hash")
    profiles = _single_shuffle_profiles(split.ordinary, tuple(DISTINCT_COUNT_COLUMNS))
    if not split.any_hot:
        return profiles
    hot_profiles = _aggregate_skewed_activity(
        split.hot, tuple(DISTINCT_COUNT_COLUMNS)
    ).join(median_gaps(split.hot), "author_hash", "left")
    return profiles.unionByName(hot_profiles)


def raw_author_counts(raw_posts: DataFrame) -> DataFrame:
    """Count each author's posts and distinct raw URLs, themes and languages in a full table, without text analysis."""
    distinct_columns = {"url": "url", "theme": "primary_theme", "language": "language"}
    return (
        filter_authored_posts(raw_posts)
        .groupBy("author_hash")
        .agg(
            F.count("*").alias("author_post_count_full"),
            *(
                F.count_distinct(column).alias(f"author_{name}_nunique_full")
                for name, column in distinct_columns.items()
            ),
        )
    )


def score_authors(
    activity: DataFrame, full_counts: DataFrame | None = None, *, exact: bool = True
) -> DataFrame:
    """Add the four risk components, ``author_risk`` and ``author_reasons`` to each author's activity.

    Volume is scaled between the 75th and 95th percentiles (``q75``, ``q95``) of these authors. If the
    activity comes from a sample, pass the full table's ``raw_author_counts`` as ``full_counts``.
    """
    if full_counts is None:
        with_full_count = activity.withColumn(
            "author_post_count_full", F.col("post_count")
        )
    else:
        joined = activity.join(full_counts, "author_hash", "left")
        with_full_count = joined.withColumn(
            "author_post_count_full", F.coalesce("author_post_count_full", "post_count")
        )
    authors = stage(with_full_count)
    percentile_func = "percentile" if exact else "percentile_approx"
    return score_authors_with_percentiles(
        authors,
        *compute_volume_percentiles(
            authors, f"{percentile_func}(author_post_count_full, {{}})"
        ),
    )


def compute_volume_percentiles(
    volumes: DataFrame, sql_template: str
) -> tuple[float, float]:
    """Return the 75th and 95th percentiles of post counts.

    ``sql_template`` is an aggregate expression with a ``{}`` placeholder for the quantiles.
    """
    # The exact percentile keeps one counter per distinct post count, so fewer than sqrt(2 * posts) in total.
    q75, q95 = volumes.selectExpr(sql_template.format("array(0.75, 0.95)")).collect()[
        0
    ][0] or (0, 0)
    return q75, q95


def score_authors_with_percentiles(
    authors: DataFrame, q75: float, q95: float
) -> DataFrame:
    """Score authors as in ``score_authors``, using precomputed percentiles. Requires ``author_post_count_full``."""
    risk_expr = weighted_sum(
        {name: component.weight for name, component in RISK_COMPONENTS.items()}
    )
    baseline = max(q75, 1)
    return derive_columns(
        authors,
        {
            "q75": f"{q75}D",
            "q95": f"{q95}D",
            "usual_posts": f"{baseline}D",
            "extreme_posts": f"{max(q95, baseline + 1)}D",
        },
        {
            name: clip01(component.formula)
            for name, component in RISK_COMPONENTS.items()
        },
        {
            "author_risk": f"{risk_expr} * if(post_count < {MIN_POSTS}, {_FEW_POSTS_DAMPING}D, 1D)",
            "author_reasons": build_reason_codes(_REASONS),
        },
    ).drop("usual_posts", "extreme_posts")


def _single_shuffle_profiles(posts: DataFrame, varieties: Sequence[str]) -> DataFrame:
    """Compute all metrics in a single shuffle, for authors whose posts fit in one task."""
    return summarize(
        _with_lag_gaps(posts),
        ["author_hash"],
        post_count="count(*)",
        **{
            name: f"bigint(size(collect_set({DISTINCT_COUNT_COLUMNS[name]})))"
            for name in varieties
        },
        median_gap_seconds="median(gap_seconds)",
        burst_pairs=f"count_if(gap_seconds <= {BURST_SECONDS})",
    )


def _aggregate_skewed_activity(
    posts: DataFrame,
    varieties: Sequence[str],
    count_distinct: Callable[[str], Column] = F.count_distinct,
) -> DataFrame:
    counts = (
        filter_authored_posts(posts)
        .groupBy("author_hash")
        .agg(
            F.count("*").alias("post_count"),
            *(
                count_distinct(DISTINCT_COUNT_COLUMNS[name]).alias(name)
                for name in varieties
            ),
        )
    )
    bursts = (
        posting_spans(posts)
        .withColumn("continues", _continues_session())
        .groupBy("author_hash")
        .agg(F.expr("sum(posts - 1) + count_if(continues) AS burst_pairs"))
    )
    return counts.join(bursts, "author_hash", "left").fillna({"burst_pairs": 0})


def _simple_median_gaps(dated_posts: DataFrame) -> DataFrame:
    return summarize(
        _with_lag_gaps(dated_posts),
        ["author_hash"],
        median_gap_seconds="median(gap_seconds)",
    )


def _with_lag_gaps(posts: DataFrame) -> DataFrame:
    previous_ts = F.lag("date_ts").over(
        Window.partitionBy("author_hash").orderBy("date_ts")
    )
    return posts.withColumn("gap_seconds", elapsed(previous_ts, "date_ts", SECOND))


def _continues_session() -> Column:
    """Return whether a span starts within the burst gap of the end of an earlier span by the same author."""
    preceding_window = (
        Window.partitionBy("author_hash")
        .orderBy("session_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = elapsed(
        F.max("session_end").over(preceding_window), "session_start", SECOND
    )
    return F.coalesce(gap_seconds <= BURST_SECONDS, F.lit(False))
