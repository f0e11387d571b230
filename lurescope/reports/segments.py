"""Risk reports by language, platform and theme.

Most reports are derived from ``segment_tallies``, so they share a single scan of the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import score_desc, derive_columns, summarize
from lurescope.functions.sketches import estimated_distinct
from lurescope.functions.text import trim
from lurescope.operators.verdict import IS_HIGH, IS_REVIEW, IS_SUSPICIOUS
from lurescope.reports.tallies import ScoredSource, AggregationSpec, get_aggregates
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.ordering import with_row_number, top_k
from lurescope.toolkit.scratch import stage

SEGMENT_COLUMNS = ("language", "platform_domain", "primary_theme")
HEATMAP_SIZE = 12
SEGMENT_AGGREGATION = AggregationSpec(
    (*SEGMENT_COLUMNS, "risk_band"),
    {"tally": "count(*)", "risk_sum": "sum(risk_score)", "risk_max": "max(risk_score)"},
)

# A group's minimum sample size is the larger of a fixed minimum and total posts / _MIN_POSTS_DIVISOR.
_MIN_POSTS_DIVISOR = 2000
_MIN_PLATFORM_POSTS = 50
_MIN_LANGUAGE_POSTS = 100

_TOTALS = {
    "posts": "sum(tally)",
    "high_posts": f"sum(if({IS_HIGH}, tally, 0))",
    "review_posts": f"sum(if({IS_REVIEW}, tally, 0))",
    "avg_risk": "sum(risk_sum) / sum(tally)",
    "max_risk": "max(risk_max)",
}
_RATES = {
    "review_high_rate": "(high_posts + review_posts) / posts",
    "high_rate": "high_posts / posts",
}


def segment_tallies(source: ScoredSource) -> DataFrame:
    """Aggregate post counts and risk scores by language, platform, theme and risk band."""
    return get_aggregates(source, SEGMENT_AGGREGATION)


def risk_map(agg_df: DataFrame) -> DataFrame:
    """Aggregate suspicious posts by language and platform."""
    totals_df = summarize(
        agg_df.filter(IS_SUSPICIOUS), ["language", "platform_domain"], **_TOTALS
    )
    return totals_df.withColumnRenamed("posts", "suspicious_posts")


def language_risk_share(agg_df: DataFrame) -> DataFrame:
    """Compute the counts and rates of manipulative and suspicious posts per language."""
    return derive_columns(
        summarize(agg_df, ["language"], **_TOTALS), _RATES
    ).selectExpr(
        "language",
        "posts AS total_posts",
        "high_posts AS manipulative_posts",
        "review_posts",
        "high_posts + review_posts AS review_high_posts",
        "avg_risk",
        "high_rate AS manipulative_rate",
        "review_high_rate",
    )


def platform_risk_index(agg_df: DataFrame) -> DataFrame:
    """Normalize each platform's rates by the overall rates, so volume alone does not drive the ranking.

    ``agg_df`` is read twice and should be materialized.
    """
    index_df = derive_columns(
        summarize(agg_df, ["platform_domain"], **_TOTALS).withColumn(
            "overall", _overall_stats(agg_df)
        ),
        _RATES,
        {
            "risk_index": "zeroifnull(try_divide(review_high_rate, overall.review_high_rate))",
            "high_risk_index": "zeroifnull(try_divide(high_rate, overall.high_rate))",
            "sufficient_sample": _min_posts_condition("posts", _MIN_PLATFORM_POSTS),
        },
    )
    return index_df.drop("overall")


def segment_rollup(agg_df: DataFrame) -> DataFrame:
    """Roll up risk metrics at each level, from all posts (depth 0) through language and platform to theme (depth 3)."""
    rollup_df = _rollup_segments(
        agg_df, *(F.expr(expr).alias(name) for name, expr in _TOTALS.items())
    )
    share = f"{_RATES['review_high_rate']} AS suspicious_share"
    return rollup_df.selectExpr(
        "depth",
        *SEGMENT_COLUMNS,
        "posts",
        "high_posts",
        "review_posts",
        share,
        "avg_risk",
        "max_risk",
    )


def risk_segments(scored_df: DataFrame) -> DataFrame:
    """Rank all segments that have suspicious posts, with exact distinct counts of authors and narratives."""
    measures = {
        "suspicious_posts": "count(*)",
        "high_posts": f"count_if({IS_HIGH})",
        "review_posts": f"count_if({IS_REVIEW})",
        "avg_risk": "avg(risk_score)",
        "unique_authors": "count(DISTINCT author_hash)",
        "narratives": "count(DISTINCT narrative_signature)",
    }
    segments_df = stage(
        summarize(scored_df.filter(IS_SUSPICIOUS), SEGMENT_COLUMNS, **measures)
    )
    return with_row_number(segments_df, [], _segment_order(), "place").select(
        *SEGMENT_COLUMNS, "place", *measures
    )


def leading_segment(agg_df: DataFrame) -> DataFrame:
    """Return the top segment of ``risk_segments`` without computing its expensive distinct counts."""
    segments_df = summarize(agg_df.filter(IS_SUSPICIOUS), SEGMENT_COLUMNS, **_TOTALS)
    return top_k(
        segments_df.withColumnRenamed("posts", "suspicious_posts"), _segment_order(), 1
    )


def estimated_segment_reach(scored_df: DataFrame) -> DataFrame:
    """Estimate distinct author and narrative counts for suspicious posts at each rollup level."""
    return _rollup_segments(
        scored_df.filter(IS_SUSPICIOUS),
        F.count("*").alias("suspicious_posts"),
        estimated_distinct("author_hash").alias("unique_authors"),
        estimated_distinct("narrative_signature").alias("narratives"),
    )


def estimated_risk_quantiles(scored_df: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile risk score per platform using a fixed-size sketch."""
    return summarize(
        scored_df,
        ["platform_domain"],
        posts="count(*)",
        risk_score_mean="avg(risk_score)",
        risk_score_median="percentile_approx(risk_score, array(0.5, 0.9))[0]",
        risk_score_p90="percentile_approx(risk_score, array(0.5, 0.9))[1]",
        risk_score_max="max(risk_score)",
    )


def risk_heatmap(agg_df: DataFrame) -> DataFrame:
    """Count suspicious posts for every combination of the top languages and platforms, including zero counts."""
    counts_df = stage(
        risk_map(agg_df).select("language", "platform_domain", "suspicious_posts")
    )
    filtered_df = counts_df
    for axis in ("language", "platform_domain"):
        top_df = top_k(
            summarize(counts_df, [axis], total="sum(suspicious_posts)"),
            [F.desc("total"), axis],
            HEATMAP_SIZE,
        )
        filtered_df = filtered_df.join(F.broadcast(top_df), axis, "left_semi")
    # At most HEATMAP_SIZE squared cells remain, so the whole matrix fits in a single row.
    matrix_df = summarize(
        filtered_df,
        [],
        languages="collect_set(language)",
        platforms="collect_set(platform_domain)",
        counts="map_from_entries(collect_list(struct(array(language, platform_domain), suspicious_posts)))",
    )
    grid_df = derive_columns(
        matrix_df,
        {"language": "explode(languages)"},
        {"platform_domain": "explode(platforms)"},
    )
    return grid_df.selectExpr(
        "language",
        "platform_domain",
        "zeroifnull(counts[array(language, platform_domain)]) AS suspicious_posts",
    )


def heatmap_matrix(heatmap_df: DataFrame) -> DataFrame:
    """Pivot a materialized heatmap to one row per language and one column per platform."""
    platforms = sorted({row.platform_domain for row in heatmap_df.collect()})
    columns = (
        F.sum(F.when(F.col("platform_domain") == name, F.col("suspicious_posts")))
        for name in platforms
    )
    matrix_df = (
        heatmap_df.groupBy("language")
        .agg(F.lit(0).alias("unused"), *columns)
        .drop("unused")
        .orderBy("language")
    )
    # Platform names never contain a slash, so the first column's name cannot collide with one.
    return matrix_df.toDF("language / platform", *platforms)


def dashboard_leaders(agg_df: DataFrame, authors_df: DataFrame) -> DataFrame:
    """Build the four leaderboards, excluding groups below the minimum sample size. ``agg_df`` should be materialized."""
    all_languages_df = language_risk_share(agg_df).withColumn(
        "overall", _overall_stats(agg_df)
    )
    languages_df = all_languages_df.filter(
        _min_posts_condition("total_posts", _MIN_LANGUAGE_POSTS)
    )
    platforms_df = platform_risk_index(agg_df).filter("sufficient_sample")
    known_authors_df = authors_df.filter(trim("author_hash") != "")
    leaderboards = [
        _build_leaderboard(
            "language",
            languages_df,
            15,
            "language",
            "manipulative_posts",
            tie_break="manipulative_rate",
        ),
        _build_leaderboard(
            "segment",
            risk_map(agg_df),
            12,
            "concat(language, ' | ', platform_domain)",
            "suspicious_posts",
        ),
        _build_leaderboard(
            "platform", platforms_df, 12, "platform_domain", "risk_index"
        ),
        _build_leaderboard(
            "author",
            known_authors_df,
            12,
            "author_hash",
            "author_risk",
            tie_break="post_count",
        ),
    ]
    return union_all(leaderboards)


def empty_text_summary(posts_df: DataFrame) -> DataFrame:
    """Count empty-text posts by platform and language. These indicate collection errors more often than manipulation."""
    return summarize(
        posts_df.filter(trim("original_text") == ""),
        ["platform_domain", "language"],
        empty_text_posts="count(*)",
    )


def _build_leaderboard(
    name: str, df: DataFrame, limit: int, entry: str, metric: str, tie_break: str = "0"
) -> DataFrame:
    entries_df = df.selectExpr(
        f"{entry} AS entry",
        f"double({metric}) AS metric_value",
        f"{tie_break} AS tie_break",
    )
    order_by = [F.round("metric_value", 9).desc(), F.desc("tie_break"), "entry"]
    return top_k(entries_df, order_by, limit).selectExpr(
        f"'{name}' AS board", "place", "entry", "metric_value"
    )


def _segment_order() -> list[Column | str]:
    return [F.desc("suspicious_posts"), score_desc("avg_risk"), *SEGMENT_COLUMNS]


def _overall_stats(agg_df: DataFrame) -> Column:
    return (
        derive_columns(summarize(agg_df, [], **_TOTALS), _RATES)
        .select(F.struct("*"))
        .scalar()
    )


def _min_posts_condition(count_col: str, min_posts: int) -> str:
    return (
        f"{count_col} >= greatest({min_posts}, overall.posts DIV {_MIN_POSTS_DIVISOR})"
    )


def _rollup_segments(df: DataFrame, *measures: Column) -> DataFrame:
    depth = F.expr(f"{len(SEGMENT_COLUMNS)} - bit_count(grouping_id()) AS depth")
    rollup_df = (
        df.rollup(*SEGMENT_COLUMNS)
        .agg(depth, *measures)
        .fillna("(all)", list(SEGMENT_COLUMNS))
    )
    return rollup_df.select(
        "depth", *(name for name in rollup_df.columns if name != "depth")
    )
