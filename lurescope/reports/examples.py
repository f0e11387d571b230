"""Reports that rank posts, authors and clusters for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    at_least,
    to_fixed_point,
    score_desc,
    derive_columns,
    summarize,
    filter_without_pushdown,
)
from lurescope.functions.reasons import has_any_reason
from lurescope.functions.text import truncate_preview
from lurescope.functions.times import SECOND, elapsed
from lurescope.operators import authors
from lurescope.operators.clusters import (
    IS_CONFIDENT,
    IS_CREDIBLE,
    example_text,
    known_author,
)
from lurescope.operators.history import ScoredHistory
from lurescope.operators.prepare import conform_to_schema, text_preview
from lurescope.operators.verdict import IS_HIGH, IS_REVIEW, IS_SUSPICIOUS
from lurescope.toolkit.frames import literal_table, union_all
from lurescope.toolkit.ordering import with_row_number, top_k
from lurescope.toolkit.scratch import stage

# Columns that ``score_history`` must retain for ``analyst_export``.
EXPORT_COLUMNS = ("date", "english_keywords", "original_text")

_IS_READABLE = "stripped_char_len >= 35 AND has_text_signature"
_CASE_PREVIEW_LENGTH = 420
_FINANCIAL_REASONS = (
    "FINANCIAL_OR_CRYPTO_BAIT",
    "TRADING_BOT_BAIT",
    "MARKET_MANIPULATION_BAIT",
)
# Ordered from the weakest to the strongest signal.
_PRESSURE_REASONS = (
    "SOCIAL_PROOF_TRIGGER",
    "AUTHORITY_IMPERSONATION",
    "LOSS_AVERSION_TRIGGER",
    "FOMO_TRIGGER",
)


def analyst_export(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all scored posts by descending risk, with reason codes, cluster statistics and a text preview."""
    export_df = scored_df.selectExpr(
        "post_id",
        "risk_score",
        "risk_band",
        "organic_score",
        "label",
        "reason_codes",
        "content_risk",
        "author_risk",
        "coordination_risk",
        "language",
        "platform_domain",
        "primary_theme",
        "author_hash",
        "date",
        "narrative_signature",
        "cluster_size",
        "cluster_authors",
        "cluster_platforms",
        "cluster_window_hours",
        "if(cluster_size IS NULL, NULL, signature_term_count) AS signature_term_count",
        "cluster_confidence_score",
        "stripped_char_len",
        "english_keywords",
        "original_text_preview",
        *extra_columns,
    )
    return export_df.orderBy(score_desc("risk_score"), "post_id")


def top_clusters(
    clusters_df: DataFrame, posts_df: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the highest-confidence clusters, looking up ``example_text`` in ``posts_df`` if the column is missing."""
    output_columns = [
        "place",
        "narrative_signature",
        "cluster_confidence_score",
        "coordination_risk",
        "cluster_size",
    ]
    output_columns += [
        "authors",
        "platforms",
        "languages",
        "window_hours",
        "signature_term_count",
    ]
    top_df = _select_top_clusters(clusters_df, limit)
    if "example_text" in clusters_df.columns:
        return top_df.select(*output_columns, "example_text")
    return _with_text(
        top_df.selectExpr(*output_columns, "first_post_id AS post_id"), posts_df
    ).select(*output_columns, example_text())


def top_risk_authors(history: ScoredHistory, limit: int = 100) -> DataFrame:
    """Return the highest-risk authors, with their behaviour signals and post score statistics."""
    agg_exprs = {
        "high_posts": f"count_if({IS_HIGH})",
        "review_posts": f"count_if({IS_REVIEW})",
        "review_high_posts": f"count_if({IS_SUSPICIOUS})",
        "review_high_share": f"count_if({IS_SUSPICIOUS}) / count(*)",
        "avg_risk": "avg(risk_score)",
        "max_risk": "max(risk_score)",
    }
    known_author_posts_df = history.posts.filter(known_author().isNotNull())
    post_stats_df = summarize(
        known_author_posts_df, ["author_hash"], **agg_exprs, post_id="min(post_id)"
    )
    author_risk_df = history.context.authors.select(
        "author_hash", "post_count", "author_risk", *authors.RISK_COMPONENTS
    )
    sort_order = [
        score_desc("author_risk"),
        F.desc("high_posts"),
        F.desc("review_high_posts"),
        score_desc("avg_risk"),
    ]
    top_df = stage(
        top_k(
            post_stats_df.join(author_risk_df, "author_hash"),
            [*sort_order, "author_hash"],
            limit,
        )
    )

    # Compute distinct counts only for the top-k authors.
    distinct_count_exprs = {
        name: f"count(DISTINCT {authors.DISTINCT_COUNT_COLUMNS[name]})"
        for name in ("platforms", "themes", "languages")
    }
    top_author_posts_df = history.posts.join(
        F.broadcast(top_df), "author_hash", "left_semi"
    )
    enriched_df = top_df.join(
        summarize(top_author_posts_df, ["author_hash"], **distinct_count_exprs),
        "author_hash",
    )
    return _with_text(enriched_df, history.source).select(
        "place",
        "author_hash",
        "post_count",
        *agg_exprs,
        "author_risk",
        *authors.RISK_COMPONENTS,
        *distinct_count_exprs,
        example_text(),
    )


def top_risk_examples(history: ScoredHistory, limit: int = 20) -> DataFrame:
    """Return the highest-risk posts with at least 20 characters; empty posts score high but make poor examples."""
    output_columns = [
        "place",
        "post_id",
        "risk_score",
        "risk_band",
        "content_risk",
        "author_risk",
        "coordination_risk",
    ]
    output_columns += ["reason_codes", "language", "platform_domain", "author_hash"]
    sort_order = [
        score_desc("risk_score"),
        score_desc("coordination_risk"),
        score_desc("author_risk"),
        "post_id",
    ]
    top_df = top_k(
        history.posts.filter("stripped_char_len >= 20"), sort_order, limit
    ).select(*output_columns)
    return _with_text(top_df, history.source).select(*output_columns, "original_text")


def presentation_examples(history: ScoredHistory, limit: int = 10) -> DataFrame:
    """Return readable examples with strong evidence, deduplicated by narrative, platform and language."""
    dedup_keys = ["narrative_signature", "platform_domain", "language"]
    value_columns = [
        "post_id",
        "risk_score",
        "presentation_priority",
        "risk_band",
        "reason_codes",
    ]
    candidates_df = derive_columns(
        history.posts,
        {"presentation_priority": "greatest(risk_score, coordination_risk)"},
    ).filter(
        f"{_IS_READABLE} AND NOT is_weak AND {at_least('presentation_priority', 0.55)} AND has_strong_reason"
    )
    top_row_expr = f"min(struct(-{to_fixed_point('presentation_priority')}, {', '.join(value_columns)}))"
    deduplicated_df = summarize(candidates_df, dedup_keys, winner=top_row_expr).select(
        *(f"winner.{name}" for name in value_columns), *dedup_keys
    )
    top_df = top_k(deduplicated_df, [score_desc("risk_score"), "post_id"], limit)
    return _with_text(top_df, history.source).select(
        "place", *value_columns, *dedup_keys, "original_text_preview"
    )


def case_studies(history: ScoredHistory) -> DataFrame:
    """Return the top post for each case type: financial scam, coordinated campaign and psychological pressure."""
    output_columns = ["post_id", "risk_score", "reason_codes", "narrative_signature"]
    criteria_columns = [
        "content_risk",
        "coordination_risk",
        "is_coordinated",
        "is_financial",
        "pressure",
    ]
    candidates_df = stage(
        _find_case_candidates(history).select(*output_columns, *criteria_columns)
    )

    risk_order = [score_desc("risk_score"), score_desc("content_risk"), "post_id"]
    priority_order = [score_desc("greatest(risk_score, coordination_risk)"), "post_id"]
    financial_df = top_k(candidates_df.filter("is_financial"), risk_order, 1)
    pressure_candidates_df = candidates_df.filter("pressure > 0").join(
        F.broadcast(financial_df), "narrative_signature", "left_anti"
    )
    cases_by_kind = {
        "financial": financial_df,
        "coordination": top_k(
            candidates_df.filter("is_coordinated"), priority_order, 1
        ),
        "psychological": top_k(
            pressure_candidates_df, [F.desc("pressure"), *risk_order], 1
        ),
    }
    cases_df = union_all(
        df.selectExpr(f"'{kind}' AS case_kind", *output_columns)
        for kind, df in cases_by_kind.items()
    )
    preview_column = truncate_preview("original_text", _CASE_PREVIEW_LENGTH).alias(
        "text_preview"
    )
    return _with_text(cases_df, history.source).select(
        *cases_df.columns, preview_column
    )


def confident_cluster_posts(scored_df: DataFrame) -> DataFrame:
    """Return all posts in high-confidence clusters, numbered chronologically within each cluster."""
    output_columns = [
        "author_hash",
        "platform_domain",
        "seconds_after_first",
        "risk_score",
        "risk_band",
    ]
    elapsed_seconds = elapsed("cluster_first_seen", "date_ts", SECOND)
    members_df = scored_df.filter(IS_CONFIDENT).withColumn(
        "seconds_after_first", elapsed_seconds
    )
    staged_df = stage(
        members_df.select("post_id", "narrative_signature", "date_ts", *output_columns)
    )
    numbered_df = with_row_number(
        staged_df,
        ["narrative_signature"],
        [F.asc_nulls_last("date_ts"), "post_id"],
        "member_no",
    )
    return numbered_df.select(
        "post_id", "narrative_signature", "member_no", *output_columns
    )


def _find_case_candidates(history: ScoredHistory) -> DataFrame:
    """Find posts that match any case type; ``pressure`` is the rank of a post's strongest trigger."""
    is_eligible = f"{_IS_READABLE} AND stripped_char_len <= 500"
    ranked_reasons = enumerate(_PRESSURE_REASONS, start=1)
    rank_args = ", ".join(
        f"if({has_any_reason('reason_codes', [code])}, {rank}, 0)"
        for rank, code in ranked_reasons
    )
    top_cluster_df = (
        _select_top_clusters(history.context.clusters, 1)
        .filter(IS_CREDIBLE)
        .select("narrative_signature")
    )
    flagged_df = derive_columns(
        history.posts.withColumn(
            "is_coordinated", F.col("narrative_signature") == top_cluster_df.scalar()
        ),
        {
            "is_financial": f"{is_eligible} AND {has_any_reason('reason_codes', _FINANCIAL_REASONS)}",
            "pressure": f"if({is_eligible}, greatest({rank_args}), 0)",
        },
    )
    return filter_without_pushdown(
        flagged_df, "is_coordinated OR is_financial OR pressure > 0"
    )


def _select_top_clusters(clusters_df: DataFrame, limit: int) -> DataFrame:
    sort_order = [
        score_desc("cluster_confidence_score"),
        score_desc("coordination_risk"),
        F.desc("cluster_size"),
    ]
    return top_k(clusters_df, [*sort_order, "narrative_signature"], limit)


def _with_text(top_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Join post text onto a top-k result. Its ids are pushed down as a filter, so the scan skips most of the table."""
    rows = top_df.collect()
    matched_df = posts_df.filter(F.col("post_id").isin([row.post_id for row in rows]))
    text_column = F.coalesce("original_text", F.lit(""))
    texts_df = conform_to_schema(matched_df).select(
        "post_id",
        text_column.alias("original_text"),
        text_preview(text_column).alias("original_text_preview"),
    )
    return texts_df.join(
        F.broadcast(literal_table(posts_df.sparkSession, rows, top_df.schema.toDDL())),
        "post_id",
    )
