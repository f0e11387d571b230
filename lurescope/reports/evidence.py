"""Quality checks on scoring selectivity and supporting evidence that need no labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    at_least,
    score_desc,
    derive_columns,
    safe_divide,
    score_bin,
    summarize,
)
from lurescope.functions.reasons import has_any_reason, split_reasons
from lurescope.operators.clusters import IS_CONFIDENT
from lurescope.operators.context import ScoringContext
from lurescope.operators.history import ScoredHistory
from lurescope.operators.live import score_messages
from lurescope.operators.verdict import (
    BANDS,
    HIGH_THRESHOLD,
    IS_HIGH,
    IS_SUSPICIOUS,
    COMPONENT_WEIGHTS,
    with_verdict,
)
from lurescope.reports.segments import leading_segment, platform_risk_index
from lurescope.reports.tallies import ScoredSource, AggregationSpec, get_aggregates
from lurescope.rulebook import RuleBook
from lurescope.toolkit.frames import literal_table, combine_summaries
from lurescope.toolkit.ordering import top_k

HISTOGRAM_BINS = 40

_TOP_REASONS = 14
_SCENARIO_PREVIEW_LENGTH = 180
_SCENARIO_COLUMNS = ("case_no", "category", "expected_behavior")
_FUNNEL_STAGES = {
    "all": "true",
    "suspicious": IS_SUSPICIOUS,
    "high": IS_HIGH,
    "high_strong": f"{IS_HIGH} AND has_strong_reason",
    "high_strong_nonempty": f"{IS_HIGH} AND has_strong_reason AND has_text",
}
_POST_COUNT_MEASURE = {"posts": "count(*)"}
_EVIDENCE_FLAGS = {
    "has_text": "stripped_char_len > 0",
    **{
        f"high_by_{component}": at_least(f"{component}_risk", HIGH_THRESHOLD)
        for component in COMPONENT_WEIGHTS
    },
    "high_reasons": f"if({IS_HIGH}, reason_codes, '')",
}

EVIDENCE_AGGREGATION = AggregationSpec(
    ("risk_band", "has_strong_reason", *_EVIDENCE_FLAGS),
    _POST_COUNT_MEASURE,
    _EVIDENCE_FLAGS,
)
TRIGGER_AGGREGATION = AggregationSpec(
    ("risk_band", "psychological_triggers"), _POST_COUNT_MEASURE
)


def build_histogram_aggregation(bins: int = HISTOGRAM_BINS) -> AggregationSpec:
    """Build the aggregation spec that counts posts per score bin for ``risk_histogram``."""
    return AggregationSpec(
        ("bin_no",), _POST_COUNT_MEASURE, {"bin_no": score_bin("risk_score", bins)}
    )


def risk_funnel(scored: ScoredSource) -> DataFrame:
    """Count posts at each funnel stage, from all posts to High posts with a strong reason and non-empty text."""
    count_exprs = {
        f"{stage}_posts": _post_count_expr(condition)
        for stage, condition in _FUNNEL_STAGES.items()
    }
    counts_df = summarize(
        get_aggregates(scored, EVIDENCE_AGGREGATION), [], **count_exprs
    )
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', {stage}_posts"
        for stage_no, stage in enumerate(_FUNNEL_STAGES, start=1)
    )
    unpivoted_df = counts_df.selectExpr(
        f"stack({len(_FUNNEL_STAGES)}, {stack_args}) AS (stage_no, stage, posts)",
        "all_posts",
    )
    return derive_columns(
        unpivoted_df, {"post_share": safe_divide("posts", "all_posts")}
    ).drop("all_posts")


def evidence_quality(scored: ScoredSource, rules: RuleBook) -> DataFrame:
    """Return the count and share of High posts supported by each kind of evidence."""
    conditions = {
        "non_empty": "has_text",
        "strong_reason": "has_strong_reason",
        **{component: f"high_by_{component}" for component in COMPONENT_WEIGHTS},
        "psychological_trigger": has_any_reason(
            "high_reasons", [group.reason_code for group in rules.triggers]
        ),
    }
    count_exprs = {
        f"{kind}_posts": _post_count_expr(condition)
        for kind, condition in {"all": "true", **conditions}.items()
    }
    counts_df = summarize(
        get_aggregates(scored, EVIDENCE_AGGREGATION).filter(IS_HIGH), [], **count_exprs
    )
    stack_args = ", ".join(f"'{kind}', {kind}_posts" for kind in conditions)
    unpivoted_df = counts_df.selectExpr(
        f"stack({len(conditions)}, {stack_args}) AS (evidence, high_posts)", "all_posts"
    )
    return derive_columns(
        unpivoted_df, {"high_post_share": safe_divide("high_posts", "all_posts")}
    ).drop("all_posts")


def reason_breakdown(scored: ScoredSource) -> DataFrame:
    """Return the most frequent reason codes among High posts, excluding the two low-risk codes."""
    reasons_df = derive_columns(
        get_aggregates(scored, EVIDENCE_AGGREGATION),
        {"reason_code": f"explode({split_reasons('high_reasons')})"},
    )
    filtered_df = reasons_df.filter(
        "reason_code NOT IN ('LOW_CONTENT_RISK', 'LOW_OVERALL_RISK')"
    )
    counts_df = summarize(filtered_df, ["reason_code"], high_posts="sum(posts)")
    return top_k(counts_df, [F.desc("high_posts"), "reason_code"], _TOP_REASONS).select(
        "place", *counts_df.columns
    )


def trigger_coverage(scored: ScoredSource, rules: RuleBook) -> DataFrame:
    """Count suspicious posts per psychological trigger. Requires the ``psychological_triggers`` column."""
    suspicious_df = get_aggregates(scored, TRIGGER_AGGREGATION).filter(IS_SUSPICIOUS)
    exploded_df = derive_columns(
        suspicious_df,
        {"group_name": f"explode({split_reasons('psychological_triggers')})"},
    )
    triggers = [(group.group_name, group.trigger_rank) for group in rules.triggers]
    triggers_df = literal_table(
        exploded_df.sparkSession, triggers, "group_name string, trigger_rank int"
    )
    return triggers_df.join(
        summarize(exploded_df, ["group_name"], suspicious_posts="sum(posts)"),
        "group_name",
        "left",
    ).fillna(0)


def pattern_hit_audit(scored_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Report each pattern's total matches, exclusive matches and risk outcomes. Requires the ``lure_hits`` column."""
    count_exprs = {
        "matched_posts": "count(*)",
        "sole_posts": "count_if(hits = 1)",
        "suspicious_posts": f"count_if({IS_SUSPICIOUS})",
        "high_posts": f"count_if({IS_HIGH})",
    }
    hits_df = scored_df.selectExpr(
        "explode(lure_hits) AS pattern_id",
        "size(lure_hits) AS hits",
        "risk_band",
        "risk_score",
    )
    pattern_stats_df = summarize(
        hits_df, ["pattern_id"], **count_exprs, avg_risk="avg(risk_score)"
    )
    patterns = [(pattern.pattern_id, pattern.group_name) for pattern in rules.patterns]
    patterns_df = literal_table(
        scored_df.sparkSession, patterns, "pattern_id bigint, group_name string"
    )
    return patterns_df.join(pattern_stats_df, "pattern_id", "left").fillna(
        0, list(count_exprs)
    )


def risk_histogram(scored: ScoredSource, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return a histogram of risk scores over equal-width bins, including empty bins."""
    counts_df = get_aggregates(scored, build_histogram_aggregation(bins))
    bin_edges = [(bin_no, bin_no / bins, (bin_no + 1) / bins) for bin_no in range(bins)]
    bins_df = literal_table(
        counts_df.sparkSession, bin_edges, "bin_no int, bin_low double, bin_high double"
    )
    return bins_df.join(counts_df, "bin_no", "left").fillna(0)


def band_shares(scored_df: DataFrame) -> DataFrame:
    """Return the count and share of posts in each risk band, including empty bands."""
    counts_df = summarize(
        scored_df,
        [],
        everything="count(*)",
        **{band: f"count_if(risk_band = '{band}')" for band in BANDS},
    )
    unpivoted_df = counts_df.unpivot("everything", list(BANDS), "risk_band", "posts")
    return derive_columns(
        unpivoted_df, {"post_share": safe_divide("posts", "everything")}
    ).drop("everything")


def live_replay_band_shift(scored_df: DataFrame) -> DataFrame:
    """Report band changes when posts are replayed as live messages. Requires the ``neutral_content_risk`` column.

    The context snapshot holds the same scores as the posts, so a replay only recomputes the verdict
    with the live scoring logic: sentiment is excluded, and author risk counts for any known author.
    """
    messages_df = scored_df.selectExpr(
        "risk_band AS batch_band",
        "risk_score AS batch_risk",
        "neutral_content_risk AS content_risk",
        "author_risk",
        "author_post_count",
        "coordination_risk",
    )
    transitions_df = summarize(
        with_verdict(
            messages_df, author_counts="author_post_count > 0"
        ).withColumnRenamed("risk_band", "live_band"),
        ["batch_band", "live_band"],
        posts="count(*)",
        avg_batch_risk="avg(batch_risk)",
        avg_live_risk="avg(risk_score)",
    )
    band_pairs = [
        (batch_band, live_band) for batch_band in BANDS for live_band in BANDS
    ]
    band_pairs_df = literal_table(
        scored_df.sparkSession, band_pairs, "batch_band string, live_band string"
    )
    return band_pairs_df.join(transitions_df, band_pairs_df.columns, "left").fillna(
        0, ["posts"]
    )


def readiness_check(
    scenarios: DataFrame, rules: RuleBook, context: ScoringContext
) -> DataFrame:
    """Score hand-written scenarios without metadata or the text model, and check each against its expected band."""
    return _score_scenarios(scenarios, rules, replace(context, model=None)).selectExpr(
        *_SCENARIO_COLUMNS,
        "passed",
        "risk_score",
        "risk_band",
        "evidence_level",
        "top_reasons",
        "psychological_triggers",
        f"left(text, {_SCENARIO_PREVIEW_LENGTH}) AS text_preview",
    )


def model_readiness(
    scenarios: DataFrame,
    rule_results_df: DataFrame,
    rules: RuleBook,
    context: ScoringContext,
) -> DataFrame:
    """Score the scenarios with the context's text model, if any, and join their ``readiness_check`` results."""
    baseline_df = rule_results_df.selectExpr(
        "case_no", "risk_score AS rule_risk_score", "passed AS rule_passed"
    )
    comparison_df = _score_scenarios(scenarios, rules, context).join(
        baseline_df, "case_no"
    )
    return comparison_df.selectExpr(
        *_SCENARIO_COLUMNS,
        "rule_risk_score",
        "rule_passed",
        "nlp_raw_text_risk IS NOT NULL AS nlp_model_used",
        "nlp_support_allowed",
        "nlp_raw_text_risk",
        "nlp_text_risk",
        "risk_score",
        "risk_band",
        "top_reasons",
        "passed",
    )


def evidence_scorecard(
    history: ScoredHistory,
    segment_stats_df: DataFrame,
    readiness_df: DataFrame,
    scored: ScoredSource | None = None,
) -> DataFrame:
    """Return a run's key metrics in one row. ``segment_stats_df`` is its stored ``segment_tallies`` table.

    If a shared aggregation pass is given as ``scored``, it is used instead of ``history.posts``.
    """
    count_exprs = {
        stage: _post_count_expr(condition)
        for stage, condition in _FUNNEL_STAGES.items()
    }
    selectivity_df = summarize(
        get_aggregates(
            history.posts if scored is None else scored, EVIDENCE_AGGREGATION
        ),
        [],
        scored_posts=count_exprs["all"],
        suspicious_posts=count_exprs["suspicious"],
        suspicious_share=safe_divide(count_exprs["suspicious"], count_exprs["all"]),
        high_posts=count_exprs["high"],
        high_share=safe_divide(count_exprs["high"], count_exprs["all"]),
        high_non_empty_share=safe_divide(
            _post_count_expr(f"{IS_HIGH} AND has_text"), count_exprs["high"]
        ),
        high_strong_share=safe_divide(count_exprs["high_strong"], count_exprs["high"]),
        strong_high_posts=count_exprs["high_strong_nonempty"],
    )
    platform_order = [
        score_desc("risk_index"),
        F.expr("high_posts + review_posts").desc(),
        "platform_domain",
    ]
    top_platform_df = summarize(
        top_k(
            platform_risk_index(segment_stats_df).filter("sufficient_sample"),
            platform_order,
            1,
        ),
        [],
        top_platform="coalesce(max(platform_domain), 'none')",
        top_platform_index="zeroifnull(max(risk_index))",
    )
    top_segment_df = summarize(
        leading_segment(segment_stats_df),
        [],
        top_segment="coalesce(max(concat_ws(' / ', language, platform_domain, primary_theme)), 'none')",
        top_segment_posts="zeroifnull(max(suspicious_posts))",
    )
    cluster_counts_df = summarize(
        history.context.clusters, [], confident_clusters=f"count_if({IS_CONFIDENT})"
    )
    readiness_counts_df = summarize(
        readiness_df,
        [],
        readiness_passed="count_if(passed)",
        readiness_total="count(*)",
    )
    return combine_summaries(
        selectivity_df,
        top_platform_df,
        top_segment_df,
        cluster_counts_df,
        readiness_counts_df,
    )


def _post_count_expr(condition: str) -> str:
    return f"zeroifnull(sum(if({condition}, posts, 0)))"


def _score_scenarios(
    scenarios: DataFrame, rules: RuleBook, context: ScoringContext
) -> DataFrame:
    messages_df = scenarios.select(*_SCENARIO_COLUMNS, "text")
    scored_df = score_messages(
        messages_df, rules, context, ids=["case_no"], keep=messages_df.columns
    )
    return derive_columns(
        scored_df,
        {"passed": f"expected_behavior = if({IS_SUSPICIOUS}, 'Review/High', 'Low')"},
    )
