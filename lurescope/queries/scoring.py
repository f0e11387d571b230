"""Queries that score the full post history, and jobs that persist the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.times import parse_instant
from lurescope.operators.backtest import compare_rule_books
from lurescope.operators.history import score_history
from lurescope.operators.verdict import SCORE_COLUMNS
from lurescope.plans.publishing import publish_by_day
from lurescope.plans.rescoring import merge_and_rescore, read_band_changes, read_scores
from lurescope.plans.retention import expire_posts
from lurescope.plans.scoring_run import (
    SCORED_POSTS,
    run_full_scoring,
    run_sampled_scoring,
)
from lurescope.queries import inputs
from lurescope.reports.examples import EXPORT_COLUMNS, analyst_export
from lurescope.reports.timeline import risk_by_period
from lurescope.sources.rules import read_rules
from lurescope.sources.sinks import write_table
from lurescope.toolkit.sampling import draw
from lurescope.toolkit.scratch import scratch_path, stage

SAMPLE_PERCENT = 4
LOAD_CUT_OFFS = ("2025-03-15T12:00:00Z", "2025-03-16T12:00:00Z")
RETENTION_CUT_OFF = "2025-03-08T00:00:00Z"


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's risk score, band and label, with the three component scores."""
    return inputs.history(spark, data_dir).posts.select("post_id", *SCORE_COLUMNS)


def post_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight reason codes per post, and whether any of them is a strong reason."""
    scored = inputs.history(spark, data_dir).posts
    return scored.select(
        "post_id",
        "author_reasons",
        "coordination_reasons",
        "reason_codes",
        "has_strong_reason",
    )


def score_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document as a post with only text and language attributes."""
    documents = inputs.table(spark, data_dir, "documents")
    posts = documents.selectExpr(
        "doc_id AS post_id", "text AS original_text", "lang AS language"
    )
    feature_columns = ("word_count", "repetition_ratio")
    scored = score_history(
        posts, read_rules(spark, data_dir), keep=feature_columns
    ).posts
    return scored.selectExpr(
        "post_id AS doc_id",
        *feature_columns,
        "narrative_signature",
        "risk_score",
        "risk_band",
        "reason_codes",
    )


def export_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analyst export of all posts, sorted by descending risk, and read it back."""
    scored = inputs.history(spark, data_dir, *EXPORT_COLUMNS).posts
    return write_table(analyst_export(scored), scratch_path(spark), SCORED_POSTS)


def publish_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores partitioned by day, and report daily volume from the published table."""
    return risk_by_period(
        publish_by_day(inputs.history(spark, data_dir).posts, scratch_path(spark)),
        "post_day",
    )


def full_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring job, including the model, context and reports, and return its summary totals."""
    summary = run_full_scoring(
        spark,
        inputs.table_path(data_dir, "posts"),
        scratch_path(spark),
        read_rules(spark, data_dir),
        scenarios=inputs.table(spark, data_dir, "readiness_cases"),
    )
    volume_columns = [
        "scored_posts",
        "high_posts",
        "review_posts",
        "suspicious_posts",
        "suspicious_share",
        "high_share",
    ]
    return summary.select(
        *volume_columns,
        "authors",
        "clusters",
        "burst_hours",
        "model_trained",
        "readiness_passed",
    )


def nightly_rescore(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[str] = LOAD_CUT_OFFS
) -> DataFrame:
    """Merge posts in incremental loads split at ``cut_offs`` (undated posts last), and return the band change log."""
    posts = inputs.table(spark, data_dir, "posts")
    rules = read_rules(spark, data_dir)
    folder = scratch_path(spark)
    post_time = parse_instant("date")
    load_cases = (
        F.when(post_time < F.lit(end).cast("timestamp"), index)
        for index, end in enumerate(cut_offs)
    )
    assigned_load_no = F.coalesce(*load_cases, F.lit(len(cut_offs)))
    for load_no in range(len(cut_offs) + 1):
        merge_and_rescore(
            posts.filter(assigned_load_no == load_no), rules, folder, load_no=load_no
        )
    return read_band_changes(spark, folder)


def expire_old_posts(
    spark: SparkSession, data_dir: str, cut_off: str = RETENTION_CUT_OFF
) -> DataFrame:
    """Store all scores, expire the posts dated before ``cut_off``, and return each post's scores before and after."""
    rules = read_rules(spark, data_dir)
    folder = scratch_path(spark)
    merge_and_rescore(inputs.table(spark, data_dir, "posts"), rules, folder)
    previous_score_exprs = (
        "post_id",
        "risk_score AS previous_risk",
        "risk_band AS previous_band",
    )
    before = stage(read_scores(spark, folder).selectExpr(*previous_score_exprs))
    expire_posts(spark, folder, cut_off, rules)
    score_columns = (
        "previous_risk",
        "previous_band",
        "author_risk",
        "coordination_risk",
        "risk_score",
        "risk_band",
    )
    joined_df = before.join(read_scores(spark, folder), "post_id", "left")
    return joined_df.selectExpr(
        "post_id", "risk_score IS NULL AS expired", *score_columns
    )


def backtest_rule_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions that change when stopwords, weak terms and psychological triggers are added to the rules."""
    rules = read_rules(spark, data_dir)
    trigger_names = {group.group_name for group in rules.triggers}
    baseline_rules = replace(
        rules,
        lexicon=rules.lexicon._replace(stopword=(), weak=()),
        patterns=tuple(
            pattern
            for pattern in rules.patterns
            if pattern.group_name not in trigger_names
        ),
    )
    return compare_rule_books(
        inputs.table(spark, data_dir, "posts"), baseline_rules, rules
    )


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of ``SAMPLE_PERCENT`` percent of the posts."""
    posts = inputs.table(spark, data_dir, "posts")
    return draw(posts, "post_id", _get_sample_size(posts))


def sampled_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the posts selected by ``sample_posts``, using author post counts from the full table."""
    sample_size = _get_sample_size(inputs.table(spark, data_dir, "posts"))
    scored = run_sampled_scoring(
        spark,
        inputs.table_path(data_dir, "posts"),
        scratch_path(spark),
        read_rules(spark, data_dir),
        sample_size,
    )
    component_columns = ["content_risk", "author_risk", "coordination_risk"]
    return scored.select(
        "post_id",
        "author_post_count_sample",
        "author_post_count_full",
        *component_columns,
        "risk_score",
        "risk_band",
    )


def _get_sample_size(posts: DataFrame) -> int:
    return (posts.count() * SAMPLE_PERCENT + 99) // 100
