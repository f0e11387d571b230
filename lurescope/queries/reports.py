"""Queries for analyst reports and dashboard tables, each computed over all scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.prepare import clean_attributes
from lurescope.queries import inputs
from lurescope.reports import contributions, evidence, examples, segments, timeline
from lurescope.sources.sinks import write_csv
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_path, stage


def risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of suspicious posts by language and platform."""
    return segments.risk_map(_tallies(spark, data_dir))


def language_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of manipulative posts for each language."""
    return segments.language_risk_share(_tallies(spark, data_dir))


def platform_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each platform's suspicious rate to the overall rate."""
    return segments.platform_risk_index(stage(_tallies(spark, data_dir)))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank language, platform and theme segments by suspicious post count."""
    return segments.risk_segments(inputs.history(spark, data_dir).posts)


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts by language, platform and theme, including the grand total."""
    return segments.segment_rollup(_tallies(spark, data_dir))


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct authors and narratives among suspicious posts at each rollup level."""
    return segments.estimated_segment_reach(inputs.history(spark, data_dir).posts)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile risk score for each platform."""
    return segments.estimated_risk_quantiles(inputs.history(spark, data_dir).posts)


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the heatmap matrix of the top languages and platforms as CSV, and return its cells."""
    cells = stage(segments.risk_heatmap(_tallies(spark, data_dir)))
    write_csv(segments.heatmap_matrix(cells), scratch_path(spark), "risk_heatmap")
    return cells


def dashboard_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboards for languages, segments, platforms and authors."""
    history = inputs.history(spark, data_dir)
    return segments.dashboard_leaders(
        stage(segments.segment_tallies(history.posts)), history.context.authors
    )


def empty_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts without text by platform and language. Does not require scoring."""
    return segments.empty_text_summary(
        clean_attributes(inputs.table(spark, data_dir, "posts"))
    )


def hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and suspicious share per hour."""
    return timeline.hourly_risk(inputs.history(spark, data_dir).posts)


def campaign_burst_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each hour's share of risky posts exceeds the baseline, and flag bursts."""
    return timeline.campaign_burst_hours(stage(hourly_risk(spark, data_dir)))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent reason codes for posts in the High band."""
    return evidence.reason_breakdown(inputs.history(spark, data_dir).posts)


def trigger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suspicious posts that match each psychological trigger."""
    history = inputs.history(spark, data_dir, "psychological_triggers")
    return evidence.trigger_coverage(history.posts, history.rules)


def pattern_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match statistics for each pattern, for rule book maintainers."""
    history = inputs.history(spark, data_dir, "lure_hits")
    return evidence.pattern_hit_audit(history.posts, history.rules)


def risk_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts at each funnel stage, from all posts to High-band posts with strong evidence."""
    return evidence.risk_funnel(inputs.history(spark, data_dir).posts)


def evidence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down High-band posts by type of supporting evidence."""
    history = inputs.history(spark, data_dir)
    return evidence.evidence_quality(history.posts, history.rules)


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of risk scores, for evaluating the band thresholds."""
    return evidence.risk_histogram(inputs.history(spark, data_dir).posts)


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of posts in each risk band, to size the review workload."""
    return evidence.band_shares(inputs.history(spark, data_dir).posts)


def live_replay_band_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that would change risk band if scored as live messages."""
    return evidence.live_replay_band_shift(
        inputs.history(spark, data_dir, "neutral_content_risk").posts
    )


def evidence_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's key metrics as a single row."""
    history = inputs.history(spark, data_dir)
    scenarios = inputs.table(spark, data_dir, "readiness_cases")
    segment_stats, readiness = run_concurrently(
        spark,
        lambda: stage(segments.segment_tallies(history.posts)),
        lambda: evidence.readiness_check(scenarios, history.rules, history.context),
    )
    return evidence.evidence_scorecard(history, segment_stats, readiness)


def content_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of each text signal and rule-based score floor to content risk."""
    return contributions.content_contributions(
        inputs.history(spark, data_dir, *contributions.CONTENT_COLUMNS).posts
    )


def component_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions of content, author and coordination risk and the final floors to the risk score."""
    return contributions.component_contributions(inputs.history(spark, data_dir).posts)


def components_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the risk score by component for the Low, Review and High bands."""
    return contributions.components_by_band(inputs.history(spark, data_dir).posts)


def top_risk_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk authors."""
    return examples.top_risk_authors(inputs.history(spark, data_dir))


def top_risk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk posts that have meaningful text."""
    return examples.top_risk_examples(inputs.history(spark, data_dir))


def presentation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 strong, readable and diverse examples for presentations."""
    return examples.presentation_examples(inputs.history(spark, data_dir))


def case_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one example post each for a financial scam, a coordinated narrative and psychological pressure."""
    return examples.case_studies(inputs.history(spark, data_dir))


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_tallies(inputs.history(spark, data_dir).posts)
