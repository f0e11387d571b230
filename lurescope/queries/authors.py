"""Queries for author activity and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import authors
from lurescope.operators.prepare import clean_attributes
from lurescope.queries import inputs


def author_post_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's posts in chronological order, with the time since the previous post."""
    return authors.post_gaps(clean_attributes(inputs.table(spark, data_dir, "posts")))


def author_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's post count, distinct counts and posting interval statistics."""
    return authors.author_profiles(
        inputs.facts(spark, data_dir, authors.AUTHOR_FACT_COLUMNS)
    )


def author_full_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's post count and distinct counts from the raw table, for use when scoring a sample."""
    return authors.raw_author_counts(inputs.table(spark, data_dir, "posts"))


def author_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's bot risk score and its four components."""
    scored = authors.score_authors(
        authors.author_activity(
            inputs.facts(spark, data_dir, authors.AUTHOR_FACT_COLUMNS)
        )
    )
    return scored.select(
        "author_hash", "post_count", *authors.RISK_COMPONENTS, "author_risk"
    )


def approx_author_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author risk based on approximate distinct counts and percentiles, along with those estimates."""
    activity = authors.author_activity(
        inputs.facts(spark, data_dir, authors.AUTHOR_FACT_COLUMNS), exact=False
    )
    scored = authors.score_authors(activity, exact=False)
    return scored.select(
        "author_hash",
        "post_count",
        "burst_pairs",
        *authors.SCORED_DISTINCT_COUNTS,
        "q75",
        "q95",
        "author_risk",
    )
