"""Queries for narrative clusters and coordinated author activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import families
from lurescope.operators.clusters import (
    VARIETIES,
    find_clusters,
    narrative_profiles,
    with_example_text,
)
from lurescope.operators.context import FACT_COLUMNS
from lurescope.operators.flare_ups import find_narrative_bursts
from lurescope.operators.networks import find_author_networks
from lurescope.queries import inputs
from lurescope.reports import examples
from lurescope.toolkit.scratch import stage

_NARRATIVE_FACT_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in ("text_signature", "keyword_signature")
)
_SPREAD_COLUMNS = ("narrative_signature", "cluster_size", "authors", "platforms")


def narrative_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each narrative's reach and time span, with an example text."""
    profiles = stage(
        narrative_profiles(inputs.facts(spark, data_dir, _NARRATIVE_FACT_COLUMNS))
    )
    return with_example_text(profiles, inputs.table(spark, data_dir, "posts")).select(
        *_SPREAD_COLUMNS,
        "languages",
        "themes",
        "first_seen",
        "last_seen",
        "window_hours",
        "signature_term_count",
        "example_text",
    )


def coordinated_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narratives posted by multiple authors within 72 hours, with risk and confidence scores."""
    clusters = find_clusters(inputs.facts(spark, data_dir, _NARRATIVE_FACT_COLUMNS))
    return clusters.select(
        *_SPREAD_COLUMNS,
        "window_hours",
        "signature_term_count",
        "coordination_risk",
        "cluster_confidence_score",
    )


def top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 coordinated narratives with the strongest evidence."""
    clusters = find_clusters(
        inputs.facts(spark, data_dir, _NARRATIVE_FACT_COLUMNS), tuple(VARIETIES)
    )
    return examples.top_clusters(clusters, inputs.table(spark, data_dir, "posts"))


def confident_cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts in each high-confidence cluster, in chronological order."""
    return examples.confident_cluster_posts(inputs.history(spark, data_dir).posts)


def rolling_coordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coordinated bursts in a rolling 72-hour window, including bursts of long-running narratives."""
    posts = inputs.facts(spark, data_dir, _NARRATIVE_FACT_COLUMNS)
    return find_narrative_bursts(posts, find_clusters(posts))


def coordinated_author_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bot networks: connected components of authors linked by shared coordinated clusters."""
    posts = inputs.facts(spark, data_dir, _NARRATIVE_FACT_COLUMNS)
    return find_author_networks(posts, find_clusters(posts))


def narrative_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate narratives, which differ by one or two terms, into families."""
    posts = inputs.facts(
        spark, data_dir, ("post_id", "author_hash", "narrative_signature", "is_weak")
    )
    return families.find_narrative_families(posts)
