"""Queries that build, validate and incrementally refresh the stored scoring context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.times import parse_instant
from lurescope.operators.authors import FULL_COUNT_COLUMNS, raw_author_counts
from lurescope.operators.context import build_context
from lurescope.plans.readiness import check_stored_model
from lurescope.plans.refresh import merge_into_context
from lurescope.plans.release_review import compare_releases
from lurescope.plans.scoring_run import store_context_and_model
from lurescope.queries import inputs
from lurescope.queries.authors import author_risk_scores
from lurescope.queries.scoring import sample_posts
from lurescope.reports import evidence
from lurescope.sources.context_store import (
    AUTHOR_TABLE,
    AUTHORS,
    CLUSTER_TABLE,
    CLUSTERS,
    load_context,
    save_context,
)
from lurescope.sources.layers import KeyedTable
from lurescope.sources.releases import Catalog, Release
from lurescope.sources.rules import read_lexicon
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_path, scratch_scope

DEFAULT_CUT_OFF = "2025-03-12T00:00:00Z"


def build_scoring_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the author and cluster tables for all posts, and return their entries as read back from storage."""
    folder = inputs.store_context(
        spark, data_dir, read_lexicon(spark, data_dir), for_analysts=True
    )
    context = load_context(spark, folder)
    authors = context.authors.select(
        F.lit(AUTHORS), "author_hash", "post_count", "author_risk"
    )
    clusters = context.clusters.select(
        F.lit(CLUSTERS), "narrative_signature", "cluster_size", "coordination_risk"
    )
    return authors.union(clusters).toDF("context_table", "context_key", "posts", "risk")


def readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a context from all posts and validate it against the hand-written scenarios."""
    rules, context = inputs.load_rules_and_context(spark, data_dir)
    return evidence.readiness_check(
        inputs.table(spark, data_dir, "readiness_cases"), rules, context
    )


def readiness_check_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a context and text model built from all posts, and report which scenario outcomes the model changes."""
    folder = scratch_path(spark)
    with scratch_scope(spark):
        history = inputs.history(spark, data_dir)
        store_context_and_model(history, folder)
    return check_stored_model(
        inputs.table(spark, data_dir, "readiness_cases"), history.rules, folder
    )


def audit_sampled_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's statistics from a sampled context, alongside their risk computed from all posts."""
    folder = scratch_path(spark)

    def store_sampled_context() -> None:
        full_counts = raw_author_counts(inputs.table(spark, data_dir, "posts"))
        with scratch_scope(spark):
            sample = sample_posts(spark, data_dir)
            context = build_context(
                sample, read_lexicon(spark, data_dir), full_author_counts=full_counts
            )
            save_context(context.as_sampled(), folder)

    full_scores, _ = run_concurrently(
        spark, lambda: author_risk_scores(spark, data_dir), store_sampled_context
    )
    joined_df = load_context(spark, folder).authors.join(
        full_scores.selectExpr("author_hash", "author_risk AS whole_table_risk"),
        "author_hash",
    )
    sample_exprs = (
        "post_count AS author_post_count_sample",
        "platforms",
        "themes",
        "languages",
    )
    return joined_df.selectExpr(
        "author_hash",
        *sample_exprs,
        *FULL_COUNT_COLUMNS,
        "author_risk",
        "whole_table_risk",
    )


def refresh_author_context(
    spark: SparkSession, data_dir: str, cut_off: str = DEFAULT_CUT_OFF
) -> DataFrame:
    """Compare each author's risk before and after merging the posts from ``cut_off`` onward into the context."""
    before, after = _read_before_and_after(spark, data_dir, AUTHOR_TABLE, cut_off)
    previous = before.selectExpr(
        "author_hash", "post_count AS previous_posts", "author_risk AS previous_risk"
    )
    return after.join(previous, "author_hash", "left").selectExpr(
        "author_hash",
        "post_count",
        "post_count - zeroifnull(previous_posts) AS new_posts",
        "burst_pairs",
        "previous_risk",
        "author_risk",
    )


def refresh_cluster_context(
    spark: SparkSession, data_dir: str, cut_off: str = DEFAULT_CUT_OFF
) -> DataFrame:
    """Classify each cluster as inserted, deleted, grown or kept after merging the posts from ``cut_off`` onward."""
    before, after = _read_before_and_after(spark, data_dir, CLUSTER_TABLE, cut_off)
    previous = before.selectExpr(
        "narrative_signature",
        "cluster_size AS previous_size",
        "coordination_risk AS previous_risk",
    )
    change_type = """CASE
        WHEN previous_size IS NULL THEN 'inserted'
        WHEN cluster_size IS NULL THEN 'deleted'
        WHEN cluster_size > previous_size THEN 'grown'
        ELSE 'kept'
    END AS change_type"""
    return previous.join(after, "narrative_signature", "full").selectExpr(
        "narrative_signature",
        change_type,
        "previous_size",
        "previous_risk",
        "cluster_size",
        "coordination_risk",
    )


def context_release_changes(
    spark: SparkSession, data_dir: str, cut_off: str = DEFAULT_CUT_OFF
) -> DataFrame:
    """Diff the authors and clusters of the releases before and after merging the posts from ``cut_off`` onward."""
    before, after = _build_two_releases(spark, data_dir, [AUTHORS, CLUSTERS], cut_off)
    return compare_releases(spark, after.folder, before.number, after.number)


def _read_before_and_after(
    spark: SparkSession, data_dir: str, table: KeyedTable, cut_off: str
) -> list[DataFrame]:
    return [
        table.read(release)
        for release in _build_two_releases(spark, data_dir, [table.name], cut_off)
    ]


def _build_two_releases(
    spark: SparkSession, data_dir: str, tables: Sequence[str], cut_off: str
) -> list[Release]:
    """Build one context release from the posts dated before the cut-off, and a second by merging in the rest."""
    posts = inputs.table(spark, data_dir, "posts")
    lexicon = read_lexicon(spark, data_dir)
    folder = scratch_path(spark)
    is_before_cut_off = (
        parse_instant("date") < F.lit(cut_off).cast("timestamp")
    ).eqNullSafe(True)
    releases = []
    for load_filter in (is_before_cut_off, ~is_before_cut_off):
        merge_into_context(posts.filter(load_filter), lexicon, folder, tables=tables)
        releases.append(Catalog(spark, folder).in_force())
    return releases
