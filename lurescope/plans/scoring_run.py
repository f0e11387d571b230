"""Historical scoring jobs: a full run with all reports, and a faster run on a sample."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.formula import score_desc, quoted, summarize
from lurescope.operators.authors import raw_author_counts
from lurescope.operators.history import ScoredHistory, score_history
from lurescope.operators.text_model import TrainingOptions, pseudo_labels, train_model
from lurescope.operators.verdict import HIGH_THRESHOLD, REVIEW_THRESHOLD
from lurescope.reports import contributions, evidence, examples, segments, timeline
from lurescope.reports.tallies import SharedAggregation
from lurescope.rulebook import RuleBook
from lurescope.sources.context_store import (
    BASELINE,
    add_context,
    clear_context,
    put_context,
    write_training,
    save_context,
)
from lurescope.sources.ledger import open_ledger
from lurescope.sources.releases import Draft, drafting
from lurescope.sources.sinks import (
    nullify_non_finite,
    is_complete,
    write_csv,
    write_json,
    write_table,
)
from lurescope.sources.tables import SCENARIOS_SCHEMA, has_own_ids, read_posts
from lurescope.toolkit.files import exists
from lurescope.toolkit.frames import empty_table, combine_summaries
from lurescope.toolkit.parallel import run_concurrently, side_jobs
from lurescope.toolkit.sampling import DEFAULT_SEED, draw
from lurescope.toolkit.scratch import scratch_scope, stage

SCORED_POSTS = "scored_posts"
RUN_SUMMARY = "run_summary"

_READINESS = "readiness_check"
_SUMMARY_ROWS = 10
_SUMMARIZED_REPORTS = (
    "risk_map",
    "language_risk_share",
    "platform_risk_index",
    "risk_segments",
    "top_clusters",
    "top_risk_authors",
)
_SHARED_TALLIES = (
    segments.SEGMENT_AGGREGATION,
    timeline.HOURLY_AGGREGATION,
    evidence.EVIDENCE_AGGREGATION,
    evidence.TRIGGER_AGGREGATION,
    evidence.build_histogram_aggregation(),
    contributions.CONTENT_AGGREGATION,
    contributions.COMPONENT_AGGREGATION,
)


def run_full_scoring(
    spark: SparkSession,
    posts_path: str,
    output_folder: str,
    rules: RuleBook,
    *,
    scenarios: DataFrame | None = None,
    sample_size: int | None = None,
    use_full_author_counts: bool = True,
    training: TrainingOptions = TrainingOptions(),
    csv_reports: bool = False,
) -> DataFrame:
    """Score the posts, train the text model, and write the context, all reports and a JSON summary.

    Every post is scored unless ``sample_size`` is given. ``scenarios`` holds the test cases for the
    readiness check. Scores and reports are written as Parquet tables, with copies under ``csv/`` if
    ``csv_reports`` is set. The output folder can then be used as the context for batch and streaming
    jobs. It also supports incremental merges, unless the run used a sample or posts without IDs.
    A rerun overwrites the outputs; jobs using the folder switch to the new context and model
    atomically once the reports are written. Returns the summary as read back from the folder.
    """
    keep_columns = (
        *contributions.CONTENT_COLUMNS,
        *examples.EXPORT_COLUMNS,
        "psychological_triggers",
    )
    readiness_cases = (
        empty_table(spark, SCENARIOS_SCHEMA) if scenarios is None else scenarios
    )
    with scratch_scope(spark):
        posts = read_posts(spark, posts_path)
        # Position-based IDs would collide with the IDs of later posts, so a merge would treat those as duplicates.
        supports_merges = sample_size is None and has_own_ids(spark, posts_path)
        with drafting(spark, output_folder) as draft, side_jobs(spark) as submit:
            clear_context(draft)
            store = partial(open_ledger, draft) if supports_merges else stage
            scored_history = _score_history(
                posts,
                rules,
                sample_size,
                use_full_author_counts,
                keep=keep_columns,
                store=store,
            )
            context = replace(scored_history.context, facts=None)
            # These two jobs need only the context, so they do not wait for the post scores.
            check_readiness = partial(
                evidence.readiness_check, readiness_cases, rules, context
            )
            readiness_future = submit(
                lambda: write_table(check_readiness(), output_folder, _READINESS)
            )
            submit(lambda: add_context(draft, context))
            history = scored_history.stored()
            export_df = examples.analyst_export(history.posts)
            metadata_future = submit(lambda: train_into(draft, history, training))
            submit(lambda: write_table(export_df, output_folder, SCORED_POSTS))
            segments_future = submit(
                lambda: write_table(
                    segments.risk_segments(history.posts),
                    output_folder,
                    "risk_segments",
                )
            )
            examples_future = submit(
                lambda: _write_example_reports(history, output_folder)
            )
            aggregate_reports = _write_aggregate_reports(
                history, readiness_future, output_folder
            )
        reports = (
            {
                _READINESS: readiness_future.result(),
                "risk_segments": segments_future.result(),
            }
            | aggregate_reports
            | examples_future.result()
        )
        if csv_reports:
            write_csv(export_df, f"{output_folder}/csv", SCORED_POSTS)
            _copy_as_csv(spark, reports, f"{output_folder}/csv")
        summary = _build_run_summary(
            history, reports, metadata_future.result(), posts_path, sample_size
        )
        return write_json(summary, output_folder, RUN_SUMMARY)


def run_sampled_scoring(
    spark: SparkSession,
    posts_path: str,
    output_folder: str,
    rules: RuleBook,
    sample_size: int,
    *,
    use_full_author_counts: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score a random sample, write it with its context, and return the written table.

    A sample undercounts each author's posts, so post counts come from the full table at the cost of
    a single-column scan. Set ``use_full_author_counts=False`` to skip that scan.
    """
    posts = read_posts(spark, posts_path)
    post_count_exprs = (
        "author_post_count AS author_post_count_sample",
        "author_post_count_full",
    )
    with scratch_scope(spark):
        history = _score_history(
            posts,
            rules,
            sample_size,
            use_full_author_counts,
            keep=examples.EXPORT_COLUMNS,
            seed=seed,
        )
        export_df = examples.analyst_export(history.posts, *post_count_exprs)
        written_df, _ = run_concurrently(
            spark,
            lambda: write_table(export_df, output_folder, SCORED_POSTS),
            lambda: save_context(history.context, output_folder),
        )
        return written_df


def train_into(
    draft: Draft, history: ScoredHistory, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Train the text model on a scored history, write it to a draft release, and return its stored metadata."""
    training = train_model(
        pseudo_labels(history.posts), history.source, history.rules.lexicon, options
    )
    return write_training(draft, training)


def store_context_and_model(
    history: ScoredHistory, folder: str, options: TrainingOptions = TrainingOptions()
) -> None:
    """Train a text model on a scored history and publish it with the context in a single release."""
    with drafting(history.posts.sparkSession, folder) as draft:
        context_job = partial(put_context, draft, history.context)
        training_job = partial(train_into, draft, history, options)
        run_concurrently(draft.spark, context_job, training_job)


def rewrite_example_reports(history: ScoredHistory, folder: str) -> None:
    """Regenerate the full-run outputs that contain individual posts, texts or authors from ``history``."""
    spark = history.posts.sparkSession
    export_df = examples.analyst_export(history.posts)
    reports, _ = run_concurrently(
        spark,
        lambda: _write_example_reports(history, folder),
        lambda: write_table(export_df, folder, SCORED_POSTS),
    )
    leaderboards = segments.dashboard_leaders(
        stage(segments.segment_tallies(history.posts)), history.context.authors
    )
    reports |= _write_reports(spark, folder, dashboard_leaders=lambda: leaderboards)
    if exists(spark, f"{folder}/csv/{SCORED_POSTS}"):
        write_csv(export_df, f"{folder}/csv", SCORED_POSTS)
        _copy_as_csv(spark, reports, f"{folder}/csv")
    if is_complete(spark, folder, RUN_SUMMARY):
        updated_names = [name for name in _SUMMARIZED_REPORTS if name in reports]
        base_summary = stage(
            spark.read.json(f"{folder}/{RUN_SUMMARY}").drop(*updated_names)
        )
        top_rows = (
            _top_rows_as_array(_sort_report(name, reports[name]), name)
            for name in updated_names
        )
        write_json(combine_summaries(base_summary, *top_rows), folder, RUN_SUMMARY)


def _score_history(
    posts: DataFrame,
    rules: RuleBook,
    sample_size: int | None,
    use_full_author_counts: bool,
    *,
    keep: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> ScoredHistory:
    if sample_size is None:
        return score_history(posts, rules, keep=keep, for_analysts=True, store=store)
    full_counts = raw_author_counts(posts) if use_full_author_counts else None
    sample = stage(draw(posts, "post_id", sample_size, seed).hint("rebalance"))
    history = score_history(
        sample, rules, keep=keep, full_author_counts=full_counts, for_analysts=True
    )
    return replace(history, context=history.context.as_sampled())


def _write_aggregate_reports(
    history: ScoredHistory, readiness_future: Future[DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write all reports based on counts and sums, using a single pass over the posts."""
    spark = history.posts.sparkSession
    rules = history.rules
    shared_agg = SharedAggregation(history.posts, *_SHARED_TALLIES)
    segment_stats = segments.segment_tallies(shared_agg)
    hourly_stats = timeline.hourly_risk(shared_agg)
    return _write_reports(
        spark,
        folder,
        evidence_scorecard=lambda: evidence.evidence_scorecard(
            history, segment_stats, readiness_future.result(), shared_agg
        ),
        dashboard_leaders=lambda: segments.dashboard_leaders(
            segment_stats, history.context.authors
        ),
        risk_heatmap=lambda: segments.risk_heatmap(segment_stats),
        risk_map=lambda: segments.risk_map(segment_stats),
        language_risk_share=lambda: segments.language_risk_share(segment_stats),
        platform_risk_index=lambda: segments.platform_risk_index(segment_stats),
        campaign_burst_hours=lambda: timeline.campaign_burst_hours(hourly_stats),
        content_contributions=lambda: contributions.content_contributions(shared_agg),
        component_contributions=lambda: contributions.component_contributions(
            shared_agg
        ),
        components_by_band=lambda: contributions.components_by_band(shared_agg),
        risk_funnel=lambda: evidence.risk_funnel(shared_agg),
        risk_histogram=lambda: evidence.risk_histogram(shared_agg),
        reason_breakdown=lambda: evidence.reason_breakdown(shared_agg),
        trigger_coverage=lambda: evidence.trigger_coverage(shared_agg, rules),
        evidence_quality=lambda: evidence.evidence_quality(shared_agg, rules),
        segment_tallies=lambda: segment_stats,
        hourly_risk=lambda: hourly_stats,
        **{BASELINE: lambda: timeline.burst_baseline(hourly_stats)},
    )


def _write_example_reports(history: ScoredHistory, folder: str) -> dict[str, DataFrame]:
    """Write the reports that list individual posts, authors or clusters, each with an example text."""
    return _write_reports(
        history.posts.sparkSession,
        folder,
        case_studies=lambda: examples.case_studies(history),
        top_risk_authors=lambda: examples.top_risk_authors(history),
        presentation_examples=lambda: examples.presentation_examples(history),
        top_clusters=lambda: examples.top_clusters(
            history.context.clusters, history.source
        ),
    )


def _write_reports(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(write_report, name) for name in builders)
            ),
            strict=True,
        )
    )


def _copy_as_csv(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    write_jobs = (
        partial(write_csv, _sort_report(name, report), folder, name)
        for name, report in reports.items()
    )
    run_concurrently(spark, *write_jobs)


def _build_run_summary(
    history: ScoredHistory,
    reports: Mapping[str, DataFrame],
    model_metadata: DataFrame,
    posts_path: str,
    sample_size: int | None,
) -> DataFrame:
    """Build a single nested summary row from the written tables, so it stays consistent with them."""
    totals = reports["evidence_scorecard"].selectExpr(
        "current_timestamp() AS created_at",
        f"{quoted(posts_path)} AS posts_path",
        f"bigint({'NULL' if sample_size is None else sample_size}) AS sample_size",
        f"struct({HIGH_THRESHOLD}D AS high, {REVIEW_THRESHOLD}D AS review) AS thresholds",
        "*",
        "suspicious_posts - high_posts AS review_posts",
    )
    bursts = reports["campaign_burst_hours"].filter(
        F.col("burst_label") == timeline.BURST_LABEL
    )
    return combine_summaries(
        totals,
        summarize(history.context.authors, [], authors="count(*)"),
        summarize(history.context.clusters, [], clusters="count(*)"),
        summarize(bursts, [], burst_hours="count(*)"),
        model_metadata.selectExpr(
            "trained AS model_trained", "struct(*) AS text_model"
        ),
        *(
            _top_rows_as_array(_sort_report(name, reports[name]), name)
            for name in _SUMMARIZED_REPORTS
        ),
        _top_rows_as_array(
            bursts.orderBy(score_desc("burst_score"), "hour_start"),
            "campaign_burst_hours",
        ),
    )


def _top_rows_as_array(sorted_df: DataFrame, name: str) -> DataFrame:
    """Collect a sorted report's top rows into an array. The limit yields one sorted partition, preserving order."""
    return nullify_non_finite(sorted_df.limit(_SUMMARY_ROWS)).agg(
        F.collect_list(F.struct("*")).alias(name)
    )


def _sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort a report by ``place`` if present, otherwise by any ranking metrics and then its first two columns."""
    if "place" in report.columns:
        return report.orderBy(
            *(column for column in ("board", "place") if column in report.columns)
        )
    sort_keys = {
        "risk_map": ("suspicious_posts", "avg_risk"),
        "language_risk_share": ("manipulative_posts", "manipulative_rate"),
        "platform_risk_index": ("sufficient_sample", "risk_index", "posts"),
        "content_contributions": ("mean_high", "mean_suspicious", "total_contribution"),
        "component_contributions": (
            "mean_high",
            "mean_suspicious",
            "total_contribution",
        ),
    }
    return report.orderBy(*map(F.desc, sort_keys.get(name, ())), *report.columns[:2])
