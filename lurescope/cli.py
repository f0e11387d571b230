"""Command-line interface for schedulers and ``spark-submit``. Jobs that return a summary print it as JSON."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.ngrams import WHOLE_TEXT, FeatureLimits
from lurescope.functions.times import SECOND
from lurescope.operators.backtest import band_moves, compare_rule_books
from lurescope.operators.batch import BatchOptions
from lurescope.operators.history import score_history
from lurescope.operators.live import METADATA_COLUMNS
from lurescope.operators.text_model import DEFAULT_DOCS_PER_CLASS, TrainingOptions
from lurescope.plans.batch_run import score_csv_file, score_upload_table
from lurescope.plans.csv_bundle import write_csv_bundle
from lurescope.plans.publishing import publish_by_day
from lurescope.plans.readiness import check_stored_model
from lurescope.plans.refresh import merge_into_context
from lurescope.plans.release_review import summarize_changes, compare_releases
from lurescope.plans.rescoring import export_current_scores, merge_and_rescore
from lurescope.plans.retention import expire_posts
from lurescope.plans.scoring_run import run_full_scoring
from lurescope.reports.predictions import prediction_records
from lurescope.reports.profile import dataset_profile
from lurescope.rulebook import RuleBook
from lurescope.session import build_session
from lurescope.sources import tables
from lurescope.sources.context_store import load_baseline, load_context
from lurescope.sources.releases import ALWAYS, Catalog
from lurescope.sources.rules import (
    read_rules,
    rules_from_toml,
    standard_rules,
    standard_scenarios,
)
from lurescope.sources.sinks import write_table
from lurescope.streaming.messages import BurstAlerts, HourlyRisk, MessageVerdicts
from lurescope.streaming.narratives import NarrativeWindows
from lurescope.streaming.posts import AuthorBursts
from lurescope.streaming.releases import ReleasedVerdicts
from lurescope.streaming.uploads import UploadProcessor
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.scratch import scratch_scope

Command = Callable[[SparkSession, RuleBook, argparse.Namespace], DataFrame | None]

_CONTEXT_STREAMS = {
    "verdicts": MessageVerdicts,
    "hourly-risk": HourlyRisk,
    "uploads": UploadProcessor,
}
_STREAMS = (
    *_CONTEXT_STREAMS,
    "released-verdicts",
    "burst-alerts",
    "author-bursts",
    "narrative-windows",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    summary = options.command(spark, _load_rules(spark, options.rules), options)
    if summary is not None:
        print(
            summary.selectExpr(
                "to_json(struct(*), map('ignoreNullFields', 'false', 'pretty', 'true'))"
            ).first()[0]
        )


def _profile(
    spark: SparkSession, _rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Show the size, columns and time span of a posts table."""
    return dataset_profile(spark.read.parquet(options.posts))


def _run(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Score historical posts, train the text model, and write the context and all reports."""
    if options.scenarios:
        scenarios = spark.read.parquet(options.scenarios)
    else:
        scenarios = standard_scenarios(spark) if options.rules is None else None
    feature_limits = WHOLE_TEXT if options.whole_text else FeatureLimits()
    return run_full_scoring(
        spark,
        options.posts,
        options.output,
        rules,
        scenarios=scenarios,
        sample_size=options.sample_size,
        use_full_author_counts=not options.skip_full_author_counts,
        training=TrainingOptions(options.max_docs_per_class, spans=feature_limits),
        csv_reports=options.csv_reports,
    )


def _refresh(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Merge newly collected posts into a context, creating it if needed."""
    merge_into_context(
        tables.read_posts(spark, options.posts, assign_ids=False),
        rules.lexicon,
        options.context,
    )


def _rescore(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Merge newly collected posts into a run's context and scores, and log risk band changes."""
    posts = tables.read_posts(spark, options.posts, assign_ids=False)
    merge_and_rescore(posts, rules, options.output, load_no=options.load_no)


def _export(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Rewrite a folder's scored_posts table to include all merged posts."""
    export_current_scores(spark, options.output, rules)


def _expire(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Expire posts older than an ISO 8601 timestamp, rescore the rest, and list the files to delete."""
    expire_posts(spark, options.output, options.before, rules)


def _releases(
    spark: SparkSession, _rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """List a folder's releases, optionally switching the active release first."""
    catalog = Catalog(spark, options.context)
    if options.switch_to is not None:
        catalog.switch(options.switch_to, options.at)
    timeline = {
        (
            "always"
            if valid_from == ALWAYS
            else datetime.fromtimestamp(valid_from / SECOND, UTC).isoformat()
        ): release_no
        for valid_from, release_no in catalog.timeline.items()
    }
    summary_row = (catalog.in_force().number, catalog.numbers, timeline)
    return literal_table(
        spark,
        [summary_row],
        "in_force int, loadable array<int>, timeline map<string, int>",
    )


def _compare(
    spark: SparkSession, _rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Write and summarize the authors, clusters and model weights that differ between two releases."""
    with scratch_scope(spark):
        changes = compare_releases(
            spark, options.context, options.against, options.release
        )
        saved_changes = write_table(changes, options.output, "release_changes")
    return summarize_changes(saved_changes).selectExpr(
        "sort_array(collect_list(struct(*))) AS changes"
    )


def _backtest(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Score historical posts with the current and candidate rule books, and write the verdicts that differ."""
    posts = tables.read_posts(spark, options.posts)
    candidate_rules = _load_rules(spark, options.candidate)
    with scratch_scope(spark):
        changes = write_table(
            compare_rule_books(posts, rules, candidate_rules),
            options.output,
            "moved_verdicts",
        )
    return write_table(band_moves(changes), options.output, "band_moves").selectExpr(
        "zeroifnull(sum(posts)) AS moved_posts",
        "zeroifnull(sum(posts) FILTER (WHERE risk_band != previous_band)) AS posts_in_another_band",
    )


def _check(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Score the readiness scenarios with a run's stored context and text model, and list those that fail."""
    scenarios = (
        spark.read.parquet(options.scenarios)
        if options.scenarios
        else standard_scenarios(spark)
    )
    return check_stored_model(scenarios, rules, options.context).selectExpr(
        "count(*) AS scenarios",
        "sort_array(collect_list(category) FILTER (WHERE NOT rule_passed)) AS failed_by_rules",
        "sort_array(collect_list(category) FILTER (WHERE NOT passed)) AS failed_with_model",
    )


def _bundle(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Score historical posts and a CSV file, and write the results and chart tables as CSV with a manifest."""
    write_csv_bundle(
        tables.read_posts(spark, options.posts),
        options.csv,
        options.output,
        rules,
        separator=options.sep,
    )


def _publish(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Score historical posts and publish them as a table partitioned by day."""
    history = score_history(tables.read_posts(spark, options.posts), rules)
    publish_by_day(
        history.posts, options.output, days=options.days, resume=options.resume
    )


def _score_text(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Score and explain a single text."""
    fields = ("text", *METADATA_COLUMNS)
    message = (1, *(getattr(options, field) for field in fields))
    messages = literal_table(
        spark,
        [message],
        "message_id int, " + ", ".join(f"{field} string" for field in fields),
    )
    return prediction_records(
        messages, rules, load_context(spark, options.context)
    ).drop("message_id")


def _score_csv(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> DataFrame:
    """Score a CSV file, and write the submission and its analysis."""
    defaults = {field: getattr(options, field) for field in METADATA_COLUMNS}
    return score_csv_file(
        spark,
        options.csv,
        options.output,
        options.context,
        rules,
        options=BatchOptions(options.text_column, options.all_cells, defaults),
        separator=options.sep,
        no_header=options.no_header,
        header_once=options.header_once,
        max_bad_parts=options.max_bad_parts,
        csv_details=options.csv_details,
    ).summary


def _score_uploads(
    spark: SparkSession, rules: RuleBook, options: argparse.Namespace
) -> None:
    """Score a table of CSV uploads, and list the rejected ones."""
    uploads = spark.read.schema(tables.UPLOADS_SCHEMA).parquet(options.uploads)
    score_upload_table(uploads, options.output, options.context, rules)


def _stream(spark: SparkSession, rules: RuleBook, options: argparse.Namespace) -> None:
    """Run a streaming job on a folder of incoming Parquet files, resuming from its checkpoint."""
    if options.job == "author-bursts":
        job = AuthorBursts(spark, options.output)
    elif options.job == "narrative-windows":
        job = NarrativeWindows(spark, options.output, rules.lexicon)
    elif options.context is None:
        raise SystemExit(f"The {options.job} stream needs --context")
    elif options.job == "burst-alerts":
        job = BurstAlerts(
            spark,
            options.output,
            rules,
            options.context,
            load_baseline(spark, options.context),
        )
    elif options.job == "released-verdicts":
        job = ReleasedVerdicts(
            spark,
            options.output,
            rules,
            options.context,
            every_hours=options.release_hours,
        )
    else:
        job = _CONTEXT_STREAMS[options.job](
            spark, options.output, rules, options.context
        )
    feed = tables.read_parquet_stream(
        spark, options.feed, job.FEED_SCHEMA, files_per_batch=options.files_per_batch
    )
    job.start(feed, interval=options.interval).awaitTermination()


def _load_rules(spark: SparkSession, path: str | None) -> RuleBook:
    if path is None:
        return standard_rules()
    if path.endswith(".toml"):
        return rules_from_toml(Path(path).read_text(encoding="utf-8"))
    return read_rules(spark, path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lurescope", description="Score social-media posts for manipulation risk."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(
                positional, choices=_STREAMS if positional == "job" else None
            )
        subparser.add_argument(
            "--rules",
            help="a TOML rule book or a folder of rule tables; default: the built-in one",
        )
        return subparser

    add_command("profile", _profile, "posts")
    add_command("refresh", _refresh, "posts", "context")
    add_command("export", _export, "output")
    add_command("expire", _expire, "before", "output")
    add_command("backtest", _backtest, "posts", "candidate", "output")
    add_command("score-uploads", _score_uploads, "uploads", "output", "context")

    run = add_command("run", _run, "posts", "output")
    run.add_argument(
        "--scenarios", help="a Parquet table of cases for the readiness check"
    )
    run.add_argument(
        "--sample-size", type=int, help="score only this many randomly drawn posts"
    )
    run.add_argument(
        "--skip-full-author-counts",
        action="store_true",
        help="judge author volume by the sample alone",
    )
    run.add_argument(
        "--csv-reports",
        action="store_true",
        help="also write the scores and reports as CSV",
    )
    run.add_argument(
        "--whole-text",
        action="store_true",
        help="let the text model read whole texts, not their start",
    )
    run.add_argument(
        "--max-docs-per-class",
        type=int,
        default=DEFAULT_DOCS_PER_CLASS,
        help="the most training posts of each class",
    )

    rescore = add_command("rescore", _rescore, "posts", "output")
    rescore.add_argument(
        "--load-no",
        type=int,
        help="the number of this load in the log; default: the next",
    )
    releases = add_command("releases", _releases, "context")
    releases.add_argument(
        "--switch-to", type=int, help="the number of the release to put in force"
    )
    releases.add_argument(
        "--at", help="the ISO 8601 instant from which that applies; default: at once"
    )
    compare = add_command("compare", _compare, "context", "output")
    compare.add_argument(
        "--against",
        type=int,
        required=True,
        help="the number of the release to compare with",
    )
    compare.add_argument(
        "--release",
        type=int,
        help="the release whose changes to show; default: the one in force",
    )
    check = add_command("check", _check, "context")
    check.add_argument(
        "--scenarios", help="a Parquet table of cases; default: the built-in ones"
    )
    bundle = add_command("bundle", _bundle, "posts", "csv", "output")
    bundle.add_argument(
        "--sep", default=",", help="the field separator of the CSV file, or 'auto'"
    )

    publish = add_command("publish", _publish, "posts", "output")
    publish.add_argument(
        "--days", nargs="+", help="publish only these days (YYYY-MM-DD or 'undated')"
    )
    publish.add_argument(
        "--resume", action="store_true", help="skip the days that are already stored"
    )

    score_text = add_command("score-text", _score_text, "text", "context")
    score_csv = add_command("score-csv", _score_csv, "csv", "output", "context")
    score_csv.add_argument(
        "--text-column", help="the column to score, if its name does not give it away"
    )
    score_csv.add_argument(
        "--all-cells",
        action="store_true",
        help="score every cell that is not an id or metadata",
    )
    score_csv.add_argument(
        "--no-header", action="store_true", help="the first line is data"
    )
    score_csv.add_argument(
        "--header-once",
        action="store_true",
        help="only the first part of a folder has the header",
    )
    score_csv.add_argument(
        "--max-bad-parts",
        type=int,
        default=0,
        help="set aside up to this many unreadable parts",
    )
    score_csv.add_argument(
        "--csv-details",
        action="store_true",
        help="also write the detailed predictions as CSV",
    )
    score_csv.add_argument("--sep", default=",", help="the field separator, or 'auto'")
    for subparser in (score_text, score_csv):
        for field in METADATA_COLUMNS:
            subparser.add_argument(
                f"--{field.replace('_', '-')}",
                help="for texts that have none of their own",
            )

    stream = add_command("stream", _stream, "job", "feed", "output")
    stream.add_argument(
        "--context",
        help="for the jobs that score: the folder whose release in force they use",
    )
    stream.add_argument(
        "--release-hours",
        type=int,
        default=24,
        help="how often released-verdicts publishes a release",
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: stop when the input runs out"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )
    return parser
