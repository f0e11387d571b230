"""Batch scoring jobs for one large CSV file or a table of small uploads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.formula import quoted, summarize
from lurescope.operators.batch import (
    CELL_ID_COLUMNS,
    BatchOptions,
    score_sheet,
    infer_sheet_layout,
)
from lurescope.operators.uploads import (
    TEXT_ID_COLUMNS,
    parse_uploads,
    rejections,
    score_uploads,
)
from lurescope.reports import batch
from lurescope.rulebook import RuleBook
from lurescope.sources.context_store import load_context
from lurescope.sources.csv_files import read_folder
from lurescope.sources.sinks import write_csv, write_json, write_table
from lurescope.toolkit.frames import combine_summaries
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_scope, stage


@dataclass(frozen=True)
class BatchResult:
    """Stored outputs of a batch run: unrounded scores, prediction details and a one-row summary."""

    scores: DataFrame
    details: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class UploadResult:
    """Stored outputs of an upload run: scores for accepted uploads and a table of rejected ones."""

    submissions: DataFrame
    rejections: DataFrame


def score_csv_file(
    spark: SparkSession,
    csv_path: str,
    output_folder: str,
    context_folder: str,
    rules: RuleBook,
    *,
    options: BatchOptions = BatchOptions(),
    separator: str = ",",
    no_header: bool = False,
    header_once: bool = False,
    max_bad_parts: int = 0,
    csv_details: bool = False,
) -> BatchResult:
    """Score a CSV file against the stored context, and write the submission and its analysis bundle.

    The outputs are ``submission`` (CSV), ``scores``, ``details`` and ``breakdowns`` (Parquet),
    ``top_examples`` and ``summary_metrics`` (CSV), and ``summary`` (JSON). ``csv_details`` also writes
    the details in input order to ``csv/details``.

    The ``parts`` table maps rows to their source files. Up to ``max_bad_parts`` files that are unreadable
    or lack the text column are skipped and listed there with their error; exceeding the limit fails the job.
    """
    with scratch_scope(spark):
        source, context = run_concurrently(
            spark,
            lambda: read_folder(
                spark,
                csv_path,
                separator=separator,
                no_header=no_header,
                header_once=header_once,
            ),
            lambda: load_context(spark, context_folder),
        )
        if max_bad_parts:
            source = source.requiring(
                infer_sheet_layout(spark, source.column_names, options).text_col
            )
        sheet = source.sheet(max_bad_parts)
        scores = write_table(
            score_sheet(sheet, rules, context, options), output_folder, "scores"
        )
        details = batch.prediction_details(scores)
        rows_read = summarize(sheet.records, [], rows_read="count(*)")
        stored_details, metrics, breakdowns, *_ = run_concurrently(
            spark,
            lambda: write_table(details, output_folder, "details"),
            lambda: stage(
                combine_summaries(
                    rows_read,
                    batch.batch_summary(details),
                    batch.evidence_summary(details),
                )
            ),
            lambda: write_table(
                batch.batch_breakdowns(details, rules), output_folder, "breakdowns"
            ),
            lambda: write_csv(batch.submission(details), output_folder, "submission"),
            lambda: write_csv(
                batch.batch_top_examples(details), output_folder, "top_examples"
            ),
            lambda: write_table(source.manifest(), output_folder, "parts"),
        )
        if csv_details:
            write_csv(
                stored_details.orderBy(*CELL_ID_COLUMNS),
                f"{output_folder}/csv",
                "details",
            )
        count_maps = summarize(
            breakdowns,
            [],
            top_reason_codes=_count_map_expr("reason"),
            psychological_triggers=_count_map_expr("trigger"),
        )
        nested_summary = combine_summaries(
            metrics.selectExpr(f"{quoted(csv_path)} AS csv_path", "*"), count_maps
        )
        summary, _ = run_concurrently(
            spark,
            lambda: write_json(nested_summary, output_folder, "summary"),
            lambda: write_csv(
                batch.unpivot_metrics(metrics), output_folder, "summary_metrics"
            ),
        )
        return BatchResult(scores, stored_details, summary)


def score_upload_table(
    uploads: DataFrame, output_folder: str, context_folder: str, rules: RuleBook
) -> UploadResult:
    """Score a table of uploads against the stored context; write ``submissions`` and ``rejections``.

    Submissions are sorted by file and position to enable data skipping when filtering on ``file_id``.
    """
    spark = uploads.sparkSession
    with scratch_scope(spark):
        parsed_uploads = parse_uploads(uploads)
        scored = score_uploads(
            parsed_uploads, rules, load_context(spark, context_folder)
        )
        submissions, rejected = run_concurrently(
            spark,
            lambda: write_table(
                scored.orderBy(*TEXT_ID_COLUMNS), output_folder, "submissions"
            ),
            lambda: write_table(
                rejections(parsed_uploads), output_folder, "rejections"
            ),
        )
        return UploadResult(submissions, rejected)


def _count_map_expr(dimension: str) -> str:
    """Build a SQL aggregate that maps each item of a low-cardinality breakdown dimension to its count."""
    return f"map_from_entries(sort_array(collect_list(struct(item, texts)) FILTER (WHERE dimension = '{dimension}')))"
