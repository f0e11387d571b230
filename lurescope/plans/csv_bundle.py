"""Export results as CSV tables with a manifest of control totals, for consumers without Spark."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.operators.batch import CELL_ID_COLUMNS, Sheet, score_sheet
from lurescope.operators.history import ScoredHistory, score_history
from lurescope.reports import batch, contributions, evidence, examples, segments
from lurescope.reports.tallies import SharedAggregation
from lurescope.rulebook import RuleBook
from lurescope.sources.csv_files import read_sheet
from lurescope.sources.sinks import CSV_DIALECT, write_csv
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.parallel import run_concurrently
from lurescope.toolkit.scratch import scratch_scope

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "table_name string, column_names string, records bigint, number_total double, text_length bigint"
# Per table: the numeric column to sum, and the text column whose length in code points is summed.
_CONTROL_COLUMNS = {
    "export_scored_posts": ("risk_score", "original_text_preview"),
    "batch_prediction_details": ("risk_score", "original_text"),
    "risk_heatmap": ("suspicious_posts", "platform_domain"),
    "dashboard_leaders": ("metric_value", "entry"),
    "risk_histogram": ("posts", None),
    "risk_funnel": ("posts", "stage"),
    "reason_breakdown": ("high_posts", "reason_code"),
    "trigger_coverage": ("suspicious_posts", "group_name"),
    "evidence_quality": ("high_posts", "evidence"),
    "components_by_band": ("posts", "risk_band"),
}


def write_csv_bundle(
    posts: DataFrame,
    batch_csv_path: str,
    output_folder: str,
    rules: RuleBook,
    *,
    separator: str = ",",
) -> DataFrame:
    """Score historical posts and a batch file, write both and the dashboard tables as CSV, and return the manifest.

    ``separator`` applies to the batch file; the bundle is always comma-separated. The manifest is
    computed by reading the written files back, so consumers can check for data loss. It is
    truncated first and written last: a bundle is complete once its manifest lists the tables.
    """
    spark = posts.sparkSession
    with scratch_scope(spark):
        history, sheet = run_concurrently(
            spark,
            lambda: score_history(
                posts, rules, keep=(*examples.EXPORT_COLUMNS, "psychological_triggers")
            ).stored(),
            lambda: read_sheet(spark, batch_csv_path, separator=separator),
        )
        write_csv(literal_table(spark, [], _MANIFEST_SCHEMA), output_folder, MANIFEST)
        builders = _table_builders(history, sheet)
        writers = (
            partial(_write_with_control_totals, build, output_folder, name)
            for name, build in builders.items()
        )
        path = write_csv(
            literal_table(spark, run_concurrently(spark, *writers), _MANIFEST_SCHEMA),
            output_folder,
            MANIFEST,
        )
    return spark.read.options(header=True, **CSV_DIALECT).csv(path, _MANIFEST_SCHEMA)


def _table_builders(
    history: ScoredHistory, sheet: Sheet
) -> dict[str, Callable[[], DataFrame]]:
    scored, rules = history.posts, history.rules
    aggregates = SharedAggregation(
        scored,
        segments.SEGMENT_AGGREGATION,
        evidence.EVIDENCE_AGGREGATION,
        evidence.TRIGGER_AGGREGATION,
        evidence.build_histogram_aggregation(),
        contributions.COMPONENT_AGGREGATION,
    )
    segment_totals = segments.segment_tallies(aggregates)

    def build_details() -> DataFrame:
        return (
            batch.prediction_details(score_sheet(sheet, rules, history.context))
            .orderBy(*CELL_ID_COLUMNS)
            .drop("column_no")
        )

    return {
        "export_scored_posts": lambda: examples.analyst_export(scored),
        "batch_prediction_details": build_details,
        "risk_heatmap": lambda: segments.risk_heatmap(segment_totals),
        "dashboard_leaders": lambda: segments.dashboard_leaders(
            segment_totals, history.context.authors
        ),
        "risk_histogram": lambda: evidence.risk_histogram(aggregates).orderBy("bin_no"),
        "risk_funnel": lambda: evidence.risk_funnel(aggregates),
        "reason_breakdown": lambda: evidence.reason_breakdown(aggregates),
        "trigger_coverage": lambda: evidence.trigger_coverage(
            aggregates, rules
        ).orderBy("trigger_rank"),
        "evidence_quality": lambda: evidence.evidence_quality(aggregates, rules),
        "components_by_band": lambda: contributions.components_by_band(aggregates),
    }


def _write_with_control_totals(
    build: Callable[[], DataFrame], folder: str, name: str
) -> tuple:
    """Write one table as CSV and return its manifest row."""
    df = build()
    condense = partial(_control_cells, df.columns, *_CONTROL_COLUMNS[name])
    with scratch_scope(df.sparkSession):
        sheet = read_sheet(
            df.sparkSession, write_csv(df, folder, name), condense=condense
        )
        number_expr, length_expr = (
            f"cells[{sheet.column_names.index(column)}]" if column else "'0'"
            for column in _CONTROL_COLUMNS[name]
        )
        totals = sheet.records.selectExpr(
            "count(*)",
            f"zeroifnull(sum(double(nullif({number_expr}, ''))))",
            f"zeroifnull(sum(bigint({length_expr})))",
        )
        return name, ";".join(sheet.column_names), *totals.collect()[0]


def _control_cells(
    header: list[str], number: str, text: str | None, cells: Column
) -> Column:
    """Reduce a record to its ``number`` value and ``text`` length, setting all other cells to null.

    Header rows and records with an unexpected field count pass through unchanged.
    """
    control_values = {number: F.get(cells, header.index(number))}
    if text:
        control_values[text] = F.length(F.get(cells, header.index(text))).cast("string")
    pruned_cells = F.array(
        *(control_values.get(column, F.lit(None)) for column in header)
    )
    return F.when(
        (cells == F.lit(header)) | (F.size(cells) != len(header)), cells
    ).otherwise(pruned_cells)
