"""Parse and score small CSV uploads, one per row with its own options. Invalid files do not affect the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.delimited import (
    AUTO_SEPARATOR,
    BYTE_ORDER_MARK,
    guess_separator,
    is_filled,
    split_fields,
    split_records,
)
from lurescope.functions.formula import derive_columns, round_score, summarize
from lurescope.operators.context import ScoringContext
from lurescope.operators.layout import (
    MISSING_COLUMN,
    ROLE_ALIASES,
    is_data_row,
    explode_texts,
    with_roles,
)
from lurescope.operators.live import METADATA_COLUMNS, score_messages
from lurescope.operators.verdict import IS_HIGH, IS_REVIEW
from lurescope.rulebook import RuleBook
from lurescope.toolkit.frames import ProjectionSteps, with_steps
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.scratch import stage

TEXT_ID_COLUMNS = ("file_id", "source_row", "column_no")
VALIDATION_COLUMNS = (
    "file_id",
    "separator",
    "status",
    "column_count",
    "has_header",
    "rows_read",
)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload once and stage a row with its status, layout and data ``records``.

    ``status`` is ``ok``, ``bad_quoting``, ``empty`` or ``too_many_fields``. All columns that describe
    the content are null unless the status is ``ok``.
    """
    parsed = with_roles(
        with_steps(repartition_small_input(uploads, "file_id"), _parsing_steps)
    )
    layout_columns = ("column_names", "text_column", "read_mode", *ROLE_ALIASES)
    return stage(
        parsed.select(
            *VALIDATION_COLUMNS, "file_name", "default_meta", *layout_columns, "records"
        )
    )


def filter_valid_uploads(parsed_uploads: DataFrame) -> DataFrame:
    """Return the uploads that were parsed successfully."""
    return parsed_uploads.filter("status = 'ok'")


def extract_upload_cells(parsed_uploads: DataFrame) -> DataFrame:
    """Return one row per data record and column, with the original cell value."""
    exploded = _explode_records(parsed_uploads).selectExpr(
        "*", "posexplode(column_names) AS (offset, column_name)"
    )
    cell_expr = "coalesce(get(cells, offset), '') AS cell"
    return exploded.selectExpr(
        "file_id", "source_row", "offset + 1 AS column_no", "column_name", cell_expr
    )


def upload_texts(parsed_uploads: DataFrame) -> DataFrame:
    """Return the texts and metadata of all uploads in a common schema."""
    return explode_texts(_explode_records(parsed_uploads)).select(
        *TEXT_ID_COLUMNS, "test_id", "text", *METADATA_COLUMNS
    )


def score_uploads(
    parsed_uploads: DataFrame, rules: RuleBook, context: ScoringContext
) -> DataFrame:
    """Score every text in the parsed uploads; ``label`` is the risk score rounded to four decimals.

    If no row in a file has an id, its row numbers are used as ids.
    """
    # Repartition before the expensive scoring step to avoid skew: one file may hold most of the texts.
    texts = upload_texts(parsed_uploads).repartition(*TEXT_ID_COLUMNS)
    scored = score_messages(
        texts, rules, context, ids=TEXT_ID_COLUMNS, keep=("test_id", "text")
    )
    label_expr = f"{round_score('risk_score')} AS label"
    labelled = stage(
        scored.selectExpr(
            *TEXT_ID_COLUMNS,
            "test_id",
            "text",
            label_expr,
            "risk_band",
            "evidence_level",
        )
    )
    has_ids_by_file = summarize(labelled, ["file_id"], has_ids="count(test_id) > 0")
    test_id = F.expr("if(has_ids, test_id, string(source_row))")
    return (
        lookup(labelled, TEXT_ID_COLUMNS, file_id=has_ids_by_file)
        .withColumn("test_id", test_id)
        .select(*labelled.columns)
    )


def rejections(parsed_uploads: DataFrame) -> DataFrame:
    """Return the rejected uploads, each with an actionable error message in ``reason``."""
    reason_expr = """CASE status
        WHEN 'bad_quoting' THEN 'A quoted field is not closed, or text follows its closing quote'
        WHEN 'empty' THEN 'The file has no records'
        WHEN 'too_many_fields' THEN 'A record has more fields than the first one'
        ELSE format_string('No column "%s"; the file has: %s', text_column, array_join(column_names, ', '))
    END AS reason"""
    return (
        _with_final_status(parsed_uploads)
        .filter("status != 'ok'")
        .selectExpr("file_id", "file_name", "status", reason_expr)
    )


def summarize_uploads(parsed_uploads: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the status and score metrics of each upload, including rejected ones."""
    metrics = summarize(
        scored,
        ["file_id"],
        texts_scored="count(*)",
        review_count=f"count_if({IS_REVIEW})",
        high_count=f"count_if({IS_HIGH})",
        risk_score_mean="avg(label)",
    )
    statuses = _with_final_status(parsed_uploads).select(
        "file_id", "status", "rows_read"
    )
    return statuses.join(metrics, "file_id", "left").fillna(0, metrics.columns[1:])


def _with_final_status(parsed_uploads: DataFrame) -> DataFrame:
    return derive_columns(
        parsed_uploads,
        {
            "status": f"if(status = 'ok' AND read_mode = '{MISSING_COLUMN}', read_mode, status)"
        },
    )


def _explode_records(parsed_uploads: DataFrame) -> DataFrame:
    exploded = filter_valid_uploads(parsed_uploads).select(
        "*", F.posexplode("records").alias("offset", "cells")
    )
    return derive_columns(exploded, {"source_row": "offset + 1L"}).drop(
        "records", "offset"
    )


def _parsing_steps() -> ProjectionSteps:
    separator = F.col("separator")
    fields = F.transform("raw_records", lambda record: split_fields(record, separator))
    first_row_is_data = F.col("no_header") | (
        (F.size("records") > 1) & is_data_row(F.get("records", 0))
    )
    return [
        {
            "content": F.regexp_replace(
                F.coalesce("csv_text", F.lit("")), f"^{BYTE_ORDER_MARK}", ""
            )
        },
        {
            "separator": F.when(
                F.col("sep") == AUTO_SEPARATOR, guess_separator("content")
            ).otherwise(F.col("sep"))
        },
        {"raw_records": split_records("content", separator)},
        {"records": F.filter(fields, is_filled)},
        {"status": F.expr("""CASE
                    WHEN NOT octet_length(array_join(raw_records, '')) <=> octet_length(content) THEN 'bad_quoting'
                    WHEN size(records) = 0 THEN 'empty'
                    WHEN exists(records, record -> size(record) > size(records[0])) THEN 'too_many_fields'
                    ELSE 'ok'
                END""")},
        {"records": F.expr("if(status = 'ok', records, NULL)")},
        {
            "column_count": F.array_size(F.get("records", 0)),
            "has_header": F.when(F.isnotnull("records"), ~first_row_is_data),
        },
        {
            "column_names": F.expr(
                "transform(records[0], (name, position) -> if(has_header, name, string(position)))"
            ),
            "records": F.expr(
                "slice(records, if(has_header, 2, 1), array_size(records))"
            ),
        },
        {"rows_read": F.expr("bigint(array_size(records))")},
    ]
