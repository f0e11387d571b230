"""Queries over ``upload_files``, one for each step of the upload pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import uploads
from lurescope.operators.layout import ROLE_ALIASES
from lurescope.plans.batch_run import score_upload_table
from lurescope.queries import inputs
from lurescope.sources.rules import read_rules
from lurescope.toolkit.scratch import scratch_path


def validate_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's delimiter and header, or the reason it cannot be parsed."""
    return _load_parsed_uploads(spark, data_dir).select(*uploads.VALIDATION_COLUMNS)


def parse_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value of every cell in each valid upload."""
    return uploads.extract_upload_cells(_load_parsed_uploads(spark, data_dir))


def resolve_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the text, id and metadata columns of each valid upload."""
    return uploads.filter_valid_uploads(_load_parsed_uploads(spark, data_dir)).select(
        "file_id", "read_mode", *ROLE_ALIASES
    )


def extract_upload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all uploaded texts into a common schema, filling missing values from each upload's defaults."""
    return uploads.upload_texts(_load_parsed_uploads(spark, data_dir))


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploads against the context of all posts, and return the written submissions."""
    rules = read_rules(spark, data_dir)
    context_dir = inputs.store_context(spark, data_dir, rules.lexicon)
    files_df = inputs.table(spark, data_dir, "upload_files")
    return score_upload_table(
        files_df, scratch_path(spark), context_dir, rules
    ).submissions


def _load_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_uploads(inputs.table(spark, data_dir, "upload_files"))
