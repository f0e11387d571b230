"""Queries that score a submitted table of texts, ``batch_texts``, and analyse the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.batch import Sheet, score_sheet
from lurescope.queries import inputs
from lurescope.reports import batch
from lurescope.rulebook import RuleBook
from lurescope.toolkit.parallel import run_concurrently


def batch_prediction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened prediction record for each row, explaining its score."""
    details, _ = _build_prediction_details(spark, data_dir)
    return details.drop("column_no")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's row count per risk band and its score distribution."""
    details, _ = _build_prediction_details(spark, data_dir)
    return batch.batch_summary(details)


def batch_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the batch by risk band, evidence level, reason, psychological trigger and score range."""
    return batch.batch_breakdowns(*_build_prediction_details(spark, data_dir))


def batch_top_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk rows in the batch."""
    details, _ = _build_prediction_details(spark, data_dir)
    return batch.batch_top_examples(details)


def _build_prediction_details(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleBook]:
    (rules, context), sheet = run_concurrently(
        spark,
        lambda: inputs.load_rules_and_context(spark, data_dir),
        lambda: Sheet.from_table(
            inputs.table(spark, data_dir, "batch_texts"), order_by="line_id"
        ),
    )
    return batch.prediction_details(score_sheet(sheet, rules, context)), rules
