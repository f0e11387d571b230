"""Queries that score live messages against a static context. Redelivered messages are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.live import score_messages
from lurescope.operators.verdict import SCORE_COLUMNS
from lurescope.queries import inputs
from lurescope.reports.predictions import prediction_records


def score_live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live message's risk scores and the level of evidence available beyond its text."""
    return _score_live_messages(spark, data_dir).select(
        "message_id", *SCORE_COLUMNS, "evidence_level"
    )


def live_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live message's top reasons, including any missing context, and its matched triggers."""
    return _score_live_messages(spark, data_dir).select(
        "message_id", "top_reasons", "psychological_triggers", "trigger_matches"
    )


def live_prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each live message's prediction and underlying features as JSON for downstream consumers."""
    rules, context = inputs.load_rules_and_context(spark, data_dir)
    json_expr = "to_json(struct(* EXCEPT (message_id)), map('ignoreNullFields', 'false')) AS prediction"
    return prediction_records(
        _load_messages(spark, data_dir), rules, context
    ).selectExpr("message_id", json_expr)


def _score_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, context = inputs.load_rules_and_context(spark, data_dir)
    return score_messages(_load_messages(spark, data_dir), rules, context)


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "live_posts").distinct()
