"""Validate a completed run before its text model is deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lurescope.reports.evidence import model_readiness, readiness_check
from lurescope.rulebook import RuleBook
from lurescope.sources.context_store import load_context
from lurescope.sources.sinks import write_table
from lurescope.toolkit.scratch import scratch_scope

MODEL_READINESS = "readiness_check_with_model"


def check_stored_model(scenarios: DataFrame, rules: RuleBook, folder: str) -> DataFrame:
    """Score the scenarios with the folder's context and model, as downstream jobs will, and write the results there.

    Each row also includes the rules-only result, which is the only result if no model is stored.
    Failed scenarios are reported in the output and do not raise an exception.
    """
    context = load_context(scenarios.sparkSession, folder)
    with scratch_scope(scenarios.sparkSession):
        results = model_readiness(
            scenarios, readiness_check(scenarios, rules, context), rules, context
        )
        return write_table(results, folder, MODEL_READINESS)
