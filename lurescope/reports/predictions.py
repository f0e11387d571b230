"""Nested prediction records for services that publish live verdicts as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lurescope.functions.formula import derive_columns, round_score
from lurescope.functions.reasons import split_reasons
from lurescope.operators.context import ScoringContext
from lurescope.operators.live import MODEL_VERSION, score_messages
from lurescope.rulebook import RuleBook

_PARTS = (
    "content_risk",
    "author_risk",
    "coordination_risk",
    "nlp_text_risk",
    "nlp_raw_text_risk",
)
_TEXT_FEATURES = (
    "char_len",
    "word_count",
    "repetition_ratio",
    "link_signal_density",
    "uppercase_ratio",
    "punctuation_density",
    "call_to_action_count",
    "scam_signal_count",
    "scam_signal_groups",
    "url_only_or_link_only",
)


def prediction_records(
    messages_df: DataFrame,
    rules: RuleBook,
    context: ScoringContext,
    *,
    ids: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Score messages and return each verdict with its feature values in the ``used_features`` struct."""
    triggers = [group.group_name for group in rules.triggers]
    feature_columns = [*_TEXT_FEATURES, *(f"{name}_count" for name in triggers)]
    scored_df = score_messages(
        messages_df, rules, context, ids=ids, keep=feature_columns
    )
    feature_map_args = ", ".join(f"'{name}', double({name})" for name in _TEXT_FEATURES)
    trigger_map_args = ", ".join(f"'{name}', {name}_count" for name in triggers)
    struct_fields = [
        *_PARTS,
        "nlp_support_allowed",
        "narrative_signature",
        "text_features",
        "psychological_triggers",
    ]
    records_df = derive_columns(
        scored_df,
        {
            column: round_score(column)
            for column in ("risk_score", "organic_score", *_PARTS)
        },
        {
            "model_version": f"'{MODEL_VERSION}'",
            "nlp_model_used": "nlp_raw_text_risk IS NOT NULL",
            "top_reasons": split_reasons("top_reasons"),
            "text_features": f"map({feature_map_args})",
            "psychological_triggers": f"CAST(map({trigger_map_args}) AS MAP<STRING, INT>)",
        },
        {"used_features": f"struct({', '.join(struct_fields)})"},
    )
    verdict_columns = [
        "label",
        "risk_score",
        "risk_band",
        "organic_score",
        "evidence_level",
        "nlp_text_risk",
        "nlp_model_used",
    ]
    return records_df.select(
        *ids, "model_version", *verdict_columns, "top_reasons", "used_features"
    )
