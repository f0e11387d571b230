"""Score new messages against a read-only context. Each message is scored independently."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    ScoreFloor,
    any_of,
    at_least,
    derive_columns,
    apply_floors,
)
from lurescope.functions.reasons import build_reason_codes, merge_reasons
from lurescope.operators.content import assess_content
from lurescope.operators.context import ScoringContext
from lurescope.operators.prepare import conform_to_schema
from lurescope.operators.text_model import SUPPORT_THRESHOLD, score_with_model
from lurescope.operators.verdict import with_verdict
from lurescope.rulebook import RuleBook
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.scratch import stage

# Optional metadata columns that may accompany a message's ``text``.
METADATA_COLUMNS = ("language", "url", "author_hash", "date", "english_keywords")
EVIDENCE_LEVELS = ("text_only", "metadata_supported", "coordination_supported")
# Published with each prediction; bump it whenever a weight, floor or threshold changes.
MODEL_VERSION = "lurescope-rules-1"

# The text model is trained on rule output, so it may only raise a score when the rules also find a risk signal.
_MODEL_MAY_SUPPORT = any_of(
    at_least("content_risk", 0.20),
    at_least("punctuation_density", 0.015),
    at_least("uppercase_ratio", 0.12),
    "call_to_action_count > 0",
    "link_signal_density > 0",
    "scam_signal_count > 0",
)
_MODEL_SUPPORTS = at_least("nlp_text_risk", SUPPORT_THRESHOLD)
_MODEL_FLOORS = (
    ScoreFloor(0.72, at_least("nlp_text_risk", 0.90)),
    ScoreFloor(0.66, at_least("nlp_text_risk", 0.80)),
    ScoreFloor(0.50, _MODEL_SUPPORTS),
)


def score_messages(
    messages: DataFrame,
    rules: RuleBook,
    context: ScoringContext,
    *,
    ids: Sequence[str] = ("message_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score and explain each message using any available metadata.

    ``ids`` must uniquely identify each row. ``keep`` lists additional input or feature columns to return.
    ``author_risk`` and ``coordination_risk`` are null when the author or narrative is missing from the
    context. Messages have no sentiment, and a known author's risk applies regardless of post count.
    """
    content_scores = _score_content(messages, rules, [context], ids, keep)
    return _with_live_verdict(_with_evidence(content_scores, rules, context, ids))


def score_by_chosen_context(
    messages: DataFrame,
    rules: RuleBook,
    contexts: Mapping[int | None, ScoringContext],
    context_column: str,
    *,
    ids: Sequence[str] = ("message_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like ``score_messages``, but ``context_column`` selects each row's context. Texts are analysed in one pass."""
    content_scores = _score_content(
        messages, rules, contexts.values(), ids, [context_column, *keep]
    )
    subsets = (
        (content_scores.filter(F.col(context_column).eqNullSafe(context_id)), context)
        for context_id, context in contexts.items()
    )
    return _with_live_verdict(
        stage(
            union_all(
                _with_evidence(subset, rules, context, ids)
                for subset, context in subsets
            )
        )
    )


def _with_evidence(
    content_scores: DataFrame,
    rules: RuleBook,
    context: ScoringContext,
    ids: Sequence[str],
) -> DataFrame:
    """Enrich content scores with the context's model prediction, author risk and coordination risk."""
    if context.model is None:
        scored = derive_columns(
            content_scores.drop("words"), {"nlp_raw_text_risk": "double(NULL)"}
        )
    else:
        predictions = score_with_model(
            content_scores, ids, context.model, rules.lexicon
        ).select(*ids, "nlp_raw_text_risk")
        scored = stage(content_scores.drop("words").join(predictions, list(ids)))
    relevant_context = context.about(scored)
    return lookup(
        scored,
        ids,
        author_hash=relevant_context.authors.select(
            "author_hash", "author_risk", "author_reasons"
        ),
        narrative_signature=relevant_context.clusters.select(
            "narrative_signature", "coordination_risk", "coordination_reasons"
        ),
    )


def _with_live_verdict(evidence: DataFrame) -> DataFrame:
    adjusted_scores = derive_columns(
        evidence,
        {
            "nlp_text_risk": "if(nlp_support_allowed, nlp_raw_text_risk, NULL)",
            "evidence_level": "CASE WHEN coordination_risk > 0 THEN 'coordination_supported' "
            "WHEN has_metadata THEN 'metadata_supported' ELSE 'text_only' END",
        },
        {
            "content_risk": apply_floors("rule_content_risk", _MODEL_FLOORS),
            "top_reasons": merge_reasons(
                "content_reasons",
                build_reason_codes({"NLP_TEXT_MODEL_SUPPORT": _MODEL_SUPPORTS}),
                "coalesce(author_reasons, if(author_hash != '', 'AUTHOR_NOT_SEEN_IN_CONTEXT', ''))",
                "coalesce(coordination_reasons, if(has_keywords, 'NARRATIVE_NOT_SEEN_IN_CONTEXT', ''))",
                build_reason_codes(
                    {"TEXT_ONLY_METADATA_UNAVAILABLE": "evidence_level = 'text_only'"}
                ),
            ),
        },
    )
    return with_verdict(adjusted_scores, author_counts="author_risk IS NOT NULL")


def _score_content(
    messages: DataFrame,
    rules: RuleBook,
    contexts: Iterable[ScoringContext],
    ids: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Stage a narrow table of the results that need no lookup. Includes ``words`` if any context has a model."""
    posts = derive_columns(
        conform_to_schema(
            repartition_small_input(messages, *ids),
            dict.fromkeys(("text", *METADATA_COLUMNS), "string"),
        ),
        {
            "original_text": "text",
            "sentiment": "0D",
            "has_metadata": any_of(
                *(f"coalesce({field}, '') != ''" for field in METADATA_COLUMNS)
            ),
        },
    )
    derived_columns = {
        "rule_content_risk": "content_risk",
        "nlp_support_allowed": _MODEL_MAY_SUPPORT,
        "has_keywords": "english_keywords != ''",
    }
    explanation_columns = [
        "has_metadata",
        "content_reasons",
        "psychological_triggers",
        "trigger_matches",
    ]
    output_columns = dict.fromkeys(
        [
            *ids,
            "author_hash",
            "narrative_signature",
            *explanation_columns,
            *derived_columns,
            *keep,
        ]
    )
    model_columns = (
        ["words"] if any(context.model is not None for context in contexts) else []
    )
    return stage(
        derive_columns(assess_content(posts, rules), derived_columns).select(
            *output_columns, *model_columns
        )
    )
