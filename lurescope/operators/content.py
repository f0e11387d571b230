"""Content risk: score each post's text independently of all other posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lurescope.functions.formula import (
    ScoreFloor,
    Signal,
    any_of,
    at_least,
    clip01,
    derive_columns,
    apply_floors,
    safe_divide,
    weighted_sum,
)
from lurescope.functions.reasons import build_reason_codes
from lurescope.operators.features import extract_post_features
from lurescope.rulebook import LURE_KINDS, RuleBook

# Each signal is clipped to 0..1 and stored as <name>_signal. The weights intentionally sum to more
# than 1: no text triggers every signal, and several together should be able to saturate the score.
SIGNALS = {
    "short": Signal(0.20, "(24 - stripped_char_len) / 24"),
    "long": Signal(0.10, "(stripped_char_len - 700) / 1300"),
    "repetition": Signal(
        0.20,
        "if(word_count >= 3, greatest(repetition_ratio, max_token_share - 0.15), 0)",
    ),
    "link": Signal(0.17, "5 * link_signal_density"),
    "caps": Signal(0.10, "(uppercase_ratio - 0.35) / 0.45"),
    "punctuation": Signal(0.08, "18 * punctuation_density"),
    "sentiment": Signal(0.10, "pow(sentiment_abs, 1.4)"),
    "cta": Signal(0.05, safe_divide("7 * call_to_action_count", "word_count")),
    "scam": Signal(0.20, "scam_signal_count / 4"),
}

FLOORS = {
    "stacked_spam": ScoreFloor(0.82, "stacked_spam"),
    "high_lure": ScoreFloor(0.72, "high_lure"),
    "political_high": ScoreFloor(0.66, "political_high"),
    "review_lure": ScoreFloor(0.50, "review_lure"),
    "empty_text": ScoreFloor(0.92, "empty_text"),
    "repeated_char_run": ScoreFloor(0.55, "repeated_char_run"),
}

_LURE_COUNT_COLUMNS = {kind.partition("_")[0]: f"{kind}_count" for kind in LURE_KINDS}


def _has_lure(*kinds: str, patterns: int = 1) -> str:
    """Build a predicate for at least ``patterns`` matches in any one of the lure ``kinds``, each named by its prefix."""
    return any_of(*(f"{_LURE_COUNT_COLUMNS[kind]} >= {patterns}" for kind in kinds))


def _has_call_to_action_density(threshold: float) -> str:
    """Build a predicate for a call-to-action signal of at least ``threshold``."""
    return at_least("cta_signal", threshold)


_HAS_PRESSURE = any_of(_has_lure("urgency"), _has_call_to_action_density(0.20))

# A flag is set if any of its combinations matches; a combination requires all of its conditions.
_COMBINATIONS = {
    "stacked_spam": [
        (
            at_least("link_signal", 0.70),
            at_least("punctuation_signal", 0.50),
            _has_call_to_action_density(0.70),
        )
    ],
    "high_lure": [
        (_has_lure("phishing", "wallet", "trading"),),
        (_has_lure("prize", patterns=2),),
        (
            _has_lure("financial"),
            any_of(_has_lure("engagement"), _has_call_to_action_density(0.35)),
        ),
        (_has_lure("engagement"), _has_call_to_action_density(0.50)),
        (_has_lure("adult"), _has_lure("engagement", "urgency")),
        (_has_lure("health"), _has_call_to_action_density(0.20)),
        (_has_lure("debt"), _has_call_to_action_density(0.10)),
        (_has_lure("loss"), _has_lure("urgency", "authority")),
        (_has_lure("authority"), _HAS_PRESSURE),
        (_has_lure("market"), _has_lure("financial", "engagement", "urgency")),
        (
            _has_lure("fomo"),
            _has_lure("financial", "market", "engagement"),
            _HAS_PRESSURE,
        ),
    ],
    "political_high": [
        (_has_lure("political"), _has_call_to_action_density(0.35)),
        (_has_lure("political", patterns=2), _HAS_PRESSURE),
    ],
    "review_lure": [
        ("scam_signal_groups >= 2",),
        (_has_lure("political", "fomo", "loss", "social", "authority"),),
        (_has_lure("engagement"), _has_call_to_action_density(0.25)),
    ],
}

_SHAPE_REASONS = {
    "EMPTY_TEXT": "empty_text",
    "SHORT_TEXT_LOW_EVIDENCE": "short_text",
    "VERY_SHORT_TEXT": "stripped_char_len BETWEEN 4 AND 23",
    "VERY_LONG_TEXT": "stripped_char_len > 700",
    "HIGH_TOKEN_REPETITION": "word_count >= 3 AND "
    + any_of(at_least("repetition_ratio", 0.45), at_least("max_token_share", 0.35)),
    "LINK_HASHTAG_MENTION_DENSE": at_least("link_signal_density", 0.22),
    "URL_ONLY_OR_LINK_ONLY": "url_only_or_link_only",
    "HIGH_UPPERCASE_RATIO": "word_count >= 5 AND " + at_least("uppercase_ratio", 0.55),
    "PUNCTUATION_BURST": at_least("punctuation_density", 0.04),
    "EXTREME_SENTIMENT": at_least("sentiment_abs", 0.85),
    "CALL_TO_ACTION_LANGUAGE": "call_to_action_count >= 2",
}


def assess_content(posts: DataFrame, rules: RuleBook) -> DataFrame:
    """Apply all row-level transformations to raw posts, ending with ``content_risk`` and ``content_reasons``.

    No shuffle is required, and Spark prunes any columns that are not selected downstream.
    """
    return with_content_risk(extract_post_features(posts, rules), rules)


def with_content_risk(features: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the signals, rule flags, ``base_risk``, ``content_risk`` and explanation columns.

    ``neutral_content_risk`` is the content risk with the sentiment signal excluded.
    """
    weights = {f"{name}_signal": signal.weight for name, signal in SIGNALS.items()}
    flags = {
        flag: any_of(*map(" AND ".join, combinations))
        for flag, combinations in _COMBINATIONS.items()
    }
    lure_reasons = {
        group.reason_code: f"{group.group_name}_count > 0"
        for group in rules.groups_by_rank
    }
    triggers = [group.group_name for group in rules.triggers]
    reasons = build_reason_codes(
        _SHAPE_REASONS | lure_reasons | {"REPEATED_CHARACTER_RUN": "repeated_char_run"}
    )
    explanations = {
        # Without the lambda, whole-stage codegen fuses these steps into one method too large for the JVM to compile.
        "content_reasons": f"transform(array({reasons}), codes -> if(codes = '', 'LOW_CONTENT_RISK', codes))[0]",
        "psychological_triggers": build_reason_codes(
            {name: f"{name}_count > 0" for name in triggers}
        ),
        "trigger_matches": " + ".join(f"{name}_count" for name in triggers) or "0",
    }
    return derive_columns(
        features,
        {f"{name}_signal": clip01(signal.formula) for name, signal in SIGNALS.items()}
        | explanations,
        flags | {"base_risk": weighted_sum(weights)},
        {
            "content_risk": clip01(apply_floors("base_risk", FLOORS.values())),
            "neutral_content_risk": clip01(
                apply_floors(
                    weighted_sum(weights | {"sentiment_signal": 0}), FLOORS.values()
                )
            ),
        },
    )
