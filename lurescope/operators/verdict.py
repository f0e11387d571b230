"""Combine content, author and coordination risk into a final score, band and label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lurescope.functions.formula import (
    ScoreFloor,
    any_of,
    at_least,
    clip01,
    derive_columns,
    apply_floors,
)

HIGH_THRESHOLD = 0.65
REVIEW_THRESHOLD = 0.45
BANDS = ("Low", "Review", "High")
SCORE_COLUMNS = (
    "content_risk",
    "author_risk",
    "coordination_risk",
    "risk_score",
    "organic_score",
    "risk_band",
    "label",
)

IS_HIGH = "risk_band = 'High'"
IS_REVIEW = "risk_band = 'Review'"
IS_SUSPICIOUS = "risk_band != 'Low'"

COMPONENT_WEIGHTS = {"content": 0.35, "author": 0.30, "coordination": 0.35}

FLOORS = {
    "coordination_floor": ScoreFloor(0.68, at_least("coordination_risk", 0.80)),
    "coordination_content_floor": ScoreFloor(
        0.66,
        f"{at_least('coordination_risk', 0.65)} AND {at_least('content_risk', 0.35)}",
    ),
    "author_floor": ScoreFloor(
        0.66,
        f"{at_least('author_risk', 0.80)} AND "
        + any_of(at_least("content_risk", 0.35), at_least("coordination_risk", 0.35)),
    ),
}


def with_verdict(component_scores: DataFrame, author_counts: str) -> DataFrame:
    """Add ``risk_score``, ``organic_score``, ``risk_band`` and ``label``.

    The score is the weighted mean of the available components, subject to ``FLOORS``, so an unknown
    author does not dilute a post's risk. ``author_counts`` is the SQL predicate under which ``author_risk``
    is included; ``author_risk`` and ``coordination_risk`` may be null. Each component's contribution to
    the mean is added as ``<component>_share``.
    """
    is_available = {
        "content": "true",
        "author": author_counts,
        "coordination": "coordination_risk > 0",
    }
    total_weight = " + ".join(
        f"if({is_available[component]}, {weight}D, 0D)"
        for component, weight in COMPONENT_WEIGHTS.items()
    )
    shares = {
        f"{component}_share": f"if({is_available[component]}, {component}_risk * ({weight}D / ({total_weight})), 0D)"
        for component, weight in COMPONENT_WEIGHTS.items()
    }
    mean_risk = f"({' + '.join(shares)})"
    is_high = at_least("risk_score", HIGH_THRESHOLD)
    return derive_columns(
        component_scores,
        shares,
        {
            "mean_risk": mean_risk,
            "risk_score": clip01(apply_floors(mean_risk, FLOORS.values())),
        },
        {
            "organic_score": "1 - risk_score",
            "risk_band": f"CASE WHEN {is_high} THEN 'High' "
            f"WHEN {at_least('risk_score', REVIEW_THRESHOLD)} THEN 'Review' ELSE 'Low' END",
            "label": f"if({is_high}, 'Manipulative', 'Organic')",
        },
    )
