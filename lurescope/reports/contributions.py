"""Per-feature score contributions: a proxy for feature importance that needs no labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lurescope.functions.formula import floor_adjustments, safe_divide, summarize
from lurescope.operators import content, verdict
from lurescope.reports.tallies import ScoredSource, AggregationSpec, get_aggregates

# Columns that ``score_history`` must retain for ``content_contributions``.
CONTENT_COLUMNS = (
    "base_risk",
    *(f"{name}_signal" for name in content.SIGNALS),
    *content.FLOORS,
)

_MIN_CONTRIBUTION = 1e-9
# SQL expressions for each feature's contribution to a post's score, grouped by contribution type.
_CONTENT_FEATURES = {
    "weighted": {
        name: f"{signal.weight}D * {name}_signal"
        for name, signal in content.SIGNALS.items()
    },
    "floor": floor_adjustments("base_risk", content.FLOORS),
}
_COMPONENTS = {
    "weighted": {
        component: f"{component}_share" for component in verdict.COMPONENT_WEIGHTS
    },
    "floor": floor_adjustments("mean_risk", verdict.FLOORS),
}


def _build_band_aggregation(
    features: Mapping[str, Mapping[str, str]],
) -> AggregationSpec:
    contribution_exprs = {
        name: expr for exprs in features.values() for name, expr in exprs.items()
    }
    total_exprs = {
        f"{name}_total": f"sum({name}_amount)" for name in contribution_exprs
    }
    active_count_exprs = {
        f"{name}_active": f"count_if({name}_amount > {_MIN_CONTRIBUTION})"
        for name in contribution_exprs
    }
    derived_columns = {
        f"{name}_amount": expr for name, expr in contribution_exprs.items()
    }
    return AggregationSpec(
        ("risk_band",),
        {"posts": "count(*)"} | total_exprs | active_count_exprs,
        derived_columns,
    )


CONTENT_AGGREGATION = _build_band_aggregation(_CONTENT_FEATURES)
COMPONENT_AGGREGATION = _build_band_aggregation(_COMPONENTS)


def content_contributions(scored: ScoredSource) -> DataFrame:
    """Compute the contribution of each text signal and rule floor to content risk."""
    return _unpivot_contributions(
        get_aggregates(scored, CONTENT_AGGREGATION), _CONTENT_FEATURES
    )


def component_contributions(scored: ScoredSource) -> DataFrame:
    """Compute the risk contributions of the content, author and coordination components and the final floors."""
    return _unpivot_contributions(
        get_aggregates(scored, COMPONENT_AGGREGATION), _COMPONENTS
    )


def components_by_band(scored: ScoredSource) -> DataFrame:
    """Compute the mean contribution of each component and of the combined floors per risk band."""
    mean_exprs = (
        f"{component}_total / posts AS mean_{component}"
        for component in verdict.COMPONENT_WEIGHTS
    )
    floors_expr = f"({' + '.join(f'{floor}_total' for floor in verdict.FLOORS)}) / posts AS mean_floors"
    return get_aggregates(scored, COMPONENT_AGGREGATION).selectExpr(
        "risk_band", "posts", *mean_exprs, floors_expr
    )


def _unpivot_contributions(
    band_totals_df: DataFrame, features: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Unpivot the per-band totals and aggregate them to one row per feature."""
    stack_rows = [
        f"'{name}', '{kind}', {name}_total, {name}_active"
        for kind, exprs in features.items()
        for name in exprs
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, contribution_type, total, active)"

    def build_mean_expr(condition: str) -> str:
        return safe_divide(
            f"sum(if({condition}, total, 0))", f"sum(if({condition}, posts, 0))"
        )

    return summarize(
        band_totals_df.selectExpr("risk_band", "posts", stack_expr),
        ["feature", "contribution_type"],
        active_rows="sum(active)",
        active_share="sum(active) / sum(posts)",
        mean_all=build_mean_expr("true"),
        mean_suspicious=build_mean_expr(verdict.IS_SUSPICIOUS),
        mean_high=build_mean_expr(verdict.IS_HIGH),
        total_contribution="sum(total)",
    )
