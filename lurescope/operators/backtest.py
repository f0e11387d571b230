"""Backtest a rule book change against historical posts to find which verdicts change and why."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lurescope.functions.formula import derive_columns, summarize
from lurescope.functions.reasons import build_reason_codes, split_reasons
from lurescope.operators.history import score_history
from lurescope.operators.verdict import COMPONENT_WEIGHTS
from lurescope.rulebook import RuleBook
from lurescope.toolkit.parallel import run_concurrently

_CHANGE_TOLERANCE = 1e-9
_COMPARED_COLUMNS = (
    "risk_score",
    "risk_band",
    "reason_codes",
    *(f"{component}_risk" for component in COMPONENT_WEIGHTS),
)


def compare_rule_books(
    posts: DataFrame, old_rules: RuleBook, new_rules: RuleBook
) -> DataFrame:
    """Return one row per post whose risk or reason codes differ between the rule books. Stored data is unchanged.

    Signatures, authors and clusters are recomputed for each rule book, so a word list change can affect
    a post that contains none of its words. ``moved_parts`` lists the risk components that changed.
    ``gained_reasons`` and ``lost_reasons`` list the reason codes that the new rule book adds and removes.
    """

    def score_with_rules(rules: RuleBook, alias: str) -> DataFrame:
        return score_history(posts, rules).posts.selectExpr(
            "post_id", f"struct({', '.join(_COMPARED_COLUMNS)}) AS {alias}"
        )

    def has_changed(column: str) -> str:
        return f"abs(new.{column} - old.{column}) > {_CHANGE_TOLERANCE}"

    def subtract_reasons(left_alias: str, right_alias: str) -> str:
        left_codes, right_codes = (
            split_reasons(f"{alias}.reason_codes")
            for alias in (left_alias, right_alias)
        )
        return f"array_join(array_except({left_codes}, {right_codes}), ';')"

    old_scores, new_scores = run_concurrently(
        posts.sparkSession,
        partial(score_with_rules, old_rules, "old"),
        partial(score_with_rules, new_rules, "new"),
    )
    changed_posts = old_scores.join(new_scores, "post_id").filter(
        f"{has_changed('risk_score')} OR new.reason_codes != old.reason_codes"
    )
    return changed_posts.selectExpr(
        "post_id",
        "old.risk_score AS previous_risk",
        "old.risk_band AS previous_band",
        "new.risk_score",
        "new.risk_band",
        f"{build_reason_codes({component: has_changed(f'{component}_risk') for component in COMPONENT_WEIGHTS})} AS moved_parts",
        f"{subtract_reasons('new', 'old')} AS gained_reasons",
        f"{subtract_reasons('old', 'new')} AS lost_reasons",
    )


def band_moves(changed_posts: DataFrame) -> DataFrame:
    """Aggregate ``compare_rule_books`` output by band transition and cause to show the impact on review workload."""
    score_deltas = derive_columns(
        changed_posts, {"change": "risk_score - previous_risk"}
    )
    return summarize(
        score_deltas,
        ["previous_band", "risk_band", "moved_parts"],
        posts="count(*)",
        avg_change="avg(change)",
    )
