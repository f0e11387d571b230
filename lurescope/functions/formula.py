"""Helpers for scoring rules written as Spark SQL expressions.

Rules are written in SQL because it mirrors the rule book, and because parsing a formula takes one
JVM call, whereas chained ``Column`` operators take several each. ``derive_columns``,
``filter_without_pushdown``, ``summarize`` and ``score_desc`` apply formulas through the DataFrame API;
all other helpers take and return SQL strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that floating-point error never moves a row across a threshold.
_SCORE_TOLERANCE = 5e-10


class Signal(NamedTuple):
    """One term of a weighted score."""

    weight: float
    formula: str


class ScoreFloor(NamedTuple):
    """A lower bound applied to a score when the condition is true."""

    level: float
    condition: str


def derive_columns(rows: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. Each step can reference columns from earlier steps."""
    existing_columns = set(rows.columns)
    for step in steps:
        replaced_columns = ", ".join(name for name in step if name in existing_columns)
        passthrough = f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
        rows = rows.selectExpr(
            passthrough, *(f"{formula} AS {name}" for name, formula in step.items())
        )
        existing_columns.update(step)
    return rows


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown, which would recompute them per reference."""
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), array())) AS _kept"
    ).drop("_kept")


def summarize(
    rows: DataFrame, keys: Sequence[Column | str], **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{formula} AS {name}") for name, formula in aggregations.items())
    )


def score_desc(score: str) -> Column:
    """Return a descending sort key that treats scores equal to nine decimal places as ties."""
    return F.expr(to_fixed_point(score)).desc()


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def clip01(value: str) -> str:
    """Clamp a value to [0, 1]."""
    return f"least(1D, greatest(0D, {value}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide by a count, treating a zero count as one."""
    return f"(({numerator}) / greatest({denominator}, 1))"


def number_or_default(value: str, default: float) -> str:
    """Cast to double, falling back to ``default`` for null, NaN and unparseable values."""
    return f"coalesce(nanvl(try_cast({value} AS DOUBLE), {default}D), {default}D)"


def at_least(score: str, threshold: float) -> str:
    """Check ``score >= threshold`` at nine decimal places, without the cost of rounding each row."""
    return f"({score} >= {threshold - _SCORE_TOLERANCE!r}D)"


def at_most(score: str, threshold: float) -> str:
    """Check ``score <= threshold`` at nine decimal places."""
    return f"({score} < {threshold + _SCORE_TOLERANCE!r}D)"


def to_fixed_point(score: str) -> str:
    """Convert a score to a fixed-point integer with nine decimal places, for ranking and exact binning."""
    return f"floor(({score}) * 1e9 + 0.5D)"


def round_score(score: str) -> str:
    """Round a score for output: first to nine decimal places, then half-even to four."""
    return f"CAST(bround(CAST({score} AS DECIMAL(12, 9)), 4) AS DOUBLE)"


def score_bin(score: str, num_bins: int) -> str:
    """Assign a score to one of ``num_bins`` equal-width bins over [0, 1]. The last bin includes 1."""
    return f"CAST(least({to_fixed_point(score)} * {num_bins} DIV 1000000000, {num_bins - 1}) AS INT)"


def sigmoid(value: str) -> str:
    """Apply the logistic function."""
    return f"(1D / (1D + exp(-({value}))))"


def any_of(*conditions: str) -> str:
    """Combine conditions with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of the given columns."""
    return (
        "("
        + " + ".join(f"{weight}D * {column}" for column, weight in weights.items())
        + ")"
    )


def apply_floors(score: str, floors: Iterable[ScoreFloor]) -> str:
    """Raise the score to at least the highest applicable floor."""
    levels = [f"if({floor.condition}, {floor.level}D, 0D)" for floor in floors]
    return f"greatest({score}, {', '.join(levels)})" if levels else score


def floor_adjustments(score: str, floors: Mapping[str, ScoreFloor]) -> dict[str, str]:
    """Return the incremental score increase from each floor, applied in order."""
    ordered: Sequence[ScoreFloor] = list(floors.values())
    return {
        name: f"({apply_floors(score, ordered[: index + 1])} - {apply_floors(score, ordered[:index])})"
        for index, name in enumerate(floors)
    }
