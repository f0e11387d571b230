"""Compute aggregates for multiple reports in a single scan of the scored posts.

A report that only needs simple aggregates declares an ``AggregationSpec``. Given a DataFrame of posts, it
aggregates them directly. Given a ``SharedAggregation``, it reads precomputed rows without rescanning the posts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns, summarize
from lurescope.toolkit.scratch import stage


@dataclass(frozen=True)
class AggregationSpec:
    """Grouping ``keys`` and aggregate expressions. Both may reference the per-post columns defined in ``derived``."""

    keys: tuple[str, ...]
    measures: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)


class SharedAggregation:
    """Materialized results of several aggregations, computed as grouping sets with one scan and one shuffle."""

    def __init__(self, scored_df: DataFrame, *specs: AggregationSpec) -> None:
        self._tallies = specs
        self._keys = list(dict.fromkeys(key for spec in specs for key in spec.keys))
        measures = _merge_formulas([spec.measures for spec in specs])
        key_sets = list({self._set_id(spec): spec.keys for spec in specs}.values())
        grouped = derive_columns(
            scored_df, _merge_formulas([spec.derived for spec in specs])
        ).groupingSets(key_sets, *self._keys)
        aggregates = (F.expr(expr).alias(name) for name, expr in measures.items())
        self._totals = stage(grouped.agg(F.grouping_id().alias("_set_id"), *aggregates))

    def rows_of(self, spec: AggregationSpec) -> DataFrame:
        """Return the precomputed rows for ``spec``."""
        if spec not in self._tallies:
            raise KeyError(f"This pass has no such tally by {', '.join(spec.keys)}")
        return self._totals.filter(F.col("_set_id") == self._set_id(spec)).select(
            *spec.keys, *spec.measures
        )

    def _set_id(self, spec: AggregationSpec) -> int:
        """Return Spark's ``grouping_id`` for ``spec``: a bitmask of omitted keys, with the first key as the highest bit."""
        return sum(
            1 << bit
            for bit, key in enumerate(reversed(self._keys))
            if key not in spec.keys
        )


ScoredSource = DataFrame | SharedAggregation


def get_aggregates(source: ScoredSource, spec: AggregationSpec) -> DataFrame:
    """Return the grouping keys and measures for ``spec``, reusing precomputed results if available."""
    if isinstance(source, SharedAggregation):
        return source.rows_of(spec)
    return summarize(derive_columns(source, spec.derived), spec.keys, **spec.measures)


def _merge_formulas(expr_maps: list[Mapping[str, str]]) -> dict[str, str]:
    merged = {name: expr for expr_map in expr_maps for name, expr in expr_map.items()}
    if conflicts := {
        name
        for expr_map in expr_maps
        for name, expr in expr_map.items()
        if merged[name] != expr
    }:
        raise ValueError(
            f"Tallies that share a pass must agree on {', '.join(sorted(conflicts))}"
        )
    return merged
