"""Diff two releases of a store to help decide whether to keep a release or roll it back.

Releases share their unchanged parts, so after a merge only the keys it wrote are compared. The two
table versions are joined in full only if one of them was rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.formula import derive_columns, summarize
from lurescope.sources.context_store import AUTHOR_TABLE, CLUSTER_TABLE, MODEL_WEIGHTS
from lurescope.sources.layers import KeyedTable
from lurescope.sources.releases import Catalog, Release
from lurescope.toolkit.frames import union_all

_WEIGHT_TABLE = KeyedTable(MODEL_WEIGHTS, "feature_id int, weight double", "feature_id")
_MEASURES = ("posts", "score", "reasons")
# Source expressions for each table, in the order of _MEASURES.
_SOURCE_COLUMNS = {
    AUTHOR_TABLE: ("post_count", "author_risk", "author_reasons"),
    CLUSTER_TABLE: ("cluster_size", "coordination_risk", "coordination_reasons"),
    _WEIGHT_TABLE: ("bigint(NULL)", "weight", "string(NULL)"),
}
_CHANGE_TYPE_EXPR = """CASE
    WHEN previous_score IS NULL THEN 'added'
    WHEN score IS NULL THEN 'removed'
    WHEN posts != previous_posts OR abs(score - previous_score) > 1e-9 OR reasons != previous_reasons THEN 'changed'
END"""


def compare_releases(
    spark: SparkSession, folder: str, previous_no: int, release_no: int | None = None
) -> DataFrame:
    """Return one row per author, cluster and model feature that differs between two releases.

    ``release_no`` defaults to the active release. ``context_table`` and ``context_key`` identify the
    entry, and ``change_type`` is added, removed or changed. ``posts``, ``score``, ``reasons`` and their
    ``previous_`` counterparts are null where the corresponding release lacks the key. For a model
    feature, the score is its weight, and posts and reasons are null.
    """
    catalog = Catalog(spark, folder)
    previous = catalog.release(previous_no)
    release = catalog.in_force() if release_no is None else catalog.release(release_no)
    return union_all(_diff_table(table, previous, release) for table in _SOURCE_COLUMNS)


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Return the entry count and the largest score increase and decrease per table and change type.

    Missing scores are treated as 0.
    """
    return summarize(
        derive_columns(
            changes, {"move": "zeroifnull(score) - zeroifnull(previous_score)"}
        ),
        ["context_table", "change_type"],
        entries="count(*)",
        largest_rise="greatest(max(move), 0D)",
        largest_fall="greatest(0D - min(move), 0D)",
    )


def _diff_table(table: KeyedTable, previous: Release, release: Release) -> DataFrame:
    before, after = (
        df.selectExpr(f"string({table.key})", *_SOURCE_COLUMNS[table])
        for df in table.versions(previous, release)
    )
    previous_columns = [f"previous_{measure}" for measure in _MEASURES]
    joined = before.toDF("context_key", *previous_columns).join(
        after.toDF("context_key", *_MEASURES), "context_key", "full"
    )
    changed = derive_columns(joined, {"change_type": _CHANGE_TYPE_EXPR}).filter(
        "change_type IS NOT NULL"
    )
    return changed.selectExpr(
        f"'{table.name}' AS context_table",
        "context_key",
        "change_type",
        *previous_columns,
        *_MEASURES,
    )
