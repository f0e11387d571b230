"""Merge-on-read release tables that store changes as additional parts.

The cost of a write is proportional to the changed rows. Once the newest parts together are at least as
large as the preceding one, the next write compacts them all. Both the number of parts and the write
amplification therefore grow logarithmically with the table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from operator import eq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.formula import summarize
from lurescope.sources.releases import Draft, Part, Release
from lurescope.toolkit.frames import empty_table, union_all
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table. If missing from a release, it reads as an empty DataFrame with ``schema``."""

    name: str
    schema: str

    def is_in(self, release: Release) -> bool:
        """Return whether the table exists in the release, even if it is empty."""
        return self.name in release.parts

    def read(self, release: Release) -> DataFrame:
        """Read all current rows."""
        return self._merged(self._stacked(release, release.parts.get(self.name, [])))

    def add(
        self, draft: Draft, changes: DataFrame, sort_by: Sequence[str] = ()
    ) -> None:
        """Write changes as a new part, compacting if needed. Sorting enables data skipping on the ``sort_by`` columns."""
        parts = draft.parts.get(self.name, [])
        retained_parts = parts[: _find_compaction_start(parts)]
        if parts_to_compact := parts[len(retained_parts) :]:
            changes = self._merged(
                self._stacked(draft, parts_to_compact, changes)
            ).hint("rebalance", *sort_by[:1])
        part_df = changes if retained_parts else self._as_base(changes)
        draft.put(
            self.name,
            part_df.sortWithinPartitions(*sort_by) if sort_by else part_df,
            retained_parts,
        )

    def _stacked(
        self, release: Release, parts: Sequence[Part], *change_dfs: DataFrame
    ) -> DataFrame:
        stored_df = (
            release.scan(self.name, parts)
            if parts
            else empty_table(release.spark, self.schema)
        )
        return union_all([stored_df, *change_dfs])

    def _merged(self, union_df: DataFrame) -> DataFrame:
        return union_df

    def _as_base(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class CounterTable(AppendOnlyTable):
    """A table of counts ``n`` grouped by all other columns. Changes are additive deltas and may be negative."""

    def find(self, release: Release, keys: DataFrame) -> DataFrame:
        """Return the current counts for ``keys``, a materialized single-column DataFrame."""
        [join_key] = keys.columns
        union_df = self._stacked(release, release.parts.get(self.name, []))
        return self._merged(bitmap_prefilter(union_df, keys, join_key)).join(
            keys, join_key, "left_semi"
        )

    def _merged(self, union_df: DataFrame) -> DataFrame:
        return summarize(union_df, union_df.drop("n").columns, n="sum(n)").filter(
            "n != 0"
        )


@dataclass(frozen=True)
class KeyedTable(AppendOnlyTable):
    """A table with one row per ``key``. A change is an upsert, or a tombstone if ``_removed`` is true."""

    key: str

    def read(self, release: Release) -> DataFrame:
        """Read all current rows. Merging multiple parts requires a shuffle, so use ``find`` to look up a few keys."""
        if len(release.parts.get(self.name, [])) == 1:
            return release.scan(self.name)
        return self._as_base(super().read(release))

    def find(self, release: Release, keys: DataFrame) -> DataFrame:
        """Return the current rows for the materialized ``keys``. Most other rows are filtered out before the shuffle."""
        return self.search(release, keys).join(keys, self.key, "left_semi")

    def search(self, release: Release, *lookups: DataFrame) -> DataFrame:
        """Return the current rows matching any of the materialized single-column ``lookups``.

        The result may include false positives. The lookup columns must be immutable for a given key.
        """
        union_df = self._stacked(release, release.parts.get(self.name, []))
        return self._as_base(
            self._merged(
                union_all(bitmap_prefilter(union_df, df, *df.columns) for df in lookups)
            )
        )

    def versions(self, left: Release, right: Release) -> tuple[DataFrame, DataFrame]:
        """Return each release's rows for the keys that may differ, i.e. the keys in parts they do not share."""
        left_parts, right_parts = (
            release.parts.get(self.name, []) for release in (left, right)
        )
        num_shared = sum(takewhile(bool, map(eq, left_parts, right_parts)))
        if not num_shared:
            return self.read(left), self.read(right)
        unshared_dfs = [
            left.scan(self.name, left_parts[num_shared:]),
            right.scan(self.name, right_parts[num_shared:]),
        ]
        keys = stage(union_all(unshared_dfs).select(self.key).distinct())
        return self.find(left, keys), self.find(right, keys)

    def upsert(self, draft: Draft, updates: DataFrame, removed: DataFrame) -> None:
        """Upsert ``updates`` and delete the keys in ``removed``. The two must have disjoint keys."""
        self.add(
            draft,
            union_all([updates, removed.selectExpr(self.key, "true AS _removed")]),
        )

    def _stacked(
        self, release: Release, parts: Sequence[Part], *change_dfs: DataFrame
    ) -> DataFrame:
        layers = [release.scan(self.name, [part], "_removed boolean") for part in parts]
        layers = layers or [
            empty_table(release.spark, f"{self.schema}, _removed boolean")
        ]
        return union_all(
            layer.withColumn("_layer", F.lit(i))
            for i, layer in enumerate([*layers, *change_dfs])
        )

    def _merged(self, union_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_layer"))
        )
        return (
            union_df.withColumn("_layer", recency_rank)
            .filter("_layer = 1")
            .drop("_layer")
        )

    def _as_base(self, df: DataFrame) -> DataFrame:
        return (
            df.filter("_removed IS NULL").drop("_removed")
            if "_removed" in df.columns
            else df
        )


def _find_compaction_start(parts: Sequence[Part]) -> int:
    """Return the index of the oldest part no larger than all later parts combined, or ``len(parts)`` if none."""
    sizes = [part.size for part in parts]
    return next(
        (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
        len(sizes),
    )
