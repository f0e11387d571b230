"""Incrementally update exact author and narrative profiles without rereading earlier posts.

Post counts and time spans merge directly. Distinct counts and medians do not, so each keeps mergeable state:

- A distinct count is the size of a set of *members*. It increases by the number of previously unseen members.
- An author's median gap and burst count are derived from a histogram of the *gaps* between consecutive posts.
  A late-arriving post splits a gap in two, so it decrements one count and increments two.

New posts are shuffled once, into one row per key. Members and instants outnumber posts several times over,
so they are exploded from the grouped rows; only those of hot keys are shuffled individually. A *new* key,
seen for the first time, has no state to merge with, so its profile is computed from its row alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns, quoted, summarize
from lurescope.functions.times import DAY, SECOND
from lurescope.operators import authors, clusters
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.ordering import with_running_aggregates
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter, bitmap_prefilter_complement
from lurescope.toolkit.skew import split_hot_keys

AUTHOR_PROFILE_SCHEMA = (
    "author_hash string, post_count bigint, platforms bigint, themes bigint, languages bigint, "
    "text_signatures bigint, keyword_signatures bigint, median_gap_seconds double, burst_pairs bigint"
)
NARRATIVE_PROFILE_SCHEMA = (
    "narrative_signature string, cluster_size bigint, authors bigint, platforms bigint, languages bigint, "
    "themes bigint, first_seen timestamp, last_seen timestamp, signature_term_count int, first_post_id bigint, "
    "window_hours double"
)

_MEMBER_HASH_BYTES = 16
# Values in these columns are longer than their member hashes, so they are hashed before the shuffle.
_LONG_COLUMNS = ("text_signature", "keyword_signature", "known_author")
_LAG_COLUMNS = {"previous": "instant", "previous_known": "known"}
_GAPS_EXPR = "sort_array(transform(slice(instants, 2, size(instants)), (instant, at) -> instant - instants[at]))"


@dataclass(frozen=True)
class IncrementalBatch:
    """A batch of new posts grouped by ``key``.

    Each non-hot key has one staged row in ``groups``, with its size metrics and a set of distinct values for
    each entry in ``varieties``. Posts of the ``hot_keys`` stay ungrouped, and their ``members`` are staged.
    """

    key: str
    varieties: Mapping[str, str]
    groups: DataFrame
    hot_keys: DataFrame
    hot_posts: DataFrame
    hot_members: DataFrame

    def keys(self) -> DataFrame:
        """Return the distinct keys in the batch."""
        return self.groups.select(self.key).union(self.hot_keys)

    def split(
        self, existing_keys: DataFrame
    ) -> tuple[IncrementalBatch, IncrementalBatch]:
        """Split the batch into groups that are definitely absent from the stored ``existing_keys``, and the rest."""
        empty_hot_dfs = (
            df.limit(0) for df in (self.hot_keys, self.hot_posts, self.hot_members)
        )
        new_key_batch = IncrementalBatch(
            self.key,
            self.varieties,
            bitmap_prefilter_complement(self.groups, existing_keys, self.key),
            *empty_hot_dfs,
        )
        return new_key_batch, replace(
            self, groups=bitmap_prefilter(self.groups, existing_keys, self.key)
        )

    def sizes(self) -> DataFrame:
        """Return partial size metrics that aggregate to each key's totals."""
        columns = self.groups.drop("instants", *self.varieties).columns
        return self.groups.select(*columns).union(self.hot_posts.select(*columns))

    def members(self) -> DataFrame:
        """Return the batch's ``members`` without a shuffle. A key's rows are contiguous, so the key is stored once."""
        stack_args = ", ".join(
            f"'{metric}', CAST({metric} AS array<binary>)" for metric in self.varieties
        )
        stacked = self.groups.selectExpr(
            self.key, f"stack({len(self.varieties)}, {stack_args}) AS (variety, seen)"
        )
        values = stacked.selectExpr(self.key, "variety", "explode(seen) AS value")
        prehashed_metrics = ", ".join(
            quoted(metric)
            for metric, column in self.varieties.items()
            if column in _LONG_COLUMNS
        )
        member_expr = f"if(variety IN ({prehashed_metrics}), value, {_member_hash_expr(self.key, 'variety', 'string(value)')})"
        return values.selectExpr(
            self.key, "variety", f"{member_expr} AS member"
        ).unionByName(self.hot_members)

    def counted_groups(self) -> DataFrame:
        """Return the groups with each set replaced by its size."""
        return derive_columns(
            self.groups,
            {metric: f"bigint(size({metric}))" for metric in self.varieties},
        )


def group_by_author(posts: DataFrame) -> IncrementalBatch:
    """Group stored posts by author. Each group's ``instants`` are its non-null timestamps, ascending, in microseconds."""
    size_rows = derive_columns(
        authors.filter_authored_posts(posts), {"post_count": "1L"}
    )
    instants_expr = "sort_array(collect_list(unix_micros(date_ts)))"
    return _group_by_key(
        size_rows,
        "author_hash",
        authors.DISTINCT_COUNT_COLUMNS,
        post_count="count(*)",
        instants=instants_expr,
    )


def group_by_narrative(posts: DataFrame) -> IncrementalBatch:
    """Group stored posts by narrative, excluding weak signatures."""
    size_rows = clusters.to_size_rows(posts).withColumn(
        "known_author", clusters.known_author()
    )
    return _group_by_key(
        size_rows,
        "narrative_signature",
        clusters.VARIETIES,
        cluster_size="count(*)",
        first_seen="min(date_ts)",
        last_seen="max(date_ts)",
        signature_term_count="max(signature_term_count)",
        first_post_id="min(post_id)",
    )


def members(
    posts: DataFrame,
    key: str,
    distinct_count_columns: Mapping[str, str],
    *extra_columns: str,
) -> DataFrame:
    """Return a ``key``, ``variety``, ``member`` row for each distinct non-null value of each counted column.

    ``member`` is the SHA-256 of the key, metric name and value, truncated to 128 bits, so a single narrow
    column can hold the sets of all keys.
    """
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in distinct_count_columns.items()
    )
    values = posts.selectExpr(
        key,
        *extra_columns,
        f"stack({len(distinct_count_columns)}, {stack_args}) AS (variety, value)",
    )
    hash_expr = _member_hash_expr(key, "variety", "value")
    return (
        values.filter("value IS NOT NULL")
        .selectExpr(key, *extra_columns, "variety", f"{hash_expr} AS member")
        .distinct()
    )


def count_posts_by_instant(batch: IncrementalBatch) -> DataFrame:
    """Count ``posts`` per author and ``instant`` (in microseconds), and add the epoch ``day``."""
    non_hot_counts = _run_length_encode(batch.groups, "instants").toDF(
        "author_hash", "instant", "posts"
    )
    hot_counts = summarize(
        _hot_key_instants(batch), ["author_hash", "instant"], posts="count(*)"
    )
    return derive_columns(
        non_hot_counts.union(hot_counts), {"day": _epoch_day_expr("instant")}
    )


def daily_boundary_instants(batch: IncrementalBatch) -> DataFrame:
    """Return each author's first and last instant per day. Only these can be adjacent to a post on another day."""
    is_boundary = f"coalesce({_epoch_day_expr('get(instants, at - 1)')} != {_epoch_day_expr('get(instants, at + 1)')}, true)"
    non_hot_boundaries = batch.groups.selectExpr(
        "author_hash", f"filter(instants, (instant, at) -> {is_boundary}) AS ends"
    )
    hot_instants = derive_columns(
        _hot_key_instants(batch), {"day": _epoch_day_expr("instant")}
    )
    hot_boundaries = summarize(
        hot_instants, ["author_hash", "day"], ends="array(min(instant), max(instant))"
    ).drop("day")
    return non_hot_boundaries.union(hot_boundaries).selectExpr(
        "author_hash", "explode(array_distinct(ends)) AS instant"
    )


def gap_count_deltas(new_instants: DataFrame, known_instants: DataFrame) -> DataFrame:
    """Compute the count delta ``n`` per author and ``gap`` from adding the output of ``count_posts_by_instant``.

    ``known_instants`` must include the predecessor and successor of each new instant. Others are optional:
    a gap that no new post splits is subtracted and added back, so it cancels out even if it is spurious.
    """
    instants = union_all(
        [
            new_instants,
            known_instants.selectExpr("author_hash", "instant", "instant AS known"),
        ]
    )
    split = split_hot_keys(instants, "author_hash")
    preceding_window = (
        Window.partitionBy("author_hash")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_exprs = {
        name: F.max(column).over(preceding_window)
        for name, column in _LAG_COLUMNS.items()
    }
    timelines = [
        _aggregate_instants(split.ordinary.repartition("author_hash")).withColumns(
            lag_exprs
        )
    ]
    if split.any_hot:
        timelines.append(
            with_running_aggregates(
                _aggregate_instants(split.hot),
                ["author_hash"],
                ["instant"],
                sums={},
                earlier_max=_LAG_COLUMNS,
            )
        )
    return union_all(map(_aggregate_gap_deltas, timelines))


def initial_instants(new_key_batch: IncrementalBatch) -> DataFrame:
    """Return each new author's distinct ``instant`` values with their epoch ``day``."""
    instants = new_key_batch.groups.selectExpr(
        "author_hash", "explode(array_distinct(instants)) AS instant"
    )
    return derive_columns(instants, {"day": _epoch_day_expr("instant")})


def initial_gap_counts(new_key_batch: IncrementalBatch) -> DataFrame:
    """Compute ``gap_count_deltas`` for new authors without a shuffle."""
    multi_post_authors = derive_columns(
        new_key_batch.groups.filter("post_count > 1"), {"gaps": _GAPS_EXPR}
    )
    return _run_length_encode(multi_post_authors, "gaps").toDF(
        "author_hash", "gap", "n"
    )


def initial_author_profiles(new_key_batch: IncrementalBatch) -> DataFrame:
    """Build ``author_profiles`` for new authors without a shuffle."""
    lower_median, upper_median = (
        f"get(gaps, int((size(gaps) - {offset}) div 2)) / {SECOND}" for offset in (1, 0)
    )
    gap_stats = {
        "median_gap_seconds": f"({lower_median} + {upper_median}) / 2",
        "burst_pairs": f"bigint(size(filter(gaps, gap -> gap <= {authors.BURST_SECONDS * SECOND})))",
    }
    return derive_columns(
        new_key_batch.counted_groups(), {"gaps": _GAPS_EXPR}, gap_stats
    ).drop("instants", "gaps")


def initial_narrative_profiles(new_key_batch: IncrementalBatch) -> DataFrame:
    """Build ``narrative_profiles`` for new narratives without a shuffle."""
    return clusters.with_window_hours(new_key_batch.counted_groups())


def update_author_profiles(
    existing_profiles: DataFrame,
    sizes: DataFrame,
    new_members: DataFrame,
    gap_counts: DataFrame,
) -> DataFrame:
    """Update ``author_profiles`` for authors with new posts. ``gap_counts`` holds their full counts, deltas included."""
    count_columns = ("post_count", *authors.DISTINCT_COUNT_COLUMNS)
    deltas = [
        sizes.select("author_hash", "post_count"),
        _members_to_counts(new_members, authors.DISTINCT_COUNT_COLUMNS),
    ]
    combined = union_all(
        [existing_profiles.select("author_hash", *count_columns), *deltas]
    )
    totals = summarize(
        combined, ["author_hash"], **{name: f"sum({name})" for name in count_columns}
    )
    return totals.join(_gap_statistics(gap_counts), "author_hash", "left").fillna(
        {"burst_pairs": 0}
    )


def update_narrative_profiles(
    existing_profiles: DataFrame, sizes: DataFrame, new_members: DataFrame
) -> DataFrame:
    """Update ``narrative_profiles`` for narratives with new posts."""
    combined = union_all(
        [existing_profiles, sizes, _members_to_counts(new_members, clusters.VARIETIES)]
    )
    return clusters.merge_narrative_sizes(
        combined, **{name: f"sum({name})" for name in clusters.VARIETIES}
    )


def size_count_deltas(
    old_profiles: DataFrame, new_profiles: DataFrame, size_column: str
) -> DataFrame:
    """Compute the delta ``n`` in the number of profiles of each ``size``."""
    deltas = old_profiles.selectExpr(f"{size_column} AS size", "-1 AS n").union(
        new_profiles.selectExpr(size_column, "1")
    )
    return summarize(deltas, ["size"], n="sum(n)")


def _group_by_key(
    posts: DataFrame,
    key: str,
    distinct_count_columns: Mapping[str, str],
    **aggregations: str,
) -> IncrementalBatch:
    split = split_hot_keys(posts, key)
    value_exprs = {
        metric: (
            f"nvl2({column}, {_member_hash_expr(key, quoted(metric), column)}, NULL)"
            if column in _LONG_COLUMNS
            else column
        )
        for metric, column in distinct_count_columns.items()
    }
    set_exprs = {metric: f"collect_set({metric})" for metric in distinct_count_columns}
    # Repartition first: partial sets built before the shuffle would be larger than the raw rows.
    groups = stage(
        summarize(
            derive_columns(split.ordinary, value_exprs).repartition(key),
            [key],
            **aggregations,
            **set_exprs,
        )
    )
    hot_members = members(split.hot, key, distinct_count_columns)
    staged_members = stage(hot_members) if split.any_hot else hot_members.limit(0)
    return IncrementalBatch(
        key, distinct_count_columns, groups, split.hot_keys, split.hot, staged_members
    )


def _member_hash_expr(key: str, metric: str, value: str) -> str:
    return f"left(unhex(sha2(concat_ws(' ', {metric}, octet_length({key}), {key}, {value}), 256)), {_MEMBER_HASH_BYTES})"


def _epoch_day_expr(instant: str) -> str:
    return f"(({instant} - pmod({instant}, {DAY})) div {DAY})"


def _run_length_encode(groups: DataFrame, array_column: str) -> DataFrame:
    """Return an (author, value, count) row for each distinct value of a sorted array."""
    run_ends_expr = f"transform({array_column}, (value, at) -> if(value <=> get({array_column}, at + 1), NULL, at + 1))"
    run_expr = f"struct({array_column}[stop - 1], bigint(stop - zeroifnull(get(ends, at - 1))))"
    with_run_ends = derive_columns(groups, {"ends": f"array_compact({run_ends_expr})"})
    return with_run_ends.selectExpr(
        "author_hash", f"inline(transform(ends, (stop, at) -> {run_expr}))"
    )


def _hot_key_instants(batch: IncrementalBatch) -> DataFrame:
    return batch.hot_posts.filter("date_ts IS NOT NULL").selectExpr(
        "author_hash", "unix_micros(date_ts) AS instant"
    )


def _aggregate_instants(instants: DataFrame) -> DataFrame:
    return summarize(
        instants,
        ["author_hash", "instant"],
        posts="zeroifnull(sum(posts))",
        known="max(known)",
    )


def _aggregate_gap_deltas(timeline: DataFrame) -> DataFrame:
    added_gap = "instant - previous, 1L"
    removed_gap = "known - previous_known, -1L"
    zero_gaps = "0L, posts - nvl2(known, 0, 1)"
    deltas = timeline.selectExpr(
        "author_hash", f"stack(3, {added_gap}, {removed_gap}, {zero_gaps}) AS (gap, n)"
    )
    return summarize(
        deltas.filter("gap IS NOT NULL AND n != 0"), ["author_hash", "gap"], n="sum(n)"
    ).filter("n != 0")


def _members_to_counts(
    new_members: DataFrame, distinct_count_columns: Mapping[str, str]
) -> DataFrame:
    return derive_columns(
        new_members,
        {name: f"bigint(variety = '{name}')" for name in distinct_count_columns},
    )


def _gap_statistics(gap_counts: DataFrame) -> DataFrame:
    """Compute each author's median gap and burst count from the gap histogram.

    Window partitions are bounded: distinct gaps sum to at most the length of the history, so an author has
    fewer than eight million in a year.
    """
    author_window = Window.partitionBy("author_hash")
    cumulative_counts = gap_counts.withColumns(
        {
            "up_to": F.sum("n").over(author_window.orderBy("gap")),
            "total": F.sum("n").over(author_window),
        }
    )
    lower_median, upper_median = (
        f"min(gap) FILTER (WHERE 2 * up_to {op} total) / {SECOND}" for op in (">=", ">")
    )
    return summarize(
        cumulative_counts,
        ["author_hash"],
        median_gap_seconds=f"({lower_median} + {upper_median}) / 2",
        burst_pairs=f"sum(n) FILTER (WHERE gap <= {authors.BURST_SECONDS * SECOND})",
    )
