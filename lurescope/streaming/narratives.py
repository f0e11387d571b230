"""Streaming detection of narratives posted by multiple authors within 72 hours.

Windows slide by one six-hour *slot*. Distinct authors are counted by attributing each author to the
first slot of the window in which they posted. A slot's *reach* is the number of windows in which it
is the author's first: the distance in slots from their previous one, capped at twelve. Counts by
narrative, slot and reach are additive, so a window is recomputed from a few partial aggregates
(``tallies``) regardless of its author count. A late post shortens the reach of the author's next slot,
which retracts one count and adds another.

Each micro-batch looks up state only for its own members and narratives, and appends only its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns, summarize
from lurescope.functions.times import HOUR, utc_day
from lurescope.operators import clusters, increments
from lurescope.operators.clusters import MIN_AUTHORS, MIN_POSTS, WINDOW_HOURS
from lurescope.operators.context import build_post_facts
from lurescope.operators.flare_ups import filter_dated_narrative_posts
from lurescope.rulebook import Lexicon
from lurescope.sources.tables import POSTS_SCHEMA
from lurescope.streaming.base import StreamJob
from lurescope.streaming.state import READER_GRACE, Journal
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.parallel import run_concurrently, side_jobs
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

SLIDE_HOURS = 6

_SLOT_DURATION = SLIDE_HOURS * HOUR
_WINDOW_SLOTS = WINDOW_HOURS // SLIDE_HOURS
_NUM_BUCKETS = 2**16
_DISTINCT_COUNTS = {
    name: clusters.VARIETIES[name] for name in clusters.SCORED_DISTINCT_COUNTS
}
_NARRATIVE_COLUMNS = (
    "author_hash",
    "date_ts",
    "platform_domain",
    "narrative_signature",
    "signature_term_count",
    "is_weak",
)
_METRIC_FIELDS = "posts bigint, authors bigint, platforms bigint, first_seen timestamp, last_seen timestamp"
_TIME_RANGE_AGGS = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}
_SUM_AGGS = {
    name: f"zeroifnull(sum({name}))" for name in ("posts", *_DISTINCT_COUNTS)
} | _TIME_RANGE_AGGS
# A window's counts never decrease, so the maximum is the latest value.
_MAX_AGGS = {
    name: f"max({name})" for name in ("posts", *_DISTINCT_COUNTS)
} | _TIME_RANGE_AGGS


class NarrativeWindows(StreamJob):
    """Maintain the windows in which a narrative meets the post and author thresholds, with no limit on lateness."""

    FEED_SCHEMA = POSTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon) -> None:
        super().__init__(spark, folder)
        self.lexicon = lexicon
        key_field = "narrative_signature string"
        self._members = Journal(self, "members", "member binary, slot bigint")
        self._tallies = Journal(
            self,
            "tallies",
            f"{key_field}, slot bigint, reach bigint, {_METRIC_FIELDS}",
            merge=_SUM_AGGS,
        )
        self._windows = Journal(
            self,
            "windows",
            f"window_start timestamp, {key_field}, {_METRIC_FIELDS}",
            merge=_MAX_AGGS,
            grace=READER_GRACE,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        slot_expr = f"(unix_micros(date_ts) - pmod(unix_micros(date_ts), {_SLOT_DURATION})) div {_SLOT_DURATION}"
        narrative_posts = filter_dated_narrative_posts(
            build_post_facts(batch, self.lexicon, _NARRATIVE_COLUMNS)
        )
        posts = derive_columns(narrative_posts, {"slot": slot_expr}).withColumn(
            "known_author", clusters.known_author()
        )
        members = stage(
            increments.members(posts, "narrative_signature", _DISTINCT_COUNTS, "slot")
        )
        prior_members = self._nearby(self._members, members, "member", batch_id)
        with side_jobs(self.spark) as submit:
            new_members = members.join(prior_members, ["member", "slot"], "left_anti")
            submit(
                lambda: self._members.append(
                    _with_day_and_bucket(
                        new_members.select("member", "slot"), "member"
                    ),
                    batch_id,
                )
            )
            deltas = stage(_compute_count_deltas(posts, members, prior_members))
            prior_counts, _ = run_concurrently(
                self.spark,
                lambda: self._nearby(
                    self._tallies,
                    deltas.filter("posts > 0"),
                    "narrative_signature",
                    batch_id,
                ),
                lambda: self._tallies.append(
                    _with_day_and_bucket(deltas, "narrative_signature"), batch_id
                ),
            )
            windows = _with_day_and_bucket(
                _compute_updated_windows(deltas, prior_counts), "narrative_signature"
            )
            self._windows.append(stage(windows.drop("slot")), batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _nearby(
        self, journal: Journal, df: DataFrame, key: str, batch_id: int
    ) -> DataFrame:
        """Read prior micro-batch state for the keys in ``df``, from slots that can share a window with its rows."""
        slot_range_expr = f"sequence(slot - {_WINDOW_SLOTS}, slot + {_WINDOW_SLOTS}, {24 // SLIDE_HOURS})"
        lookup_buckets = _with_day_and_bucket(
            df.selectExpr(key, f"explode({slot_range_expr}) AS slot"), key
        )
        return stage(
            bitmap_prefilter(journal.earlier(batch_id, lookup_buckets), df, key)
        )


def _with_day_and_bucket(df: DataFrame, key: str) -> DataFrame:
    day = utc_day(F.timestamp_micros(F.col("slot") * _SLOT_DURATION))
    return df.withColumns(
        {"day": day, "shelf": F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS))}
    )


def _compute_count_deltas(
    posts: DataFrame, members: DataFrame, prior_members: DataFrame
) -> DataFrame:
    """Compute the ``tallies`` deltas for new posts. Per-member slot arrays stay small: a day has only four slots."""

    def build_deltas_expr(slots_column: str, sign: int) -> str:
        reach_expr = f"least(slot - get({slots_column}, place - 1), {_WINDOW_SLOTS})"
        return f"transform({slots_column}, (slot, place) -> named_struct('slot', slot, 'reach', {reach_expr}, 'n', {sign}))"

    member_slots = summarize(
        union_all([members, prior_members]),
        ["member"],
        narrative_signature="max(narrative_signature)",
        variety="max(variety)",
        before="sort_array(collect_set(slot) FILTER (WHERE variety IS NULL))",
        after="sort_array(collect_set(slot))",
    )
    member_deltas = member_slots.filter("size(after) > size(before)").selectExpr(
        "narrative_signature",
        "variety",
        f"inline({build_deltas_expr('after', 1)} || {build_deltas_expr('before', -1)})",
    )
    distinct_count_deltas = derive_columns(
        member_deltas,
        {name: f"if(variety = '{name}', n, 0)" for name in _DISTINCT_COUNTS},
    )
    post_deltas = derive_columns(
        posts,
        {
            "reach": f"{_WINDOW_SLOTS}L",
            "posts": "1",
            "first_seen": "date_ts",
            "last_seen": "date_ts",
        },
    )
    deltas = summarize(
        union_all([post_deltas, distinct_count_deltas]),
        ["narrative_signature", "slot", "reach"],
        **_SUM_AGGS,
    )
    return deltas.filter("posts != 0 OR authors != 0 OR platforms != 0")


def _compute_updated_windows(deltas: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Return the windows that contain a new post and meet the thresholds, keyed by narrative and starting ``slot``."""
    counts = union_all([derive_columns(deltas, {"is_new": "posts > 0"}), prior_counts])
    by_narrative = Window.partitionBy("narrative_signature")
    may_qualify = (F.sum("posts").over(by_narrative) >= MIN_POSTS) & (
        F.sum("authors").over(by_narrative) >= MIN_AUTHORS
    )
    candidates = counts.withColumn("may_qualify", may_qualify).filter("may_qualify")
    exploded_counts = derive_columns(
        candidates, {"slot": "explode(sequence(slot - reach + 1, slot))"}
    )
    windows = summarize(
        exploded_counts,
        ["narrative_signature", "slot"],
        **_SUM_AGGS,
        has_grown="any(is_new)",
    )
    qualifying = windows.filter(
        f"has_grown AND posts >= {MIN_POSTS} AND authors >= {MIN_AUTHORS}"
    ).drop("has_grown")
    return derive_columns(
        qualifying, {"window_start": f"timestamp_micros(slot * {_SLOT_DURATION})"}
    )
