"""Detect coordinated bursts in any 72-hour window, which the full-history rule misses in long-lived narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.times import HOUR, shift_timestamp
from lurescope.operators.clusters import (
    MIN_AUTHORS,
    MIN_POSTS,
    MIN_TERMS,
    WINDOW_HOURS,
    known_author,
)
from lurescope.toolkit.lookup import inner_lookup
from lurescope.toolkit.ordering import with_running_aggregates
from lurescope.toolkit.scratch import stage

WINDOW_DURATION = WINDOW_HOURS * HOUR


def filter_dated_narrative_posts(posts: DataFrame) -> DataFrame:
    """Return the posts eligible for time-windowed clustering."""
    return posts.filter(
        f"date_ts IS NOT NULL AND NOT is_weak AND signature_term_count >= {MIN_TERMS}"
    )


def find_narrative_bursts(posts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each narrative's peak 72-hour window if it meets the post and author thresholds.

    ``newly_found`` flags narratives that are not in the full-history ``clusters``.
    """
    eligible_posts = filter_dated_narrative_posts(posts)
    peaks = stage(
        _find_peak_windows(eligible_posts).filter(f"posts >= {MIN_POSTS}").drop("posts")
    )
    return (
        inner_lookup(eligible_posts, ["post_id"], narrative_signature=peaks)
        .filter(
            F.col("date_ts").between(
                F.col("window_start"), shift_timestamp("window_start", WINDOW_DURATION)
            )
        )
        .groupBy("narrative_signature", "window_start")
        .agg(
            F.max("date_ts").alias("last_seen"),
            F.count("*").alias("posts"),
            F.count_distinct(known_author()).alias("authors"),
            F.count_distinct("platform_domain").alias("platforms"),
        )
        .filter(f"authors >= {MIN_AUTHORS}")
        .join(
            clusters.select("narrative_signature", F.lit(False).alias("newly_found")),
            "narrative_signature",
            "left",
        )
        .fillna({"newly_found": True})
    )


def _find_peak_windows(posts: DataFrame) -> DataFrame:
    """Find each narrative's earliest peak window using a sweep line over window start times.

    A post enters the window when the start is 72 hours before it and leaves just after the start reaches
    it, so one running sum counts all windows. A sliding window frame would recompute each count.
    """
    frequent_narratives = (
        posts.groupBy("narrative_signature")
        .count()
        .filter(f"count >= {MIN_POSTS}")
        .drop("count")
    )
    timestamp_counts = (
        inner_lookup(posts, ["post_id"], narrative_signature=stage(frequent_narratives))
        .groupBy("narrative_signature", "date_ts")
        .count()
        .withColumn("entry", shift_timestamp("date_ts", -WINDOW_DURATION))
    )
    events = timestamp_counts.selectExpr(
        "narrative_signature",
        "stack(2, entry, false, count, date_ts, true, -count) AS (window_start, leaves, change)",
    )
    running_counts = with_running_aggregates(
        events,
        ["narrative_signature"],
        ["window_start", "leaves"],
        sums={"inside": F.col("change")},
    )
    return (
        running_counts.filter("leaves")
        .groupBy("narrative_signature")
        .agg(
            F.expr(
                "min(struct(change - inside AS negated_posts, window_start)) AS peak"
            )
        )
        .selectExpr(
            "narrative_signature", "peak.window_start", "-peak.negated_posts AS posts"
        )
    )
