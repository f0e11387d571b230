"""Find rule book candidates: phrases used by several authors in flagged posts that match no existing pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.arrays import let
from lurescope.functions.formula import summarize
from lurescope.operators.clusters import MIN_AUTHORS, MIN_POSTS, known_author
from lurescope.operators.verdict import IS_SUSPICIOUS
from lurescope.rulebook import Lexicon
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

# Columns that ``score_history`` must keep for ``find_unlisted_phrases``.
PHRASE_COLUMNS = ("scam_signal_count", "normalized_text")

_PHRASE_LENGTHS = (2, 3)


def find_unlisted_phrases(scored_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find phrases shared by enough flagged posts and authors, among posts that match no pattern.

    A post is flagged if it is suspicious or its narrative is coordinated. ``lift`` is the flagged rate
    of posts containing the phrase divided by the baseline flagged rate.

    Most phrases are rare, so a simple count over the flagged posts prunes them first. Distinct authors,
    distinct narratives and the far more numerous unflagged posts are counted only for the remaining phrases.
    """
    unmatched_posts = stage(
        scored_posts.filter("scam_signal_count = 0").select(
            "post_id",
            "normalized_text",
            known_author().alias("author"),
            F.expr("nullif(narrative_signature, '') AS narrative"),
            F.expr(f"{IS_SUSPICIOUS} OR cluster_size IS NOT NULL AS is_flagged"),
        )
    )
    occurrences = unmatched_posts.withColumn(
        "phrase", F.explode(extract_phrases("normalized_text", lexicon.stopword))
    )
    flagged_occurrences = occurrences.filter("is_flagged")
    frequent_phrases = stage(
        flagged_occurrences.groupBy("phrase").count().filter(f"count >= {MIN_POSTS}")
    )
    phrase_stats = summarize(
        bitmap_prefilter(flagged_occurrences, frequent_phrases, "phrase"),
        ["phrase"],
        flagged_posts="count(*)",
        authors="count(DISTINCT author)",
        narratives="count(DISTINCT narrative)",
        example_post_id="min(post_id)",
    )
    shared_phrases = stage(
        phrase_stats.filter(
            f"flagged_posts >= {MIN_POSTS} AND authors >= {MIN_AUTHORS}"
        )
    )
    unflagged_counts = summarize(
        bitmap_prefilter(
            occurrences.filter("NOT is_flagged"), shared_phrases, "phrase"
        ),
        ["phrase"],
        other_posts="count(*)",
    )
    baseline_rate = unmatched_posts.selectExpr("avg(int(is_flagged))").scalar()
    return (
        shared_phrases.join(unflagged_counts, "phrase", "left")
        .withColumn("posts", F.expr("flagged_posts + zeroifnull(other_posts)"))
        .withColumn("lift", F.expr("flagged_posts / posts") / baseline_rate)
        .select(
            "phrase",
            "posts",
            "flagged_posts",
            "authors",
            "narratives",
            "lift",
            "example_post_id",
        )
    )


def extract_phrases(normalized_text: Column | str, stopwords: Sequence[str]) -> Column:
    """Extract the distinct lowercase word bigrams and trigrams that neither start nor end with a stopword."""

    def build_ngrams(words: Column, length: int) -> Column:
        windows = F.transform(words, lambda _, index: F.slice(words, index + 1, length))
        ngrams = F.slice(windows, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
        filtered_ngrams = F.filter(
            ngrams,
            lambda ngram: ~ngram[0].isin(list(stopwords))
            & ~ngram[length - 1].isin(list(stopwords)),
        )
        return F.transform(filtered_ngrams, lambda ngram: F.array_join(ngram, " "))

    def build_all_ngrams(words: Column) -> Column:
        return F.array_distinct(
            F.concat(*(build_ngrams(words, length) for length in _PHRASE_LENGTHS))
        )

    return let(F.split(F.lower(normalized_text), " "), build_all_ngrams)
