"""Row-level queries over posts. All except the dataset profile return one row per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators import features, prepare
from lurescope.operators.content import assess_content
from lurescope.queries import inputs
from lurescope.reports.profile import dataset_profile
from lurescope.rulebook import LURE_KINDS
from lurescope.sources.rules import read_lexicon, read_rules
from lurescope.toolkit.parallel import repartition_small_input


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the posts before a run: row count, source schema and date range."""
    return dataset_profile(spark.read.parquet(inputs.table_path(data_dir, "posts")))


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare posts for scoring: fill in defaults and derive the platform, UTC timestamp and narrative signature."""
    cleaned_columns = [
        "original_text",
        "english_keywords",
        "author_hash",
        "language",
        "primary_theme",
    ]
    prepared_df = prepare.prepare_posts(
        _load_posts(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return prepared_df.select(
        "post_id", *cleaned_columns, "platform_domain", "date_ts", "narrative_signature"
    )


def normalize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, ASCII-folded and normalized (words only) forms of each text."""
    return _load_normalized_posts(spark, data_dir).select(
        "post_id", "trimmed_text", "folded_text", "normalized_text"
    )


def narrative_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signatures used to group posts into narratives, flagging those that are too generic."""
    prepared_df = prepare.prepare_posts(
        _load_posts(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return prepared_df.select(
        "post_id",
        "keyword_signature",
        "text_signature",
        "narrative_signature",
        "signature_term_count",
        "is_weak",
    )


def token_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts, repetition metrics and call-to-action counts."""
    features_df = features.with_token_statistics(
        _load_normalized_posts(spark, data_dir), read_lexicon(spark, data_dir)
    )
    return features_df.select(
        "post_id",
        "word_count",
        "unique_word_count",
        "repetition_ratio",
        "max_token_share",
        "call_to_action_count",
    )


def text_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, uppercase, punctuation, repeated-character and sentiment magnitude features."""
    length_columns = ["char_len", "stripped_char_len", "empty_text", "short_text"]
    char_columns = [
        "punctuation_count",
        "punctuation_density",
        "uppercase_ratio",
        "digit_ratio",
        "repeated_char_run",
    ]
    features_df = features.with_text_shape(_load_normalized_posts(spark, data_dir))
    return features_df.select(
        "post_id", *length_columns, *char_columns, "sentiment_abs"
    )


def link_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, hashtags and mentions, and flag posts that contain nothing else."""
    features_df = features.with_link_signals(_load_normalized_posts(spark, data_dir))
    return features_df.select(
        "post_id",
        "url_count",
        "hashtag_count",
        "mention_count",
        "link_signal_density",
        "url_only_or_link_only",
    )


def lure_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching patterns for each kind of lure."""
    counts_df = features.with_lure_counts(
        _load_normalized_posts(spark, data_dir), read_rules(spark, data_dir)
    )
    return counts_df.select(
        "post_id",
        *(f"{kind}_count" for kind in LURE_KINDS),
        "scam_signal_count",
        "scam_signal_groups",
    )


def lure_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the combinations of lures and calls to action that enforce a minimum content risk."""
    return _score_post_content(spark, data_dir).selectExpr(
        "post_id", "cta_signal AS cta", "high_lure", "political_high", "review_lure"
    )


def content_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base risk from the weighted text signals and the content risk after applying rule floors."""
    return _score_post_content(spark, data_dir).select(
        "post_id", "base_risk", "content_risk"
    )


def content_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all content reason codes for each post, along with their count."""
    return _score_post_content(spark, data_dir).selectExpr(
        "post_id",
        "content_reasons",
        "size(split(content_reasons, ';')) AS reason_count",
    )


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(inputs.table(spark, data_dir, "posts"), "post_id")


def _load_normalized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.with_text_forms(
        prepare.clean_attributes(_load_posts(spark, data_dir))
    )


def _score_post_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return assess_content(_load_posts(spark, data_dir), read_rules(spark, data_dir))
