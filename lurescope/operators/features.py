"""Per-post text feature extraction. Each operator expects the columns added by ``with_text_forms``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.characters import WORD_CHARS
from lurescope.functions.counts import character_counts, token_counts
from lurescope.functions.formula import number_or_default, safe_divide
from lurescope.functions.links import link_count, tag_count
from lurescope.functions.lures import find_matching_patterns
from lurescope.operators.prepare import (
    clean_attributes,
    signature_steps,
    with_text_forms,
)
from lurescope.rulebook import LURE_KINDS, Lexicon, LurePattern, RuleBook
from lurescope.toolkit.frames import ProjectionSteps, merge_steps, with_steps


def with_lure_counts(posts: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the matching pattern ids (``lure_hits``) and the match count for each lure kind."""
    return with_steps(posts, _lure_steps, rules.patterns)


def with_token_statistics(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add word counts, repetition ratios and the call-to-action word count."""
    return with_steps(posts, _token_steps, lexicon.call_to_action)


def with_text_shape(posts: DataFrame) -> DataFrame:
    """Add length, uppercase, punctuation, repeated-character and sentiment magnitude features."""
    return with_steps(posts, _shape_steps)


def with_link_signals(posts: DataFrame) -> DataFrame:
    """Add link, hashtag and mention counts, and their density."""
    return with_steps(posts, _link_steps)


def extract_post_features(posts: DataFrame, rules: RuleBook) -> DataFrame:
    """Prepare raw posts and add all features required for content scoring."""
    return with_steps(with_text_forms(clean_attributes(posts)), _all_steps, rules)


def _all_steps(rules: RuleBook) -> ProjectionSteps:
    # Normalize the keywords first so that all Arrow UDFs run in one step and share one round trip to Python.
    normalize_step, *remaining_steps = signature_steps(rules.lexicon)
    token_steps = _token_steps(rules.lexicon.call_to_action)
    return [
        normalize_step,
        *merge_steps(
            remaining_steps, _lure_steps(rules.patterns), token_steps, _shape_steps()
        ),
        *_link_steps(),
    ]


def _lure_steps(patterns: tuple[LurePattern, ...]) -> ProjectionSteps:
    count_columns = {}
    for kind in LURE_KINDS:
        pattern_ids = ", ".join(
            f"{pattern.pattern_id}L"
            for pattern in patterns
            if pattern.group_name == kind
        )
        count_expr = f"if(size(lure_hits) = 0, 0, size(filter(lure_hits, hit -> hit IN ({pattern_ids}))))"
        count_columns[f"{kind}_count"] = F.expr(count_expr if pattern_ids else "0")
    return [
        {"lure_hits": find_matching_patterns("folded_text", patterns)},
        count_columns,
        {
            "scam_signal_count": F.size("lure_hits"),
            "scam_signal_groups": F.expr(
                " + ".join(f"least({name}, 1)" for name in count_columns)
            ),
        },
    ]


def _token_steps(calls_to_action: tuple[str, ...]) -> ProjectionSteps:
    return [
        {"token_counts": token_counts("folded_text", calls_to_action)},
        {
            # Same value as in with_text_forms, but this avoids materializing the token array in Spark.
            "word_count": F.col("token_counts.tokens"),
            "unique_word_count": F.col("token_counts.different"),
            "call_to_action_count": F.col("token_counts.calls"),
        },
        {
            "repetition_ratio": F.expr(
                safe_divide("word_count - unique_word_count", "word_count")
            ),
            "max_token_share": F.expr(
                safe_divide("token_counts.commonest", "word_count")
            ),
        },
    ]


def _shape_steps() -> ProjectionSteps:
    return [
        {"character_counts": character_counts("original_text")},
        {
            "char_len": F.length("original_text"),
            "stripped_char_len": F.length("trimmed_text"),
            "punctuation_count": F.col("character_counts.marks"),
            "capital_count": F.col("character_counts.capitals"),
            "small_letter_count": F.col("character_counts.small_letters"),
            "digit_count": F.col("character_counts.digits"),
        },
        {
            "empty_text": F.expr("stripped_char_len = 0"),
            "short_text": F.expr("stripped_char_len BETWEEN 1 AND 3"),
            "punctuation_density": F.expr(safe_divide("punctuation_count", "char_len")),
            "uppercase_ratio": F.expr(
                safe_divide("capital_count", "capital_count + small_letter_count")
            ),
            "digit_ratio": F.expr(safe_divide("digit_count", "char_len")),
            "repeated_char_run": F.col("character_counts.has_run"),
            "sentiment_abs": F.expr(
                f"least(1D, abs({number_or_default('sentiment', 0)}))"
            ),
        },
    ]


def _link_steps() -> ProjectionSteps:
    has_words = F.col("untagged_text").rlike(f"[{WORD_CHARS}]")
    return [
        {
            "url_count": link_count("original_text"),
            "hashtag_count": tag_count("original_text", "#"),
            "mention_count": tag_count("original_text", "@"),
        },
        {
            "link_signal_density": F.expr(
                safe_divide(
                    "2 * url_count + hashtag_count + mention_count", "word_count"
                )
            ),
            "url_only_or_link_only": F.expr(
                "url_count + hashtag_count + mention_count > 0"
            )
            & ~has_words,
        },
    ]
