"""Test row-level expressions against brute-force implementations, using dirty text and edge cases."""

from __future__ import annotations

import re
import sys
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lurescope.functions import formula, reasons
from lurescope.functions.links import platform_domain
from lurescope.functions.text import column_key, fold, truncate_preview, trim
from lurescope.functions.times import HOUR, floor_timestamp, parse_instant, utc_day
from lurescope.operators.features import extract_post_features
from lurescope.operators.text_model import with_feature_ids
from tests import brute_force
from tests.helpers import make_df, collect_by_key, make_posts_df, records


def evaluate_on_values(spark, func_or_expr, values, data_type="string"):
    """Evaluate a Column function or a SQL expression over ``value`` for each input value."""
    result_col = (
        F.expr(func_or_expr) if isinstance(func_or_expr, str) else func_or_expr("value")
    )
    rows = collect_by_key(
        make_df(spark, enumerate(values), f"id int, value {data_type}").select(
            "id", result_col.alias("result")
        ),
        "id",
    )
    return [rows[row_id]["result"] for row_id in range(len(rows))]


@pytest.fixture(scope="module")
def measured(spark, rules):
    texts = zip(
        brute_force.generate_dirty_texts(1500, seed=1),
        brute_force.generate_dirty_texts(1500, seed=2),
        strict=True,
    )
    posts_df = make_posts_df(
        spark,
        [
            {"original_text": text, "english_keywords": keywords}
            for text, keywords in texts
        ],
    )
    return records(
        with_feature_ids(
            extract_post_features(posts_df.repartition(4), rules), rules.lexicon
        )
    )


def test_fold_matches_brute_force_for_every_code_point(spark):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    ]
    assert evaluate_on_values(spark, fold, texts) == [
        brute_force.fold_to_ascii(text) for text in texts
    ]


def test_text_normalization(measured):
    for row in measured:
        assert row["trimmed_text"] == row["original_text"].strip()
        assert row["folded_text"] == brute_force.fold_to_ascii(row["trimmed_text"])
        assert row["normalized_text"] == " ".join(
            brute_force.words(row["original_text"])
        )


def test_signatures(measured, rules):
    for row in measured:
        text_signature = brute_force.signature(
            brute_force.words(row["original_text"]), rules.lexicon.stopword, 10
        )
        keyword_signature = brute_force.signature(
            brute_force.keyword_entries(row["english_keywords"]),
            rules.lexicon.stopword,
            8,
        )
        terms = list(filter(None, (keyword_signature or text_signature).split("|")))
        assert (row["text_signature"], row["keyword_signature"]) == (
            text_signature,
            keyword_signature,
        )
        assert row["narrative_signature"] == (
            f"kw:{keyword_signature}"
            if keyword_signature
            else text_signature and f"tx:{text_signature}"
        )
        assert row["signature_term_count"] == len(terms)
        assert row["is_weak"] == (
            {term.lower() for term in terms} <= set(rules.lexicon.weak)
        )


def test_token_statistics(measured, rules):
    for row in measured:
        tokens = brute_force.tokens(row["original_text"])
        assert (row["word_count"], row["unique_word_count"]) == (
            len(tokens),
            len(set(tokens)),
        )
        assert row["repetition_ratio"] == pytest.approx(
            1 - len(set(tokens)) / len(tokens) if tokens else 0
        )
        assert row["max_token_share"] == (
            max(map(tokens.count, tokens)) / len(tokens) if tokens else 0
        )
        assert row["call_to_action_count"] == sum(
            token.strip("#@$") in rules.lexicon.call_to_action for token in tokens
        )


def test_character_and_link_features(measured):
    for row in measured:
        text = row["original_text"]
        uppercase, letters, digits = (
            len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[A-Za-z]", "[0-9]")
        )
        assert (row["char_len"], row["stripped_char_len"]) == (
            len(text),
            len(text.strip()),
        )
        assert row["punctuation_count"] == text.count("!") + text.count("?")
        assert (row["uppercase_ratio"], row["digit_ratio"]) == (
            uppercase / max(letters, 1),
            digits / max(len(text), 1),
        )
        assert row["repeated_char_run"] == any(
            char * 5 in text for char in set(text) if char.isascii() and char.isalnum()
        )
        assert row["url_count"] == len(brute_force.LINK_PATTERN.findall(text))
        assert (row["hashtag_count"], row["mention_count"]) == (
            len(re.findall(r"#\w", text)),
            len(re.findall(r"@\w", text)),
        )


def test_ngram_ids(measured, rules):
    assert max(len(row["words"]) for row in measured) > 120
    for row in measured:
        expected = brute_force.feature_ids(row["original_text"], rules.lexicon.stopword)
        assert (row["feature_ids"], row["feature_count"]) == (
            sorted(expected),
            len(expected),
        )


def test_lure_hits_match_python_regex_search(spark, rules):
    phrases = [
        phrase
        for pattern in rules.patterns
        for phrase in re.findall(r"(?<=[(|])[\w ']+(?=[|)])", pattern.pattern_regex)
    ]
    variants = [
        f"{first.upper()}, {second}x\n{second.title()}"
        for first, second in zip(phrases, reversed(phrases), strict=True)
    ]
    texts = [
        None,
        "",
        "ｗａｌｌｅｔ",
        "𝐖𝐀𝐋𝐋𝐄𝐓",
        "account\nclosed",
        "account now closed",
        "made $1,200",
        *phrases,
        *variants,
    ]
    posts_df = make_posts_df(spark, [{"original_text": text} for text in texts])
    for row in records(extract_post_features(posts_df, rules)):
        hits = [
            pattern
            for pattern in rules.patterns
            if re.search(f"(?i){pattern.pattern_regex}", row["folded_text"])
        ]
        assert row["lure_hits"] == [pattern.pattern_id for pattern in hits]
        assert row["financial_bait_count"] == sum(
            pattern.group_name == "financial_bait" for pattern in hits
        )
        assert row["scam_signal_groups"] == len(
            {pattern.group_name for pattern in hits}
        )


def test_pathological_texts_do_not_cause_quadratic_time_or_stack_overflow(spark, rules):
    size = 400_000
    texts = [
        "a" * size + " x.y",
        "a." * size + "z",
        "!" * size,
        " " * size + "x",
        "1," * size,
        "ß" * size,
    ]
    texts.append(" ".join(f"word{i % 50_000}" for i in range(150_000)))
    posts_df = make_posts_df(
        spark, [{"original_text": text, "english_keywords": text} for text in texts]
    ).repartition(7)
    start_time = time.monotonic()
    features_df = extract_post_features(posts_df, rules).select(
        "text_signature",
        "keyword_signature",
        "max_token_share",
        "url_count",
        "lure_hits",
    )
    assert len(records(features_df)) == len(texts)
    assert time.monotonic() - start_time < 90


def test_platform_domain(spark):
    cases = {
        None: "unknown",
        " ": "unknown",
        "https://": "unknown",
        " WWW.Board.Example. ": "board.example",
        "http://guest@www.board.example:8080/p/1": "guest@board.example:8080",
        "board.example?to=https://other.example": "board.example",
        "board.example#top": "board.example",
        "two words/x": "two words",
    }
    assert evaluate_on_values(
        spark, lambda url: platform_domain(trim(url)), cases
    ) == list(cases.values())


def test_parse_instant_returns_utc_or_null(spark):
    valid = {
        "2025-03-04T22:03:46.250Z": datetime(2025, 3, 4, 22, 3, 46, 250_000),
        "\xa02025-03-04 22:03:46\n": datetime(2025, 3, 4, 22, 3, 46),
        "2025-03-04T01:00:00+03:00": datetime(2025, 3, 3, 22),
        "2025-03-04T01:00-0530": datetime(2025, 3, 4, 6, 30),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-04": datetime(2025, 3, 4),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-03",
        "12:30:00",
        "now",
        "2025-3-4",
        "2025-02-30T00:00:00Z",
        "2025-03-04 10:00:00 PST",
    ]
    assert evaluate_on_values(spark, parse_instant, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_hours_and_days_are_utc(spark):
    dates = ["2025-03-04T00:10:00Z", "1969-12-31T23:59:59.5Z", None]
    expected_hours = [datetime(2025, 3, 4), datetime(1969, 12, 31, 23), None]
    assert (
        evaluate_on_values(
            spark, lambda date: floor_timestamp(parse_instant(date), HOUR), dates
        )
        == expected_hours
    )
    assert evaluate_on_values(
        spark, lambda date: utc_day(parse_instant(date)), dates
    ) == ["2025-03-04", "1969-12-31", None]


def test_truncate_preview_and_column_key(spark):
    texts = [None, " a \n\u2003b ", "0123456789", "0123456789x"]
    assert evaluate_on_values(
        spark, lambda text: truncate_preview(text, 10), texts
    ) == ["", "a b", "0123456789", "0123456..."]
    assert evaluate_on_values(
        spark, column_key, [" User-ID ", "DİL", "Gönderi  Metni", "???"]
    ) == ["user_id", "dil", "gonderi_metni", ""]


def test_score_boundaries_tolerate_floating_point_error(spark):
    scores = [0.72185, 0.72175, 0.7218500000001, 0.55 - 1e-13, 1.0, None]
    assert evaluate_on_values(
        spark, formula.round_score("value"), scores, "double"
    ) == [0.7218, 0.7218, 0.7218, 0.55, 1.0, None]
    assert evaluate_on_values(
        spark, formula.score_bin("value", 40), scores[2:5], "double"
    ) == [28, 22, 39]
    assert evaluate_on_values(
        spark, formula.at_least("value", 0.65), [0.65 - 1e-12, 0.65 - 1e-8], "double"
    ) == [True, False]


def test_invalid_numbers_fall_back_to_default(spark):
    assert evaluate_on_values(
        spark, formula.number_or_default("value", 0), ["-0.5", "NaN", "high", None]
    ) == [-0.5, 0, 0, 0]


def test_quoted_literal_preserves_special_characters(spark):
    text = 'it\'s a \\ path with ${env:HOME}, % and "quotes"\n'
    assert evaluate_on_values(spark, formula.quoted(text), [""]) == [text]


def test_reason_lists(spark):
    reason_lists = [None, "", "A;B", ";".join("CDEFGHIJK")]
    assert evaluate_on_values(
        spark, reasons.has_any_reason("value", ["B", "Z"]), reason_lists
    ) == [False, False, True, False]
    assert evaluate_on_values(
        spark, reasons.merge_reasons("value", "'Z'"), reason_lists
    ) == ["Z", "Z", "A;B;Z", ";".join("CDEFGHIJ")]
