"""Tests for scoring small post histories and individual messages with the built-in rules.

All posts, scams and account names are synthetic test data.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate
from statistics import median

import pytest

from lurescope.operators import authors, clusters
from lurescope.operators.context import build_post_facts
from lurescope.operators.history import score_history
from lurescope.operators.live import score_messages
from lurescope.operators.verdict import with_verdict
from lurescope.reports.evidence import readiness_check
from lurescope.reports.predictions import prediction_records
from lurescope.rulebook import LurePattern, RuleBook
from lurescope.sources.rules import standard_scenarios
from lurescope.sources.tables import MESSAGES_SCHEMA
from tests.helpers import at, make_df, collect_by_key, make_posts_df, records

PROMOTION_TEXT = "WIN BIG!!! CLICK CLICK CLICK #promo #free https://offers.example.com"
PROMOTION_KEYWORDS = "win, click, promo, offers"
NOTICE_TEXT = (
    "The library extends its opening hours and welcomes suggestions from readers."
)


@pytest.fixture(scope="module")
def history(spark, rules):
    def make_repeated_posts(text, keywords, author_prefix, hosts):
        return [
            {
                "original_text": text,
                "english_keywords": keywords,
                "sentiment": 0.9,
                "url": host,
            }
            | {"author_hash": f"{author_prefix}{i}", "date": at(60 * i)}
            for i, host in enumerate(hosts)
        ]

    posts = [
        {
            "original_text": NOTICE_TEXT,
            "english_keywords": "library, hours",
            "sentiment": 0.1,
            "author_hash": "reader",
        },
        *make_repeated_posts(
            PROMOTION_TEXT,
            PROMOTION_KEYWORDS,
            "seller",
            ["a.example", "a.example", "b.example", "c.example"],
        ),
        *make_repeated_posts(
            "Thanks, awesome photo!",
            "thanks, awesome, photo",
            "friend",
            ["a.example", "b.example", "c.example", "d.example"],
        ),
        {},
    ]
    return score_history(make_posts_df(spark, posts), rules)


MESSAGE_CASES = {
    "empty": ({}, "High", "EMPTY_TEXT"),
    "known promotion": (
        {"text": PROMOTION_TEXT, "english_keywords": PROMOTION_KEYWORDS},
        "High",
        "COORDINATED_NARRATIVE_CLUSTER",
    ),
    "notice": ({"text": NOTICE_TEXT}, "Low", "LOW_CONTENT_RISK"),
    "short reply": ({"text": "ok"}, "Low", "SHORT_TEXT_LOW_EVIDENCE"),
    "emoji": ({"text": "🎈🎈🎈"}, "Low", "SHORT_TEXT_LOW_EVIDENCE"),
    "bare link": (
        {"text": "https://offers.example.com"},
        "Low",
        "URL_ONLY_OR_LINK_ONLY",
    ),
    "held key": ({"text": "z" * 30}, "Review", "REPEATED_CHARACTER_RUN"),
    "turkish lure": (
        {"text": "Ayda 9000 TL ek gelir için kripto kanalımıza hemen katıl!"},
        "High",
        "FINANCIAL_OR_CRYPTO_BAIT",
    ),
    "phishing": (
        {"text": "We noticed a copyright problem, so your account gets closed soon."},
        "High",
        "PHISHING_URGENCY_THREAT",
    ),
    "mobilising": (
        {"text": "Gizli belgeler ortada, bizi susturamazsınız, hemen okuyun"},
        "High",
        "COORDINATED_AMPLIFICATION_LANGUAGE",
    ),
    "stranger": (
        {"text": NOTICE_TEXT, "author_hash": "nobody"},
        "Low",
        "AUTHOR_NOT_SEEN_IN_CONTEXT",
    ),
    "blank keywords": (
        {"text": NOTICE_TEXT, "english_keywords": " "},
        "Low",
        "NARRATIVE_NOT_SEEN_IN_CONTEXT",
    ),
    "one-post author": ({"author_hash": "reader"}, "Review", "EMPTY_TEXT"),
}


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(
        spark,
        [
            {"message_id": message_id, **case[0]}
            for message_id, case in enumerate(MESSAGE_CASES.values())
        ],
        MESSAGES_SCHEMA,
    )


@pytest.fixture(scope="module")
def verdicts(messages, rules, history):
    scored_by_id = collect_by_key(
        score_messages(messages, rules, history.context), "message_id"
    )
    return {
        name: scored_by_id[message_id] for message_id, name in enumerate(MESSAGE_CASES)
    }


def test_coordination_flags_campaign_but_not_common_greeting(history):
    posts = collect_by_key(history.posts, "post_id")
    assert all(0 <= post["risk_score"] <= 1 for post in posts.values())
    assert (posts[1]["label"], posts[1]["reason_codes"]) == (
        "Organic",
        "LOW_CONTENT_RISK",
    )
    for post_id in range(2, 6):
        assert posts[post_id]["coordination_risk"] == pytest.approx(
            0.40 + 0.35 * 3 / 4 + 0.15 * 2 / 3 + 0.10
        )
        assert posts[post_id]["label"] == "Manipulative"
    assert [
        (posts[post_id]["coordination_risk"], posts[post_id]["cluster_size"])
        for post_id in range(6, 10)
    ] == [(0, None)] * 4


def test_empty_post_is_scored_as_anomaly(history):
    post = collect_by_key(history.posts, "post_id")[10]
    assert (post["risk_score"], post["reason_codes"]) == (0.92, "EMPTY_TEXT")
    assert (
        post["language"],
        post["platform_domain"],
        post["author_hash"],
        post["date_ts"],
    ) == ("unknown", "unknown", "", None)


@pytest.mark.parametrize("name", MESSAGE_CASES)
def test_live_verdict(verdicts, name):
    _, band, reason = MESSAGE_CASES[name]
    assert verdicts[name]["risk_band"] == band
    assert reason in verdicts[name]["top_reasons"].split(";")


def test_live_evidence(verdicts):
    levels = [
        verdicts[name]["evidence_level"]
        for name in ("notice", "blank keywords", "known promotion")
    ]
    assert levels == ["text_only", "metadata_supported", "coordination_supported"]
    assert verdicts["stranger"]["author_risk"] is None
    assert verdicts["one-post author"]["risk_score"] == pytest.approx(
        0.92 * 0.35 / 0.65
    )
    assert verdicts["mobilising"]["risk_score"] == 0.66


def test_built_in_rules_pass_readiness_check(spark, rules, history):
    outcomes = records(
        readiness_check(standard_scenarios(spark), rules, history.context)
    )
    assert [outcome["passed"] for outcome in outcomes] == [True] * 10


def test_prediction_records_include_scores_and_features(
    messages, rules, history, verdicts
):
    predictions = collect_by_key(
        prediction_records(messages, rules, history.context), "message_id"
    )
    for message_id, verdict in enumerate(verdicts.values()):
        assert predictions[message_id]["top_reasons"] == verdict["top_reasons"].split(
            ";"
        )
        assert predictions[message_id]["risk_score"] == pytest.approx(
            verdict["risk_score"], abs=5.1e-5
        )
    used_features = predictions[list(MESSAGE_CASES).index("turkish lure")][
        "used_features"
    ]
    assert dict(used_features["text_features"])["call_to_action_count"] == 2
    assert [
        name for name, count in used_features["psychological_triggers"] if count
    ] == ["urgency_bait"]


def test_strong_evidence_sets_minimum_risk_score(spark):
    cases = [
        (0.0, 0.0, 0.80, False, 0.68),
        (0.35, 0.0, 0.65, False, 0.66),
        (0.34, 0.0, 0.65, False, 0.495),
        (0.35, 0.80, None, False, 0.66),
        (0.30, 0.90, 0.0, True, (0.35 * 0.30 + 0.30 * 0.90) / 0.65),
        (0.20, None, None, False, 0.20),
    ]
    schema = "content_risk double, author_risk double, coordination_risk double, trusted boolean, expected double"
    for row in records(
        with_verdict(make_df(spark, cases, schema), author_counts="trusted")
    ):
        assert row["risk_score"] == pytest.approx(row["expected"])


def test_burst_pairs_include_five_minute_boundary_and_span_time_buckets(spark, rules):
    seconds = [299, 299, 301, 601, 901.001, 5000]
    posts = [{"author_hash": "a", "date": at(second)} for second in seconds] + [
        {"author_hash": "a"},
        {"author_hash": " "},
        {},
    ]
    profiles = collect_by_key(
        authors.author_profiles(
            build_post_facts(make_posts_df(spark, posts), rules.lexicon)
        ),
        "author_hash",
    )
    assert set(profiles) == {"a", " "}
    assert [
        profiles["a"][column]
        for column in ("post_count", "burst_pairs", "median_gap_seconds")
    ] == [7, 3, 300]
    assert [
        profiles[" "][column]
        for column in ("post_count", "burst_pairs", "median_gap_seconds")
    ] == [1, 0, None]


def test_median_gap_is_exact_for_high_volume_authors(spark, rules, without_broadcast):
    rng = random.Random(3)
    distinct_gaps = rng.sample(range(10**5), 2001)
    gaps = {"odd": distinct_gaps, "even": [7] * 99 + distinct_gaps[:401], "few": [1, 4]}
    posts = [
        {"author_hash": author, "date": at(offset)}
        for author in gaps
        for offset in accumulate(gaps[author], initial=0)
    ]
    facts_df = build_post_facts(
        make_posts_df(spark, [*posts[::-1], {"author_hash": "odd"}]), rules.lexicon
    )
    assert dict(authors.median_gaps(facts_df, max_posts=100).collect()) == {
        author: median(gaps[author]) for author in gaps
    }


def test_sample_scoring_uses_full_table_author_counts(spark, rules):
    sample_df = make_posts_df(
        spark,
        [
            {"author_hash": author, "original_text": author}
            for author in ("busy", "b", "c", "d", "unlisted")
        ],
    )
    counts_df = make_df(
        spark,
        [("busy", 500), ("b", 1), ("c", 1), ("d", 4)],
        "author_hash string, author_post_count_full bigint",
    )
    posts = collect_by_key(
        score_history(sample_df, rules, full_author_counts=counts_df).posts,
        "author_hash",
    )
    assert posts["busy"]["author_risk"] == pytest.approx(0.35 * 0.6)
    assert posts["busy"]["risk_score"] == pytest.approx(
        (0.35 * posts["busy"]["content_risk"] + 0.30 * 0.21) / 0.65
    )
    assert posts["d"]["risk_score"] == posts["d"]["content_risk"]
    assert posts["unlisted"]["author_post_count_full"] == 1


def test_cluster_detection_edge_cases(spark, rules):
    def make_narrative_posts(keywords, author_hashes, last_date):
        dates = [at(), None, None, last_date] if last_date else [None] * 4
        return [
            {"english_keywords": keywords, "author_hash": author, "date": date}
            for author, date in zip(author_hashes, dates, strict=False)
        ]

    posts = [
        *make_narrative_posts("exactly, three days", "abca", at(hours=72)),
        *make_narrative_posts("just, too long", "abca", at(0.001, hours=72)),
        *make_narrative_posts("wholly, undated", "aAba", None),
        *make_narrative_posts("blank, authors", ["a", "b", " ", ""], at()),
        *make_narrative_posts("single", "abcd", at()),
        *make_narrative_posts("only, three posts", "abc", at()),
    ]
    clusters_by_signature = collect_by_key(
        clusters.find_clusters(
            build_post_facts(make_posts_df(spark, posts), rules.lexicon)
        ),
        "narrative_signature",
    )
    assert {
        signature: row["window_hours"]
        for signature, row in clusters_by_signature.items()
    } == {"kw:exactly|three days": 72, "kw:undated|wholly": 0}


def test_cluster_scores(spark):
    # (size, authors, platforms, term count, window hours, expected risk, expected confidence)
    cases = [
        (8, 8, 1, 3, 0.32305555555555554, 0.85, 0.94),
        (4, 3, 2, 3, 71.81777777777778, 0.657958984375, 0.5973974609375),
        (37, 19, 1, 2, 49.3275, 0.797687645919229, 0.7892191147980726),
    ]
    schema = (
        "cluster_size int, authors int, platforms int, signature_term_count int, window_hours double, "
        "risk double, confidence double"
    )
    for row in records(
        clusters.score_clusters(make_df(spark, cases, schema), large_size=1)
    ):
        assert (
            row["coordination_risk"],
            row["cluster_confidence_score"],
        ) == pytest.approx((row["risk"], row["confidence"]), abs=1e-14)
    [small_cluster] = records(
        clusters.score_clusters(make_df(spark, cases[:1], schema), large_size=80)
    )
    assert small_cluster["size_signal"] == pytest.approx(math.log(3) / math.log(27))


def test_scoring_accepts_empty_rule_book(spark, history, messages):
    empty_rules = RuleBook(
        history.rules.lexicon._replace(call_to_action=(), stopword=(), weak=()), (), ()
    )
    predictions = collect_by_key(
        prediction_records(messages, empty_rules, history.context), "message_id"
    )
    assert predictions[list(MESSAGE_CASES).index("phishing")]["risk_band"] == "Low"


@pytest.mark.parametrize(
    ("patterns", "complaint"),
    [
        ([LurePattern(1, "gossip", "x")], "Unknown lure groups: gossip"),
        ([LurePattern(1, "prize_fee", r"(a)\1")], "pattern 1 cannot be used"),
        (
            [LurePattern(1, "prize_fee", "a"), LurePattern(1, "prize_fee", "b")],
            "distinct ids",
        ),
    ],
)
def test_rule_book_rejects_invalid_patterns(rules, patterns, complaint):
    with pytest.raises(ValueError, match=complaint):
        RuleBook(rules.lexicon, rules.groups, tuple(patterns))
