"""Tests for rules and reports on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from itertools import product

import pytest

from lurescope.functions.formula import derive_columns
from lurescope.operators import authors
from lurescope.operators.content import with_content_risk
from lurescope.operators.context import ScoringContext
from lurescope.operators.features import extract_post_features
from lurescope.operators.history import ScoredHistory, score_history
from lurescope.operators.live import score_messages
from lurescope.operators.phrases import find_unlisted_phrases
from lurescope.operators.verdict import with_verdict
from lurescope.queries import inputs
from lurescope.reports import contributions, evidence, examples, segments
from lurescope.rulebook import LURE_KINDS
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_by_key,
    make_posts_df,
    records,
)

# (matched lures, call-to-action count, expected flags). At 700 words, each call to action adds 0.01 to its signal.
LURE_CASES = [
    ("", 100, ""),
    *((kind, 0, "high") for kind in ("phishing", "wallet", "trading", "prize prize")),
    *(
        (kind, 0, "review")
        for kind in ("political", "fomo", "loss", "social", "authority")
    ),
    *((kind, 100, "") for kind in ("prize", "adult", "urgency", "market")),
    *(
        ("financial", 34, ""),
        ("financial", 35, "high"),
        ("financial engagement", 0, "high review"),
    ),
    *(
        ("engagement", 24, ""),
        ("engagement", 25, "review"),
        ("engagement", 49, "review"),
    ),
    ("engagement", 50, "high review"),
    *(
        ("adult engagement", 0, "high review"),
        ("adult urgency", 0, "high review"),
        ("adult social", 0, "review"),
    ),
    *(
        ("health", 19, ""),
        ("health", 20, "high"),
        ("debt", 9, ""),
        ("debt", 10, "high"),
    ),
    *(
        ("loss urgency", 0, "high review"),
        ("loss", 100, "review"),
        ("loss authority", 0, "high review"),
    ),
    *(
        ("authority urgency", 0, "high review"),
        ("authority", 19, "review"),
        ("authority", 20, "high review"),
    ),
    *(
        (f"market {kind}", 0, "high review")
        for kind in ("financial", "engagement", "urgency")
    ),
    *(
        (f"fomo {kind}", 19, "review")
        for kind in ("financial", "market", "engagement", "urgency")
    ),
    *(
        (f"fomo {kind}", 20, "high review")
        for kind in ("financial", "market", "engagement")
    ),
    ("fomo financial urgency", 0, "high review"),
    *(
        ("political", 34, "review"),
        ("political", 35, "political review"),
        ("political urgency", 0, "review"),
    ),
    *(
        ("political political", 19, "review"),
        ("political political", 20, "political review"),
    ),
    ("political political urgency", 0, "political review"),
]

DEFAULT_POST = {
    "risk_score": 0.1,
    "content_risk": 0.1,
    "author_risk": 0.0,
    "coordination_risk": 0.0,
    "cluster_confidence_score": 0.0,
    "reason_codes": "",
    "narrative_signature": "kw:some|story",
    "language": "en",
    "platform_domain": "a.example",
    "primary_theme": "news",
    "author_hash": "",
    "stripped_char_len": 80,
    "has_text_signature": True,
    "has_strong_reason": True,
    "is_weak": False,
}
DEFAULT_CLUSTER = {
    "narrative_signature": "",
    "cluster_confidence_score": 0.8,
    "coordination_risk": 0.65,
    "cluster_size": 4,
    "authors": 3,
    "platforms": 1,
    "languages": 1,
    "window_hours": 1.0,
    "signature_term_count": 2,
    "first_post_id": 1,
}
DEFAULT_AUTHOR = {
    "author_hash": "",
    "post_count": 1,
    "author_risk": 0.5,
    **dict.fromkeys(authors.RISK_COMPONENTS, 0.0),
}
SQL_TYPES = {float: "double", int: "bigint", str: "string", bool: "boolean"}


def make_df_with_defaults(spark, defaults, rows):
    """Build a DataFrame from ``rows``, filling missing fields from ``defaults``."""
    schema = ", ".join(
        f"{name} {SQL_TYPES[type(value)]}" for name, value in defaults.items()
    )
    return make_df(spark, [defaults | row for row in rows], schema)


def make_scored_posts(spark, rows):
    posts_df = make_df_with_defaults(
        spark,
        {"post_id": 0} | DEFAULT_POST,
        [{"post_id": post_id} | row for post_id, row in enumerate(rows, 1)],
    )
    return derive_columns(
        posts_df,
        {
            "risk_band": "if(risk_score >= 0.65, 'High', if(risk_score >= 0.45, 'Review', 'Low'))"
        },
    )


def make_scored_history(spark, rules, rows, *, clusters=(), accounts=()):
    source_df = make_posts_df(
        spark,
        [
            {"original_text": f" text\n{post_id} "}
            for post_id in range(1, len(rows) + 1)
        ],
    )
    context = ScoringContext(
        make_df_with_defaults(spark, DEFAULT_AUTHOR, accounts),
        make_df_with_defaults(spark, DEFAULT_CLUSTER, clusters),
    )
    return ScoredHistory(source_df, make_scored_posts(spark, rows), context, rules)


def collect_ranked_values(report_df, column):
    return [row[column] for row in records(report_df.orderBy("place"))]


def test_lure_combinations_set_expected_flags_at_thresholds(spark, rules):
    kind_by_column = {f"{kind}_count": kind.partition("_")[0] for kind in LURE_KINDS}
    rows = [
        {
            "case": case,
            "word_count": 700,
            "call_to_action_count": cta_count,
            "scam_signal_groups": len(set(lures.split())),
        }
        | {column: lures.split().count(kind) for column, kind in kind_by_column.items()}
        for case, (lures, cta_count, _) in enumerate(LURE_CASES)
    ]
    overrides_df = make_df_with_defaults(spark, {"post_id": 1} | rows[0], rows)
    features_df = extract_post_features(
        make_posts_df(spark, [{"original_text": "plain"}]), rules
    ).drop(*rows[0])
    scored_by_case = collect_by_key(
        with_content_risk(features_df.join(overrides_df, "post_id"), rules), "case"
    )
    flags = {
        "high": "high_lure",
        "political": "political_high",
        "review": "review_lure",
    }
    actual_flags = [
        " ".join(name for name, flag in flags.items() if scored_by_case[case][flag])
        for case in range(len(rows))
    ]
    assert [
        (*case[:2], actual)
        for case, actual in zip(LURE_CASES, actual_flags, strict=True)
    ] == LURE_CASES


def test_case_studies_are_selected_by_priority(spark, rules):
    rows = [
        {
            "reason_codes": "TRADING_BOT_BAIT",
            "risk_score": 0.9,
            "stripped_char_len": 501,
        },
        {"reason_codes": "FINANCIAL_OR_CRYPTO_BAIT", "risk_score": 0.7},
        {
            "reason_codes": "TRADING_BOT_BAIT",
            "risk_score": 0.7,
            "content_risk": 0.2,
            "narrative_signature": "coin",
        },
        {
            "reason_codes": "FOMO_TRIGGER",
            "risk_score": 0.9,
            "narrative_signature": "coin",
        },
        {"reason_codes": "FOMO_TRIGGER", "risk_score": 0.9, "stripped_char_len": 34},
        {"reason_codes": "AUTHORITY_IMPERSONATION", "risk_score": 0.9},
        {
            "reason_codes": "SOCIAL_PROOF_TRIGGER;LOSS_AVERSION_TRIGGER",
            "risk_score": 0.5,
        },
        {
            "narrative_signature": "push",
            "risk_score": 0.3,
            "coordination_risk": 0.7,
            "stripped_char_len": 0,
        },
        {"narrative_signature": "push", "risk_score": 0.6, "coordination_risk": 0.7},
    ]

    def collect_case_studies(confidence):
        clusters = [
            {"narrative_signature": "push", "cluster_confidence_score": confidence}
        ]
        case_studies_df = examples.case_studies(
            make_scored_history(spark, rules, rows, clusters=clusters)
        )
        return {
            row["case_kind"]: row["text_preview"] for row in records(case_studies_df)
        }

    assert collect_case_studies(0.80) == {
        "financial": "text 3",
        "psychological": "text 7",
        "coordination": "text 8",
    }
    assert set(collect_case_studies(0.79)) == {"financial", "psychological"}


def test_examples_are_chosen_by_priority_but_ranked_by_risk(spark, rules):
    rows = [
        {"risk_score": 0.7},
        {"risk_score": 0.5, "coordination_risk": 0.8},
        {"risk_score": 0.55, "language": "tr"},
        {"risk_score": 0.54, "language": "de"},
        {"risk_score": 0.9, "language": "fr", "is_weak": True},
        {
            "risk_score": 0.9,
            "language": "fr",
            "has_strong_reason": False,
            "author_risk": 0.1,
        },
        {
            "risk_score": 0.9,
            "language": "fr",
            "stripped_char_len": 20,
            "coordination_risk": 0.1,
        },
        {"risk_score": 1.0, "language": "fr", "stripped_char_len": 19},
    ]
    history = make_scored_history(spark, rules, rows)
    assert collect_ranked_values(
        examples.presentation_examples(history), "original_text_preview"
    ) == [" text\n3 ", " text\n2 "]
    assert collect_ranked_values(examples.top_risk_examples(history), "post_id") == [
        7,
        6,
        5,
        1,
        3,
        4,
        2,
    ]


def test_author_and_cluster_rankings_break_ties(spark, rules):
    risks = {"a": 0.1, "b": 0.1, "c": 0.2, "d": 0.5, "e": 0.7, "f": 0.1, " ": 0.9}
    clusters = [
        {"narrative_signature": "b"},
        {"narrative_signature": "a"},
        {"narrative_signature": "larger", "cluster_size": 5},
        {"narrative_signature": "riskier", "coordination_risk": 0.66},
        {
            "narrative_signature": "surer",
            "cluster_confidence_score": 0.81,
            "coordination_risk": 0.1,
        },
    ]
    accounts = [
        {"author_hash": author, "author_risk": 0.6 if author in "f " else 0.5}
        for author in risks
    ]
    rows = [
        {"author_hash": author, "risk_score": risk} for author, risk in risks.items()
    ]
    history = make_scored_history(
        spark, rules, rows, clusters=clusters, accounts=accounts
    )
    assert collect_ranked_values(
        examples.top_risk_authors(history), "author_hash"
    ) == list("fedcab")
    top_clusters_df = examples.top_clusters(
        history.context.clusters, history.source, limit=4
    )
    assert collect_ranked_values(top_clusters_df, "narrative_signature") == [
        "surer",
        "riskier",
        "larger",
        "a",
    ]


def test_high_confidence_cluster_members_are_numbered_chronologically(spark):
    member = {"coordination_risk": 0.65, "cluster_confidence_score": 0.8}
    rows = [member] * 4 + [
        member | {"coordination_risk": 0.64},
        member | {"cluster_confidence_score": 0.79},
    ]
    timestamp_exprs = {
        "date_ts": "timestamp_millis(array(0, NULL, 1500, 0, 1500, 0, 0)[int(post_id)])"
    }
    posts_df = derive_columns(
        make_scored_posts(spark, rows),
        timestamp_exprs,
        {"cluster_first_seen": "timestamp(0)"},
    )
    members_df = examples.confident_cluster_posts(posts_df)
    actual = (
        members_df.orderBy("member_no")
        .select("post_id", "seconds_after_first")
        .collect()
    )
    assert actual == [(3, 0.0), (2, 1.5), (4, 1.5), (1, None)]


@pytest.mark.parametrize(
    ("bulk", "platform_floor", "language_floor"),
    [(1_000, 50, 100), (600_000, 300, 300)],
)
def test_minimum_group_size_scales_with_dataset_size(
    spark, bulk, platform_floor, language_floor
):
    groups = [
        ("bulk", "bulk", "Low", bulk),
        ("bulk", "enough", "High", platform_floor),
        ("bulk", "short", "High", platform_floor - 1),
        ("enough", "bulk", "High", language_floor),
        ("short", "bulk", "High", language_floor - 1),
    ]
    counts_df = make_df(
        spark,
        groups,
        "language string, platform_domain string, risk_band string, tally bigint",
    )
    aggregates_df = derive_columns(
        counts_df, {"risk_sum": "0.5D * tally", "risk_max": "0.5D"}
    )
    index_by_platform = collect_by_key(
        segments.platform_risk_index(aggregates_df), "platform_domain"
    )
    high_risk_count = sum(group[3] for group in groups[1:])
    assert index_by_platform["short"]["risk_index"] == pytest.approx(
        (bulk + high_risk_count) / high_risk_count
    )
    leaders_df = segments.dashboard_leaders(
        aggregates_df,
        make_df_with_defaults(spark, DEFAULT_AUTHOR, [{"author_hash": " "}]),
    )
    entries_df = leaders_df.filter("board != 'segment'").select("board", "entry")
    assert sorted(entries_df.collect()) == list(
        product(("language", "platform"), ("bulk", "enough"))
    )


def test_contributions_sum_to_scores(spark, rules):
    # Empty text gets the full short-text signal and is then raised to 0.92; 12 characters get half the signal.
    posts_df = make_posts_df(
        spark,
        [{"original_text": "", "sentiment": -1.0}, {"original_text": "abcdefghijkl"}],
    )
    history = score_history(posts_df, rules, keep=contributions.CONTENT_COLUMNS)

    def collect_totals(report_df):
        return {
            row["feature"]: row["total_contribution"]
            for row in records(report_df)
            if row["active_rows"]
        }

    content_totals = collect_totals(contributions.content_contributions(history.posts))
    assert content_totals == pytest.approx(
        {"short": 0.3, "sentiment": 0.1, "empty_text": 0.62}
    )

    schema = "content_risk double, author_risk double, coordination_risk double"
    components_df = make_df(spark, [(0.2, 0.0, 0.8), (0.39, 0.91, 0.0)], schema)
    verdicts_df = with_verdict(components_df, author_counts="author_risk > 0")
    weighted_totals = {"content": 0.1 + 0.21, "author": 0.42, "coordination": 0.4}
    floor_adjustments = {"coordination_floor": 0.68 - 0.5, "author_floor": 0.66 - 0.63}
    assert collect_totals(
        contributions.component_contributions(verdicts_df)
    ) == pytest.approx(weighted_totals | floor_adjustments)
    [(band, *means)] = contributions.components_by_band(verdicts_df).collect()
    assert (band, means) == ("High", pytest.approx([2, 0.155, 0.21, 0.2, 0.105]))


def test_scorecard_band_shares_and_pattern_audit(spark, rules):
    high_risk = {"risk_score": 0.7}
    rows = [
        high_risk,
        high_risk | {"stripped_char_len": 0},
        high_risk | {"has_strong_reason": False},
        {},
    ]
    history = make_scored_history(
        spark, rules, rows, clusters=[{}, {"coordination_risk": 0.64}]
    )
    readiness_df = make_df(spark, [(True,), (False,)], "passed boolean")
    [scorecard] = evidence.evidence_scorecard(
        history, segments.segment_tallies(history.posts), readiness_df
    ).collect()
    assert list(scorecard) == [
        4,
        3,
        0.75,
        3,
        0.75,
        2 / 3,
        2 / 3,
        1,
        "none",
        0,
        "en / a.example / news",
        3,
        1,
        1,
        2,
    ]
    shares = evidence.band_shares(history.posts).collect()
    assert sorted(shares) == [("High", 3, 0.75), ("Low", 1, 0.25), ("Review", 0, 0)]

    first_id, second_id, third_id = (
        pattern.pattern_id for pattern in rules.patterns[:3]
    )
    hits_expr = f"CASE post_id WHEN 1 THEN array({first_id}, {second_id}) WHEN 4 THEN array({first_id}) END"
    hits_df = derive_columns(history.posts, {"lure_hits": hits_expr})
    audit = {
        row[0]: row[2:] for row in evidence.pattern_hit_audit(hits_df, rules).collect()
    }
    assert audit[first_id] == (2, 1, 1, 1, pytest.approx(0.4))
    assert (audit[second_id], audit[third_id]) == (
        (1, 0, 1, 1, 0.7),
        (0, 0, 0, 0, None),
    )


def test_phrases_require_four_flagged_posts_and_three_authors(spark, rules):
    defaults = {
        "normalized_text": "Grab the Moon grab the moon",
        "scam_signal_count": 0,
        "risk_band": "Review",
    }
    rows = [
        *({"author_hash": author} for author in ("a", "b", "c", " ")),
        *(
            {"author_hash": author, "normalized_text": "two voices"}
            for author in "aabb"
        ),
        {"risk_band": "Low", "normalized_text": "moon grab"},
        {"risk_band": "Low", "normalized_text": ""},
        {"scam_signal_count": 1, "author_hash": "c", "normalized_text": "two voices"},
    ]
    posts_df = make_df_with_defaults(
        spark,
        defaults | {"post_id": 7, "author_hash": "", "narrative_signature": ""},
        rows,
    )
    phrases_df = find_unlisted_phrases(
        derive_columns(posts_df, {"cluster_size": "bigint(NULL)"}), rules.lexicon
    )
    assert sorted(phrases_df.collect()) == [
        ("grab the moon", 4, 4, 3, 0, 1.25, 7),
        ("moon grab", 5, 4, 3, 0, 1.0, 7),
    ]


def test_replay_report_matches_live_scoring(spark, small_data):
    history = inputs.history(spark, small_data, "neutral_content_risk")
    messages_df = history.source.withColumnRenamed("original_text", "text")
    live_df = score_messages(
        messages_df, history.rules, history.context, ids=["post_id"]
    )
    joined_df = history.posts.selectExpr("post_id", "risk_band AS batch_band").join(
        live_df, "post_id"
    )
    avg_risk_df = joined_df.groupBy("batch_band", "risk_band").avg("risk_score")
    expected_df = avg_risk_df.toDF("batch_band", "live_band", "avg_live_risk")
    assert_same_rows(
        evidence.live_replay_band_shift(history.posts)
        .filter("posts > 0")
        .select(*expected_df.columns),
        expected_df,
    )
