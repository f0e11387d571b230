"""Tests for backtesting two rule books on the same post history. All posts are synthetic."""

from __future__ import annotations

from dataclasses import replace

from lurescope.operators.backtest import compare_rule_books
from lurescope.rulebook import Lexicon
from tests.helpers import at, command, collect_by_key, make_posts_df, write_data_folder

NOTICE_POST = {
    "original_text": "The harbour bridge closes tomorrow",
    "english_keywords": "harbour, bridge",
    "date": at(),
}
POSTS = [
    *(NOTICE_POST | {"author_hash": name} for name in "abcde"),
    {"original_text": "Please verify your wallet before the weekend"},
    {"original_text": "The ferry leaves a little later during the winter months."},
]


def test_lexicon_change_affects_coordination_and_pattern_change_affects_content(
    spark, rules, tmp_path
):
    candidate_rules = replace(
        rules,
        lexicon=rules.lexicon._replace(weak=(*rules.lexicon.weak, "harbour", "bridge")),
        patterns=tuple(
            pattern for pattern in rules.patterns if pattern.group_name == "debt_relief"
        ),
    )
    data_dir = write_data_folder(
        tmp_path, candidate_rules, posts=make_posts_df(spark, POSTS)
    )
    summary = command(
        spark, "backtest", tmp_path / "posts.parquet", data_dir, tmp_path / "out"
    )
    assert summary == {"moved_posts": 6, "posts_in_another_band": 6}

    changes = collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/moved_verdicts"), "post_id"
    )
    assert [changes[post_id]["moved_parts"] for post_id in sorted(changes)] == [
        "coordination"
    ] * 5 + ["content"]
    assert {(row["previous_band"], row["risk_band"]) for row in changes.values()} == {
        ("High", "Low")
    }
    assert changes[1]["lost_reasons"].startswith(
        "COORDINATED_NARRATIVE_CLUSTER;MULTI_AUTHOR_SAME_NARRATIVE"
    )
    assert (
        "WALLET_VERIFICATION_BAIT" in changes[6]["lost_reasons"]
        and changes[1]["gained_reasons"] == ""
    )
    transitions_df = spark.read.parquet(f"{tmp_path}/out/band_moves").select(
        "moved_parts", "posts"
    )
    assert dict(transitions_df.collect()) == {"coordination": 5, "content": 1}


def test_identical_rule_books_produce_no_changes(spark, rules):
    assert compare_rule_books(make_posts_df(spark, POSTS), rules, rules).isEmpty()


def test_handles_empty_rule_book(spark, rules):
    empty_rules = replace(rules, lexicon=Lexicon((), (), ()), patterns=())
    changes = collect_by_key(
        compare_rule_books(make_posts_df(spark, [*POSTS, {}]), empty_rules, rules),
        "post_id",
    )
    assert list(changes) == [6] and None not in changes[6].values()
