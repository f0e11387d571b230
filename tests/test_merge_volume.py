"""Test that a merge shuffles posts once per key, stores them compactly and gives exact results for hot keys."""

from __future__ import annotations

from lurescope.operators import authors, increments
from lurescope.operators.context import build_post_facts
from lurescope.sources.ledger import LEDGER
from lurescope.toolkit.scratch import CODEC_SETTING, stage
from tests.helpers import assert_same_rows, at, physical_plan
from tests.volumes import make_skewed_posts


def test_members_per_key_are_computed_in_one_scan(spark, rules):
    facts_df = build_post_facts(make_skewed_posts(spark), rules.lexicon)
    members_df = increments.group_by_author(facts_df).members()
    assert physical_plan(members_df).count("FileScan") == 1
    assert_same_rows(
        members_df,
        increments.members(
            authors.filter_authored_posts(facts_df),
            "author_hash",
            authors.DISTINCT_COUNT_COLUMNS,
        ),
    )


def test_staged_tables_use_zstd_unless_session_overrides_codec(spark):
    assert all(".zstd." in file for file in stage(spark.range(3)).inputFiles())
    session = spark.newSession()
    session.conf.set(CODEC_SETTING, "gzip")
    assert all(".gz." in file for file in stage(session.range(3)).inputFiles())
