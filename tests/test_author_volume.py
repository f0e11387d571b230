"""Test that author aggregations use one shuffle by default and return the same rows when hot keys are split."""

from __future__ import annotations

import pytest

from lurescope.operators import authors
from lurescope.operators.context import build_post_facts
from lurescope.toolkit import skew
from tests.helpers import assert_same_rows, physical_plan
from tests.volumes import make_skewed_posts


@pytest.mark.parametrize("measure", [authors.author_activity, authors.author_profiles])
def test_author_aggregation_uses_one_shuffle_unless_skewed(
    spark, rules, without_broadcast, monkeypatch, measure
):
    facts_df = build_post_facts(make_skewed_posts(spark), rules.lexicon)
    baseline_df = measure(facts_df)
    assert physical_plan(baseline_df).count("Exchange") == 1
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    assert skew.split_hot_keys(
        authors.filter_authored_posts(facts_df), "author_hash"
    ).hot_keys.collect() == [("bot",)]
    assert_same_rows(measure(facts_df), baseline_df)
