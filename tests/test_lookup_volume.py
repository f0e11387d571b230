"""Test that rows with no possible match in a large lookup table bypass the join shuffle."""

from __future__ import annotations

import pytest

from lurescope.toolkit.lookup import lookup, anti_join
from lurescope.toolkit.scratch import stage
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def rows_and_table(spark):
    source_df = stage(spark.range(2000).selectExpr("nullif(id, 7) AS key", "id"))
    return source_df, stage(
        spark.range(0, 4000, 50).selectExpr("id AS key", "-id AS found")
    )


def test_anti_join_only_joins_candidate_matches(rows_and_table, without_broadcast):
    source_df, lookup_df = rows_and_table
    unmatched_df = anti_join(source_df, lookup_df, "key")
    assert "SortMergeJoin" not in physical_plan(unmatched_df)
    assert_same_rows(unmatched_df, source_df.join(lookup_df, "key", "left_anti"))


def test_sparse_lookup_only_joins_candidate_matches(rows_and_table, without_broadcast):
    source_df, lookup_df = rows_and_table
    joined_df = lookup(source_df, ["id"], seldom_listed="key", key=lookup_df)
    plan = physical_plan(joined_df)
    assert plan.index("Union") < plan.index("SortMergeJoin")
    assert_same_rows(joined_df, source_df.join(lookup_df, "key", "left"))
