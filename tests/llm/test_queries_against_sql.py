"""Tests that queries with a SQL equivalent return exactly the same rows as that SQL."""

from __future__ import annotations

import pytest

from lurescope.llm import queries
from tests.helpers import SqlEngine, assert_same_rows, records


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passage_removals, queries.REPEATED_PASSAGE_REMOVALS_SQL),
        (queries.vector_codes, queries.VECTOR_CODES_SQL),
    ],
    ids=["exact duplicates", "repeated passages", "vector codes"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        query(spark, data_dir),
        records(SqlEngine(data_dir).connection.sql(statement).to_arrow_table()),
    )
