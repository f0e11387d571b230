"""Tests that release comparison returns an exact diff and only compares keys written by a merge."""

from __future__ import annotations

import pytest

from lurescope.plans.release_review import compare_releases
from lurescope.sources.context_store import AUTHOR_TABLE, AUTHORS, MODEL_WEIGHTS
from lurescope.sources.releases import Catalog, drafting
from tests.helpers import command, make_df


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a store where release 1 upserts and deletes authors, and release 2 adds a model after a rollback."""

    def make_authors_df(**risks):
        rows = [
            {"author_hash": author, "post_count": 3, "author_risk": risk}
            for author, risk in risks.items()
        ]
        return make_df(spark, rows, AUTHOR_TABLE.schema)

    store_dir = str(tmp_path_factory.mktemp("store"))
    with drafting(spark, store_dir) as draft:
        AUTHOR_TABLE.add(draft, make_authors_df(**{f"u{i}": 0.25 for i in range(500)}))
    with drafting(spark, store_dir) as draft:
        AUTHOR_TABLE.upsert(
            draft,
            make_authors_df(u1=0.75, u2=0.25, new=0.5),
            removed=make_authors_df(u3=0.25),
        )
    Catalog(spark, store_dir).switch(0)
    with drafting(spark, store_dir) as draft:
        AUTHOR_TABLE.add(draft, make_authors_df(u4=1.0))
        draft.put(
            MODEL_WEIGHTS, make_df(spark, [(7, -2.0)], "feature_id int, weight double")
        )
    return store_dir


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ((0, 0), set()),
        (
            (0, 1),
            {
                ("u1", "changed", 0.25, 0.75),
                ("u3", "removed", 0.25, None),
                ("new", "added", None, 0.5),
            },
        ),
        ((2, 0), {("u4", "changed", 1.0, 0.25), ("7", "removed", -2.0, None)}),
    ],
)
def test_diff_contains_only_changed_rows(spark, store, numbers, expected):
    changes_df = compare_releases(spark, store, *numbers)
    assert (
        set(
            changes_df.select(
                "context_key", "change_type", "previous_score", "score"
            ).collect()
        )
        == expected
    )


def test_diff_skips_keys_found_only_in_shared_parts(spark, store, without_broadcast):
    versions = AUTHOR_TABLE.versions(*map(Catalog(spark, store).release, (1, 2)))
    keys = [{row.author_hash for row in df.collect()} for df in versions]
    assert keys == [{"u1", "u2", "u4", "new"}, {"u1", "u2", "u3", "u4"}]


def test_compare_command_summarizes_active_release_changes(spark, store, tmp_path):
    summary = command(spark, "compare", store, tmp_path, "--against", 1)["changes"]
    assert [tuple(row.values()) for row in summary] == [
        (AUTHORS, "added", 1, 0.25, 0),
        (AUTHORS, "changed", 2, 0.75, 0.5),
        (AUTHORS, "removed", 1, 0, 0.5),
        (MODEL_WEIGHTS, "added", 1, 0, 2),
    ]
    with pytest.raises(LookupError, match="no release 9"):
        compare_releases(spark, store, 9)
