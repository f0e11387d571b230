"""Tests for saving, loading and refreshing the scoring context."""

from __future__ import annotations

import random

import pytest
from lurescope.operators.context import build_context
from lurescope.operators.live import score_messages
from lurescope.queries import inputs, scoring
from lurescope.sources.context_store import AUTHORS, load_context, save_context
from lurescope.sources.ledger import LEDGER
from lurescope.sources.rules import read_lexicon
from lurescope.sources.tables import MESSAGES_SCHEMA
from tests.helpers import (
    SqlEngine,
    assert_same_rows,
    at,
    make_df,
    collect_by_key,
    make_posts_df,
    records,
)


@pytest.fixture(scope="module")
def posts(spark, small_data):
    return inputs.table(spark, small_data, "posts")


@pytest.fixture(scope="module")
def lexicon(spark, small_data):
    return read_lexicon(spark, small_data)


@pytest.fixture(scope="module")
def rebuilt(posts, lexicon):
    return build_context(posts, lexicon)


def assert_stored_context_equals(spark, context_dir, expected):
    stored = load_context(spark, str(context_dir))
    assert_same_rows(stored.authors, expected.authors)
    assert_same_rows(
        stored.clusters.select(*expected.clusters.columns), expected.clusters
    )


def test_save_overwrites_context_and_preserves_other_files(
    spark, rebuilt, lexicon, tmp_path
):
    keys = ["007", "7", " a", "A"]
    (tmp_path / "notes.txt").write_text("mine")
    save_context(rebuilt, str(tmp_path))
    save_context(
        build_context(
            make_posts_df(spark, [{"author_hash": key} for key in keys]), lexicon
        ),
        str(tmp_path),
    )
    stored = load_context(spark, str(tmp_path))
    assert set(collect_by_key(stored.authors, "author_hash")) == set(keys)
    assert stored.clusters.isEmpty() and "example_text" in stored.clusters.columns
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_missing_context_falls_back_to_content_score(spark, rules, tmp_path):
    messages_df = make_df(
        spark, [{"message_id": 1, "author_hash": "someone"}], MESSAGES_SCHEMA
    )
    [scored] = records(
        score_messages(
            messages_df, rules, load_context(spark, str(tmp_path / "nowhere"))
        )
    )
    assert (
        scored["risk_score"],
        scored["author_risk"],
        scored["nlp_raw_text_risk"],
    ) == (0.92, None, None)


def test_load_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / AUTHORS).mkdir()
    with pytest.raises(RuntimeError, match="incomplete"):
        load_context(spark, str(tmp_path))


@pytest.fixture(scope="module")
def before_and_after(data_root):
    """Return the data directory and two SQL engines: one over posts before the cutoff, one over all posts."""
    data_dir = str(data_root / "sf0.01")
    full_engine = SqlEngine(data_dir)
    pre_cutoff_rows = full_engine.select(
        "SELECT post_id FROM cleaned_posts WHERE date_ts < TIMESTAMP '2025-03-12'"
    )
    return (
        data_dir,
        SqlEngine(
            data_dir,
            posts=f"post_id IN {tuple(row['post_id'] for row in pre_cutoff_rows)}",
        ),
        full_engine,
    )
