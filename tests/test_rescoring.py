"""Tests that incremental merges match full-run scores and log each risk band change exactly once."""

from __future__ import annotations

import pytest
from lurescope.plans.rescoring import (
    BAND_CHANGES,
    SCORES,
    merge_and_rescore,
    read_band_changes,
    read_scores,
)
from lurescope.plans.scoring_run import run_full_scoring
from lurescope.sources.releases import Catalog
from tests.helpers import (
    at,
    command,
    make_posts_df,
    records,
    torn_writes,
)


def test_merge_is_rejected_after_run_with_generated_post_ids(spark, rules, tmp_path):
    posts_df = make_posts_df(spark, [{"original_text": "a note"}])
    posts_df.drop("post_id").write.parquet(f"{tmp_path}/unnumbered")
    run_full_scoring(spark, f"{tmp_path}/unnumbered", str(tmp_path), rules)
    with pytest.raises(ValueError, match="posts without ids"):
        merge_and_rescore(posts_df, rules, str(tmp_path))


def test_interrupted_and_empty_loads_do_not_lose_or_duplicate_rows(
    spark, rules, tmp_path
):
    # Synthetic data: a narrative that only counts as a campaign once enough authors have posted it.
    base_post = {
        "original_text": "The harbour bridge closes tomorrow",
        "english_keywords": "harbour, bridge",
        "date": at(),
    }
    posts_df = make_posts_df(
        spark, [base_post | {"author_hash": author} for author in "abcde"]
    )
    merge_and_rescore(posts_df.filter("post_id <= 2"), rules, str(tmp_path))
    merge_and_rescore(posts_df.limit(0), rules, str(tmp_path), load_no=1)
    for failing_table in (BAND_CHANGES.name, SCORES.name):
        with torn_writes([failing_table]):
            merge_and_rescore(posts_df, rules, str(tmp_path), load_no=2)
    merge_and_rescore(posts_df, rules, str(tmp_path), load_no=2)

    changes_df = read_band_changes(spark, str(tmp_path)).select(
        "load_no", "post_id", "previous_band", "risk_band"
    )
    initial_ids, new_ids = (1, 2), (3, 4, 5)
    assert sorted(changes_df.collect()) == [
        *((0, post_id, None, "Low") for post_id in initial_ids),
        *((2, post_id, "Low", "High") for post_id in initial_ids),
        *((2, post_id, None, "High") for post_id in new_ids),
    ]
    assert [row["risk_band"] for row in records(read_scores(spark, str(tmp_path)))] == [
        "High"
    ] * 5
