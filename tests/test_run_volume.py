"""Tests that a full run writes analysed posts directly to the ledger, without an intermediate copy."""

from __future__ import annotations

from lurescope.plans.scoring_run import run_full_scoring
from lurescope.sources.ledger import LEDGER
from lurescope.sources.releases import Catalog
from tests.volumes import make_skewed_posts, recorded_writes


def test_full_run_writes_analysed_posts_once(spark, rules, tmp_path):
    make_skewed_posts(spark).write.parquet(f"{tmp_path}/posts")
    with recorded_writes() as writes:
        run_full_scoring(spark, f"{tmp_path}/posts", str(tmp_path), rules)
    analysed_paths = [
        write.path
        for write in writes
        if {"original_text", "text_signature"} <= set(write.rows.columns)
    ]
    assert analysed_paths == [f"{tmp_path}/{LEDGER}/0"]
    ledger_df = Catalog(spark, str(tmp_path)).in_force().scan(LEDGER)
    assert (
        ledger_df.filter("load_no = 0").count() == 300
        and "base_risk" not in ledger_df.columns
    )
