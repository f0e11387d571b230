"""Test that text model scoring does not explode posts into one row per feature."""

from __future__ import annotations

from lurescope.operators.text_model import apply_weights
from tests.helpers import make_df, physical_plan


def test_applies_per_fold_weights_without_join(spark):
    posts = [
        (1, 0, [3, 5, 9, 11]),
        (2, 1, [3, 5]),
        (3, 2, [3]),
        (4, 0, []),
        (5, 0, None),
    ]
    features_df = make_df(
        spark, posts, "post_id int, fold_no int, feature_ids array<int>"
    )
    weights_df = make_df(
        spark,
        [(0, 3, 1.0), (0, 5, 2.0), (1, 5, -4.0)],
        "fold_no int, feature_id int, weight double",
    )
    scored_df = apply_weights(features_df, ["post_id", "fold_no"], weights_df).select(
        "post_id", "feature_count", "mean_weight"
    )
    assert "Join" not in physical_plan(scored_df)
    assert sorted(scored_df.collect()) == [
        (1, 4, 0.75),
        (2, 2, -2.0),
        (3, 1, 0.0),
        (4, 0, None),
        (5, 0, None),
    ]
