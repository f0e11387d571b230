"""Test text model training and scoring against brute-force implementations and on held-out posts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from statistics import mean

import pytest

from lurescope.functions.ngrams import WHOLE_TEXT
from lurescope.operators.cross_validation import cross_validate
from lurescope.operators.live import score_messages
from lurescope.operators.prepare import with_text_forms
from lurescope.operators.text_model import (
    DEFAULT_DOCS_PER_CLASS,
    TextModel,
    TrainingOptions,
    score_with_model,
    train_model,
)
from lurescope.queries import context, inputs
from lurescope.queries import text_model as queries
from lurescope.sources.context_store import load_context, load_model, save_training
from lurescope.sources.rules import read_lexicon
from lurescope.toolkit.sampling import draw
from tests import brute_force
from tests.helpers import SqlEngine, assert_same_rows, make_df, collect_by_key, records


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def posts(spark, data_dir):
    return inputs.table(spark, data_dir, "posts")


@pytest.fixture(scope="module")
def lexicon(spark, data_dir):
    return read_lexicon(spark, data_dir)


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return make_df(
        spark,
        SqlEngine(data_dir).rows("pseudo_labels"),
        "post_id bigint, pseudo_label string",
    )


@pytest.fixture(scope="module")
def features(posts, lexicon):
    return {
        row["post_id"]: brute_force.feature_ids(row["original_text"], lexicon.stopword)
        for row in records(posts)
    }


@pytest.fixture(scope="module")
def expected_weights(labels, features):
    dfs_by_label = {
        label: labels.filter(labels.pseudo_label == label)
        for label in ("positive", "negative")
    }
    docs_per_class = min(class_df.count() for class_df in dfs_by_label.values())
    positive_counts, negative_counts = (
        Counter(
            feature_id
            for row in draw(class_df, "post_id", docs_per_class).collect()
            for feature_id in features[row.post_id]
        )
        for class_df in dfs_by_label.values()
    )
    return [
        {
            "feature_id": feature_id,
            "positive_docs": positive_counts[feature_id],
            "negative_docs": negative_counts[feature_id],
            "docs_per_class": docs_per_class,
            "weight": sorted(
                [
                    -5.0,
                    math.log(
                        (positive_counts[feature_id] + 0.5)
                        / (negative_counts[feature_id] + 0.5)
                    ),
                    5.0,
                ]
            )[1],
        }
        for feature_id in positive_counts | negative_counts
    ]


def test_hashed_ngram_features_match_brute_force(spark, data_dir, features):
    expected = [
        {"post_id": post_id, "feature_ids": sorted(ids), "feature_count": len(ids)}
        for post_id, ids in features.items()
    ]
    assert_same_rows(queries.hashed_ngram_features(spark, data_dir), expected)


def test_cross_validation_includes_untrainable_folds(spark, small_data):
    history = inputs.history(spark, small_data)
    folds = cross_validate(
        history.posts, history.source, history.rules.lexicon, 3, TrainingOptions(10)
    ).collect()
    assert sorted((*row[:2], *row[4:]) for row in folds) == [
        (fold, 10, *[None] * 5) for fold in range(3)
    ]


def make_alternating_label_posts(spark, count, prefix=""):
    """Build posts with alternating labels whose texts differ only in the last word."""
    return spark.range(count).selectExpr(
        "id AS post_id",
        "if(id % 2 = 0, 'positive', 'negative') AS pseudo_label",
        f"concat('{prefix}', if(id % 2 = 0, 'jackpot', 'harbour')) AS original_text",
    )


def test_docs_per_class_can_exceed_default(spark, lexicon):
    docs_per_class = DEFAULT_DOCS_PER_CLASS + 500
    labelled_df = make_alternating_label_posts(spark, 2 * docs_per_class + 100)
    [summary] = records(
        train_model(
            labelled_df, labelled_df, lexicon, TrainingOptions(docs_per_class)
        ).summary
    )
    assert summary["train_docs_per_class"] == docs_per_class
    assert summary["positive_doc_features"] == docs_per_class * len(
        brute_force.feature_ids("jackpot", ())
    )


def test_whole_text_model_persists_spans_and_scores_without_truncation(
    spark, lexicon, tmp_path
):
    labelled_df = make_alternating_label_posts(spark, 100, "filler " * 200)

    def get_risk_by_label(model):
        scores_df = score_with_model(
            with_text_forms(labelled_df), ["post_id", "pseudo_label"], model, lexicon
        )
        return {row.pseudo_label: row.nlp_raw_text_risk for row in scores_df.collect()}

    assert get_risk_by_label(train_model(labelled_df, labelled_df, lexicon).model) == {
        "positive": 0.5,
        "negative": 0.5,
    }
    save_training(
        train_model(
            labelled_df, labelled_df, lexicon, TrainingOptions(spans=WHOLE_TEXT)
        ),
        str(tmp_path),
    )
    whole_text_risks = get_risk_by_label(load_model(spark, str(tmp_path)))
    assert whole_text_risks["positive"] > 0.9 > 0.1 > whole_text_risks["negative"]


@pytest.mark.parametrize(
    ("opinion", "floor"), [(0.69, 0.0), (0.70, 0.50), (0.80, 0.66), (0.90, 0.72)]
)
def test_model_increases_risk_only_for_messages_with_rule_signals(
    spark, rules, tmp_path, opinion, floor
):
    benign_text = "a quiet walk along the river before dinner"
    texts = {"calm": benign_text, "excited": benign_text + "!", "no words": "🎈"}
    weights = [
        (feature_id, math.log(opinion / (1 - opinion)))
        for feature_id in brute_force.feature_ids(benign_text, rules.lexicon.stopword)
    ]
    scoring_context = replace(
        load_context(spark, str(tmp_path)),
        model=TextModel(make_df(spark, weights, "feature_id int, weight double")),
    )
    scored = collect_by_key(
        score_messages(
            make_df(spark, texts.items(), "message_id string, text string"),
            rules,
            scoring_context,
        ),
        "message_id",
    )

    assert (scored["calm"]["nlp_raw_text_risk"], scored["calm"]["nlp_text_risk"]) == (
        pytest.approx(opinion),
        None,
    )
    assert scored["calm"]["risk_score"] == scored["calm"]["rule_content_risk"]
    assert scored["excited"]["risk_score"] == max(
        floor, scored["excited"]["rule_content_risk"]
    )
    assert ("NLP_TEXT_MODEL_SUPPORT" in scored["excited"]["top_reasons"]) == (floor > 0)
    assert scored["no words"]["nlp_raw_text_risk"] is None
