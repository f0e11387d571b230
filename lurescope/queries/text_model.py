"""Queries that train and evaluate the text model and discover candidate phrases for new rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.ngrams import FeatureLimits
from lurescope.operators import text_model
from lurescope.operators.cross_validation import cross_validate
from lurescope.operators.phrases import PHRASE_COLUMNS, find_unlisted_phrases
from lurescope.operators.prepare import with_text_forms
from lurescope.plans.scoring_run import train_into
from lurescope.queries import inputs
from lurescope.sources.context_store import load_model
from lurescope.sources.releases import drafting
from lurescope.sources.rules import read_lexicon
from lurescope.toolkit.frames import empty_table
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.scratch import scratch_path, scratch_scope


def pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training labels to the posts that the rules classify with high confidence."""
    return text_model.pseudo_labels(inputs.history(spark, data_dir).posts)


def hashed_ngram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature ids of each post's word and character n-grams, in ascending order."""
    texts_df = with_text_forms(
        repartition_small_input(inputs.table(spark, data_dir, "posts"), "post_id")
    )
    features_df = text_model.with_feature_ids(texts_df, read_lexicon(spark, data_dir))
    return features_df.select("post_id", "feature_ids", "feature_count")


def train_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then return its reloaded weights; the result is empty if training is skipped."""
    model_dir = scratch_path(spark)
    _train_and_save_model(spark, data_dir, model_dir)
    model = load_model(spark, model_dir)
    return (
        empty_table(spark, text_model.WEIGHTS_SCHEMA)
        if model is None
        else model.weights
    )


def text_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training data, or report that there were too few high-confidence posts."""
    return _train_and_save_model(spark, data_dir, scratch_path(spark)).drop(
        "scale", *FeatureLimits._fields
    )


def text_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live message with the saved model, using only the message text."""
    model_dir = scratch_path(spark)
    _train_and_save_model(spark, data_dir, model_dir)
    messages_df = (
        inputs.table(spark, data_dir, "live_posts")
        .selectExpr("message_id", "text AS original_text")
        .distinct()
    )
    texts_df = with_text_forms(repartition_small_input(messages_df, "message_id"))
    return text_model.score_with_model(
        texts_df,
        ["message_id"],
        load_model(spark, model_dir),
        read_lexicon(spark, data_dir),
    )


def cross_validate_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model against the pseudo-labels of held-out narratives with five-fold cross-validation."""
    history = inputs.history(spark, data_dir)
    return cross_validate(history.posts, history.source, history.rules.lexicon)


def discover_lure_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases that several authors use in suspicious or coordinated posts that no pattern matches."""
    history = inputs.history(spark, data_dir, *PHRASE_COLUMNS)
    return find_unlisted_phrases(history.posts, history.rules.lexicon)


def _train_and_save_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    with scratch_scope(spark), drafting(spark, model_dir) as draft:
        return train_into(draft, inputs.history(spark, data_dir))
