"""A text model trained on high-confidence rule verdicts (pseudo-labels) to catch wording the rules miss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lurescope.functions import ngrams
from lurescope.functions.formula import (
    at_least,
    at_most,
    derive_columns,
    sigmoid,
    summarize,
    filter_without_pushdown,
)
from lurescope.functions.ngrams import HASH_DIM, FeatureLimits
from lurescope.functions.reasons import has_any_reason
from lurescope.functions.signatures import content_words
from lurescope.operators.prepare import conform_to_schema, with_text_forms
from lurescope.operators.verdict import HIGH_THRESHOLD
from lurescope.rulebook import Lexicon
from lurescope.toolkit.frames import ProjectionSteps, empty_table, union_all, with_steps
from lurescope.toolkit.parallel import run_concurrently, repartition_small_input
from lurescope.toolkit.sampling import DEFAULT_SEED, draw
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

MIN_DOCS_PER_CLASS = 50
DEFAULT_DOCS_PER_CLASS = 40_000
# Minimum risk at which the model's prediction counts as support for the rules.
SUPPORT_THRESHOLD = 0.70
WEIGHTS_SCHEMA = "feature_id int, positive_docs bigint, negative_docs bigint, docs_per_class bigint, weight double"
CLASSES = ("positive", "negative")

_SMOOTHING = 0.5
_MAX_WEIGHT = 5.0
_MIN_TEXT_LENGTH = 35
_BENIGN_RISK_THRESHOLD = 0.20
_ROWS_PER_SLICE = 1024

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TextModel:
    """Log-odds weights per feature id; missing ids have weight 0. The table has at most ``HASH_DIM`` rows."""

    weights: DataFrame
    scale: float = 1.0
    spans: FeatureLimits = FeatureLimits()


@dataclass(frozen=True)
class TrainingOptions:
    """Maximum sample size per class, sampling seed, and limits on how much of each text is featurized."""

    max_docs_per_class: int = DEFAULT_DOCS_PER_CLASS
    seed: int = DEFAULT_SEED
    spans: FeatureLimits = FeatureLimits()


@dataclass(frozen=True)
class TrainingResult:
    """A one-row training summary and the model, which is ``None`` if there were too few posts."""

    summary: DataFrame
    model: TextModel | None


def pseudo_labels(scored_posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Label and return posts that have enough text and that the rules score as clearly manipulative or benign."""
    is_positive = f"{at_least('risk_score', HIGH_THRESHOLD)} AND has_strong_reason"
    is_negative = f"{at_most('risk_score', _BENIGN_RISK_THRESHOLD)} AND {has_any_reason('reason_codes', ['LOW_CONTENT_RISK'])}"
    labelled = scored_posts.filter(
        f"stripped_char_len >= {_MIN_TEXT_LENGTH} AND has_text_signature"
    ).selectExpr(
        "post_id",
        f"CASE WHEN {is_positive} THEN 'positive' WHEN {is_negative} THEN 'negative' END AS pseudo_label",
        "risk_score",
        *extra_columns,
    )
    return filter_without_pushdown(labelled, "pseudo_label IS NOT NULL")


def with_feature_ids(
    texts: DataFrame, lexicon: Lexicon, spans: FeatureLimits = FeatureLimits()
) -> DataFrame:
    """Add ``feature_ids`` and ``feature_count`` to rows that have ``words``."""
    return with_steps(texts, _feature_steps, lexicon.stopword, spans)


def train_model(
    labels: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingResult:
    """Fit per-feature log-odds weights on a class-balanced sample of posts.

    Sampling uses ids only; unsampled posts are filtered out before any text is shuffled.
    """
    spark = labels.sparkSession
    labels = stage(labels.select("post_id", "pseudo_label"))
    class_counts = dict.fromkeys(CLASSES, 0) | dict(
        labels.groupBy("pseudo_label").count().collect()
    )
    docs_per_class = min(*class_counts.values(), options.max_docs_per_class)
    can_train = docs_per_class >= MIN_DOCS_PER_CLASS

    def sample_class(label: str) -> DataFrame:
        class_rows = labels.filter(F.col("pseudo_label") == label)
        return draw(
            class_rows,
            "post_id",
            docs_per_class,
            options.seed,
            population=class_counts[label],
        )

    if can_train:
        sample = union_all(
            run_concurrently(
                spark, *(partial(sample_class, label) for label in CLASSES)
            )
        )
        texts = conform_to_schema(posts).select("post_id", "original_text")
        documents = with_text_forms(
            repartition_small_input(
                stage(
                    bitmap_prefilter(texts, sample, "post_id").join(sample, "post_id")
                ),
                "post_id",
            )
        )
        featurized = with_feature_ids(documents, lexicon, options.spans)
        fitted_weights = log_odds(
            derive_columns(featurized, {"docs_per_class": f"{docs_per_class}L"}),
            "docs_per_class",
        )
        weights = stage(
            fitted_weights.select(*StructType.fromDDL(WEIGHTS_SCHEMA).names)
        )
    else:
        weights = empty_table(spark, WEIGHTS_SCHEMA)

    summary = weights.selectExpr(
        *(f"{class_counts[label]}L AS {label}_candidates" for label in CLASSES),
        f"{docs_per_class}L AS train_docs_per_class",
        f"{can_train} AS trained",
        f"{HASH_DIM} AS hash_dim",
        *(f"sum({label}_docs) AS {label}_doc_features" for label in CLASSES),
    )
    return TrainingResult(
        summary, TextModel(weights, spans=options.spans) if can_train else None
    )


def score_with_model(
    texts: DataFrame, ids: Sequence[str], model: TextModel | None, lexicon: Lexicon
) -> DataFrame:
    """Compute the mean feature weight and ``nlp_raw_text_risk`` for each row of ``texts``, which must have ``words``.

    Both are null if there are no features or no model. Features are never shuffled: each task looks them
    up in the broadcast weights, bounded by ``HASH_DIM``, and sums the weights before the shuffle.
    """
    featurized = with_feature_ids(
        texts, lexicon, FeatureLimits() if model is None else model.spans
    )
    if model is None:
        return featurized.selectExpr(
            *ids,
            "feature_count",
            "double(NULL) AS mean_weight",
            "double(NULL) AS nlp_raw_text_risk",
        )
    return apply_weights(
        featurized, ids, model.weights.select("feature_id", "weight"), model.scale
    )


def apply_weights(
    featurized: DataFrame, ids: Sequence[str], weights: DataFrame, scale: float = 1.0
) -> DataFrame:
    """Score rows that have ``feature_ids``. Any ``ids`` columns also present in ``weights`` select the model to use."""
    model_keys = weights.drop("feature_id", "weight").columns
    features = featurized.select(*ids, "feature_ids")
    schema = (
        StructType(features.schema.fields[:-1])
        .add("features", "integer")
        .add("weight", "double")
    )
    weight_sums = features.mapInArrow(_make_weight_sum_udf(weights, model_keys), schema)
    totals = summarize(
        weight_sums, ids, feature_count="int(sum(features))", total_weight="sum(weight)"
    )
    return derive_columns(
        totals,
        {"mean_weight": "try_divide(total_weight, feature_count)"},
        {"nlp_raw_text_risk": sigmoid(f"{scale}D * mean_weight")},
    ).drop("total_weight")


def log_odds(featurized: DataFrame, *model_keys: str) -> DataFrame:
    """Compute each feature's document frequency per ``pseudo_label`` and its ``weight``, grouped by ``model_keys``."""
    return with_weights(feature_counts(featurized, *model_keys))


def feature_counts(featurized: DataFrame, *keys: str) -> DataFrame:
    """Compute each feature's document frequency per ``pseudo_label``, grouped by ``keys``."""
    return (
        # With a plain explode, Spark infers a filter for empty arrays that evaluates the ids twice more.
        featurized.select(
            *keys, "pseudo_label", F.explode_outer("feature_ids").alias("feature_id")
        )
        .filter("feature_id IS NOT NULL")
        .groupBy(*keys, "feature_id")
        .agg(
            *(
                F.expr(f"count_if(pseudo_label = '{label}') AS {label}_docs")
                for label in CLASSES
            )
        )
    )


def with_weights(counts: DataFrame) -> DataFrame:
    """Add the smoothed, clipped log-odds ``weight`` to the output of ``feature_counts``."""
    odds = f"(positive_docs + {_SMOOTHING}D) / (negative_docs + {_SMOOTHING}D)"
    return derive_columns(
        counts,
        {"weight": f"least({_MAX_WEIGHT}D, greatest(-{_MAX_WEIGHT}D, ln({odds})))"},
    )


def _make_weight_sum_udf(
    weights: DataFrame, model_keys: Sequence[str]
) -> Callable[[_Batches], _Batches]:
    """Build a ``mapInArrow`` function that replaces each row's ``feature_ids`` with their count and total weight.

    A post has hundreds of features, and a join would need one row for each. A model has at most ``HASH_DIM``
    weights regardless of training set size, so it is sent to the executors as a dense array and indexed locally.
    """
    valid_weights = weights.dropna().filter(
        F.col("feature_id").between(0, HASH_DIM - 1)
    )
    models = summarize(
        valid_weights,
        model_keys,
        entries="collect_list(struct(feature_id, double(weight)))",
    ).toArrow()
    # The last row stays zero, for posts without a model.
    weight_matrix = np.zeros((len(models) + 1, HASH_DIM))
    for model_index, entries in enumerate(models["entries"]):
        feature_ids, values = entries.values.flatten()
        weight_matrix[model_index, feature_ids.to_numpy()] = values.to_numpy()

    # Nested functions are pickled by value, so the package does not need to be installed on the executors.
    def get_model_keys(rows: pa.RecordBatch | pa.Table) -> list[tuple]:
        return list(
            zip(*(rows[key].to_pylist() for key in model_keys), strict=True)
        ) or [()] * len(rows)

    model_index_by_key = {
        key: model_index for model_index, key in enumerate(get_model_keys(models))
    }

    def sum_weights(batches: _Batches) -> _Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                rows = batch.slice(start, _ROWS_PER_SLICE)
                counts = rows["feature_ids"].value_lengths().fill_null(0)
                row_indices = np.repeat(np.arange(len(rows)), counts.to_numpy())
                model_indices = np.array(
                    [model_index_by_key.get(key, -1) for key in get_model_keys(rows)]
                )
                feature_weights = weight_matrix[
                    model_indices[row_indices], rows["feature_ids"].flatten().to_numpy()
                ]
                sums = pa.array(
                    np.bincount(row_indices, feature_weights, len(rows)), pa.float64()
                )
                yield rows.drop_columns("feature_ids").append_column(
                    "features", counts
                ).append_column("weight", sums)

    return sum_weights


def _feature_steps(stopwords: tuple[str, ...], spans: FeatureLimits) -> ProjectionSteps:
    return [
        {"model_words": content_words("words", stopwords, ngrams.MIN_WORD_LENGTH)},
        {
            "word_ids": ngrams.word_ngram_ids("model_words", spans.word_span),
            "character_line": ngrams.char_ngram_text(
                "model_words", spans.character_span
            ),
        },
        {"feature_ids": ngrams.all_feature_ids("word_ids", "character_line")},
        {"feature_count": F.size("feature_ids")},
    ]
