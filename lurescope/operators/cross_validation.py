"""Grouped k-fold cross-validation of the text model's agreement with the rules on held-out narratives.

Folds are grouped by narrative to prevent leakage between near-duplicate posts from the same
campaign. Features are extracted once, and the models for all folds are trained and applied together.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import at_least, to_fixed_point, summarize
from lurescope.operators import text_model
from lurescope.operators.prepare import conform_to_schema, with_text_forms
from lurescope.operators.text_model import CLASSES, TrainingOptions
from lurescope.rulebook import Lexicon
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.ordering import with_running_aggregates
from lurescope.toolkit.parallel import run_concurrently, repartition_small_input
from lurescope.toolkit.scratch import stage

FOLDS = 5


def cross_validate(
    scored: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    folds: int = FOLDS,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Return each fold's pseudo-label counts and the metrics of a model trained on the other folds.

    ``<class>_hits`` counts the posts whose model risk reaches the support threshold, and ``auc`` is the
    fraction of positive-negative pairs ranked correctly, with ties counting half. These and the mean
    risks are null for folds with too few training posts. Posts are sampled by the CRC-32 of their id
    rather than by the seed, so the results can be reproduced with any tool.
    """
    split_exprs = (
        f"int(crc32(narrative_signature) % {folds}) AS fold_no",
        "crc32(string(post_id)) AS ticket",
    )
    labels = stage(text_model.pseudo_labels(scored, *split_exprs).drop("risk_score"))
    count_rows = labels.groupBy("fold_no", "pseudo_label").count().collect()
    fold_counts = Counter({(fold, label): count for fold, label, count in count_rows})
    class_totals = {
        label: sum(fold_counts[fold, label] for fold in range(folds))
        for label in CLASSES
    }
    sample_sizes = {
        fold: min(
            *(class_totals[label] - fold_counts[fold, label] for label in CLASSES),
            options.max_docs_per_class,
        )
        for fold in range(folds)
    }
    fold_summary = literal_table(
        scored.sparkSession,
        [
            (fold, size, *(fold_counts[fold, label] for label in CLASSES))
            for fold, size in sample_sizes.items()
        ],
        "fold_no int, docs_per_class bigint, positive_posts bigint, negative_posts bigint",
    )

    def extract_features() -> DataFrame:
        texts = repartition_small_input(
            labels.join(
                conform_to_schema(posts).select("post_id", "original_text"), "post_id"
            ),
            "post_id",
        )
        features = text_model.with_feature_ids(
            with_text_forms(texts), lexicon, options.spans
        )
        return stage(features.select(*labels.columns, "feature_ids"))

    trainable_folds = {
        fold: size
        for fold, size in sample_sizes.items()
        if size >= text_model.MIN_DOCS_PER_CLASS
    }
    candidates, folds_expr = run_concurrently(
        scored.sparkSession,
        extract_features,
        lambda: _training_folds_expr(labels, trainable_folds),
    )
    weights = _train_fold_models(candidates, folds_expr)
    test_posts = candidates.filter(F.col("fold_no").isin(list(trainable_folds)))
    predictions = stage(
        text_model.apply_weights(
            test_posts, ["post_id", "fold_no", "pseudo_label"], weights
        )
    )

    metrics = fold_summary.join(
        _agreement_metrics(predictions), "fold_no", "left"
    ).join(_auc(predictions), "fold_no", "left")
    default_hits = F.when(F.col("fold_no").isin(list(trainable_folds)), 0)
    return metrics.withColumns(
        {
            f"{label}_hits": F.coalesce(f"{label}_hits", default_hits)
            for label in CLASSES
        }
    )


def _training_folds_expr(labels: DataFrame, sample_sizes: dict[int, int]) -> str:
    """Build a SQL expression listing the folds that train on a post, by comparing it with each sample's cutoff row."""
    if not sample_sizes:
        return "CAST(array() AS array<int>)"
    ranks = {
        f"rank_{fold}": (F.col("fold_no") != fold).cast("int") for fold in sample_sizes
    }
    ranked = with_running_aggregates(
        labels, ["pseudo_label"], ["ticket", "post_id"], sums=ranks
    )
    cutoff_exprs = ", ".join(
        f"if(fold_no != {fold} AND rank_{fold} = {size}, {fold}, NULL)"
        for fold, size in sample_sizes.items()
    )
    cutoffs = ranked.selectExpr(
        f"explode(array_compact(array({cutoff_exprs})))",
        "pseudo_label",
        "ticket",
        "post_id",
    )
    membership_exprs = (
        f"if(fold_no != {fold} AND pseudo_label = '{label}' AND array(ticket, post_id) <= array({post_hash}L, {post_id}L), "
        f"{fold}, NULL)"
        for fold, label, post_hash, post_id in cutoffs.collect()
    )
    return f"array_compact(array({', '.join(membership_exprs)}))"


def _train_fold_models(candidates: DataFrame, folds_expr: str) -> DataFrame:
    """Train one model per fold. A post's features are counted once, even if several folds sample it."""
    examples = candidates.selectExpr(
        "*", f"array_join(CAST({folds_expr} AS array<string>), ' ') AS folds"
    )
    shared_counts = text_model.feature_counts(examples.filter("folds != ''"), "folds")
    by_fold = shared_counts.selectExpr(
        "*",
        "explode(CAST(array_remove(split(folds, ' '), '') AS array<int>)) AS fold_no",
    )
    counts = summarize(
        by_fold,
        ["fold_no", "feature_id"],
        **{f"{label}_docs": f"sum({label}_docs)" for label in CLASSES},
    )
    return text_model.with_weights(counts).select("fold_no", "feature_id", "weight")


def _agreement_metrics(predictions: DataFrame) -> DataFrame:
    meets_threshold = at_least("nlp_raw_text_risk", text_model.SUPPORT_THRESHOLD)
    return summarize(
        predictions,
        ["fold_no"],
        **{
            f"{label}_hits": f"count_if(pseudo_label = '{label}' AND {meets_threshold})"
            for label in CLASSES
        },
        **{
            f"{label}_mean_risk": f"avg(nlp_raw_text_risk) FILTER (WHERE pseudo_label = '{label}')"
            for label in CLASSES
        },
    )


def _auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC per fold from a running sum over distinct scores, without materializing pairs."""
    score_bucket = F.expr(f"{to_fixed_point('nlp_raw_text_risk')} AS level")
    histogram = summarize(
        predictions,
        ["fold_no", score_bucket],
        **{label: f"count_if(pseudo_label = '{label}')" for label in CLASSES},
    )
    ranked = with_running_aggregates(
        stage(histogram),
        ["fold_no"],
        ["level"],
        sums={"negative_so_far": F.col("negative")},
    )
    u_statistic = "sum(positive * (negative_so_far - negative / 2))"
    return summarize(
        ranked,
        ["fold_no"],
        auc=f"try_divide({u_statistic}, double(sum(positive)) * sum(negative))",
    )
