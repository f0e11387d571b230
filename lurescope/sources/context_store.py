"""Save and load the scoring context (author and cluster tables, text model) as versioned releases in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.ngrams import HASH_DIM, FeatureLimits
from lurescope.operators.context import ScoringContext
from lurescope.operators.increments import (
    AUTHOR_PROFILE_SCHEMA,
    NARRATIVE_PROFILE_SCHEMA,
)
from lurescope.operators.text_model import TextModel, TrainingResult
from lurescope.sources.layers import KeyedTable
from lurescope.sources.ledger import append_load
from lurescope.sources.releases import Catalog, Draft, Release, drafting
from lurescope.sources.sinks import read_table
from lurescope.toolkit.files import exists
from lurescope.toolkit.parallel import run_concurrently

AUTHORS = "author_stats"
CLUSTERS = "coordination_stats"
BASELINE = "burst_baseline"
MODEL_WEIGHTS = "text_model"
MODEL_METADATA = "text_model_metadata"

AUTHOR_TABLE = KeyedTable(
    AUTHORS,
    f"{AUTHOR_PROFILE_SCHEMA}, author_post_count_full bigint, author_risk double, author_reasons string",
    "author_hash",
)
CLUSTER_TABLE = KeyedTable(
    CLUSTERS,
    f"{NARRATIVE_PROFILE_SCHEMA}, example_text string, coordination_risk double, cluster_confidence_score double, "
    "coordination_reasons string",
    "narrative_signature",
)


@dataclass(frozen=True, kw_only=True)
class StoredContext(ScoringContext):
    """A context backed by a ``release``. Scoring reads that release, so use a ``ScoringContext`` for modified tables."""

    release: Release

    def about(self, posts_df: DataFrame) -> ScoringContext:
        """Filter each part of a multi-part table to the posts' keys, so a micro-batch never shuffles the full table."""

        def lookup_rows(table: KeyedTable, full_df: DataFrame) -> DataFrame:
            has_multiple_parts = len(self.release.parts.get(table.name, [])) > 1
            return (
                table.search(self.release, posts_df.select(table.key))
                if has_multiple_parts
                else full_df
            )

        return ScoringContext(
            lookup_rows(AUTHOR_TABLE, self.authors),
            lookup_rows(CLUSTER_TABLE, self.clusters),
            self.model,
        )


def save_context(context: ScoringContext, folder: str) -> None:
    """Publish a context as the folder's next release. See ``put_context`` for what is replaced."""
    with drafting(context.authors.sparkSession, folder) as draft:
        put_context(draft, context)


def put_context(draft: Draft, context: ScoringContext) -> None:
    """Replace everything except the text model with the context's authors, clusters and ``facts``, if any."""
    clear_context(draft)
    add_context(draft, context)


def clear_context(draft: Draft) -> None:
    """Drop all tables and metadata from a draft, except those of the text model."""
    draft.drop(*(set(draft.parts) - {MODEL_WEIGHTS, MODEL_METADATA}))
    for key in set(draft.notes) - {MODEL_WEIGHTS}:
        del draft.notes[key]


def add_context(draft: Draft, context: ScoringContext) -> None:
    """Write the context's authors, clusters and optional ``facts`` to a draft that has already been cleared."""
    run_concurrently(
        draft.spark,
        lambda: None if context.facts is None else append_load(draft, context.facts),
        lambda: draft.put(AUTHORS, context.authors),
        lambda: draft.put(CLUSTERS, context.clusters),
    )


def load_context(
    spark: SparkSession, folder: str, release_no: int | None = None
) -> StoredContext:
    """Load the current release, or an earlier one by number, without triggering a Spark job.

    Missing tables load as empty, so scoring falls back to content only. Raises ``RuntimeError`` if the folder's
    first context was partially written but never published. The result is readable while its release is retained.
    """
    catalog = Catalog(spark, folder)
    if not catalog.numbers and any(
        exists(spark, f"{folder}/{table}") for table in (AUTHORS, CLUSTERS)
    ):
        raise RuntimeError(
            f"The context in {folder} is incomplete; finish or repeat the job that writes it"
        )
    return load_release_context(
        catalog.in_force() if release_no is None else catalog.release(release_no)
    )


def load_release_context(release: Release) -> StoredContext:
    """Load the authors, clusters and text model from a release."""
    return StoredContext(
        AUTHOR_TABLE.read(release),
        CLUSTER_TABLE.read(release),
        _load_release_model(release),
        release=release,
    )


def resolve_context(
    spark: SparkSession, source: ScoringContext | str
) -> ScoringContext:
    """Load the current context if ``source`` is a folder path; otherwise return it unchanged."""
    return load_context(spark, source) if isinstance(source, str) else source


def save_training(training: TrainingResult, folder: str) -> DataFrame:
    """Publish a release with a new text model and return the model's stored metadata."""
    with drafting(training.summary.sparkSession, folder) as draft:
        return write_training(draft, training)


def write_training(draft: Draft, training: TrainingResult) -> DataFrame:
    """Overwrite the model and its metadata, and return the metadata. If training produced no model, drop the old one."""
    model = training.model
    limits = (FeatureLimits() if model is None else model.spans)._asdict()
    if model is None:
        draft.drop(MODEL_WEIGHTS)
        draft.notes.pop(MODEL_WEIGHTS, None)
    else:
        draft.put(MODEL_WEIGHTS, model.weights)
        draft.notes[MODEL_WEIGHTS] = {
            "hash_dim": HASH_DIM,
            "scale": model.scale,
            "spans": limits,
        }
    scale = F.lit(None if model is None else model.scale).cast("double")
    settings = {"scale": scale} | {
        name: F.lit(limit).cast("int") for name, limit in limits.items()
    }
    return draft.put(MODEL_METADATA, training.summary.withColumns(settings))


def load_model(spark: SparkSession, folder: str) -> TextModel | None:
    """Load the current text model. Return None if there is none or the last training run produced no model."""
    return _load_release_model(Catalog(spark, folder).in_force())


def load_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly risk baseline that a full scoring run writes for burst alerts."""
    baseline_df = read_table(spark, folder, BASELINE)
    if baseline_df is None:
        raise FileNotFoundError(
            f"{folder} has no {BASELINE}; a full scoring run writes one"
        )
    return baseline_df


def _load_release_model(release: Release) -> TextModel | None:
    settings = release.notes.get(MODEL_WEIGHTS)
    if settings is None:
        return None
    if settings["hash_dim"] != HASH_DIM:
        raise ValueError(
            f"The model in {release.folder} does not have {HASH_DIM} feature slots; train it again"
        )
    return TextModel(
        release.scan(MODEL_WEIGHTS),
        settings["scale"],
        FeatureLimits(**settings["spans"]),
    )
