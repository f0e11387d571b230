"""Shared input loaders for the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.context import (
    FACT_COLUMNS,
    ScoringContext,
    build_context,
    build_post_facts,
)
from lurescope.operators.history import ScoredHistory, score_history
from lurescope.rulebook import Lexicon, RuleBook
from lurescope.sources.context_store import load_context, save_context
from lurescope.sources.rules import read_lexicon, read_rules
from lurescope.sources.tables import (
    MESSAGES_SCHEMA,
    POSTS_SCHEMA,
    SCENARIOS_SCHEMA,
    UPLOADS_SCHEMA,
    read_parquet_stream,
)
from lurescope.toolkit.scratch import scratch_path, scratch_scope

_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "live_posts": MESSAGES_SCHEMA,
    "upload_files": UPLOADS_SCHEMA,
    "readiness_cases": SCENARIOS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using its declared schema if it has one."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a streaming DataFrame."""
    return read_parquet_stream(spark, table_path(data_dir, name), _SCHEMAS[name])


def facts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Preprocess the posts and materialize the given columns."""
    return build_post_facts(
        table(spark, data_dir, "posts"), read_lexicon(spark, data_dir), columns
    )


def history(spark: SparkSession, data_dir: str, *keep: str) -> ScoredHistory:
    """Score all posts, retaining the extra columns in ``keep``."""
    return score_history(
        table(spark, data_dir, "posts"), read_rules(spark, data_dir), keep=keep
    )


def store_context(
    spark: SparkSession, data_dir: str, lexicon: Lexicon, *, for_analysts: bool = False
) -> str:
    """Build the context from all posts, save it to scratch storage, and return its path."""
    folder = scratch_path(spark)
    with scratch_scope(spark):
        save_context(
            build_context(
                table(spark, data_dir, "posts"), lexicon, for_analysts=for_analysts
            ),
            folder,
        )
    return folder


def load_rules_and_context(
    spark: SparkSession, data_dir: str
) -> tuple[RuleBook, ScoringContext]:
    """Return the rule book and the context for all posts, saved and reloaded as a downstream job would read it."""
    rules = read_rules(spark, data_dir)
    return rules, load_context(spark, store_context(spark, data_dir, rules.lexicon))
