"""Helpers for selecting, keying, filtering and replicating corpus rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.toolkit.frames import union_all
from lurescope.toolkit.parallel import repartition_small_input
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter, bitmap_prefilter_complement

WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )


def repartition_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply ``select_texts`` and repartition small inputs across all cores."""
    return repartition_small_input(
        select_texts(documents, *extra_cols), "doc_id", "text"
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHAR_CLASS}]+")), F.lit(0)
    ).cast("bigint")


def row_key(*extra_cols: Column | str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    content_hash = F.xxhash64(
        F.coalesce(F.col("text").cast("string"), F.lit("")), *extra_cols
    )
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        content_hash.alias("content"),
    )


def replicate_rows(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Emit ``times`` copies of each document. ``decisions`` must contain every row's ``key`` as ``row_key``.

    Rows with the same key are represented by the one whose non-text columns sort first. Most rows
    with a unique key and ``times = 1`` skip the shuffle, and no text is shuffled twice.
    """
    key_totals = decisions.groupBy("row_key").agg(
        F.count("*").alias("rows"), F.sum("times").alias("times")
    )
    overrides = stage(key_totals.filter("rows > 1 OR times != 1"))
    # Match the join key type exactly: even a nullability mismatch adds a cast that reshuffles the texts.
    join_key = key.cast(overrides.schema["row_key"].dataType)
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    keyed = documents.select(
        join_key.alias("row_key"),
        tiebreaker.alias("others"),
        F.struct("*").alias("document"),
    )

    parts = []
    duplicate_keys = overrides.filter("rows > 1")
    if not duplicate_keys.isEmpty():
        duplicates = bitmap_prefilter(keyed, duplicate_keys, "row_key")
        keyed = bitmap_prefilter_complement(keyed, duplicate_keys, "row_key")
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("others")
        )
        parts.append(
            duplicates.withColumn("place", row_number)
            .filter("place = 1")
            .join(overrides, "row_key", "left")
        )
    parts.append(
        bitmap_prefilter(keyed, overrides, "row_key").join(overrides, "row_key", "left")
    )
    parts.append(bitmap_prefilter_complement(keyed, overrides, "row_key"))
    copies = F.explode(F.expr("array_repeat(true, int(coalesce(times, 1)))"))
    return union_all(parts).select("document", copies).select("document.*")
