"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
ID (the ``name`` column). Adjacent pairs of IDs are then assigned IDs in the same way, level by level,
until each text has a single ID. IDs come from comparing contents, so two texts share an identity only
if they are equal. The texts are normalised and shuffled once; all later levels shuffle only integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.arrays import let
from lurescope.llm.arguments import require_positive
from lurescope.llm.rows import (
    WHITESPACE_CHAR_CLASS,
    row_key,
    repartition_texts,
    replicate_rows,
    select_texts,
)
from lurescope.toolkit.frames import literal_table, union_all
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.parallel import sql_settings
from lurescope.toolkit.scratch import stage

BLOCK_BYTES = 4096

_ID_BITS_PER_TASK = 36
# Skewed blocks are salted into buckets sized so that an average shuffle partition holds this many.
_SLICES_PER_PARTITION = 4
_SAMPLED_TEXTS_PER_SLICE = 25


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text; not used for grouping) and ``row_key``. Exactly one row per group is
    kept, even among duplicate rows: the one with the most code points, then the smallest ``doc_id``,
    nulls last. Null, empty and blank texts form one group. The blocks of a very long text are
    distributed across tasks, and each doubling of its length adds one level.
    """
    require_positive(block_bytes=block_bytes)
    identities = stage(
        _compute_text_identities(partition_blocks(documents, block_bytes))
    )
    sort_key = F.struct((-F.col("code_points")).alias("brevity"), "row_key", "row")
    groups = identities.groupBy("identity").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return lookup(identities, ["row"], identity=groups).select(
        "row_key.doc_id",
        F.col("best.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    decisions = find_exact_duplicates(documents, block_bytes)
    return replicate_rows(
        documents, row_key(), decisions.selectExpr("row_key", "int(kept) AS times")
    )


def partition_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split texts into blocks and repartition by ``hash``, with a ``salt`` to spread skewed blocks across tasks."""
    hashed = _split_into_blocks(repartition_texts(documents), block_bytes).withColumn(
        "hash", F.xxhash64("content")
    )
    with_bucket_counts = hashed.join(
        F.broadcast(_find_skewed_blocks(documents, block_bytes)), "hash", "left"
    )
    salted = with_bucket_counts.withColumn(
        "salt", F.pmod(F.hash("row", "position"), F.col("slices"))
    )
    return salted.drop("slices").repartition("hash", "salt")


def _find_skewed_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``hash`` and salt bucket count (``slices``) of each block too frequent for one bucket.

    There are at most a few per shuffle partition. Frequencies are estimated from a sample of the
    texts; sampling error affects only load balancing, never which blocks get the same ID.
    """
    total_buckets = (
        sql_settings(documents).numShufflePartitions() * _SLICES_PER_PARTITION
    )
    fraction = min(
        1.0, total_buckets * _SAMPLED_TEXTS_PER_SLICE / max(documents.count(), 1)
    )
    sample = _split_into_blocks(
        select_texts(documents).sample(fraction, seed=0), block_bytes
    )
    counts = sample.select(F.xxhash64("content").alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(total_buckets + 1))
    bucket_size = max(top_counts.pop(None, 0) / total_buckets, 1)
    skewed = [
        (key, math.ceil(count / bucket_size))
        for key, count in top_counts.items()
        if count > bucket_size
    ]
    return literal_table(documents.sparkSession, skewed, "hash bigint, slices int")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each ``row`` into ``parts`` blocks, each with its ``position`` and ``content``.

    An empty text yields one empty block. Row IDs are valid for only one scan of the input, so each
    row's metadata (``facts``) is attached to its first block. Sorting ensures that a retried task
    assigns the same IDs.
    """
    normalised = F.regexp_replace("text", f"[{WHITESPACE_CHAR_CLASS}]+", "").cast(
        "binary"
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    rows = sorted_texts.withColumns(
        {"row": F.monotonically_increasing_id(), "normalised": normalised}
    )
    metadata = F.struct(
        row_key().alias("row_key"),
        F.length("text").alias("code_points"),
        F.sha2("normalised", 256).alias("text_sha256"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("normalised"), F.lit(1)), F.lit(block_bytes)
    )
    # Reading a binary column copies it, so bind it once to avoid a copy per block.
    contents = let(
        "normalised",
        lambda data: F.transform(
            starts, lambda start: F.substring(data, start, block_bytes)
        ),
    )
    with_metadata = rows.select(
        "row", "normalised", metadata.alias("facts"), F.size(starts).alias("parts")
    )
    blocks = with_metadata.select(
        "row", "parts", "facts", F.posexplode(contents).alias("position", "content")
    )
    return blocks.withColumn("facts", F.when(F.col("position") == 0, F.col("facts")))


def _compute_text_identities(blocks: DataFrame) -> DataFrame:
    """Return each row's metadata and ``identity``: the level at which it reduces to a single ID, and that ID."""
    levels = [_assign_content_ids(blocks)]
    max_parts = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_parts - 1).bit_length()):
        levels.append(
            _assign_content_ids(_pair_adjacent_ids(levels[-1].filter("parts > 1")))
        )
    identities = union_all(
        content_ids.filter("parts = 1").select(
            "row", F.struct(F.lit(level).alias("level"), "name").alias("identity")
        )
        for level, content_ids in enumerate(levels)
    )
    return (
        levels[0]
        .filter("position = 0")
        .select("row", "facts.*")
        .join(identities, "row")
    )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Build the next level's items by pairing adjacent IDs; an unpaired last ID forms its own item.

    The range partitioning key includes the row, which spreads skewed pairs across partitions.
    """
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    pairs = content_ids.groupBy(
        "row",
        F.expr("(parts + 1) div 2 AS parts"),
        F.expr("position div 2 AS position"),
    )
    items = pairs.agg(F.concat_ws(",", left, right).cast("binary").alias("content"))
    hashed = items.withColumns(
        {"hash": F.xxhash64("content"), "salt": F.lit(None).cast("int")}
    )
    return hashed.repartitionByRange("hash", "row", "position")


def _assign_content_ids(items: DataFrame) -> DataFrame:
    """Replace the ``content`` of pre-partitioned items with one ID (``name``) per distinct value.

    IDs are assigned independently in each sorted batch, then merged for runs split by a batch
    boundary or by salting. The hash is used only to co-locate equal contents.
    """
    passthrough = items.drop("content", "hash", "salt")
    ordered = items.sortWithinPartitions("hash", "content")
    with_ids = stage(
        ordered.mapInArrow(
            _assign_run_ids, f"{passthrough.schema.toDDL()}, name bigint, edge binary"
        )
    )
    min_id = F.min("name").over(Window.partitionBy("edge"))
    id_mapping = (
        with_ids.filter("edge IS NOT NULL")
        .select("name", min_id.alias("shared"))
        .filter("name != shared")
    )
    merged_id = F.coalesce("shared", "name").alias("name")
    return with_ids.join(stage(id_mapping), "name", "left").select(
        *passthrough.columns, merged_id
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an ID to each run of equal content. Runs that may span batches emit their content once, as ``edge``."""
    last_id = TaskContext.get().partitionId() << _ID_BITS_PER_TASK
    for batch in batches:
        contents = batch["content"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.concatenate(
            [[True], pc.not_equal(contents[1:], contents[:-1])]
        )
        ids = last_id + np.cumsum(is_run_start)
        last_id = ids[-1]
        may_span_batches = np.isin(hashes, hashes[[0, -1]]) | batch[
            "salt"
        ].is_valid().to_numpy(zero_copy_only=False)
        edges = pc.if_else(is_run_start & may_span_batches, contents, None)
        yield batch.drop_columns(["content", "hash", "salt"]).append_column(
            "name", ids
        ).append_column("edge", edges)
