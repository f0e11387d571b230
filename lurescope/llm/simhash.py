"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

A covering family is a set of bit masks in which any ``radius`` bits are all cleared by at least one
mask. Fingerprints within the radius therefore always share a bucket, so there are no false negatives.
Only distinct fingerprints are searched, and oversized buckets are split with another covering family,
so the work per bucket is bounded regardless of the number of near-duplicates.
"""

from __future__ import annotations

import random
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.arguments import require_below, require_positive
from lurescope.llm.batches import as_list, map_texts
from lurescope.llm.rows import row_key, repartition_texts, replicate_rows
from lurescope.toolkit.components import connected_components
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_HAMMING_RADIUS = 2
DEFAULT_BUCKET_LIMIT = 64

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BUCKET_KEYS = ["visible", "mask"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(
    text: Column | str, shingle_words: int = DEFAULT_SHINGLE_WORDS
) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "bigint")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
) -> DataFrame:
    """Cluster texts into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row. Exactly
    one row per component is kept, even among exact duplicates: the one with the smallest ``doc_id`` (nulls
    last), which is also the ``component_id``. Each text is fingerprinted by one task, regardless of length.
    """
    require_below(DEFAULT_BUCKET_LIMIT.bit_length(), radius=radius)
    node = fingerprint("text", shingle_words).alias("node")
    hashed = repartition_texts(documents).select(row_key().alias("row_key"), node)
    rows = stage(hashed.withColumn("row", F.monotonically_increasing_id()))
    nodes = stage(
        rows.groupBy("node").agg(F.min(F.struct("row_key", "row")).alias("first"))
    )
    edges = find_hamming_edges(nodes.select("node"), radius)
    components = stage(connected_components(edges).join(nodes, "node"))
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    clustered_nodes = lookup(components, ["node"], component=representatives).select(
        "node", "leader"
    )
    node_representatives = nodes.join(clustered_nodes, "node", "left").select(
        "node", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(rows, ["row"], node=node_representatives).select(
        "row_key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.row_key.doc_id").alias("component_id"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_HAMMING_RADIUS,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, preserving all input columns."""
    decisions = find_near_duplicates(documents, shingle_words, radius)
    return replicate_rows(
        documents, row_key(), decisions.selectExpr("row_key", "int(kept) AS times")
    )


def build_covering_masks(radius: int, seed: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed 64-bit masks such that some mask clears any given ``radius`` bits.

    Each bit gets a non-zero label of ``radius + 1`` bits, and mask ``v`` keeps the bits whose label has
    an odd dot product with ``v``. For any ``radius`` labels, some ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    rng = random.Random(seed)
    labels = rng.sample(
        list(vectors) * -(-_FINGERPRINT_BITS // len(vectors)), _FINGERPRINT_BITS
    )
    masks = [
        sum(
            ((label & vector).bit_count() & 1) << bit
            for bit, label in enumerate(labels)
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    nodes: DataFrame, radius: int, bucket_limit: int = DEFAULT_BUCKET_LIMIT
) -> DataFrame:
    """Find edges between distinct ``node`` integers with the same connectivity as all pairs within ``radius`` bits.

    A bucket of up to ``bucket_limit`` nodes is processed in a single row and yields fewer edges than
    nodes. Larger buckets are split on additional bits from the next covering family. This terminates
    because a bucket with ``n`` bits masked out holds at most ``2 ** n`` nodes.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            f"A radius of {radius} needs a bucket limit of at least {2**radius}"
        )
    pending = nodes.withColumn("mask", F.lit(0).cast("bigint"))
    edges = []
    for level in count():
        masks = F.array(
            *(
                F.lit(mask).cast("bigint")
                for mask in build_covering_masks(radius, level)
            )
        )
        entries = pending.select("*", F.explode(masks).alias("more")).selectExpr(
            "node", "mask | more AS mask", "node & (mask | more) AS visible"
        )
        buckets = stage(
            _limit_bucket_members(entries, bucket_limit + 1).filter("size(members) > 1")
        )
        is_oversized = F.size("members") > bucket_limit
        edges.append(_build_spanning_edges(buckets.filter(~is_oversized), radius))
        oversized = buckets.filter(is_oversized).select(*_BUCKET_KEYS)
        if oversized.isEmpty():
            return union_all(edges)
        pending = stage(
            entries.join(stage(oversized), _BUCKET_KEYS, "left_semi")
            .select("node", "mask")
            .distinct()
        )


def _limit_bucket_members(entries: DataFrame, limit: int) -> DataFrame:
    """Collect the first ``limit`` distinct members per bucket. Spark applies the limit map-side, before the shuffle."""
    rank = F.dense_rank().over(Window.partitionBy(*_BUCKET_KEYS).orderBy("node"))
    top_entries = entries.withColumn("place", rank).filter(F.col("place") <= limit)
    return top_entries.groupBy(*_BUCKET_KEYS).agg(
        F.collect_set("node").alias("members")
    )


def _build_spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Find the connected components in each bucket and link their members to the component's smallest node."""
    is_adjacent = f"exists(part, other -> bit_count(other ^ member) <= {radius})"
    components = F.expr(
        f"""aggregate(members, CAST(array() AS array<array<bigint>>), (parts, member) -> array_append(
                filter(parts, part -> NOT {is_adjacent}),
                array_append(flatten(filter(parts, part -> {is_adjacent})), member)))"""
    )
    with_centres = buckets.select(F.explode(components).alias("part")).withColumn(
        "centre", F.array_min("part")
    )
    return with_centres.select(
        F.explode(F.array_remove("part", F.col("centre"))).alias("node"), "centre"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = [
        _majority_bits(text.lower().split(), shingle_words)
        for text in as_list(texts.cast(pa.binary()))
    ]
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    # A histogram for each of the eight byte positions takes an eighth of the work of counting individual bits.
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    byte_counts = np.bincount(bin_indices.ravel(), minlength=8 * 256).reshape(8, 256)
    return byte_counts @ _BYTE_TO_BITS > len(hashes) / 2
