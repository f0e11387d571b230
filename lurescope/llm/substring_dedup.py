"""Removing repeated passages, found by the Rabin-Karp hashes of all windows of words.

Documents are dealt into blocks of a few megabytes. Each block sends its distinct window hashes, as
packed arrays of eight bytes a window, to be counted; a passage that millions of documents share is
thus sent once per block. The hashes that several blocks hold go back to those blocks, which hash
their texts again and cut. No position and no document id is shuffled with a window.

A window's hash is 96 bits, from three prime moduli: 64 are compared and the rest choose the shuffle
partition. A window is wrongly taken for repeated with a chance of about (windows in a partition)
/ 2**64, which stays near 1e-12 at any scale, as the number of partitions follows the size of the corpus.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.arguments import require_positive
from lurescope.llm.batches import (
    TokenizedTexts,
    as_list,
    build_struct_lists,
    concat_ranges,
    split_words,
)
from lurescope.llm.rows import select_texts

WINDOW_WORDS = 35
BLOCK_BYTES = 2 * 2**20

# Target minimum and maximum bytes of text per task. Within this range, task count and task size grow at the same rate.
_TASK_BYTES_RANGE = (2**18, 2**28)
# Each block sends one array to each task. To avoid tiny arrays, the block size grows with the task count, by up to 8x.
_BLOCK_BYTES_PER_TASK = 256
_MAX_BLOCK_GROWTH = 8
# The three largest primes below 2**32, each paired with its polynomial hash base.
_MODULI_AND_BASES = (
    (4_294_967_291, 1_588_635_695),
    (4_294_967_279, 1_223_106_847),
    (4_294_967_231, 279_470_273),
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string, copies bigint"
)


class _Windows(NamedTuple):
    """A block's windows, sorted by bucket and hash.

    ``starts`` holds each window's word offset, and ``is_first`` marks the first in each run of equal windows.
    """

    starts: np.ndarray
    buckets: np.ndarray
    hashes: np.ndarray
    is_first: np.ndarray


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences of a duplicate
    window are removed, including those within one document or across duplicate rows. Nothing is removed from
    null texts or texts shorter than a window. Each text is hashed by one task, regardless of length.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal ``[start, end)``
    word intervals) and ``kept_text`` (the remaining words joined by single spaces).
    """
    require_positive(window_words=window_words, block_bytes=block_bytes)
    blocks, bucket_count = _assign_blocks(select_texts(documents), block_bytes)
    hash_block = partial(_distinct_hashes, window_words, bucket_count)
    deduplicate_block = partial(_remove_duplicate_spans, window_words, bucket_count)
    block_hashes = blocks.groupBy("block").applyInArrow(
        lambda block: hash_block(block),
        "holder bigint, bucket int, hashes array<bigint>",
    )
    windows = block_hashes.repartitionById(bucket_count, "bucket").select(
        "holder", "bucket", F.explode_outer("hashes").alias("hash")
    )
    with_counts = windows.withColumn(
        "holders", F.count("*").over(Window.partitionBy("hash", "bucket"))
    )
    shared = (
        with_counts.filter("holders > 1")
        .groupBy("holder", "bucket")
        .agg(F.collect_list("hash").alias("hashes"))
    )
    cogrouped = blocks.groupBy("block").cogroup(
        shared.repartition(bucket_count, "holder").groupBy("holder")
    )
    deduplicated = cogrouped.applyInArrow(
        lambda block, shared_hashes: deduplicate_block(block, shared_hashes),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def task_and_block_counts(
    total_bytes: int, block_bytes: int = BLOCK_BYTES, cores: int = 1
) -> tuple[int, int]:
    """Return the task count (also the hash bucket count) and block count for a corpus of ``total_bytes``."""
    min_task_bytes, max_task_bytes = _TASK_BYTES_RANGE
    task_count = max(
        math.isqrt(total_bytes // min_task_bytes),
        total_bytes // max_task_bytes,
        2 * cores,
    )
    scaled_block_bytes = min(
        max(block_bytes, task_count * _BLOCK_BYTES_PER_TASK),
        block_bytes * _MAX_BLOCK_GROWTH,
    )
    return task_count, task_count * max(
        total_bytes // (scaled_block_bytes * task_count), 1
    )


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each distinct row a ``block`` by content hash and count its ``copies``. Also return the task count."""
    row_hash = F.xxhash64("doc_id", "text")
    sizes = texts.select(
        row_hash.alias("row_hash"), F.octet_length("text").alias("size")
    )
    total_bytes, duplicate_count = sizes.agg(
        F.sum("size"), F.count("*") - F.count_distinct("row_hash")
    ).first()
    # Exact duplicate rows hash to the same block and cause skew. Merging them costs a shuffle, so skip it if there are none.
    with_counts = (
        texts.groupBy("doc_id", "text").count()
        if duplicate_count
        else texts.withColumn("count", F.lit(1).cast("bigint"))
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    task_count, block_count = task_and_block_counts(
        total_bytes or 0, block_bytes, cores
    )
    with_blocks = with_counts.withColumnRenamed("count", "copies").withColumn(
        "block", F.pmod(row_hash, F.lit(block_count))
    )
    return with_blocks.repartition(task_count, "block"), task_count


def _distinct_hashes(window_words: int, bucket_count: int, block: pa.Table) -> pa.Table:
    windows = _windows(
        split_words(block["text"].combine_chunks()), window_words, bucket_count
    )
    buckets, bucket_offsets = np.unique(
        windows.buckets[windows.is_first], return_index=True
    )
    unique_hashes = windows.hashes[windows.is_first]
    hashes = pa.ListArray.from_arrays(
        np.append(bucket_offsets, len(unique_hashes)), unique_hashes
    )
    block_ids = pa.repeat(block["block"][0], len(buckets))
    return pa.table(
        {"holder": block_ids, "bucket": buckets.astype(np.int32), "hashes": hashes}
    )


def _remove_duplicate_spans(
    window_words: int, bucket_count: int, block: pa.Table, shared: pa.Table
) -> pa.Table:
    words = split_words(block["text"].combine_chunks())
    windows = _windows(words, window_words, bucket_count)
    duplicate_starts = windows.starts[_is_repeated(windows, shared)]
    count_boundaries = partial(np.bincount, minlength=len(words.ids) + 1)
    is_removed = (
        np.cumsum(
            count_boundaries(duplicate_starts)
            - count_boundaries(duplicate_starts + window_words)
        )[:-1]
        > 0
    )
    lengths = np.diff(words.bounds)
    is_removed |= np.repeat(
        (block["copies"].to_numpy() > 1) & (lengths >= window_words), lengths
    )

    remaining_words = words.only(~is_removed)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": lengths,
            "n_removed": lengths - np.diff(remaining_words.bounds),
            "removed": _removed_intervals(is_removed, words.bounds),
            "kept_text": remaining_words.joined(),
            "copies": block["copies"],
        }
    )


def _is_repeated(windows: _Windows, shared: pa.Table) -> np.ndarray:
    """Return a mask of the windows that are duplicated within the block or ``shared`` with other blocks."""
    is_repeated = ~windows.is_first
    is_repeated[:-1] |= ~windows.is_first[1:]
    is_shared = pc.is_in(windows.hashes, shared["hashes"].combine_chunks().flatten())
    return is_repeated | is_shared.to_numpy(zero_copy_only=False)


def _removed_intervals(is_removed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal intervals of removed words in each text."""
    boundaries = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, offsets)
    is_removed_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_span]
    ends = boundaries[1:][is_removed_span]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return build_struct_lists(
        text_indices,
        len(offsets) - 1,
        start=starts - offsets[text_indices],
        end=ends - offsets[text_indices],
    )


def _windows(words: TokenizedTexts, window_words: int, bucket_count: int) -> _Windows:
    digests = b"".join(
        map(xxhash.xxh3_128_digest, as_list(words.distinct.cast(pa.binary())))
    )
    word_hashes = np.frombuffer(digests, "<u4").reshape(-1, 4).T
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_words + 1, 0)
    )
    high_bits, low_bits, partition_bits = (
        rolling_hashes(values[words.ids], window_words, modulus, base)[starts]
        for values, (modulus, base) in zip(word_hashes, _MODULI_AND_BASES, strict=False)
    )
    hashes = (high_bits << 32 | low_bits).view(np.int64)
    buckets = (partition_bits * bucket_count >> 32).astype(
        np.min_scalar_type(bucket_count)
    )
    order = np.argsort(hashes)
    order = order[np.argsort(buckets[order], kind="stable")]
    buckets, hashes = buckets[order], hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
    return _Windows(starts[order], buckets, hashes, is_first)


def rolling_hashes(
    values: np.ndarray, width: int, modulus: int, base: int
) -> np.ndarray:
    """Compute ``sum(values[i + j] * base ** j for j in range(width)) % modulus`` for every ``i``.

    All values fit in 32 bits. Each hash is a difference of two prefix sums, so the cost is independent of ``width``.
    """
    terms = _fast_mod(values * _modular_powers(base, len(values), modulus), modulus)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    window_sums = _fast_mod(prefix_sums[width:] - prefix_sums[:-width], modulus)
    return _fast_mod(
        window_sums
        * _modular_powers(pow(base, -1, modulus), len(window_sums), modulus),
        modulus,
    )


def _modular_powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        next_powers = powers[: count - len(powers)] * pow(base, len(powers), modulus)
        powers = np.concatenate([powers, _fast_mod(next_powers, modulus)])
    return powers[:count]


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` using division, since NumPy vectorises division by a constant but not modulo."""
    return values - values // modulus * modulus
