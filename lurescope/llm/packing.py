"""Pack tokenized documents into training sequences using the multiway largest differencing method.

A seeded hash assigns documents to pools of a few hundred sequences each, which is large enough to pack
efficiently while bounding task memory. The pool count is derived only from the total text size, so the
same rows produce the same sequences on any cluster. Texts are shuffled once; tokens are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lurescope.llm.arguments import require_below, require_positive
from lurescope.llm.batches import rebatch_by_bytes
from lurescope.llm.differencing import pack_bins
from lurescope.llm.rows import select_texts
from lurescope.llm.tokenizing import TOKEN_TYPE, Encoder
from lurescope.toolkit.parallel import sql_settings
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter, bitmap_prefilter_complement

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_padding": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
# Larger encoding batches contain a higher proportion of duplicate words.
_ENCODE_BATCH_BYTES = 32 * 2**20
# Tasks receive whole pools, so target a slightly smaller size to fit each task's text in one encoding batch.
_TASK_BYTES = 24 * 2**20
# Estimate used only to size the pools before tokenization.
_BYTES_PER_TOKEN = 3
_COPIES_PER_TASK = 2**15
_SEQUENCES_PER_BATCH = 64


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. ``end_id`` is appended to each document; ``pad_id`` pads sequences to ``capacity``.

    Only documents longer than ``capacity`` are split, unless a pool's padding ratio would exceed
    ``max_padding``. In that case, progressively more of its documents are split into smaller pieces.
    """

    end_id: int
    pad_id: int = 0
    capacity: int = 4096
    max_padding: float = 0.01
    pool_sequences: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(capacity=self.capacity, pool_sequences=self.pool_sequences)
        require_below(1, max_padding=self.max_padding)
        require_below(2**32, end_id=self.end_id, pad_id=self.pad_id)


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at ``start``. ``document`` is the document's index in its pool."""

    document: int
    start: int
    length: int


class _Document(NamedTuple):
    pool: int
    doc_id: int | None
    copy: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame, encoder: Encoder, settings: PackingSettings
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``n_padding``, ``token_ids`` and ``pieces``.
    ``token_ids`` holds little-endian unsigned 32-bit ids, padded to the capacity unless ``n_tokens``
    is a power of two. Each piece records its ``doc_id`` and ``copy``, its ``start`` in the document,
    its ``length``, the document's ``doc_tokens`` and its ``offset`` in the sequence.

    Every input token belongs to exactly one piece. A null or empty text yields only the end id. A very
    long text is tokenized in full by a single task and fills dedicated sequences. Duplicate rows are
    packed once per occurrence; copies are numbered from 0 and assigned to pools independently. Ties
    between equal-length pieces are broken by a seeded hash. Sequence ids are unique but not consecutive.
    The result depends on the rows and settings, not on row order, file layout or the cluster.
    """
    texts, total_bytes = _number_duplicates(select_texts(documents))
    num_pools = max(
        round(
            total_bytes
            / (settings.pool_sequences * settings.capacity * _BYTES_PER_TOKEN)
        ),
        1,
    )
    num_partitions = min(
        num_pools,
        max(
            total_bytes // _TASK_BYTES,
            documents.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    shuffle_key = F.xxhash64(F.lit(settings.seed), "row_hash", "copy")
    partitioned_df = texts.withColumn(
        "pool", F.pmod(shuffle_key, F.lit(num_pools))
    ).repartitionById(num_partitions, F.col("pool").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions(
        "pool", shuffle_key, "doc_id", "text", "copy"
    )
    return sorted_df.mapInArrow(
        partial(_pack_pools, encoder, settings), from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    token_width = TOKEN_TYPE.itemsize
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "token_ids",
            F.substring(
                "token_ids",
                piece["offset"] * token_width + 1,
                piece["length"] * token_width,
            ),
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))


def plan_sequences(
    lengths: list[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Split documents of the given lengths into pieces and bin-pack them into balanced sequences.

    Differencing relies on the smallest items to correct the remaining imbalance. If there is too much
    padding, some pieces are split into halves, quarters and so on. Each retry splits twice as many pieces.
    """
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    min_sequences = sum(lengths) / capacity
    max_bins = max(math.ceil(min_sequences), min_sequences / (1 - max_padding)) - len(
        full_sequences
    )
    split_threshold = max(int(capacity * max_padding / 2), 1)
    num_split = 0
    while True:
        items = [
            part
            for piece in short_pieces[:num_split]
            for part in _split_geometrically(piece, split_threshold)
        ] + short_pieces[num_split:]
        bins = pack_bins(
            [piece.length for piece in items],
            capacity,
            max_bins if num_split < len(short_pieces) else math.inf,
        )
        if bins is not None:
            return full_sequences + [
                _merge_adjacent_pieces(sorted(items[i] for i in indices))
                for _, indices in bins
            ]
        num_split = max(2 * num_split, math.ceil(len(short_pieces) / 32))


def _split_geometrically(piece: Piece, split_threshold: int) -> Iterator[Piece]:
    """Repeatedly yield half of the remaining tokens, then the rest once at most ``split_threshold`` remain."""
    doc_index, start, remaining = piece
    while remaining:
        length = remaining // 2 if remaining > split_threshold else remaining
        yield Piece(doc_index, start, length)
        start = start + length
        remaining = remaining - length


def _merge_adjacent_pieces(pieces: list[Piece]) -> list[Piece]:
    """Merge contiguous pieces of a document that were assigned to the same sequence."""
    merged = pieces[:1]
    for piece in pieces[1:]:
        last = merged[-1]
        if (piece.document, piece.start) == (last.document, last.start + last.length):
            merged[-1] = last._replace(length=last.length + piece.length)
        else:
            merged.append(piece)
    return merged


def _number_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with ``row_hash`` and ``copy`` added, and their total bytes. Only duplicate rows are shuffled."""
    hashed_df = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    sizes_df = stage(
        hashed_df.select(
            "row_hash", (F.octet_length("text") + _BYTES_PER_TOKEN).alias("size")
        )
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    duplicate_hashes_df = stage(sizes_df.groupBy("row_hash").count().where("count > 1"))
    max_copies = duplicate_hashes_df.agg(F.max("count")).first()[0]
    base_df = hashed_df.withColumn("copy", F.lit(0).cast("bigint"))
    if max_copies is None:
        return base_df, total_bytes
    counts_df = (
        bitmap_prefilter(hashed_df, duplicate_hashes_df, "row_hash")
        .groupBy(*hashed_df.columns)
        .count()
    )
    copy_ranges_df = counts_df.withColumn(
        "first", F.expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_TASK}))")
    )
    if max_copies > _COPIES_PER_TASK:
        num_partitions = (
            max_copies // _COPIES_PER_TASK + sql_settings(texts).numShufflePartitions()
        )
        copy_ranges_df = copy_ranges_df.repartition(num_partitions, "row_hash", "first")
    copy_index = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, count) - 1)) AS copy"
    )
    return (
        bitmap_prefilter_complement(
            base_df, duplicate_hashes_df, "row_hash"
        ).unionByName(copy_ranges_df.select(*hashed_df.columns, copy_index)),
        total_bytes,
    )


def _pack_pools(
    encoder: Encoder, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pool_id, documents in groupby(
        _tokenize_documents(encoder, settings, batches), attrgetter("pool")
    ):
        pool = list(documents)
        plan = plan_sequences(
            [len(document.ids) for document in pool],
            settings.capacity,
            settings.max_padding,
        )
        for start in range(0, len(plan), _SEQUENCES_PER_BATCH):
            sequences = enumerate(
                plan[start : start + _SEQUENCES_PER_BATCH],
                start=(pool_id << 32) + start,
            )
            rows = [
                {
                    "sequence_id": sequence_id,
                    **_assemble_sequence(pieces, pool, settings),
                }
                for sequence_id, pieces in sequences
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES_SCHEMA)


def _tokenize_documents(
    encoder: Encoder, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Document]:
    end_token = np.array([settings.end_id], TOKEN_TYPE)
    for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
        metadata_columns = (
            batch[name].to_pylist() for name in ("pool", "doc_id", "copy")
        )
        for *metadata, ids in zip(
            *metadata_columns, encoder.encode_lazily(batch["text"]), strict=True
        ):
            yield _Document(*metadata, np.concatenate([ids, end_token]))


def _assemble_sequence(
    pieces: list[Piece], pool: list[_Document], settings: PackingSettings
) -> dict:
    token_chunks, piece_records, offset = [], [], 0
    for doc_index, start, length in pieces:
        _, doc_id, copy_index, ids = pool[doc_index]
        token_chunks.append(ids[start : start + length])
        piece_records.append((doc_id, copy_index, start, length, len(ids), offset))
        offset += length
    padding = 0 if offset.bit_count() == 1 else settings.capacity - offset
    token_chunks.append(np.full(padding, settings.pad_id, TOKEN_TYPE))
    return {
        "n_tokens": offset,
        "n_padding": padding,
        "token_ids": b"".join(token_chunks),
        "pieces": piece_records,
    }
