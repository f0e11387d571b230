"""Utilities for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text ``i`` is ``distinct[ids[bounds[i]:bounds[i + 1]]]``.

    Most words repeat, so expensive operations run once per distinct word and the results are looked up.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> TokenizedTexts:
        """Keep the tokens where ``mask`` is true."""
        return TokenizedTexts(
            self.distinct, self.ids[mask], lengths_to_offsets(mask)[self.bounds]
        )

    def respelt(self, replacements: pa.Array) -> TokenizedTexts:
        """Map each distinct word to its replacement and deduplicate the dictionary."""
        encoded = replacements.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )

    def is_filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty tokens."""
        return self.ids != self.distinct.index("").as_py()

    def joined(self) -> pa.Array:
        """Join each text's tokens with single spaces."""
        token_lists = pa.ListArray.from_arrays(
            self.bounds, self.distinct.take(self.ids)
        )
        return pc.binary_join(token_lists, " ")


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = token_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    )
    return words.only(words.is_filled())


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of at most ``max_bytes``; an oversized text gets its own slice."""
    return slice_by_total_length(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_total_length(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with a total length of at most ``limit``; an oversized row gets its own slice."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time. Nulls are passed as empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply_in_slices, return_type)(text)


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow and libc each retain memory that the other can never reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES`` for the rest of the session, unless a limit is already set.

    Each batch is copied several times outside the executor heap and can reach 64 MB by default.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with at most ``max_bytes`` of ``text``; an oversized text gets its own batch."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        release_memory()
        return combined

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], min(max_bytes, SLICE_BYTES)):
            num_bytes = pc.sum(pc.binary_length(batch["text"][row_slice])).as_py()
            if buffer and buffered_bytes + num_bytes > max_bytes:
                buffered_bytes = 0
                yield flush()
            buffer.append(batch[row_slice])
            buffered_bytes += num_bytes
    if buffer:
        yield flush()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, ten times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets, as in ``lengths_to_offsets``."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of non-null texts."""
    return np.frombuffer(
        str(flatten_utf8(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_struct_lists(
    parent_indices: np.ndarray, groups: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build ``groups`` lists of structs from elements already sorted by parent index."""
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(groups + 1)), elements
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one step of SplitMix64, which is bijective."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
