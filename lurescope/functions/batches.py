"""Vectorized text processing with Arrow.

Spark interprets array lambdas element by element and copies the words between projections. Tokenizing and
counting a whole batch of texts takes a fraction of that time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lurescope.functions.arrays import prevent_udf_inlining

# Approximate slice size, chosen to keep intermediate arrays small. A text is never split across slices.
_SLICE_BYTES = 2**18


def apply_text_udf(
    column: str,
    char_map: Mapping[str, str],
    return_type: DataType,
    batch_fn: Callable[[pa.StringArray], pa.Array],
) -> Column:
    """Apply ``batch_fn`` to a column's full texts as an Arrow UDF, preserving nulls.

    ASCII characters in ``char_map`` are translated first, and every other byte is replaced with a space.
    ``batch_fn`` must be a nested function so that it is serialized to the executors by value.
    """
    translation_table = bytes(ord(char_map.get(chr(byte), " ")) for byte in range(256))

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        _, offsets_buffer, data = texts.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        split_indices = np.flatnonzero(np.diff(offsets[:-1] // _SLICE_BYTES)) + 1
        results = []
        for start, stop in pairwise([0, *split_indices, len(texts)]):
            slice_offsets = pa.py_buffer(
                (offsets[start : stop + 1] - offsets[start]).astype(np.int32)
            )
            translated = pa.py_buffer(
                data[offsets[start] : offsets[stop]]
                .to_pybytes()
                .translate(translation_table)
            )
            results.append(
                batch_fn(
                    pa.StringArray.from_buffers(stop - start, slice_offsets, translated)
                )
            )
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.concat_arrays(results).take(
            pa.array(np.arange(len(texts)), mask=is_null)
        )

    # Mark the UDF nondeterministic to block filter pushdown, which would evaluate it twice per text.
    return process_batch.asNondeterministic()(
        prevent_udf_inlining(column, F.octet_length)
    )
