"""Tests that Arrow batches of text respect their size limits and preserve all rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from lurescope.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    configure_arrow_batch_size,
    rebatch_by_bytes,
)


@pytest.mark.parametrize("rows_per_batch", [1, 7, 500])
def test_rebatch_preserves_rows_and_respects_byte_limit(rows_per_batch):
    rng = random.Random(rows_per_batch)
    table = pa.table(
        {
            "doc_id": range(300),
            "text": ["x" * rng.choice([0, 1, 9, 9, 40, 250]) for _ in range(300)],
        }
    )
    batches = list(rebatch_by_bytes(table.to_batches(rows_per_batch), 100))
    assert pa.Table.from_batches(batches).equals(table)
    assert all(
        len(batch) == 1 or len("".join(batch["text"].to_pylist())) <= 100
        for batch in batches
    )
    assert len(batches) < 150 and not list(rebatch_by_bytes([], 100))


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(2_000, numPartitions=1).selectExpr(
        "repeat('x', 10000) || id AS text"
    )
    assert (
        max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 1.1 * SLICE_BYTES
    )
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
