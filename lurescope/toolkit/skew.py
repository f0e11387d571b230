"""Detection and isolation of hot keys, which have too many rows to process in a single task."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.toolkit.parallel import fits_broadcast
from lurescope.toolkit.scratch import stage

HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


class HotKeySplit(NamedTuple):
    """Rows split into ``ordinary`` and ``hot`` by key frequency, along with the materialized ``hot_keys``."""

    ordinary: DataFrame
    hot: DataFrame
    hot_keys: DataFrame
    any_hot: bool


def split_hot_keys(rows: DataFrame, key: str) -> HotKeySplit:
    """Split out keys with more than about ``HOT_KEY_ROWS`` rows, without shuffling the input rows.

    ``rows`` should be materialized. Hot keys are detected by sampling, but all rows of a key always
    end up on the same side of the split. A table small enough to broadcast has no hot keys.
    """
    if not fits_broadcast(rows):
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
        hot_keys = stage(
            counts.filter(F.col("count") > HOT_KEY_ROWS * fraction).select(key)
        )
        if not hot_keys.isEmpty():
            ordinary, hot = (
                rows.join(F.broadcast(hot_keys), key, how)
                for how in ("left_anti", "left_semi")
            )
            return HotKeySplit(ordinary, hot, hot_keys, any_hot=True)
    return HotKeySplit(rows, rows.limit(0), rows.select(key).limit(0), any_hot=False)
