"""Prefiltering of a large table by the join keys of a smaller one to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.toolkit.parallel import fits_broadcast

_BITMAP_WORDS = 2**21


def bitmap_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in the materialized ``lookup_df``, plus possible false positives.

    If the keys are too large to broadcast, they are hashed into a bitmap of 2 ** 27 bits, which is
    broadcast instead. The false positive rate is about 1% per 1.3 million keys, so follow this
    filter with an exact join.
    """
    return _join_key_bitmap(df, lookup_df, key, "left_semi")


def bitmap_prefilter_complement(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return exactly the rows that ``bitmap_prefilter`` drops, none of which have a key in ``lookup_df``."""
    return _join_key_bitmap(df, lookup_df, key, "left_anti")


def _join_key_bitmap(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    keys = lookup_df.select(key)
    if fits_broadcast(keys):
        return df.join(keys, key, how)
    word_index = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)
