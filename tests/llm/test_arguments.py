"""Tests that invalid settings raise an error naming the setting, rather than producing wrong results or hanging."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from lurescope.llm.embedding_dedup import find_similar_vectors
from lurescope.llm.exact_dedup import find_exact_duplicates
from lurescope.llm.mixing import MixSettings, mix_sources
from lurescope.llm.packing import PackingSettings
from lurescope.llm.simhash import find_near_duplicates
from lurescope.llm.spill_forest import ForestSettings
from lurescope.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_corpus_df


@pytest.mark.parametrize(
    ("call", "name", "value"),
    [
        (partial(PackingSettings, end_id=2), "capacity", -1),
        (partial(PackingSettings, end_id=2), "max_padding", 1),
        (PackingSettings, "end_id", -1),
        (MixSettings, "max_repeats", 0),
        (MixSettings, "share", math.nan),
        (ForestSettings, "recall", 99),
        (ForestSettings, "recall", 0),
        (ForestSettings, "spill", -0.1),
        (partial(find_similar_vectors, None), "threshold", 90),
        (partial(find_exact_duplicates, None), "block_bytes", 0),
        (partial(remove_repeated_passages, None), "window_words", 0),
        (partial(find_near_duplicates, None), "shingle_words", 0),
        (partial(find_near_duplicates, None), "radius", 7),
    ],
)
def test_rejects_invalid_setting_before_reading_input(call, name, value):
    with pytest.raises(ValueError, match=name):
        call(**{name: value})


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight of 'web'"):
        mix_sources(
            make_corpus_df(spark, [(1, "one two", "web")], "source string"),
            F.array("source"),
            {"web": -1},
        )
