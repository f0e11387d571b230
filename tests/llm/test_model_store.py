"""Round-trip tests for saving and loading models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from lurescope.llm.examples import SampleLimits
from lurescope.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    identify_languages,
)
from lurescope.llm.model_store import (
    load_language_model,
    load_quality_model,
    save_language_model,
    save_quality_model,
)
from lurescope.llm.quality import QualityModel, QualitySettings, classify_quality
from tests.helpers import records
from tests.llm.corpora import make_corpus_df, generate_prose


@pytest.fixture
def documents(spark):
    return make_corpus_df(
        spark, [(1, generate_prose(1, 30)), (2, "да ka же"), (None, None)]
    ).coalesce(1)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path, documents):
    settings = QualitySettings(SampleLimits(7, 700), gram_sizes=(3, 5), slot_bits=6)
    rng = np.random.default_rng(0)
    shapes = [
        (2**6 + settings.echo_distance, settings.dimensions),
        (settings.dimensions, 2),
        2,
    ]
    model = QualityModel(
        settings, *(rng.standard_normal(shape, np.float32) for shape in shapes)
    )
    save_quality_model(spark, model, str(tmp_path))
    loaded = load_quality_model(spark, str(tmp_path))
    assert repr(loaded.settings) == repr(settings)
    assert records(classify_quality(documents, loaded)) == records(
        classify_quality(documents, model)
    )


@pytest.mark.parametrize("lexicons", [{"aa": ["ka", "lo"], "bb": [], "cc": ["да"]}, {}])
def test_language_model_round_trip_preserves_predictions(
    spark, tmp_path, documents, lexicons
):
    settings = LanguageSettings(slot_bits=6)
    rng = np.random.default_rng(0)
    n_languages = len(lexicons)
    lexicon_arrays = [pa.array(words, pa.string()) for words in lexicons.values()]
    weights = rng.normal(size=(n_languages, 2**6 + n_languages))
    transitions = rng.normal(size=(n_languages, n_languages))
    model = LanguageModel(
        settings, list(lexicons), lexicon_arrays, weights, transitions
    )
    save_language_model(spark, model, str(tmp_path))
    loaded = load_language_model(spark, str(tmp_path))
    assert repr(loaded.settings) == repr(settings)
    assert records(identify_languages(documents, loaded)) == records(
        identify_languages(documents, model)
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="quality_model"):
        load_quality_model(spark, str(tmp_path))
