"""Persistence for fitted models, so that later batches of a corpus can be scored consistently.

Each model is stored as one Parquet row: its settings and word lists as JSON, and its arrays in NumPy
format. It can be saved to any location Spark can write to, and loading it executes no stored code.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lurescope.llm.batches import as_list
from lurescope.llm.examples import SampleLimits
from lurescope.llm.language_id import LanguageModel, LanguageSettings
from lurescope.llm.quality import QualityModel, QualitySettings
from lurescope.llm.vector_codes import Codebooks
from lurescope.sources.sinks import read_table, write_table

QUALITY_MODEL = "quality_model"
LANGUAGE_MODEL = "language_model"
CODEBOOKS = "codebooks"


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the classifier to the ``quality_model`` table in ``folder``."""
    arrays = {
        "embeddings": model.embeddings,
        "output": model.output,
        "bias": model.bias,
    }
    _save(spark, {"settings": asdict(model.settings)}, arrays, folder, QUALITY_MODEL)


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load the classifier from ``folder``, raising an error if it is missing or partially written."""
    metadata, arrays = _load_model(spark, folder, QUALITY_MODEL)
    return QualityModel(QualitySettings(**_parse_settings(metadata)), **arrays)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the CRF and its lexicons to the ``language_model`` table in ``folder``."""
    lexicons = dict(zip(model.languages, map(as_list, model.lexicons), strict=True))
    arrays = {"weights": model.weights, "transitions": model.transitions}
    _save(
        spark,
        {"settings": asdict(model.settings), "lexicons": lexicons},
        arrays,
        folder,
        LANGUAGE_MODEL,
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the CRF from ``folder``, raising an error if it is missing or partially written."""
    metadata, arrays = _load_model(spark, folder, LANGUAGE_MODEL)
    lexicons = [pa.array(words, pa.string()) for words in metadata["lexicons"].values()]
    return LanguageModel(
        LanguageSettings(**_parse_settings(metadata)),
        list(metadata["lexicons"]),
        lexicons,
        **arrays,
    )


def save_codebooks(spark: SparkSession, codebooks: Codebooks, folder: str) -> None:
    """Save the codebooks, which are required to decode vector codes, to the ``codebooks`` table in ``folder``."""
    _save(
        spark,
        {"scale": codebooks.scale},
        {"entries": codebooks.entries},
        folder,
        CODEBOOKS,
    )


def load_codebooks(spark: SparkSession, folder: str) -> Codebooks:
    """Load the codebooks from ``folder``, raising an error if they are missing or partially written."""
    metadata, arrays = _load_model(spark, folder, CODEBOOKS)
    return Codebooks(**arrays, **metadata)


def _save(
    spark: SparkSession,
    metadata: dict,
    arrays: dict[str, np.ndarray],
    folder: str,
    name: str,
) -> None:
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    table = pa.table(
        {"description": [json.dumps(metadata)], "arrays": [archive.getvalue()]}
    )
    write_table(spark.createDataFrame(table), folder, name)


def _load_model(
    spark: SparkSession, folder: str, name: str
) -> tuple[dict, dict[str, np.ndarray]]:
    model_df = read_table(spark, folder, name)
    if model_df is None:
        raise FileNotFoundError(f"{folder} has no {name}")
    [row] = model_df.collect()
    with np.load(io.BytesIO(row.arrays), allow_pickle=False) as archive:
        return json.loads(row.description), dict(archive)


def _parse_settings(metadata: dict) -> dict[str, Any]:
    """Return the stored settings, restoring tuples that were serialised as JSON lists."""
    settings = metadata["settings"]
    tuple_fields = {
        name: tuple(value)
        for name, value in settings.items()
        if isinstance(value, list)
    }
    return settings | tuple_fields | {"sample": SampleLimits(*settings["sample"])}
