"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few rows so that small DataFrames span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
