"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextvars import Context
from functools import cache, partial
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from lurescope.queries import inputs
from lurescope.rulebook import RuleBook
from lurescope.session import build_session
from lurescope.sources.rules import standard_rules
from lurescope.toolkit.scratch import CHECKPOINT_SETTING
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in an unusual time zone to expose results that depend on the time zone."""
    session = build_session(
        "lurescope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder containing the dataset for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rules() -> RuleBook:
    return standard_rules()


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session", autouse=True)
def shared_inputs() -> Iterator[None]:
    """Cache query inputs per dataset, since most queries start by scoring the same posts."""
    with pytest.MonkeyPatch.context() as patch:
        for function_name in ("facts", "history", "store_context"):
            patch.setattr(
                inputs, function_name, _memoize(getattr(inputs, function_name))
            )
        yield


def _memoize(function: Callable) -> Callable:
    """Cache a function's results, running it outside any scratch scope so its staged tables stay readable."""
    cached_function = cache(partial(Context().run, function))
    lock = Lock()

    def wrapper(*args, **kwargs):
        with lock:
            return cached_function(*args, **kwargs)

    return wrapper
