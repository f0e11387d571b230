"""Helpers that prevent Spark from re-evaluating or inlining column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it in any number of branches."""
    return F.transform(F.array(value), body)[0]


def prevent_udf_inlining(column: str, length_fn: Callable[[str], Column]) -> Column:
    """Reference a string or array column so that its expression is not inlined into a Python UDF call.

    Spark inlines columns that are referenced once, and the UDF fails if its arguments then contain
    nested lambdas. Referencing the column twice keeps it in a separate projection.
    """
    return F.when(length_fn(column) >= 0, F.col(column))
