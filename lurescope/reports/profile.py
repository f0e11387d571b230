"""Data profiling for a posts table before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lurescope.functions.formula import quoted, summarize
from lurescope.operators.prepare import clean_attributes


def dataset_profile(raw_df: DataFrame) -> DataFrame:
    """Return one row with the post count, source schema, date range and number of undated posts."""
    return summarize(
        clean_attributes(raw_df),
        [],
        row_count="count(*)",
        column_names=quoted(";".join(raw_df.columns)),
        column_types=quoted(";".join(dtype for _, dtype in raw_df.dtypes)),
        min_date="min(date_ts)",
        max_date="max(date_ts)",
        undated_rows="count(*) - count(date_ts)",
    )
