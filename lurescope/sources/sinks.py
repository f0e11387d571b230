"""Sinks for the named outputs in a job's output folder.

Each sink overwrites only ``<folder>/<name>``, so other contents of a user-supplied folder are never
modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lurescope.toolkit.files import exists
from lurescope.toolkit.scratch import compressed

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep Parquet footers small: every task that scans a file reads its whole footer, which grows with each row group.
_COMPACT_FOOTER_OPTIONS = {
    "parquet.statistics.truncate.length": 8,
    "parquet.size.statistics.enabled": False,
}


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
    _with_overwrite_mode(compressed(rows)).parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write CSV part files with headers and return the output path. File name order matches row order."""
    _with_overwrite_mode(rows.write).options(header=True, **CSV_DIALECT).csv(
        f"{folder}/{name}"
    )
    return f"{folder}/{name}"


def write_json(summary: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a single-row summary as JSON, including null fields, and read it back."""
    _with_overwrite_mode(nullify_non_finite(summary).write).json(
        f"{folder}/{name}", ignoreNullFields=False
    )
    return summary.sparkSession.read.schema(summary.schema).json(f"{folder}/{name}")


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, since JSON cannot represent them."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {
            name: F.expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
            for name in double_columns
        }
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    sort_by: Sequence[str] = (),
    group_bytes: int | None = None,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing coalesces a small partition into one file and splits a large one across tasks. A small
    row group size (``group_bytes``) lets selective filters on ``sort_by`` skip most of a file.
    """
    rebalanced_df = rows.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *sort_by
    )
    options = {"partitionOverwriteMode": "dynamic"}
    if group_bytes:
        options |= {"parquet.block.size": group_bytes, **_COMPACT_FOOTER_OPTIONS}
    _with_overwrite_mode(compressed(rebalanced_df)).options(**options).partitionBy(
        *partition_columns
    ).parquet(path)


def is_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether an output was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{name}/_SUCCESS")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a Parquet table, or return None if it does not exist. Raise if it is only partially written."""
    if is_complete(spark, folder, name):
        return spark.read.parquet(f"{folder}/{name}")
    if exists(spark, f"{folder}/{name}"):
        raise RuntimeError(
            f"{folder}/{name} is incomplete; finish or repeat the job that writes it"
        )
    return None


def _with_overwrite_mode(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
