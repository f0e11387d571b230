"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from lurescope.operators.live import METADATA_COLUMNS
from lurescope.operators.prepare import POST_COLUMNS, conform_to_schema
from lurescope.toolkit.ordering import with_row_number_across_files

_METADATA_FIELDS = ", ".join(f"{field} string" for field in METADATA_COLUMNS)

POSTS_SCHEMA = "post_id bigint, " + ", ".join(
    f"{name} {dtype}" for name, dtype in POST_COLUMNS.items()
)
MESSAGES_SCHEMA = (
    f"message_id bigint, received_at timestamp, text string, {_METADATA_FIELDS}"
)
UPLOADS_SCHEMA = (
    "file_id bigint, file_name string, sep string, no_header boolean, all_cells boolean, text_column string, "
    f"default_meta struct<{_METADATA_FIELDS}>, csv_text string"
)
SCENARIOS_SCHEMA = (
    "case_no bigint, category string, expected_behavior string, text string"
)


def read_posts(spark: SparkSession, path: str, *, assign_ids: bool = True) -> DataFrame:
    """Read posts from Parquet and conform them to ``POSTS_SCHEMA``.

    Missing columns are filled with null. If there is no ``post_id`` column, it is generated from the row
    number across files. Generated ids are not unique across loads, so jobs that merge loads pass
    ``assign_ids=False`` to reject such input.
    """
    posts = spark.read.parquet(path)
    if "post_id" not in posts.columns:
        if not assign_ids:
            raise ValueError(
                f"The posts in {path} need a post_id that is unique across deliveries"
            )
        with_file_metadata = posts.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _position"
        )
        posts = with_row_number_across_files(with_file_metadata, "post_id")
    return conform_to_schema(posts).select("post_id", *POST_COLUMNS)


def has_own_ids(spark: SparkSession, path: str) -> bool:
    """Return whether the Parquet source has a ``post_id`` column, so ids need not be generated."""
    return "post_id" in spark.read.parquet(path).columns


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so turn the last path segment into a glob.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))
