"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field, so it speculatively scans
its block and counts records for both initial quote states. A prefix scan over the per-block results
then resolves each block's actual initial state, which determines the record that each line belongs to.
Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions import delimited
from lurescope.functions.arrays import let
from lurescope.functions.characters import WHITESPACE_CHARS
from lurescope.functions.formula import any_of, derive_columns, summarize
from lurescope.toolkit.files import read_head
from lurescope.toolkit.ordering import with_row_number
from lurescope.toolkit.scratch import stage

# Pickle the mapInArrow function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEYS = ["_file", "block"]
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_LINE_STATE_SCHEMA = "struct<continues: boolean, ends_inside: boolean, records: bigint>"
_PROBED_BYTES = 2**20

Condenser = Callable[[Column], Column]


class Records(NamedTuple):
    """The materialized ``rows`` of the input files, and an error message for each file that could not be split."""

    rows: DataFrame
    faults: dict[str, str]


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    max_record_bytes: int,
    condense: Condenser | None = None,
) -> Records:
    """Read the non-blank records as ``_file``, ``_position`` (1-based within the file) and ``cells``.

    ``cells`` is null if text follows a closing quote. A file with a quote that is never closed, or not
    closed within ``max_record_bytes``, yields an error and no rows. See ``read_folder`` for ``condense``.
    """
    state_fields = ", ".join(
        f"{state_col} {_LINE_STATE_SCHEMA}" for state_col in _INITIAL_QUOTE_STATES
    )
    schema = f"_file string, block bigint, line_id bigint, line string, is_blank boolean, {state_fields}"
    states_df = _read_lines(spark, path, separator).mapInArrow(
        _track_quote_states, schema
    )
    # Parse a line immediately if it is a complete record under both initial states, so it is materialized only once.
    is_deferred = F.expr(
        any_of(
            "is_blank",
            *(
                f"{name}.continues OR {name}.ends_inside"
                for name in _INITIAL_QUOTE_STATES
            ),
        )
    )
    line = F.col("line")
    cells = _parse_cells(F.col("line"), separator, condense)
    lines_df = stage(
        states_df.withColumns(
            {"cells": F.when(~is_deferred, cells), "line": F.when(is_deferred, line)}
        )
    )
    resolved_df = (
        lines_df.join(F.broadcast(_resolve_block_starts(lines_df)), _BLOCK_KEYS)
        .withColumn("state", F.expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn("_position", F.expr("records_before + state.records"))
    )
    is_fragment = F.expr("state.continues OR state.ends_inside")
    errors, may_have_blanks = _validate_fragments(
        resolved_df.filter(is_fragment), max_record_bytes
    )
    valid_df = (
        resolved_df.filter(~F.col("_file").isin(*errors)) if errors else resolved_df
    )

    concat_expr = (
        "array_join(sort_array(collect_list(struct(block, line_id, line))).line, '')"
    )
    single_line_df = valid_df.filter(
        line.isNotNull() & ~is_fragment & ~F.col("is_blank")
    ).select("_file", "_position", "line")
    deferred_df = single_line_df.union(
        summarize(
            valid_df.filter(is_fragment), ["_file", "_position"], line=concat_expr
        )
    )
    preparsed_df = valid_df.filter(line.isNull()).select("_file", "_position", "cells")
    parsed_df = preparsed_df.union(
        stage(deferred_df.select("_file", "_position", cells.alias("cells")))
    )
    if may_have_blanks:
        non_blank_df = parsed_df.filter(
            F.col("cells").isNull() | delimited.is_filled(F.col("cells"))
        )
        renumbered_df = with_row_number(non_blank_df, ["_file"], ["_position"], "place")
        parsed_df = stage(
            renumbered_df.selectExpr("_file", "place AS _position", "cells")
        )
    return Records(parsed_df, errors)


def _parse_cells(record: Column, separator: str, condense: Condenser | None) -> Column:
    is_well_formed = ~record.contains('"') | (
        delimited.split_records(record, separator) == F.array(record)
    )
    fields = delimited.split_fields(record, separator)
    if condense is not None:
        fields = let(
            fields,
            lambda cells: F.when(F.size(cells) > 1, condense(cells)).otherwise(cells),
        )
    return F.when(is_well_formed, fields)


def _read_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each line with its terminator, and flag whether it ends inside quotes for each initial quote state."""
    # Spark splits on a single line separator. The choice affects how evenly tasks share the file, not the result.
    head = b"".join(
        read_head(spark, file, _PROBED_BYTES)
        for file in spark.read.text(path).inputFiles()[:1]
    )
    line_sep, other_sep = (
        "\r\n" if head.count(b"\r") > 2 * head.count(b"\n") else "\n\r"
    )
    chunk = F.concat("value", F.lit(line_sep))
    lines = F.when(chunk.contains(other_sep), delimited.split_lines(chunk)).otherwise(
        F.array(chunk)
    )
    lines_df = spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.explode(lines).alias("line"),
    )
    line = F.col("line")
    return lines_df.withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "is_blank": delimited.is_blank_line(line, separator),
            "from_outside": line.contains('"')
            & delimited.ends_inside_quotes(line, separator),
            "from_inside": ~line.contains('"')
            | delimited.ends_inside_quotes(F.concat(F.lit('"'), line), separator),
        }
    )


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's parser state for both possible initial quote states of its block."""
    last_states = {}
    for lines in (part for batch in batches for part in _split_by_block(batch)):
        flags = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("from_outside", "from_inside", "is_blank")
        )
        from_outside, from_inside, is_blank = flags
        output_batch = lines.select([*_BLOCK_KEYS, "line_id", "line", "is_blank"])
        for state_col, starts_inside in _INITIAL_QUOTE_STATES.items():
            state_key = (state_col, *(lines[name][0].as_py() for name in _BLOCK_KEYS))
            in_quotes, record_offset = last_states.get(state_key, (starts_inside, 0))
            ends_inside = _compute_quote_states(in_quotes, from_outside, from_inside)
            is_continuation = np.concatenate([[in_quotes], ends_inside[:-1]])
            record_counts = record_offset + np.cumsum(~is_continuation & ~is_blank)
            last_states[state_key] = ends_inside[-1], record_counts[-1]
            state = pa.record_batch(
                {
                    "continues": is_continuation,
                    "ends_inside": ends_inside,
                    "records": record_counts,
                }
            )
            output_batch = output_batch.append_column(
                state_col, state.to_struct_array()
            )
        yield output_batch


def _split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_boundary = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEYS)
    )
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)])
    )


def _compute_quote_states(
    starts_inside: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line preserves the quote state, toggles it, or resets it to a fixed value. The state after a line is
    therefore the last reset value (or the initial state), inverted once for each subsequent toggle.
    """
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(parity)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            starts_inside,
            (from_outside ^ parity)[last_reset_index],
        )
        ^ parity
    )


def _resolve_block_starts(lines_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and its record offset within the file.

    This applies the prefix scan of ``_compute_quote_states`` to blocks instead of lines. There is one row
    per file split, so the result is no larger than the split list Spark uses to plan the scan.
    """
    end_states_df = summarize(
        lines_df,
        _BLOCK_KEYS,
        **{name: f"max_by({name}, line_id)" for name in _INITIAL_QUOTE_STATES},
    )
    window = "OVER (PARTITION BY _file ORDER BY block)"
    reset_expr = "if(if_outside.ends_inside = if_inside.ends_inside, if_outside.ends_inside != flipped, NULL)"
    resolved_df = derive_columns(
        end_states_df,
        {
            "flipped": f"count_if(if_outside.ends_inside AND NOT if_inside.ends_inside) {window} % 2 = 1"
        },
        {
            "ends_inside": f"coalesce(last({reset_expr}, true) {window}, false) != flipped"
        },
        {"starts_inside": f"lag(ends_inside, 1, false) {window}"},
        {"records": "if(starts_inside, if_inside, if_outside).records"},
    )
    return stage(
        resolved_df.selectExpr(
            *_BLOCK_KEYS,
            "starts_inside",
            f"sum(records) {window} - records AS records_before",
        )
    )


def _validate_fragments(
    fragments_df: DataFrame, max_record_bytes: int
) -> tuple[dict[str, str], bool]:
    """Detect unterminated and oversized records before reassembly, and whether any is only quotes and whitespace."""
    records_df = fragments_df.groupBy("_file", "_position").agg(
        F.every("state.ends_inside").alias("is_endless"),
        (F.sum(F.octet_length("line")) > max_record_bytes).alias("is_oversized"),
        F.every(F.btrim("line", F.lit(f'"{WHITESPACE_CHARS}')) == "").alias(
            "is_hollow"
        ),
    )
    flagged_files_df = summarize(
        records_df.filter("is_endless OR is_oversized OR is_hollow"),
        ["_file"],
        endless="min(_position) FILTER (WHERE is_endless)",
        oversized="min(_position) FILTER (WHERE is_oversized)",
    )
    errors, may_have_blanks = {}, False
    for file, unterminated_pos, oversized_pos in flagged_files_df.collect():
        if unterminated_pos:
            errors[file] = (
                f"Broken quoting in record {unterminated_pos} of {file}: the quote is never closed"
            )
        elif oversized_pos:
            errors[file] = (
                f"Record {oversized_pos} of {file} spans over {max_record_bytes} bytes; is its quoting broken?"
            )
        else:
            may_have_blanks = True
    return errors, may_have_blanks
