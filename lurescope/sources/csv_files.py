"""Read a CSV file, or a folder of part files, into numbered rows of string cells.

Each part is read completely or not at all. An invalid part raises an error unless the caller allows
some bad parts, in which case they are skipped and their errors are recorded in the manifest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.delimited import AUTO_SEPARATOR, SEPARATORS, guess_separator
from lurescope.functions.formula import summarize
from lurescope.functions.text import column_key, trim
from lurescope.operators.batch import Sheet
from lurescope.operators.layout import is_data_row
from lurescope.sources.csv_headers import Heading, SheetColumns
from lurescope.sources.csv_splitting import Condenser, read_records
from lurescope.toolkit.frames import literal_table

MAX_RECORD_BYTES = 128 * 2**20


class CsvPart(NamedTuple):
    """A part file's data and header row counts and field-to-column mapping, or its error message in ``fault``."""

    file: str
    rows: int = 0
    header_rows: int = 0
    columns: Sequence[int] = ()
    fault: str | None = None


@dataclass(frozen=True)
class CsvFolder:
    """The non-blank ``parts`` sorted by file name, with their materialized ``records`` and merged column names."""

    column_names: list[str]
    parts: list[CsvPart]
    records: DataFrame

    def requiring(self, column_no: int | None) -> CsvFolder:
        """Return a copy in which parts missing the required column (1-based) are marked invalid."""

        def validate_part(part: CsvPart) -> CsvPart:
            if part.fault or column_no is None or column_no - 1 in part.columns:
                return part
            return CsvPart(
                part.file,
                fault=f'{part.file} has no column "{self.column_names[column_no - 1]}"',
            )

        return replace(self, parts=list(map(validate_part, self.parts)))

    def sheet(self, max_bad_parts: int = 0) -> Sheet:
        """Return the rows of all valid parts. Raise ``ValueError`` if more than ``max_bad_parts`` parts are invalid."""
        errors = [part.fault for part in self.parts if part.fault]
        if len(errors) > max(max_bad_parts, 0):
            raise ValueError(
                errors[0]
                if len(errors) == 1
                else f"{len(errors)} bad parts. The first: {errors[0]}"
            )
        file_layouts, missing_columns = [], {}
        for (
            file,
            _,
            header_rows,
            columns,
            error,
        ), row_offset in self._with_rows_before():
            if not error:
                file_layouts.append(
                    (
                        file,
                        header_rows,
                        row_offset - header_rows,
                        _get_field_indices(columns),
                    )
                )
                missing_columns |= {
                    column + 1: file
                    for column in range(len(self.column_names))
                    if column not in columns
                }
        schema = "_file string, header_rows int, shift bigint, fields array<int>"
        joined_df = self.records.join(
            F.broadcast(literal_table(self.records.sparkSession, file_layouts, schema)),
            "_file",
        )
        aligned_df = joined_df.filter("_position > header_rows").selectExpr(
            "_position + shift AS source_row",
            "coalesce(transform(fields, field -> get(cells, field)), cells) AS cells",
        )
        return Sheet(self.column_names, aligned_df, missing_columns)

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its row count, ``first_row`` and ``column_names``, or its error in ``fault``."""
        rows = []
        for part, row_offset in self._with_rows_before():
            names = [self.column_names[column] for column in part.columns]
            rows.append(
                (
                    part.file,
                    part.rows,
                    row_offset + 1 if part.rows else None,
                    names,
                    part.fault,
                )
            )
        schema = "file string, rows bigint, first_row bigint, column_names array<string>, fault string"
        return literal_table(self.records.sparkSession, rows, schema)

    def _with_rows_before(self) -> Iterator[tuple[CsvPart, int]]:
        return zip(
            self.parts,
            accumulate((part.rows for part in self.parts), initial=0),
            strict=False,
        )


def read_sheet(
    spark: SparkSession, path: str, **options: str | bool | int | Condenser
) -> Sheet:
    """Read all rows via ``read_folder``. Any invalid part raises ``ValueError``, so rows are never dropped silently."""
    return read_folder(spark, path, **options).sheet()


def read_folder(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    no_header: bool = False,
    header_once: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
    condense: Condenser | None = None,
) -> CsvFolder:
    """Read UTF-8 CSV from a single file, a folder of part files or a glob pattern.

    Each part is aligned by its own header, regardless of column order and spelling, and missing
    columns are null. A part that does not start with a header is invalid. For a file that was split
    into chunks, set ``header_once`` so that later parts need not repeat the header.

    ``separator`` is ``auto`` or any single character except a quote or line break. A first line that is
    a single sentence is read as data even without ``no_header``. Files of any size follow the grammar
    in ``functions.delimited``: records end at CR, LF or CRLF, blank records are skipped, and short ones
    are padded. A part is invalid if it has malformed quoting, a record with too many fields, or a multiline
    record larger than ``max_record_bytes``. Raises ``ValueError`` if malformed quoting makes the only
    header unreadable.

    Use ``condense`` to materialize less data when only part of each record is needed. It maps the cells
    of every multi-field record, including headers, to the same number of shorter cells.
    """
    if separator == AUTO_SEPARATOR:
        first_line = (
            spark.read.text(path)
            .filter(trim("value") != "")
            .select(guess_separator("value"))
            .first()
        )
        separator = first_line[0] if first_line else SEPARATORS[0]
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            f"The separator must be {AUTO_SEPARATOR!r} or one character but a quote or line break: {separator!r}"
        )

    records_df, errors = read_records(
        spark, path, separator, max_record_bytes, condense
    )
    file_stats = _describe_files(records_df)
    errors |= {
        file.path: f"Broken quoting in record {file.broken} of {file.path}"
        for file in file_stats
        if file.broken
    }
    files = [file for file in file_stats if not file.broken]
    if header_once and files and errors and min(errors) < files[0].path:
        raise ValueError(errors[min(errors)])

    if not files:
        names, parts = [], []
    elif no_header or (
        files[0].is_sentence and sum(file.records for file in files) > 1
    ):
        names = [str(position) for position in range(len(files[0].opening))]
        parts = [_align_by_position(file, 0, len(names)) for file in files]
    elif header_once:
        names, parts = files[0].opening, [
            _align_to_first_part(file, files[0]) for file in files
        ]
    else:
        merged_schema = SheetColumns(_get_headings(files[0]))
        parts = [_align_by_header(file, merged_schema) for file in files]
        names = [heading.name for heading in merged_schema.headings]
    return CsvFolder(
        names,
        sorted(
            [*parts, *(CsvPart(file, fault=error) for file, error in errors.items())]
        ),
        records_df,
    )


def _describe_files(records_df: DataFrame) -> list[Row]:
    """Collect one summary row per file that has records. The result is no larger than Spark's own file listing."""
    stats_df = summarize(
        records_df,
        [F.col("_file").alias("path")],
        records="count(*)",
        width="max(size(cells))",
        broken="min(_position) FILTER (WHERE cells IS NULL)",
        opening="collect_list(if(_position = 1, cells, NULL))",
    ).withColumn("opening", F.get("opening", 0))
    header_exprs = {
        "opening_keys": F.transform("opening", column_key),
        "is_sentence": is_data_row(F.col("opening")),
    }
    return sorted(stats_df.withColumns(header_exprs).collect())


def _get_headings(file: Row) -> list[Heading]:
    return list(map(Heading, file.opening, file.opening_keys))


def _align_by_position(file: Row, header_rows: int, num_columns: int) -> CsvPart:
    """Map a file's fields to the first ``num_columns`` columns by position."""
    if file.width > num_columns:
        return CsvPart(
            file.path,
            fault=f"A record of {file.path} has more than {num_columns} fields",
        )
    return CsvPart(
        file.path, file.records - header_rows, header_rows, range(num_columns)
    )


def _align_to_first_part(file: Row, first_file: Row) -> CsvPart:
    repeats_header = file.opening == first_file.opening
    if (
        not repeats_header
        and len(file.opening) > 1
        and SheetColumns(_get_headings(first_file)).place(_get_headings(file))
    ):
        return CsvPart(
            file.path,
            fault=f"{file.path} has a header of its own, so it is no piece of {first_file.path}",
        )
    return _align_by_position(file, int(repeats_header), len(first_file.opening))


def _align_by_header(file: Row, merged_schema: SheetColumns) -> CsvPart:
    part = _align_by_position(file, 1, len(file.opening))
    if part.fault:
        return part
    if (columns := merged_schema.place(_get_headings(file))) is not None:
        return part._replace(columns=columns)
    known_columns = ", ".join(heading.name for heading in merged_schema.headings)
    return CsvPart(
        file.path,
        fault=f"{file.path} does not begin with a header that fits the columns {known_columns}. "
        "If only the first part has a header, say so with header_once.",
    )


def _get_field_indices(columns: Sequence[int]) -> list[int | None] | None:
    """Return the part's field index for each output column, or None if no reordering is needed."""
    if list(columns) == list(range(len(columns))):
        return None
    return [
        columns.index(column) if column in columns else None
        for column in range(max(columns) + 1)
    ]
