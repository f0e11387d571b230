"""Score a user-submitted table of texts with arbitrary column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns, quoted
from lurescope.operators.context import ScoringContext
from lurescope.operators.layout import (
    MISSING_COLUMN,
    ROLE_ALIASES,
    explode_texts,
    with_roles,
)
from lurescope.operators.live import METADATA_COLUMNS, score_messages
from lurescope.rulebook import RuleBook
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.ordering import with_row_number

CELL_ID_COLUMNS = ("source_row", "column_no")
DISPLAY_FEATURES = (
    "char_len",
    "word_count",
    "link_signal_density",
    "call_to_action_count",
    "scam_signal_count",
)


@dataclass(frozen=True)
class Sheet:
    """A user-submitted table. ``records`` holds the 1-based ``source_row`` and the string array ``cells``.

    Column names are stored separately from the DataFrame because they may be empty, duplicated or contain dots.
    ``lacking`` maps a 1-based column number to a source file that is missing that column.
    """

    column_names: Sequence[str]
    records: DataFrame
    lacking: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: DataFrame, order_by: str) -> Sheet:
        """Build a sheet from a DataFrame, ordering rows by a unique column that is excluded from scoring."""
        column_names = [name for name in table.columns if name != order_by]
        cells = F.array(
            *(
                F.col("`" + name.replace("`", "``") + "`").cast("string")
                for name in column_names
            )
        )
        rows = table.select(F.col(order_by).alias("position"), cells.alias("cells"))
        return cls(
            column_names,
            with_row_number(rows, [], ["position"], "source_row").drop("position"),
        )


@dataclass(frozen=True)
class BatchOptions:
    """Options that select the cells to score and set defaults for missing metadata."""

    text_column: str | None = None
    all_cells: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_keys = sorted(set(self.defaults) - set(METADATA_COLUMNS))
        if unknown_keys:
            raise ValueError(
                f"No such metadata: {', '.join(unknown_keys)}; choose from {', '.join(METADATA_COLUMNS)}"
            )


def infer_sheet_layout(
    spark: SparkSession,
    column_names: Sequence[str],
    options: BatchOptions = BatchOptions(),
) -> Row:
    """Infer a sheet's ``read_mode`` and the column number of each role from its column names."""
    sheet_spec = literal_table(
        spark,
        [(list(column_names), options.text_column, options.all_cells)],
        "column_names array<string>, text_column string, all_cells boolean",
    )
    layout = with_roles(sheet_spec).collect()[0]
    if layout.read_mode == MISSING_COLUMN:
        raise ValueError(
            f'No column "{options.text_column}"; the file has: {", ".join(column_names)}'
        )
    return layout


def extract_sheet_texts(
    sheet: Sheet, options: BatchOptions = BatchOptions()
) -> DataFrame:
    """Return one row per text to score, with its source row and column, id and metadata."""
    layout = infer_sheet_layout(sheet.records.sparkSession, sheet.column_names, options)
    # Reject a file missing the text column: its rows would be scored as empty texts, which are rated High risk.
    if layout.text_col in sheet.lacking:
        raise ValueError(
            f'{sheet.lacking[layout.text_col]} has no column "{sheet.column_names[layout.text_col - 1]}"'
        )

    defaults_sql = ", ".join(
        f"{quoted(options.defaults.get(name) or '')} AS {name}"
        for name in METADATA_COLUMNS
    )
    records_with_layout = derive_columns(
        sheet.records,
        {role: f"int({layout[role] or 'NULL'})" for role in ROLE_ALIASES}
        | {
            "read_mode": quoted(layout.read_mode),
            "default_meta": f"struct({defaults_sql})",
        },
    )
    source_column = F.element_at(
        F.lit(list(sheet.column_names)).cast("array<string>"), F.col("column_no")
    )
    return explode_texts(records_with_layout).select(
        *CELL_ID_COLUMNS,
        source_column.alias("source_column"),
        "test_id",
        "text",
        *METADATA_COLUMNS,
    )


def score_sheet(
    sheet: Sheet,
    rules: RuleBook,
    context: ScoringContext,
    options: BatchOptions = BatchOptions(),
) -> DataFrame:
    """Score a sheet's texts as live messages. The result is the input to the ``reports.batch`` tables."""
    passthrough_columns = ("source_column", "test_id", "text", *DISPLAY_FEATURES)
    return score_messages(
        extract_sheet_texts(sheet, options),
        rules,
        context,
        ids=CELL_ID_COLUMNS,
        keep=passthrough_columns,
    )
