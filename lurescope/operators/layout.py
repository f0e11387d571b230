"""Infer the layout of a submitted table: the text column and the roles of the other columns.

The rules are expressions over an array of column names, so the same code handles one large file or
a million small uploads, each with its own layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.characters import WHITESPACE_CHARS
from lurescope.functions.text import column_key, trim
from lurescope.toolkit.frames import ProjectionSteps, with_steps

# Recognized column names for each role, as normalized by ``column_key``.
ROLE_ALIASES = {
    "text_col": (
        "original_text",
        "originaltext",
        "text",
        "content",
        "message",
        "body",
        "post",
        "tweet",
        "caption",
        "comment",
    ),
    "id_col": ("test_id", "id", "row_id", "case_id", "sample_id"),
    "language_col": ("language", "lang", "dil"),
    "url_col": ("url", "link", "domain", "platform", "platform_domain"),
    "author_col": ("author_hash", "author", "user", "user_id", "account", "account_id"),
    "date_col": ("date", "created_at", "timestamp", "time", "datetime"),
    "keywords_col": ("english_keywords", "keywords", "english_keyword", "keyword"),
}
METADATA_ROLES = {
    "language": "language_col",
    "url": "url_col",
    "author_hash": "author_col",
    "date": "date_col",
    "english_keywords": "keywords_col",
}

ONE_COLUMN = "one_column"
ALL_CELLS = "all_cells"
MISSING_COLUMN = "missing_column"

_MIN_SENTENCE_LENGTH = 24
_MIN_SENTENCE_WORDS = 4


def is_data_row(first_record: Column) -> Column:
    """Check whether the first record is a single sentence-like cell, and so is data rather than a header."""
    first_cell = F.get(first_record, 0)
    word_count = F.regexp_count(first_cell, F.lit(f"[^{WHITESPACE_CHARS}]+"))
    is_sentence = (F.length(first_cell) >= _MIN_SENTENCE_LENGTH) | (
        word_count >= _MIN_SENTENCE_WORDS
    )
    return (
        (F.size(first_record) == 1)
        & is_sentence
        & ~column_key(first_cell).isin(*ROLE_ALIASES["text_col"])
    )


def with_roles(tables: DataFrame) -> DataFrame:
    """Add ``read_mode`` and each role's 1-based column index, or null if no column has that role.

    Each row describes one table by ``column_names`` and the options ``text_column`` and ``all_cells``.
    """
    return with_steps(tables, _role_steps).drop("column_keys", "requested_col")


def explode_texts(records: DataFrame) -> DataFrame:
    """Explode records into one row per text, with ``column_no``, ``test_id`` and the metadata.

    Each record must have ``cells``, the columns from ``with_roles``, and ``default_meta``. A single
    text column yields a row even when blank, and metadata cells override the defaults. In
    ``all_cells`` mode blank cells are dropped and only the defaults apply, because a row's author
    may not have written every cell.
    """
    return with_steps(records, _text_steps).filter(
        f"read_mode = '{ONE_COLUMN}' OR text != ''"
    )


def _role_steps() -> ProjectionSteps:
    def find_first_position(aliases: tuple[str, ...]) -> Column:
        positions = ", ".join(
            f"nullif(array_position(column_keys, '{alias}'), 0)" for alias in aliases
        )
        return F.expr(f"int(least({positions}))")

    requested_positions = (
        F.array_position("column_names", F.col("text_column")),
        F.array_position("column_keys", column_key("text_column")),
    )
    return [
        {"column_keys": F.transform("column_names", column_key)},
        {role: find_first_position(aliases) for role, aliases in ROLE_ALIASES.items()}
        | {
            "requested_col": F.coalesce(*map(F.nullifzero, requested_positions)).cast(
                "int"
            )
        },
        {
            "text_col": F.expr(
                "CASE WHEN all_cells THEN NULL WHEN text_column != '' THEN requested_col "
                "WHEN size(column_names) = 1 THEN 1 ELSE text_col END"
            )
        },
        {
            "read_mode": F.expr(
                f"CASE WHEN text_col IS NOT NULL THEN '{ONE_COLUMN}' "
                f"WHEN NOT all_cells AND text_column != '' THEN '{MISSING_COLUMN}' ELSE '{ALL_CELLS}' END"
            )
        },
    ]


def _text_steps() -> ProjectionSteps:
    def get_cell(position: str) -> Column:
        return trim(F.try_element_at("cells", position))

    def null_if_empty(value: Column) -> Column:
        return F.nullif(value, F.lit(""))

    non_text_columns = ", ".join(["id_col", *METADATA_ROLES.values()])
    text_columns = (
        f"CASE read_mode WHEN '{ONE_COLUMN}' THEN array(text_col) "
        f"WHEN '{ALL_CELLS}' THEN array_except(sequence(1, size(cells)), array({non_text_columns})) END"
    )
    use_row_metadata = F.col("read_mode") == ONE_COLUMN
    metadata = {
        field: F.coalesce(
            F.when(use_row_metadata, null_if_empty(get_cell(role))),
            null_if_empty(F.col(f"default_meta.{field}")),
        )
        for field, role in METADATA_ROLES.items()
    }
    return [
        {"column_no": F.explode(F.expr(text_columns))},
        {"test_id": null_if_empty(get_cell("id_col")), "text": get_cell("column_no")}
        | metadata,
    ]
