"""Expressions for parsing CSV content stored in a column, where the separator may vary by row.

Spark's CSV reader takes one set of options per job and silently repairs malformed quoting. Malformed files
must be rejected, so both uploads and files are parsed with these expressions instead. A
separator is either a literal character or a column containing one of ``SEPARATORS``.
All quantifiers are possessive, so matching runs in linear time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.arrays import let
from lurescope.functions.characters import WHITESPACE_CHARS, count_occurrences
from lurescope.functions.text import trim

# Listed in tie-breaking order for separator detection.
SEPARATORS = (",", ";", "\t", "|")
AUTO_SEPARATOR = "auto"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_CONTENT = '(?:[^"]++|"")*+'


def guess_separator(content: Column | str) -> Column:
    """Return the most frequent separator in the first line."""
    separator_counts = let(
        F.regexp_extract(content, r"^[^\r\n]*", 0),
        lambda line: F.array(
            *(count_occurrences(line, separator) for separator in SEPARATORS)
        ),
    )
    best_position = let(
        separator_counts, lambda counts: F.array_position(counts, F.array_max(counts))
    )
    return F.element_at(F.array(*map(F.lit, SEPARATORS)), best_position.cast("int"))


def split_lines(content: Column) -> Column:
    """Split newline-terminated content at every line break, even inside quotes, keeping the line endings."""
    return F.regexp_extract_all(content, F.lit(r"[^\r\n]*+(?:\r\n|[\r\n])"), 0)


def ends_inside_quotes(first_line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    sep = _escape_regex_char(separator)
    closed_field = f'(?:"{_QUOTED_CONTENT}"|(?!"))[^{sep}]*+[{sep}]'
    return first_line.rlike(rf'^(?:{closed_field})*+"{_QUOTED_CONTENT}\z')


def is_blank_line(line: Column, separator: str) -> Column:
    """Check whether a line is a complete record that fails ``is_filled``, without the cost of splitting it."""
    return line.rlike(
        rf'^(?:[{WHITESPACE_CHARS.replace(separator, "")}]*+|"[{WHITESPACE_CHARS}]*+"[\r\n]*+)\z'
    )


def split_records(content: Column | str, separator: Column | str) -> Column:
    """Extract the leading well-formed records, keeping their line endings.

    Parsing stops at malformed quoting, in which case the combined records are shorter than the content.
    """
    pattern = _build_separator_pattern(
        separator,
        lambda sep, field: rf"\G(?!\z){field}(?:[{sep}]{field})*+(?:\r\n|[\r\n]|\z)",
    )
    return F.regexp_extract_all(content, pattern, 0)


def split_fields(record: Column, separator: Column | str) -> Column:
    """Split a well-formed record into values, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    pattern = _build_separator_pattern(
        separator, lambda sep, field: rf"\G[{sep}]({field})"
    )
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(separator), record), pattern, 1), unquote
    )
    # Java's split has a fast path that skips the regex engine for a single escaped character.
    escape = "" if isinstance(separator, str) and separator.isalnum() else "\\"
    plain_fields = F.split(
        F.rtrim(record, F.lit("\r\n")), F.concat(F.lit(escape), F.lit(separator))
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(plain_fields)


def is_filled(fields: Column) -> Column:
    """Check whether a record has multiple fields or a single non-blank field."""
    return (F.size(fields) > 1) | (trim(F.get(fields, 0)) != "")


def _build_separator_pattern(
    separator: Column | str, pattern_fn: Callable[[str, str], str]
) -> Column:
    """Build the regex for each row's separator by passing the separator and a field regex to ``pattern_fn``."""

    def build_pattern(sep: str) -> Column:
        return F.lit(pattern_fn(sep, rf'(?:"{_QUOTED_CONTENT}"|(?!")[^{sep}\r\n]*+)'))

    if isinstance(separator, str):
        return build_pattern(_escape_regex_char(separator))
    return F.map_from_arrays(
        F.array(*map(F.lit, SEPARATORS)), F.array(*map(build_pattern, SEPARATORS))
    )[separator]


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
