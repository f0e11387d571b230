"""Reconcile the headers of a folder's CSV part files, which may come from different exports.

Header detection is deliberately conservative. A data row mistaken for a header would be dropped,
and an unvalidated header could map an ID column to a text column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from lurescope.operators.layout import ROLE_ALIASES

_ROLE_BY_KEY = {key: role for role, keys in ROLE_ALIASES.items() for key in keys}


class Heading(NamedTuple):
    """A column's raw ``name`` from the source file and its normalized ``column_key``."""

    name: str
    key: str


# Ordered from strictest to loosest match: exact name, normalized name, alias for the same role.
_MATCH_KEY_FUNCTIONS: tuple[Callable[[Heading], str | None], ...] = (
    lambda heading: heading.name,
    lambda heading: heading.key or None,
    lambda heading: _ROLE_BY_KEY.get(heading.key),
)


class SheetColumns:
    """The merged schema of all parts: the first part's columns, followed by any that later parts add."""

    def __init__(self, first_header: Sequence[Heading]) -> None:
        self.headings = list(first_header)
        self._first_width = len(first_header)

    def place(self, record: Sequence[Heading]) -> list[int] | None:
        """Map each field of a part's first record to a column index, or return None if it is not a header.

        A record is a header if all its fields match known columns. It may add new columns if it matches at
        least two known ones (one if the first part has a single column). Duplicate names match left to right.
        """
        field_to_column: dict[int, int] = {}
        for key_func in _MATCH_KEY_FUNCTIONS:
            unmatched = {
                column: key_func(known) for column, known in enumerate(self.headings)
            }
            unmatched = {
                column: key
                for column, key in unmatched.items()
                if key is not None and column not in field_to_column.values()
            }
            for field, heading in enumerate(record):
                matches = [
                    column
                    for column, key in unmatched.items()
                    if key == key_func(heading)
                ]
                if matches and field not in field_to_column:
                    field_to_column[field] = matches[0]
                    del unmatched[matches[0]]

        new_fields = [
            field for field in range(len(record)) if field not in field_to_column
        ]
        if new_fields and sum(
            bool(record[field].name) for field in field_to_column
        ) < min(2, self._first_width):
            return None
        for field in new_fields:
            field_to_column[field] = len(self.headings)
            self.headings.append(record[field])
        return [field_to_column[field] for field in range(len(record))]
