"""Helpers for ordered, ``;``-delimited reason codes. Like ``formula``, these take and return SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from lurescope.functions.formula import quoted

MAX_REASONS = 8


def build_reason_codes(conditions: Mapping[str, str]) -> str:
    """Concatenate the codes whose condition is true, in the order given; ``''`` if none match."""
    code_exprs = [
        f"if({condition}, {quoted(code)}, NULL)"
        for code, condition in conditions.items()
    ]
    return f"concat_ws(';', {', '.join(code_exprs)})" if code_exprs else "''"


def merge_reasons(*reason_lists: str) -> str:
    """Concatenate reason lists, skipping null and empty ones, and keep the first ``MAX_REASONS`` codes."""
    concat_args = ", ".join(f"nullif({reasons}, '')" for reasons in reason_lists)
    return f"substring_index(concat_ws(';', {concat_args}), ';', {MAX_REASONS})"


def split_reasons(reasons: str) -> str:
    """Split a reason list into an array of codes; null and ``''`` produce an empty array."""
    return f"array_remove(split(coalesce({reasons}, ''), ';'), '')"


def has_any_reason(reasons: str, codes: Iterable[str]) -> str:
    """Check whether the reason list contains at least one of ``codes``."""
    code_literals = ", ".join(map(quoted, codes))
    return (
        f"arrays_overlap({split_reasons(reasons)}, array({code_literals}))"
        if code_literals
        else "false"
    )
