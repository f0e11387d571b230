"""Reference DuckDB SQL for the queries, implemented independently of the Spark code to test it.

Each ``<name>.sql`` is one SELECT that may reference the data tables and the other files by name.
A file that reads ``SUBJECT`` is a template: ``<name>__<relation>`` applies it to that relation.
``<name>_under_<variant>`` is that relation with every table replaced by ``<variant>_<table>.sql``, if there is one.
``TRIMMED(column)`` and ``FOLDED(column)`` are macros; the latter requires ``folding`` in the FROM clause.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache
from importlib import resources

_TABLE_REFERENCE_PATTERN = r"(?:FROM|JOIN)\s+(\w+)"
_MACROS = {
    "TRIMMED": r"regexp_replace(coalesce({0}, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')",
    "FOLDED": (
        r"coalesce(array_to_string([if(unicode(piece) < 128, lower(piece), fold_targets[strpos(fold_sources, piece)]) "
        r"FOR piece IN regexp_extract_all({0}, '[[:ascii:]]+|.')], ''), '')"
    ),
}


def with_ctes(select_sql: str, **extra_ctes: str) -> str:
    """Prepend the CTEs that ``select_sql`` depends on, from ``extra_ctes`` or the SQL files, and expand macros."""
    ctes: dict[str, str] = {}
    visited: set[str] = set()

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(_TABLE_REFERENCE_PATTERN, sql):
            body = (
                None
                if name in visited
                else extra_ctes.get(name) or _load_cte_body(name)
            )
            if body is not None:
                visited.add(name)
                resolve_dependencies(body)
                ctes[name] = body

    resolve_dependencies(select_sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    full_sql = (
        f"WITH {cte_sql}\nSELECT * FROM (\n{select_sql}\n)" if cte_sql else select_sql
    )
    return re.sub(
        r"(TRIMMED|FOLDED)\(([^()]*)\)",
        lambda match: _MACROS[match[1]].format(match[2]),
        full_sql,
    )


def _load_cte_body(name: str) -> str | None:
    if name == "folding":
        return _build_char_folding_sql()
    relation, _, variant = name.partition("_under_")
    if variant:
        return _load_cte_body(f"{variant}_{relation}") or _rewrite_table_references(
            _load_cte_body(relation), variant
        )
    template, _, subject = name.partition("__")
    sql_file = resources.files(__package__).joinpath(f"{template}.sql")
    return (
        sql_file.read_text(encoding="utf-8").replace("SUBJECT", subject)
        if sql_file.is_file()
        else None
    )


def _rewrite_table_references(body: str, variant: str) -> str:
    def add_variant_suffix(match: re.Match) -> str:
        return (
            f"{match[0]}_under_{variant}"
            if _load_cte_body(match[1]) or _load_cte_body(f"{variant}_{match[1]}")
            else match[0]
        )

    return re.sub(_TABLE_REFERENCE_PATTERN, add_variant_suffix, body)


@cache
def _build_char_folding_sql() -> str:
    """Build a Unicode-to-ASCII lookup, since DuckDB supports neither case folding nor NFKD."""
    char_map = {}
    for char in map(chr, range(128, sys.maxunicode + 1)):
        ascii_bytes = unicodedata.normalize(
            "NFKD", char.casefold().replace("\u0131", "i")
        ).encode("ascii", "ignore")
        if ascii_bytes:
            char_map[char] = ascii_bytes.decode().replace("'", "''")
    targets = ", ".join(f"'{replacement}'" for replacement in char_map.values())
    return f"SELECT '{''.join(char_map)}' AS fold_sources, [{targets}] AS fold_targets"
