"""Text cleaning: trimming, ASCII folding, and removing links, tags and punctuation."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.arrays import let
from lurescope.functions.characters import WHITESPACE_CHARS, WORD_CHARS, is_ascii
from lurescope.functions.links import remove_links, without_tags

_LAST_FOLDING_CODE_POINT = 0x1FFFF
_PRIVATE_USE_START = 0xE000


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; null becomes ``''``."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE_CHARS))


def trim_column(name: str) -> Column:
    """Apply ``trim`` with a fast path: most values start and end with visible ASCII, which is much cheaper to check."""
    starts_visible, ends_visible = (
        F.substring(F.col(name).cast("binary"), pos, 1).between(b"!", b"~")
        for pos in (1, -1)
    )
    return F.coalesce(F.when(starts_visible & ends_visible, F.col(name)), trim(name))


def fold(text: Column | str) -> Column:
    """Fold text to ASCII, normalizing case, accents and styled letters.

    Equivalent to full case folding, mapping the dotless i to ``i``, applying NFKD and dropping
    non-ASCII characters. Scripts without a Latin form are therefore removed, and uppercase letters
    produced by NFKD (mathematical letters, the trademark sign) remain uppercase.
    """
    return let(
        text,
        lambda raw: F.when(is_ascii(raw), F.lower(raw)).otherwise(_fold_unicode(raw)),
    )


def remove_links_and_tags(folded_text: Column | str) -> Column:
    """Replace each link part, hashtag and mention in ASCII-folded text with a space."""
    return let(remove_links(folded_text), without_tags)


def extract_words(text: Column | str) -> Column:
    """Extract words in order, without punctuation, from the output of ``remove_links_and_tags``."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARS}]+"), 0)


def column_key(name: Column | str) -> Column:
    """Normalize a column name for comparison, e.g. ``' User-ID'`` becomes ``user_id``."""
    return F.btrim(F.regexp_replace(fold(name), "[^a-z0-9]+", "_"), F.lit("_"))


def truncate_preview(text: Column | str, max_length: int) -> Column:
    """Collapse text to one line and truncate it with ``...`` to at most ``max_length`` characters."""
    return let(
        F.regexp_replace(trim(text), f"[{WHITESPACE_CHARS}]+", " "),
        lambda line: F.when(F.length(line) <= max_length, line).otherwise(
            F.concat(F.substring(line, 1, max_length - 3), F.lit("..."))
        ),
    )


class _FoldTable(NamedTuple):
    sources: str
    targets: str
    expansions: tuple[str, ...]


@cache
def _build_fold_table() -> _FoldTable:
    """Build the ASCII folding table for Spark's ``translate`` from the Unicode database.

    Code points can be folded independently, because NFKD reorders only combining marks and those
    are dropped. ``translate`` maps single characters, so a character that expands to several maps
    to a private-use placeholder whose offset is its index in ``expansions``.
    """
    char_map: dict[str, str] = {}
    placeholders: dict[str, str] = {}
    for char in map(chr, range(_LAST_FOLDING_CODE_POINT + 1)):
        decomposed = unicodedata.normalize(
            "NFKD", char.casefold().replace("\u0131", "i")
        )
        if decomposed == char:
            continue
        ascii_form = "".join(filter(str.isascii, decomposed))
        if len(ascii_form) > 1:
            char_map[char] = placeholders.setdefault(
                ascii_form, chr(_PRIVATE_USE_START + len(placeholders))
            )
        elif ascii_form:
            char_map[char] = ascii_form
    # ``translate`` deletes sources without a target, which removes any placeholders already in the input.
    sources = "".join(char_map) + "".join(placeholders.values())
    return _FoldTable(sources, "".join(char_map.values()), tuple(placeholders))


def _fold_unicode(text: Column) -> Column:
    table = _build_fold_table()
    placeholder_range = f"{chr(_PRIVATE_USE_START)}-{chr(_PRIVATE_USE_START + len(table.expansions) - 1)}"
    expansions = F.split(F.lit("\n".join(table.expansions)), "\n")

    def expand_placeholders(mapped: Column) -> Column:
        segments = F.regexp_extract_all(mapped, F.lit(r"\p{ASCII}+|."), 0)
        expanded = F.transform(
            segments,
            lambda segment: F.coalesce(
                F.get(expansions, F.ascii(segment) - _PRIVATE_USE_START), segment
            ),
        )
        return F.array_join(expanded, "")

    translated = F.translate(text, table.sources, table.targets)
    return let(
        F.regexp_replace(translated, rf"[^\p{{ASCII}}{placeholder_range}]+", ""),
        lambda mapped: F.when(is_ascii(mapped), mapped).otherwise(
            expand_placeholders(mapped)
        ),
    )
