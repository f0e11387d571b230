"""Licence detection by hashing canonicalized text.

Documents and known licences are canonicalized, hashed, and joined on the hash. Matching ignores line
wrapping, comment markers, numbering and attribution, but any change in wording prevents a match.
Licences are usually embedded in other text, so in addition to the full text, each line and each run
of consecutive paragraphs is looked up if its length equals that of a known licence text.
"""

from __future__ import annotations

import hashlib
import re
import tomllib
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from importlib import resources
from itertools import accumulate, combinations, groupby, product
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.llm.batches import as_list, map_texts
from lurescope.llm.rows import row_key, repartition_texts
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage


class TextFingerprint(NamedTuple):
    """The length of a canonical text in code points, and its SHA-256."""

    length: int
    digest: bytes


# Maps the fingerprint of each known licence text to its licence ID.
Catalog = Mapping[TextFingerprint, str]

_CATALOG_SCHEMA = pa.schema({"digest": pa.binary(), "found": pa.string()})
_BROADCAST_WORDINGS = 100_000

# Spellings that licences use interchangeably. Those that differ only by spaces or hyphens need no entry.
_EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "\N{COPYRIGHT SIGN}": "(c)",
}
_DATED_COPYRIGHT_PATTERN = (
    r"copyright[^\w\n©(]*+(?:\(c\)|©|\d{4}|yyyy|year\b)|©|\(c\) *+\d{4}"
)
# A notice with no symbol or year must start both a line and a sentence, and not be a phrase like "copyright law".
_UNDATED_COPYRIGHT_PATTERN = (
    r"((?:[.\n]|licen[cs]e)\n[^\w\n\"“]*+|\n[^\w\n]++\n[^\w\n\"“]*+)"
    r"copyright (?!(?:notice|holder|owner|law|licen[cs]e|statement|protection|and|or|in|on|of|for|to)s?\b)"
)
# Words that indicate licence terms rather than a holder's name, and so end a notice that has no full stop.
_TERMS_START_PATTERN = (
    r"\b(?:all rights|permissions?|redistributions?|licen[cs]ed|released|distributed|available|spdx|everyone|"
    r"this|these|use|not|only|is|are)\b"
)
# A full stop ends the holder's name, unless it follows an initial or precedes more of the name or an address.
_COPYRIGHT_HOLDER_PATTERN = rf"(?:(?!{_TERMS_START_PATTERN})(?:[^.\n]|\.(?=\S| (?:and |& |[<(\d]|http))|(?<= \w)\.))*+\.?"
_RIGHTS_RESERVED_PATTERN = (
    r"(?P<reservation>[^\w\n]*+\n?[^\w\n]*+all\s++rights\s++reserved\b)?"
)
_COPYRIGHT_PATTERNS = [
    re.compile(f"{prefix}{_COPYRIGHT_HOLDER_PATTERN}{_RIGHTS_RESERVED_PATTERN}")
    for prefix in (f"()(?:{_DATED_COPYRIGHT_PATTERN})", _UNDATED_COPYRIGHT_PATTERN)
]
_COPYRIGHT_MARKERS = ("copyright", "©", "(c)")
_CANONICAL_RIGHTS_RESERVED = "allrightsreserved"
_LIST_MARKER_PATTERN = re.compile(r"([.:;]\s[^\w.:;]*+)(?:\d{1,2}|[a-z])[.)](?=\s)")
_NON_WORD_PATTERN = re.compile(r"[^\w\n]+")


def canonicalize_lines(text: str) -> list[str]:
    """Return each line's letters and digits, case-folded and with spelling normalised.

    Copyright notices and list markers are removed.
    """
    return _canonicalize(text)[0]


def build_catalog(license_texts: Iterable[tuple[str, str]]) -> Catalog:
    """Build a catalog from ``(licence id, text)`` pairs. If IDs share a canonical text, use the first in sort order."""
    entries = sorted(
        (
            (license_id, "".join(canonicalize_lines(text)))
            for license_id, text in license_texts
        ),
        reverse=True,
    )
    return {
        TextFingerprint(len(canonical), _digest(canonical)): license_id
        for license_id, canonical in entries
        if canonical
    }


def read_catalog(folder: str) -> Catalog:
    """Build a catalog from the ``<licence id>.txt`` files in a local folder on the driver."""
    return build_catalog(
        (file.stem, file.read_text(encoding="utf-8"))
        for file in Path(folder).glob("*.txt")
    )


def standard_catalog() -> Catalog:
    """Load the built-in catalog: short licences with and without titles, long ones by digest, and one-line notices."""
    config = tomllib.loads(
        resources.files(__package__)
        .joinpath("known_licenses.toml")
        .read_text(encoding="utf-8")
    )
    license_texts, digests = [], {}
    for license_id, entry in config["licenses"].items():
        names = entry.get("names", [])
        notices = product(config["subjects"], config["verbs"], ["", "the"], names)
        texts = product(
            ["", *names, *(f"the {name}" for name in names)], entry.get("texts", [])
        )
        license_texts += [
            (license_id, "\n".join(parts))
            for parts in (*notices, *texts, (config["tag"], license_id))
        ]
        digests |= {
            TextFingerprint(length, bytes.fromhex(digest)): license_id
            for length, digest in entry.get("digests", [])
        }
    return {**digests, **build_catalog(license_texts)}


def scan_licenses(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Match each text, its lines and its runs of consecutive paragraphs against the catalog.

    Returns one row per input row, including duplicates: ``doc_id``; the ``canonical_sha256`` of the
    full text; the ``license_id`` matching the full text, or null; and ``licenses``, the sorted IDs of
    all matches. "All rights reserved" after a copyright notice counts only if nothing else matches,
    because many open-source licences start with it. Null, empty and copyright-only texts match
    nothing. Each text is processed in full by one task, in time linear in its length.
    """
    catalog_table = pa.table(
        [[key.digest for key in catalog], list(catalog.values())],
        schema=_CATALOG_SCHEMA,
    )
    digests = map_texts(
        partial(_compute_batch_digests, frozenset(key.length for key in catalog)),
        "text",
        "array<binary>",
    )
    hashed = repartition_texts(documents).select(
        row_key().alias("row_key"), digests.alias("digests")
    )
    candidates = hashed.select(
        "row_key", F.posexplode_outer("digests").alias("unit", "digest")
    )
    catalog_df = documents.sparkSession.createDataFrame(catalog_table)
    if len(catalog) <= _BROADCAST_WORDINGS:
        joined = candidates.join(F.broadcast(catalog_df), "digest", "left")
    else:
        joined = lookup(stage(candidates), ["row_key"], digest=catalog_df)
    is_full_text = F.col("unit") == 0
    explicit_ids = F.collect_set(F.when(F.col("unit") != 1, F.col("found")))
    by_row = joined.filter(is_full_text | F.col("found").isNotNull()).groupBy("row_key")
    aggregated = by_row.agg(
        F.lower(F.hex(F.max(F.when(is_full_text, F.col("digest"))))).alias(
            "canonical_sha256"
        ),
        F.max(F.when(is_full_text, F.col("found"))).alias("license_id"),
        F.sort_array(
            F.when(F.size(explicit_ids) > 0, explicit_ids).otherwise(
                F.collect_set("found")
            )
        ).alias("licenses"),
        F.count_if(is_full_text).alias("copies"),
    )
    replicated = aggregated.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select(
        "row_key.doc_id", "canonical_sha256", "license_id", "licenses"
    )


def _canonicalize(text: str) -> tuple[list[str], bool]:
    """Return the canonical lines and whether any removed copyright notice included "all rights reserved"."""
    normalised = "\n".join(
        ["", "", *unicodedata.normalize("NFKC", text).casefold().splitlines()]
    )
    has_rights_reserved = False
    if any(marker in normalised for marker in _COPYRIGHT_MARKERS):
        for pattern in _COPYRIGHT_PATTERNS:
            has_rights_reserved |= any(
                match["reservation"] for match in pattern.finditer(normalised)
            )
            normalised = pattern.sub(r"\1", normalised)
    normalised = _LIST_MARKER_PATTERN.sub(r"\1", normalised)
    for variant, replacement in _EQUIVALENT_SPELLINGS.items():
        normalised = normalised.replace(variant, replacement)
    return (
        _NON_WORD_PATTERN.sub("", normalised.replace(" ", "").replace("_", "")).split(
            "\n"
        ),
        has_rights_reserved,
    )


def _compute_batch_digests(lengths: frozenset[int], texts: pa.Array) -> pa.Array:
    return pa.array(
        (_compute_text_digests(text, lengths) for text in as_list(texts)),
        pa.list_(pa.binary()),
    )


def _compute_text_digests(text: str, lengths: frozenset[int]) -> list[bytes | None]:
    """Return digests of the full text, its "all rights reserved" clause (or None), and segments of a known length."""
    lines, has_rights_reserved = _canonicalize(text)
    full_text = "".join(lines)
    rights_clause = _CANONICAL_RIGHTS_RESERVED * has_rights_reserved
    boundaries = list(
        accumulate(
            (
                sum(map(len, run))
                for non_empty, run in groupby(lines, bool)
                if non_empty
            ),
            initial=0,
        )
    )
    segment_digests = {_digest(line) for line in lines if len(line) in lengths}
    segment_digests.update(
        _digest(full_text[start:end])
        for start, end in _find_candidate_spans(boundaries, lengths)
    )
    return [
        _digest(full_text or rights_clause),
        _digest(rights_clause) if rights_clause else None,
        *segment_digests,
    ]


def _find_candidate_spans(
    boundaries: list[int], lengths: frozenset[int]
) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` pairs of paragraph boundaries whose span length is in ``lengths``."""
    if len(boundaries) < len(lengths):
        return (
            (start, end)
            for start, end in combinations(boundaries, 2)
            if end - start in lengths
        )
    ends = set(boundaries)
    return (
        (start, start + length)
        for start in boundaries
        for length in lengths
        if start + length in ends
    )


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()
