"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, records

Row = tuple[int | None, str | None]

# A column name that needs quoting, plus the names the operators use for their own columns.
CLASHING_COLUMNS = (
    "meta.text",
    *(
        "block",
        "content",
        "copies",
        "count",
        "digest",
        "document",
        "end",
        "hash",
        "kept",
        "label",
        "name",
        "node",
    ),
    *(
        "others",
        "place",
        "position",
        "row",
        "row_key",
        "score",
        "size",
        "sources",
        "start",
        "ticket",
        "vector",
    ),
)


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi tur sen va po li dra en"
) -> str:
    """Generate text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (
        9005,
        "No break SPACES\x1c\x00 İstanbul ΟΔΟΣ é ́ 日本語 🙂 it's <|endoftext|> 1984",
    ),
    (9006, generate_prose(-1, 50)),
    (9006, generate_prose(-1, 50)),
    (9006, generate_prose(-2, 50, "ab cd ef")),
    (None, generate_prose(-3, 40, "gh ij kl")),
    (None, generate_prose(-4, 40, "mn op qr")),
    (None, None),
    (-(2**63), "x" * 9_000),
    (2**63 - 1, generate_prose(-5, 12_000, "st uv wx yz")),
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_fields: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_fields`` (DDL) and the ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_df(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id bigint, text string", extra_fields])),
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CLASHING_COLUMNS}
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(tuple(row.values()) for row in records(df.select(*columns)))


def nulls_last(value: int | str | None) -> tuple:
    return value is None, value


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
