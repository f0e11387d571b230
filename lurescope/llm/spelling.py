"""Map rare spelling variants to a much more frequent word at edit distance 1.

The vocabulary grows with the corpus, so it is never collected or broadcast. Two words at edit distance 1
match outside the half containing the edit, which gives a blocking key that sends each *block* of
candidates to one task. Oversized blocks are bisected again, so common prefixes and suffixes cause no
skew. Each task searches its blocks with a bit-sliced index and returns a neighbour count and the best
neighbour per word; pairs are never materialized.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns, summarize
from lurescope.llm.arguments import require_positive
from lurescope.llm.batches import flatten_code_points
from lurescope.llm.position_index import find_one_edit_neighbours
from lurescope.llm.rows import repartition_texts
from lurescope.toolkit.frames import union_all
from lurescope.toolkit.lookup import lookup
from lurescope.toolkit.scratch import stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# ``outside`` is the word with ``width`` letters removed at offset ``before`` (one fewer for the shorter word of a pair).
_BLOCKING_KEYS = ("width", "before", "outside")
_MATCHES_SCHEMA = (
    "word string, n bigint, n_near bigint, nearest string, nearest_n bigint"
)


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must
    be at least ``dominance`` times as frequent as its variant. Blocks with more than ``block_words``
    words are bisected, which affects the query plan but not the result.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    block_words: int = 2048

    def __post_init__(self) -> None:
        require_positive(
            min_length=self.min_length,
            min_count=self.min_count,
            block_words=self.block_words,
        )
        if not self.dominance > 1:
            raise ValueError(
                f"dominance must be above 1, or two words could be each other's form: {self.dominance}"
            )


def extract_word_occurrences(
    documents: DataFrame,
    settings: SpellingSettings = SpellingSettings(),
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters`` that meets ``min_length``, lowercasing A-Z.

    Null and empty texts yield no rows, duplicate rows are counted separately, and texts are never truncated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{settings.min_length},}}+"), 0
    )
    occurrences = repartition_texts(documents).select(
        "doc_id", F.explode(matches).alias("word")
    )
    return occurrences.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_spelling_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds.

    ``n`` is the word's frequency and ``n_near`` is the number of words that differ by one inserted,
    deleted or substituted code point. If the most frequent neighbour (ties broken by code point order)
    meets the dominance ratio, it is the canonical ``form``, with frequency ``form_n``; otherwise both
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words and other input columns are ignored. There is no maximum word length.
    """
    eligible = occurrences.filter(F.length("word") >= settings.min_length)
    vocabulary = stage(
        summarize(eligible, ["word"], n="count(*)").filter(
            F.col("n") >= settings.min_count
        )
    )
    by_block = _assign_blocks(vocabulary, settings.block_words).repartition(
        *_BLOCKING_KEYS
    )
    segment = F.expr("rpad(substring(word, before + 1, width), width, chr(0))").alias(
        "stretch"
    )
    sorted_blocks = by_block.sortWithinPartitions(
        *_BLOCKING_KEYS, F.desc("n"), "word"
    ).select("*", segment)
    neighbour_stats = summarize(
        union_all(
            [sorted_blocks.mapInArrow(_search_blocks, _MATCHES_SCHEMA), vocabulary]
        ),
        ["word", "n"],
        n_near="zeroifnull(sum(n_near))",
        form="min_by(nearest, if(nearest IS NULL, NULL, struct(-nearest_n, nearest)))",
        form_n="max(nearest_n)",
    )
    is_dominant = f"form_n >= {settings.dominance} * n"
    words = stage(
        derive_columns(
            neighbour_stats,
            {name: f"if({is_dominant}, {name}, NULL)" for name in ("form", "form_n")},
        )
    )
    return words.join(_resolve_roots(words), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return a row for every block a word belongs to, as either the longer or the shorter word of a pair.

    A one-letter segment cannot be bisected, but its block size is bounded by the size of the alphabet.
    """
    pair_sides = {"is_short": "explode(array(false, true))"}
    members = _bisect_blocks(
        derive_columns(
            vocabulary,
            pair_sides,
            {"before": "0", "width": "length(word) + int(is_short)"},
        )
    )
    finalized = []
    while True:
        block_sizes = summarize(members.filter("width > 1"), ["block"], size="count(*)")
        oversized = stage(block_sizes.filter(F.col("size") > block_words))
        if oversized.isEmpty():
            return union_all([*finalized, members]).select(
                *_BLOCKING_KEYS, "word", "n", "is_short"
            )
        with_sizes = lookup(members, ["word"], block=oversized)
        is_oversized = F.expr("size IS NOT NULL AND width > 1")
        finalized.append(with_sizes.filter(~is_oversized))
        members = stage(_bisect_blocks(with_sizes.filter(is_oversized)))


def _bisect_blocks(members: DataFrame) -> DataFrame:
    half_width = "int(width div 2)"
    halves = members.selectExpr(
        "word",
        "n",
        "is_short",
        f"stack(2, before, {half_width}, before + {half_width}, width - {half_width}) AS (before, width)",
    )
    outside_expr = (
        "left(word, before) || substring(word, before + width + 1 - int(is_short))"
    )
    return derive_columns(
        halves.filter("width > 0"),
        {"outside": outside_expr},
        {"block": f"xxhash64({', '.join(_BLOCKING_KEYS)})"},
    )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted blocks, buffering the last block of each batch because it may continue in the next."""
    buffered = None
    for batch in batches:
        members = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_start = _group_offsets(members, *_BLOCKING_KEYS)[-2]
        buffered = members[last_start:]
        yield from _find_matches(members[:last_start])
    if buffered is not None:
        yield from _find_matches(buffered)


def _find_matches(members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour of each word with a match in its block. Expects complete blocks."""
    block_sizes = np.diff(_group_offsets(members, *_BLOCKING_KEYS))
    candidates = members.filter(np.repeat(block_sizes > 1, block_sizes))
    for start, stop in pairwise(_group_offsets(candidates, "width")):
        words = candidates[start:stop]
        code_points = flatten_code_points(words["stretch"]).reshape(len(words), -1)
        is_short = words["is_short"].to_numpy(zero_copy_only=False)
        counts, best_indices = find_one_edit_neighbours(
            code_points, is_short, _group_offsets(words, *_BLOCKING_KEYS)
        )
        matched = np.flatnonzero(counts)
        entries = words.select(["word", "n"])
        columns = [
            *entries.take(matched).columns,
            counts[matched],
            *entries.take(best_indices[matched]).columns,
        ]
        yield pa.record_batch(columns, ["word", "n", "n_near", "nearest", "nearest_n"])


def _group_offsets(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``columns``, followed by the final end offset."""
    boundaries = (
        np.flatnonzero(pc.not_equal(batch[name][1:], batch[name][:-1])) + 1
        for name in columns
    )
    return np.unique(np.concatenate([[0, len(batch)], *boundaries]))


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Frequencies grow geometrically along a chain, and each iteration halves the chain's length.
    """
    pointers = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = stage(
            lookup(
                pointers,
                ["word"],
                root=pointers.selectExpr("word AS root", "root AS further"),
            )
        )
        pointers = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return pointers
