"""Match text against the rule book's lure patterns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lurescope.functions.arrays import prevent_udf_inlining
from lurescope.rulebook import LurePattern

# Texts are prefiltered with pattern groups of this size; individual patterns run only on the matching texts.
_PATTERN_GROUP_SIZE = 8


def find_matching_patterns(
    normalized_col: str, patterns: Sequence[LurePattern]
) -> Column:
    """Return the ids of the patterns that match the normalized text, ignoring case.

    Uses an Arrow UDF for its RE2 engine, which evaluates a union of patterns in one linear
    pass and rules out most texts up front. The JVM's backtracking engine must scan each text once
    per pattern, and takes over ten times as long.
    """
    pattern_ids = np.array([pattern.pattern_id for pattern in patterns], dtype=np.int64)
    regexes = [f"(?:{pattern.pattern_regex})" for pattern in patterns]
    groups = [
        range(len(regexes))[start : start + _PATTERN_GROUP_SIZE]
        for start in range(0, len(regexes), _PATTERN_GROUP_SIZE)
    ]

    # Nested functions are serialized by value, so the package does not need to be installed on the executors.
    def filter_matches(
        texts: pa.Array, row_ids: np.ndarray, regex_indices: Sequence[int]
    ) -> tuple[pa.Array, np.ndarray]:
        combined_regex = "|".join(regexes[index] for index in regex_indices)
        match_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_regex, ignore_case=True)
        )
        return texts.take(match_indices), row_ids[match_indices.to_numpy()]

    @F.arrow_udf(ArrayType(LongType()))
    def find_lures(texts: pa.Array) -> pa.Array:
        matches = np.zeros((len(texts), len(regexes)), dtype=bool)
        candidates = filter_matches(texts, np.arange(len(texts)), range(len(regexes)))
        for group in groups:
            group_candidates = filter_matches(*candidates, group)
            for index in group:
                _, row_ids = filter_matches(*group_candidates, [index])
                matches[row_ids, index] = True
        offsets = np.concatenate(([0], matches.sum(axis=1).cumsum())).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pattern_ids[matches.nonzero()[1]])

    return find_lures(prevent_udf_inlining(normalized_col, F.octet_length))
