"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents that belong to the same sources are interchangeable, so Spark aggregates them by membership
pattern and the flow is solved over the patterns alone. Each pattern's documents are then arranged in
seeded random order, repeated once per allowed pass, and each of its sources is allocated a contiguous
segment of that sequence. Offsets come from a distributed running sum, so this scales even when one
source holds most of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.arguments import require_below, require_positive
from lurescope.llm.flow import (
    SourcePattern,
    Source,
    allocate_capped_shares,
    min_cost_max_flow,
)
from lurescope.llm.rows import row_key, repartition_texts, replicate_rows, word_count
from lurescope.toolkit.ordering import with_running_aggregates
from lurescope.toolkit.scratch import stage

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_SEGMENT_TYPE = pa.struct({"source": pa.string(), "end": pa.int64()})
_ALLOCATIONS_SCHEMA = pa.schema(
    {
        "sources": pa.list_(pa.string()),
        "pattern_size": pa.int64(),
        "stretches": pa.list_(_SEGMENT_TYPE),
    }
)
_QUOTAS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    The mix targets ``share`` times the corpus word count and samples each document at most
    ``max_repeats`` times. The flow is solved on the driver and then broadcast, so having more than
    ``max_patterns`` membership patterns raises an error.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42
    max_patterns: int = 200_000

    def __post_init__(self) -> None:
        require_positive(max_repeats=self.max_repeats)
        require_below(math.inf, share=self.share)


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``choices`` has one row per input row: ``doc_id``, ``sources``, ``size`` in words, the source
    assigned to each copy (``taken_for``), and the total words sampled (``taken``). ``quotas`` has one
    row per ``source``: ``source_size``, ``target``, and the words allocated to it (``routed``), which
    fall short of the target only if it shares documents with other sources.
    """

    choices: DataFrame
    quotas: DataFrame
    _take: Callable[[], DataFrame]

    @cached_property
    def documents(self) -> DataFrame:
        """The input rows, each replicated as many times as it was sampled."""
        return self._take()


def cyclic_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to the sources, which are sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    documents: DataFrame,
    membership: Column,
    weights: Weights,
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Choose how many times to sample each document, so that every source approximates its weighted share.

    ``membership`` is the array of a document's sources, in which null is treated as a regular source.
    ``weights`` maps sources to weights (0 if absent), or is a callable that builds that mapping from
    the observed sources. Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed by weight.

    Documents are never split, so each allocated segment is accurate to within half a document at either
    end. Duplicate rows are sampled individually. Rows with no words or no sources are never sampled.
    The result depends on the seed and the rows, not on their order or partitioning.
    """
    spark = documents.sparkSession
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(membership.cast("array<string>"), F.array()))
    )
    with_sizes = repartition_texts(documents, pattern.alias("sources")).select(
        row_key("sources").alias("row_key"), "sources", word_count("text").alias("size")
    )
    rows = stage(with_sizes.withColumn("row", F.monotonically_increasing_id()))
    allocations, quotas = _plan_allocations(
        _collect_pattern_sizes(rows, settings.max_patterns), weights, settings
    )

    sort_keys = [F.xxhash64(F.lit(settings.seed), "row_key"), "row_key", "row"]
    with_offsets = with_running_aggregates(
        rows, ["sources"], sort_keys, sums={"end": F.col("size")}
    )
    # Assign each copy to the first segment that ends after the copy's midpoint.
    segments_sql = "filter(stretches, stretch -> size > 0 AND 2 * stretch.end > 2 * (lap * pattern_size + end) - size)"
    copies = F.expr(
        f"flatten(transform(sequence(0, {settings.max_repeats - 1}), lap -> slice({segments_sql}, 1, 1)))"
    )
    assigned = with_offsets.join(
        F.broadcast(spark.createDataFrame(allocations)), "sources"
    ).withColumn("taken_for", copies["source"])
    sampled_words = (F.size("taken_for") * F.col("size")).alias("taken")
    return Mix(
        assigned.select(
            "row_key.doc_id", "sources", "size", "taken_for", sampled_words
        ),
        spark.createDataFrame(quotas),
        lambda: replicate_rows(
            documents,
            row_key(pattern),
            assigned.selectExpr("row_key", "size(taken_for) AS times"),
        ),
    )


def _collect_pattern_sizes(rows: DataFrame, limit: int) -> dict[SourcePattern, int]:
    patterns = (
        rows.groupBy("sources").agg(F.sum("size")).orderBy("sources").take(limit + 1)
    )
    if len(patterns) > limit:
        raise ValueError(
            f"There are over {limit} membership patterns; merge sources or raise max_patterns"
        )
    return {tuple(sources): size for sources, size in patterns}


def _plan_allocations(
    sizes: dict[SourcePattern, int], weights: Weights, settings: MixSettings
) -> tuple[pa.Table, pa.Table]:
    """Compute the segment allocations for each pattern and the quota for each source."""
    source_sizes: Counter[Source] = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    source_weights = weights(sources) if callable(weights) else weights
    require_below(
        math.inf,
        **{
            f"The weight of {source!r}": weight
            for source, weight in source_weights.items()
        },
    )
    targets = allocate_capped_shares(
        settings.share * sum(sizes.values()),
        {source: source_weights.get(source, 0) for source in sources},
        {source: settings.max_repeats * size for source, size in source_sizes.items()},
    )
    flow = min_cost_max_flow(
        sizes,
        {source: round(target) for source, target in targets.items()},
        settings.max_repeats,
    )

    allocations, routed = [], Counter()
    for pattern, counts in flow.items():
        routed.update(counts)
        allocations.append(
            (
                pattern,
                sizes[pattern],
                list(zip(counts, accumulate(counts.values()), strict=True)),
            )
        )
    quotas = [
        (source, source_sizes[source], targets[source], routed[source])
        for source in sources
    ]
    return _to_arrow_table(allocations, _ALLOCATIONS_SCHEMA), _to_arrow_table(
        quotas, _QUOTAS_SCHEMA
    )


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
