"""Narrative families: campaigns whose posts differ by a keyword or two.

Two narratives are linked when their terms have a Jaccard similarity of at least 0.75. Equivalently,
they share a subset of terms (a core) and together have at most one extra term per three core terms.
Signatures are short, so all possible cores can be enumerated and used as equi-join keys. This finds
every link without pairwise comparisons.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.formula import derive_columns
from lurescope.functions.signatures import (
    MAX_KEYWORD_TERMS,
    MAX_TEXT_TERMS,
    signature_terms,
)
from lurescope.operators.clusters import known_author
from lurescope.toolkit.components import connected_components
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.lookup import lookup, inner_lookup
from lurescope.toolkit.scratch import stage
from lurescope.toolkit.sieve import bitmap_prefilter

_CORE_TERMS_PER_EXTRA = 3
_MAX_TERMS = max(MAX_KEYWORD_TERMS, MAX_TEXT_TERMS)
_MAX_EXTRAS = _MAX_TERMS // (_CORE_TERMS_PER_EXTRA + 1)
# Each narrative expands to up to 56 cores, so size partitions by row count rather than input bytes.
_NARRATIVES_PER_TASK = 25_000


def find_narrative_families(posts: DataFrame) -> DataFrame:
    """Return one row per linked narrative, with its family's id and narrative, post and author counts."""
    narratives = stage(
        posts.filter("NOT is_weak").select("narrative_signature").distinct()
    )
    members = stage(
        connected_components(link_similar_narratives(narratives)).toDF(
            "narrative_signature", "family_id"
        )
    )
    families = (
        inner_lookup(posts, ["post_id"], narrative_signature=members)
        .groupBy("family_id")
        .agg(
            F.count_distinct("narrative_signature").alias("family_narratives"),
            F.count("*").alias("family_posts"),
            F.count_distinct(known_author()).alias("family_authors"),
        )
    )
    enriched = lookup(members, ["narrative_signature"], family_id=stage(families))
    return enriched.select("narrative_signature", *families.columns)


def link_similar_narratives(narratives: DataFrame) -> DataFrame:
    """Return enough edges between the staged, distinct narratives to connect each family.

    Narratives sharing a core are linked to its hub, the narrative with the fewest extra terms. If two
    narratives meet the similarity threshold through that core, each also meets it with the hub.
    """
    num_partitions = max(
        narratives.count() // _NARRATIVES_PER_TASK + 1,
        narratives.sparkSession.sparkContext.defaultParallelism,
    )
    cores = _generate_core_subsets(
        narratives.repartition(num_partitions, "narrative_signature")
    )
    is_similar_to_hub = f"{_CORE_TERMS_PER_EXTRA} * (extras + hub_extras) <= core_terms"
    # Nearly all cores are unique to one narrative. Filter them out using fixed-width columns before
    # shuffling any signatures. Map-side aggregation would fill memory without reducing the shuffle.
    shared_cores = stage(
        cores.repartition(num_partitions, "core")
        .groupBy("core", "core_terms")
        .agg(F.min("extras").alias("hub_extras"), F.count("*").alias("holders"))
        .filter(
            f"holders > 1 AND {_CORE_TERMS_PER_EXTRA} * 2 * hub_extras <= core_terms"
        )
        .select("core", "hub_extras")
    )
    member_keys = ["narrative_signature", "core"]
    members = stage(
        inner_lookup(
            stage(bitmap_prefilter(cores, shared_cores, "core")),
            member_keys,
            core=shared_cores,
        ).filter(is_similar_to_hub)
    )
    hubs = (
        members.filter("extras = hub_extras")
        .groupBy("core")
        .agg(F.min("narrative_signature").alias("hub"))
    )
    return lookup(members, member_keys, core=hubs).select("narrative_signature", "hub")


def _generate_core_subsets(narratives: DataFrame) -> DataFrame:
    """Generate every subset that omits at most a quarter of a narrative's terms.

    A core is identified by a 128-bit fingerprint, the XOR of its term hashes, so omitting a term
    takes a single operation.
    """
    halves = ("first_half", "second_half")
    hashed = derive_columns(
        narratives.withColumn("terms", signature_terms("narrative_signature")),
        {half: f"transform(terms, term -> xxhash64('{half}', term))" for half in halves}
        | {"size": "size(terms)"},
        {
            f"whole_{half}": f"aggregate({half}, 0L, (xor, hash) -> xor ^ hash)"
            for half in halves
        },
    )

    def build_fingerprint_expr(half: str) -> str:
        omitted_hashes = (
            f"coalesce(get({half}, get(left_out, {index})), 0)"
            for index in range(_MAX_EXTRAS)
        )
        return " ^ ".join([f"whole_{half}", *omitted_hashes])

    return hashed.join(
        F.broadcast(_omitted_position_sets(narratives.sparkSession)), "size"
    ).selectExpr(
        "narrative_signature",
        "extras",
        "core_terms",
        f"struct({', '.join(map(build_fingerprint_expr, halves))}) AS core",
    )


def _omitted_position_sets(spark: SparkSession) -> DataFrame:
    """Build a lookup table of the position sets that can be omitted for each term count (under 200 rows)."""
    rows = [
        (size, num_omitted, size - num_omitted, positions)
        for size in range(1, _MAX_TERMS + 1)
        for num_omitted in range(size // (_CORE_TERMS_PER_EXTRA + 1) + 1)
        for positions in combinations(range(size), num_omitted)
    ]
    return literal_table(
        spark, rows, "size int, extras int, core_terms int, left_out array<int>"
    )
