"""Detect bot networks: authors connected, directly or transitively, by shared coordinated clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.operators.clusters import known_author
from lurescope.toolkit.components import connected_components
from lurescope.toolkit.lookup import lookup, inner_lookup
from lurescope.toolkit.scratch import stage

_MEMBERSHIP_COLUMNS = ("author_hash", "narrative_signature")


def find_author_networks(posts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per known author in any cluster, with the network they belong to.

    Author pairs are never generated. Each author adds edges from their first cluster to their other
    clusters, and connected components are computed over the clusters, of which there are far fewer.
    """
    clustered_posts = inner_lookup(
        posts, ["post_id"], narrative_signature=clusters.select("narrative_signature")
    )
    memberships = stage(
        clustered_posts.filter(known_author().isNotNull())
        .select(*_MEMBERSHIP_COLUMNS)
        .distinct()
    )
    first_clusters = memberships.groupBy("author_hash").agg(
        F.min("narrative_signature").alias("first_cluster")
    )
    edges = lookup(memberships, _MEMBERSHIP_COLUMNS, author_hash=first_clusters).select(
        "narrative_signature", "first_cluster"
    )
    components = connected_components(edges).withColumnRenamed(
        "node", "narrative_signature"
    )

    component_memberships = lookup(
        memberships, _MEMBERSHIP_COLUMNS, narrative_signature=components
    )
    component_memberships = stage(
        component_memberships.withColumn(
            "component", F.coalesce("component", "narrative_signature")
        )
    )
    networks = component_memberships.groupBy("component").agg(
        F.min("author_hash").alias("network_id"),
        F.count_distinct("author_hash").alias("network_authors"),
        F.count_distinct("narrative_signature").alias("network_clusters"),
    )
    return (
        lookup(component_memberships, _MEMBERSHIP_COLUMNS, component=networks)
        .groupBy("author_hash", "network_id", "network_authors", "network_clusters")
        .agg(F.count("*").alias("author_clusters"))
    )
