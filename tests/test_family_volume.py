"""Test that the narrative family search scales its partition count with the input to keep task size bounded."""

from __future__ import annotations

import re

from lurescope.operators import families
from lurescope.toolkit.scratch import stage
from tests.volumes import recorded_writes


def test_cores_are_generated_and_counted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(families, "_NARRATIVES_PER_TASK", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    num_narratives = 10 * num_partitions - 1
    narratives_df = stage(
        spark.range(num_narratives).selectExpr(
            "concat('kw:a|b|c|d|e|f|g', id) AS narrative_signature"
        )
    )
    with recorded_writes() as writes:
        links_df = families.link_similar_narratives(narratives_df)
    plan = writes[0].plan
    assert (
        re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)
        == [str(num_partitions)] * 2
    )
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert (
        links_df.filter("hub = 'kw:a|b|c|d|e|f|g0'").distinct().count()
        == num_narratives
    )
