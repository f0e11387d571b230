"""Posts are repartitioned before analysis only if their file layout would leave cores idle."""

from __future__ import annotations

from lurescope.toolkit.parallel import repartition_unless_balanced
from lurescope.toolkit.scratch import stage
from tests.helpers import physical_plan


def test_repartitions_only_unbalanced_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    rows_per_file = 40_000
    balanced_df = stage(
        spark.range(cores * rows_per_file, numPartitions=cores).selectExpr(
            "id", "sha2(string(id), 256) AS h"
        )
    )
    assert "Exchange" not in physical_plan(
        repartition_unless_balanced(balanced_df, "id")
    )
    single_file_df = balanced_df.filter(f"id < {rows_per_file}")
    assert (
        "Exchange" in physical_plan(repartition_unless_balanced(single_file_df, "id"))
    ) == (cores > 1)
