"""Test that distributed row numbering stays correct when lost shuffle output is recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lurescope.toolkit.ordering import with_row_number
from tests.helpers import assert_same_rows, lost_shuffles, records


@pytest.mark.parametrize("keys", [[], ["author"]])
def test_row_numbers_have_no_gaps_or_duplicates(spark, keys):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS author", "xxhash64(id) AS moment"
    )
    with lost_shuffles(spark):
        ranked_rows = records(with_row_number(df, keys, ["moment"], "place"))
    assert_same_rows(
        ranked_rows,
        df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy("moment"))
        ),
    )
