"""Test that the methods Spark generates for content scoring stay below the JVM's JIT compilation size limit."""

from __future__ import annotations

import re

from lurescope.operators.content import assess_content
from lurescope.operators.context import CONTENT_COLUMNS, FACT_COLUMNS
from lurescope.queries import inputs
from tests.helpers import settings

MAX_JIT_METHOD_BYTES = 8000


def test_content_scoring_codegen_stays_below_jit_limit(
    spark, small_data, rules, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assessed_df = assess_content(inputs.table(spark, small_data, "posts"), rules)
        assessed_df.select(*FACT_COLUMNS, *CONTENT_COLUMNS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
