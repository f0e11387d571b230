"""Tests for physical plan structure and for scoring under the plans Spark uses at scale."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lurescope.functions.lures import find_matching_patterns
from lurescope.functions.ngrams import all_feature_ids
from lurescope.operators.content import assess_content
from lurescope.operators.families import link_similar_narratives
from lurescope.plans.scoring_run import SCORED_POSTS, run_full_scoring
from lurescope.queries import authors, inputs, scoring, texts
from lurescope.reports.tallies import SharedAggregation, AggregationSpec, get_aggregates
from lurescope.sources.rules import read_rules
from tests.helpers import (
    assert_same_rows,
    at,
    physical_plan,
    settings,
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (texts.normalize_post_text, {"post_id", "original_text"}),
        (texts.profile_dataset, {"date"}),
        (texts.content_risk_scores, {"post_id", "original_text", "sentiment"}),
        (
            authors.author_full_stats,
            {"author_hash", "url", "primary_theme", "language"},
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, small_data, query, columns):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, small_data))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_content_scoring_avoids_shuffles_and_recomputation(spark, small_data, rules):
    assessed_df = assess_content(inputs.table(spark, small_data, "posts"), rules)
    plan = physical_plan(
        assessed_df.select("narrative_signature", "content_risk", "content_reasons")
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("translate(") == len(["original_text", "english_keywords"])


def test_udfs_deserialize_without_package_on_executors(spark, rules, monkeypatch):
    pickled_udfs = []

    def capture_udf(func):
        pickled_udfs.append(cloudpickle.dumps(func))
        return lambda *columns: None

    monkeypatch.setattr(F, "arrow_udf", lambda return_type: capture_udf)
    find_matching_patterns("text", rules.patterns)
    all_feature_ids("ids", "line")
    for pickled_udf in pickled_udfs:
        script = "import pickle, sys; sys.modules['lurescope'] = None; pickle.load(sys.stdin.buffer)"
        subprocess.run([sys.executable, "-c", script], input=pickled_udf, check=True)
    assert len(pickled_udfs) == 2


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_aggregate_reports_share_one_scan(spark, small_data, tmp_path, written_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        run_full_scoring(
            spark,
            inputs.table_path(small_data, "posts"),
            str(tmp_path),
            read_rules(spark, small_data),
        )
    [(aggregates_path, shared_plan)] = [
        item
        for item in written_plans.items()
        if "Expand" in item[1] and "bin_no" in item[1]
    ]
    [scored_path] = [
        path
        for path in written_plans
        if Path(path).name in shared_plan and not path.startswith(str(tmp_path))
    ]
    assert shared_plan.count("FileScan") == shared_plan.count("Exchange") == 1

    output_plans = {
        Path(path).name: plan
        for path, plan in written_plans.items()
        if Path(path).parent == tmp_path
    }
    assert [
        name for name, plan in output_plans.items() if Path(scored_path).name in plan
    ] == [SCORED_POSTS]
    assert (
        len(
            [
                name
                for name, plan in output_plans.items()
                if Path(aggregates_path).name in plan
            ]
        )
        >= 17
    )


def test_shared_aggregation_distinguishes_null_keys_from_ungrouped_columns(spark):
    df = spark.range(9).selectExpr("id", "nullif(id % 2, 0) AS odd")
    by_third = AggregationSpec(
        ("third",), {"total": "sum(id)"}, {"third": "nullif(id % 3, 0)"}
    )
    by_both = AggregationSpec(("odd", "third"), {"n": "count(*)"}, by_third.derived)
    specs = [by_third, by_both, AggregationSpec(("odd",), by_third.measures)]
    shared = SharedAggregation(df, *specs)
    for spec in specs:
        assert_same_rows(get_aggregates(shared, spec), get_aggregates(df, spec))
    with pytest.raises(ValueError, match="agree on total"):
        SharedAggregation(df, by_third, AggregationSpec(("odd",), {"total": "max(id)"}))


def test_narrative_linking_evaluates_input_only_twice(
    spark, small_data, without_broadcast
):
    evaluations = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda signature: evaluations.add(1) or signature
    ).asNondeterministic()
    signatures_df = (
        inputs.facts(spark, small_data)
        .filter("NOT is_weak")
        .select("narrative_signature")
        .distinct()
    )
    link_similar_narratives(
        signatures_df.withColumn(
            "narrative_signature", counting_udf("narrative_signature")
        )
    ).count()
    assert evaluations.value == 2 * signatures_df.count()
