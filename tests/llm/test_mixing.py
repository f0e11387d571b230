"""Tests for source mixing: quota allocation, min-cost flow and document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from lurescope.llm import queries, recipe
from lurescope.llm.flow import allocate_capped_shares, min_cost_max_flow
from lurescope.llm.mixing import MixSettings, mix_sources
from tests.helpers import collect_by_key, largest_task_share, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_prose,
    count_rows_by,
    split_on_whitespace,
)

MEMBERSHIP_FIELD = "member_of array<string>"


def test_excess_over_cap_is_redistributed():
    weights = {"a": 1, "b": 1, None: 2, "unweighted": 0}
    assert allocate_capped_shares(100, weights, {"a": 90, "b": 30, None: 10}) == {
        "a": 60,
        "b": 30,
        None: 10,
        "unweighted": 0,
    }
    assert allocate_capped_shares(100, weights, {"a": 5, "b": 0, None: 10}) == {
        "a": 5,
        "b": 0,
        None: 10,
        "unweighted": 0,
    }


def test_shared_documents_are_assigned_to_minimize_repeats():
    flow = min_cost_max_flow(
        {("a", "b"): 100, ("a",): 100}, {"a": 100, "b": 100}, max_passes=3
    )
    assert flow == {("a", "b"): {"b": 100}, ("a",): {"a": 100}}


@pytest.mark.parametrize("seed", range(12))
def test_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c")], 3)
    quotas = {source: rng.randint(0, 6) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        """Return (feasibility, total flow, negated cost). The n-th word drawn from a four-word pattern costs n."""
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n_words in zip(arcs, amounts, strict=True):
            outflow[pattern] += n_words
            inflow[source] += n_words
        is_feasible = max(outflow.values()) <= 8 and inflow <= Counter(quotas)
        return (
            is_feasible,
            sum(amounts),
            -sum(n_words * (n_words + 1) // 2 for n_words in outflow.values()),
        )

    flow = min_cost_max_flow(dict.fromkeys(patterns, 4), quotas, max_passes=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_flow_fills_quotas_from_cheapest_patterns_at_scale():
    rng = random.Random(0)
    sources = [f"s{i:02}" for i in range(40)]
    sizes = {
        tuple(sorted(rng.sample(sources, rng.randint(1, 5)))): 4 for _ in range(6_000)
    }
    quotas = {
        source: 3 * len(sizes) * (1 + i % 4) ** 2 // 40 // 5
        for i, source in enumerate(sources)
    }
    flow = min_cost_max_flow(sizes, quotas, max_passes=3)
    outflow = {
        pattern: sum(allocation.values()) for pattern, allocation in flow.items()
    }
    assert max(outflow.values()) <= 12 and all(
        set(allocation) <= set(pattern) for pattern, allocation in flow.items()
    )
    for source, quota in quotas.items():
        assert sum(allocation.get(source, 0) for allocation in flow.values()) == quota
        max_marginal_cost = max(
            outflow[pattern]
            for pattern, allocation in flow.items()
            if source in allocation
        )
        assert max_marginal_cost <= 1 + min(
            n_words for pattern, n_words in outflow.items() if source in pattern
        )


def test_overlapping_sources_match_weights_regardless_of_partitioning(
    spark, without_broadcast
):
    patterns = [["web"]] * 7 + [["web", "news"], ["news", "web", "news"], ["books"]]
    documents = make_corpus_df(
        spark,
        [(i, generate_prose(i, 5 + i % 7), patterns[i % 10]) for i in range(1_000)],
        MEMBERSHIP_FIELD,
    )
    weights = {"web": 2, "news": 2, "books": 1, "absent": 5}
    mix = mix_sources(documents, F.col("member_of"), weights)
    choices = records(mix.choices)
    words_by_source = Counter()
    for row in choices:
        assert (
            set(row["taken_for"]) <= set(row["sources"]) and len(row["taken_for"]) <= 3
        )
        words_by_source.update(
            {
                source: row["size"] * copies
                for source, copies in Counter(row["taken_for"]).items()
            }
        )
    total = sum(row["size"] for row in choices)
    assert words_by_source == pytest.approx(
        {"web": 0.4 * total, "news": 0.4 * total, "books": 0.2 * total}, abs=11
    )
    assert largest_task_share(mix.choices) < 0.3

    copies = Counter({(row["doc_id"],): len(row["taken_for"]) for row in choices})
    assert (
        count_rows_by(
            mix_sources(
                documents.repartition(3), F.col("member_of"), weights
            ).documents,
            "doc_id",
        )
        == copies
    )
    assert (
        count_rows_by(
            mix_sources(
                documents, F.col("member_of"), weights, MixSettings(seed=1)
            ).documents,
            "doc_id",
        )
        != copies
    )


def test_handles_edge_case_rows_and_duplicate_only_source(spark):
    rows = [
        *((*row, [None]) for row in EDGE_CASE_ROWS),
        *[(1, "same words", ["copies"])] * 100,
        (2, "x", None),
        (3, "x", []),
    ]
    total = sum(len(split_on_whitespace(text)) for _, text, _ in rows)
    mix = mix_sources(
        make_corpus_df(spark, rows, MEMBERSHIP_FIELD),
        F.col("member_of"),
        {"copies": 50, None: total - 50},
    )
    choices = records(mix.choices)
    assert count_rows_by(mix.choices, "doc_id", "size") == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    assert not any(
        row["taken_for"] for row in choices if not row["size"] or not row["sources"]
    )
    assert count_rows_by(mix.documents, "doc_id")[(1,)] == 25


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    mix = mix_sources(
        make_corpus_df(spark, [], MEMBERSHIP_FIELD), F.col("member_of"), {}
    )
    assert mix.choices.isEmpty() and mix.quotas.isEmpty() and mix.documents.isEmpty()
    two_patterns_df = make_corpus_df(
        spark, [(1, "x", ["a"]), (2, "x", ["b"])], MEMBERSHIP_FIELD
    )
    with pytest.raises(ValueError, match="membership patterns"):
        mix_sources(
            two_patterns_df, F.col("member_of"), {}, MixSettings(max_patterns=1)
        )


def test_query_assigns_source_weights_in_code_point_order(spark, tmp_path):
    sizes = {"Z": 400, "a": 400, "～": 2, "\U0001f600": 400, None: 400}
    rows = [
        (i, "two words", source) for source in sizes for i in range(sizes[source] // 2)
    ]
    make_corpus_df(spark, rows, "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    totals_df = (
        queries.source_mix(spark, str(tmp_path))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    targets = {"Z": 266, "a": 532, "～": 6, "\U0001f600": 266, None: 532}
    assert set(count_rows_by(totals_df, "*")) == {
        (source, sizes[source], target, target) for source, target in targets.items()
    }


def test_source_totals_are_within_half_a_document_of_target(spark, small_data):
    documents_by_id = collect_by_key(
        recipe.table(spark, small_data, "documents"), "doc_id"
    )
    rows_by_source = defaultdict(list)
    for row in records(queries.source_mix(spark, small_data)):
        assert (
            row["size"]
            == len(split_on_whitespace(documents_by_id[row["doc_id"]]["text"]))
            and row["taken"] <= 3 * row["size"]
        )
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1
        )
