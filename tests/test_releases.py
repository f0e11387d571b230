"""Tests for atomic release publishing, snapshot isolation, and layered table correctness and compaction."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lurescope.functions.ngrams import FeatureLimits
from lurescope.operators.context import ScoringContext
from lurescope.operators.live import score_messages
from lurescope.operators.text_model import TextModel, TrainingResult
from lurescope.sources import context_store, releases
from lurescope.sources.context_store import (
    AUTHORS,
    CLUSTERS,
    MODEL_METADATA,
    MODEL_WEIGHTS,
    load_context,
)
from lurescope.sources.layers import CounterTable, AppendOnlyTable, KeyedTable
from lurescope.sources.releases import (
    CATALOG,
    RETAINED_RELEASES,
    Catalog,
    Draft,
    drafting,
)
from tests.helpers import (
    command,
    make_df,
    read_latest_release_rows,
    physical_plan,
    torn_writes,
)


def make_versioned_artifacts(spark, version):
    """Return a scoring context and training result with ``version`` in every table and setting."""
    df = spark.range(version, version + 1, numPartitions=1)
    return ScoringContext(df, df), TrainingResult(
        df, TextModel(df, version, FeatureLimits(version, version))
    )


def publish(spark, store_dir, version, at=None):
    context, training = make_versioned_artifacts(spark, version)
    with drafting(spark, str(store_dir), at) as draft:
        context_store.put_context(draft, context)
        context_store.write_training(draft, training)


def collect_context_versions(context):
    combined_df = context.authors.union(context.clusters).union(context.model.weights)
    return {
        *(row.id for row in combined_df.collect()),
        context.model.scale,
        *context.model.spans,
    }


@pytest.mark.parametrize("torn", [AUTHORS, CLUSTERS, MODEL_WEIGHTS, MODEL_METADATA])
def test_failed_table_write_leaves_previous_release_intact(spark, tmp_path, torn):
    publish(spark, tmp_path, 1)
    with torn_writes([torn]):
        publish(spark, tmp_path, 2)
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {1}
    publish(spark, tmp_path, 3)
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {3}
    assert Catalog(spark, str(tmp_path)).numbers == [0, 1]


@pytest.mark.parametrize("length", [0, 40, 700])
def test_truncated_catalog_falls_back_to_previous_release(spark, tmp_path, length):
    for version in (1, 2):
        publish(spark, tmp_path, version)
    catalog_file = tmp_path / CATALOG / "1.json"
    catalog_file.write_bytes(catalog_file.read_bytes()[:length])
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {1}
    publish(spark, tmp_path, 3)
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {3}


def test_model_weights_and_metadata_are_published_atomically(spark, tmp_path):
    publish(spark, tmp_path, 1)
    with torn_writes([MODEL_METADATA]):
        context_store.save_training(
            make_versioned_artifacts(spark, 2)[1], str(tmp_path)
        )
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {1}
    context_store.save_training(make_versioned_artifacts(spark, 2)[1], str(tmp_path))
    context_store.save_context(make_versioned_artifacts(spark, 2)[0], str(tmp_path))
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {2}


def test_readers_are_isolated_from_writes_and_directories_are_reused(spark, tmp_path):
    loaded_contexts = {}
    for version in range(7):
        with drafting(spark, str(tmp_path)) as draft:
            context, training = make_versioned_artifacts(spark, version)
            context_store.put_context(draft, context)
            context_store.write_training(draft, training)
            for retained_version in list(loaded_contexts)[-RETAINED_RELEASES:]:
                assert collect_context_versions(loaded_contexts[retained_version]) == {
                    retained_version
                }
            assert not loaded_contexts or collect_context_versions(
                load_context(spark, str(tmp_path))
            ) == {version - 1}
        loaded_contexts[version] = load_context(spark, str(tmp_path))
    assert len(list((tmp_path / AUTHORS).iterdir())) == RETAINED_RELEASES + 1
    with pytest.raises(LookupError, match=r"no release 0; it keeps \[4, 5, 6\]"):
        load_context(spark, str(tmp_path), 0)


def test_switch_time_is_inclusive_and_scheduled_releases_are_retained(spark, tmp_path):
    publish(spark, tmp_path, 0)
    publish(spark, tmp_path, 1, at="2025-03-18T01:00:00+01:00")
    overview = command(
        spark, "releases", tmp_path, "--switch-to", 0, "--at", "2025-03-19"
    )
    timeline = {
        "always": 0,
        "2025-03-18T00:00:00+00:00": 1,
        "2025-03-19T00:00:00+00:00": 0,
    }
    assert overview == {"in_force": 0, "loadable": [0, 1], "timeline": timeline}
    timestamps = ("2025-03-17T23:59:59.999999", "2025-03-18", "2025-03-19")
    assert [
        Catalog(spark, str(tmp_path)).in_force(timestamp).number
        for timestamp in timestamps
    ] == [0, 1, 0]
    for version in range(2, 6):
        publish(spark, tmp_path, version)
    assert command(spark, "releases", tmp_path)["loadable"] == [0, 1, 3, 4, 5]
    assert collect_context_versions(load_context(spark, str(tmp_path), 1)) == {1}


def test_concurrent_writer_cannot_corrupt_release(spark, tmp_path):
    publish(spark, tmp_path, 1)
    started_draft = Draft(spark, str(tmp_path))
    idle_draft = Draft(spark, str(tmp_path))
    df = spark.range(9)
    started_draft.put(AUTHORS, df)
    with drafting(spark, str(tmp_path)) as newer_draft:
        newer_draft.put(AUTHORS, make_versioned_artifacts(spark, 1)[0].authors)
        with pytest.raises(RuntimeError, match="has begun to write"):
            started_draft.publish()
    with pytest.raises(RuntimeError, match="has changed the releases"):
        idle_draft.put(AUTHORS, df)
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {1}


def test_in_flight_write_from_stale_writer_is_not_published(
    spark, tmp_path, monkeypatch
):
    publish(spark, tmp_path, 1)
    write_table = releases.write_table

    def write_after_concurrent_publish(df, store_dir, part):
        monkeypatch.setattr(releases, "write_table", write_table)
        publish(spark, tmp_path, 2)
        return write_table(df, store_dir, part)

    monkeypatch.setattr(releases, "write_table", write_after_concurrent_publish)
    with pytest.raises(RuntimeError, match="has changed the releases"), drafting(
        spark, str(tmp_path)
    ) as stale_draft:
        stale_draft.put(AUTHORS, spark.range(9))
    assert collect_context_versions(load_context(spark, str(tmp_path))) == {2}


def test_layered_tables_match_in_memory_reference(spark, tmp_path, without_broadcast):
    keyed_table = KeyedTable("keyed", "key int, n bigint", "key")
    counter_table = CounterTable("counted", "key int, n bigint")
    append_table = AppendOnlyTable("growing", "key int, n bigint")
    rng, latest_values, sums, all_rows = random.Random(4), {}, Counter(), []
    keys_df = make_df(spark, [(key,) for key in range(0, 30, 3)], "key int")
    for step in range(11):
        changes = {key: rng.choice([-1, 1, None]) for key in rng.sample(range(30), 10)}
        rows = [(key, n) for key, n in changes.items() if n]
        with drafting(spark, str(tmp_path)) as draft:
            changes_df = make_df(spark, changes.items(), keyed_table.schema).coalesce(1)
            keyed_table.upsert(
                draft, changes_df.dropna(), removed=changes_df.filter("n IS NULL")
            )
            counter_table.add(draft, changes_df.dropna())
            append_table.add(draft, changes_df.dropna(), sort_by=["key"])
        latest_values = {key: n for key, n in (latest_values | changes).items() if n}
        sums.update(dict(rows))
        all_rows += rows
        if step in (1, 4, 7, 10):
            release = Catalog(spark, str(tmp_path)).in_force()
            for table, reference in (
                (keyed_table, latest_values),
                (counter_table, sums),
            ):
                expected = sorted((key, n) for key, n in reference.items() if n)
                assert sorted(table.read(release).collect()) == expected
                assert sorted(table.find(release, keys_df).collect()) == [
                    row for row in expected if row[0] % 3 == 0
                ]
            assert sorted(append_table.read(release).collect()) == sorted(all_rows)
            assert max(map(len, release.parts.values())) <= 4


def test_small_changes_never_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable("table", "id bigint, value bigint", "id")
    written_row_counts = []
    for step, size in enumerate([50_000] + [10] * 16):
        with drafting(spark, str(tmp_path)) as draft:
            table.add(
                draft,
                spark.range(10 * step, 10 * step + size, 1, 1).selectExpr(
                    "id", "xxhash64(id) AS value"
                ),
            )
        written_row_counts.append(
            len(read_latest_release_rows(spark, tmp_path, "table"))
        )
    assert sum(written_row_counts[1:]) <= 4 * 160 and len(draft.parts["table"]) <= 5
    assert table.read(draft).count() == 50_000


def test_scoring_semi_joins_context_parts_before_merging(spark, rules, tmp_path):
    for risks in ({"a": 0.1, "b": 0.2}, {"a": 0.9}):
        rows = [
            {"author_hash": author, "author_risk": risk}
            for author, risk in risks.items()
        ]
        with drafting(spark, str(tmp_path)) as draft:
            context_store.AUTHOR_TABLE.add(
                draft, make_df(spark, rows, context_store.AUTHOR_TABLE.schema)
            )
    messages_df = make_df(
        spark, enumerate("abc"), "message_id bigint, author_hash string"
    )
    scored_df = score_messages(
        messages_df, rules, load_context(spark, str(tmp_path))
    ).select("message_id", "author_risk")
    plan = physical_plan(scored_df)
    assert plan[plan.index("Exchange hashpartitioning") :].count("LeftSemi") == 2
    assert sorted(scored_df.collect()) == [(0, 0.9), (1, 0.2), (2, None)]
