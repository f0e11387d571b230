"""End-to-end tests of job outputs and reruns, mostly through the CLI.

All scam texts are synthetic.
"""

from __future__ import annotations

import csv
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lurescope.operators.history import score_history
from lurescope.plans.publishing import publish_by_day
from lurescope.queries import inputs
from lurescope.reports import segments, timeline
from lurescope.sources.context_store import load_context
from lurescope.sources.sinks import write_csv, write_json
from lurescope.sources.tables import read_posts
from tests.helpers import START, at, command, make_df, collect_by_key, make_posts_df

REPORTS = [
    "risk_map",
    "language_risk_share",
    "risk_segments",
    "top_clusters",
    "top_risk_authors",
    "platform_risk_index",
    "hourly_risk",
    "campaign_burst_hours",
    "presentation_examples",
    "case_studies",
    "content_contributions",
    "component_contributions",
    "components_by_band",
    "evidence_scorecard",
    "evidence_quality",
    "readiness_check",
    "reason_breakdown",
    "risk_funnel",
    "risk_histogram",
    "trigger_coverage",
    "risk_heatmap",
    "dashboard_leaders",
]
PHISHING_TEXT = "Verify your wallet right now, or lose access!"
BENIGN_TEXT = "The ferry leaves a little later during the winter months."


def read_csv_rows(csv_dir):
    return [
        row
        for part in sorted(csv_dir.glob("*.csv"))
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode(), newline=""))
    ]


@pytest.fixture(scope="module")
def full_run(spark, small_data, tmp_path_factory):
    """Overwrite a sampled run with a full run, and return the output directory and the full run's summary."""
    output_dir = tmp_path_factory.mktemp("run")
    args = [
        "run",
        inputs.table_path(small_data, "posts"),
        output_dir,
        "--rules",
        small_data,
    ]
    sample_summary = command(
        spark, *args, "--sample-size", 40, "--skip-full-author-counts"
    )
    assert (
        sample_summary["scored_posts"],
        sample_summary["model_trained"],
        sample_summary["readiness_total"],
    ) == (40, False, 0)
    scenarios_path = inputs.table_path(small_data, "readiness_cases")
    return output_dir, command(
        spark, *args, "--scenarios", scenarios_path, "--csv-reports"
    )


def test_summary_matches_output_tables(spark, full_run):
    output_dir, summary = full_run
    context = load_context(spark, str(output_dir))
    assert (summary["authors"], summary["clusters"]) == (
        context.authors.count(),
        context.clusters.count(),
    )
    assert (
        summary["model_trained"]
        == summary["text_model"]["trained"]
        == (context.model is not None)
    )
    assert summary["thresholds"] == {"high": 0.65, "review": 0.45}
    assert [row["place"] for row in summary["top_risk_authors"]] == list(range(1, 11))
    counts = sorted(
        pq.read_table(output_dir / "risk_map")["suspicious_posts"].to_pylist(),
        reverse=True,
    )
    assert [row["suspicious_posts"] for row in summary["risk_map"]] == counts[:10]
    assert summary["suspicious_posts"] == sum(counts)
    assert [
        int(row["suspicious_posts"])
        for row in read_csv_rows(output_dir / "csv" / "risk_map")
    ] == counts


def test_export_is_sorted_by_descending_risk(full_run):
    output_dir, summary = full_run
    rows = [
        row
        for part in sorted(output_dir.glob("scored_posts/*.parquet"))
        for row in pq.read_table(part).to_pylist()
    ]
    sort_keys = [(-round(row["risk_score"], 9), row["post_id"]) for row in rows]
    assert sort_keys == sorted(sort_keys) and len(rows) == summary["scored_posts"]
    csv_rows = [
        (int(row["post_id"]), row["original_text_preview"])
        for row in read_csv_rows(output_dir / "csv" / "scored_posts")
    ]
    assert csv_rows == [(row["post_id"], row["original_text_preview"]) for row in rows]


def test_check_falls_back_to_rules_without_model(spark, tmp_path):
    result = command(spark, "check", tmp_path)
    assert (
        result["scenarios"] > 0
        and result["failed_by_rules"] == result["failed_with_model"] == []
    )
    assert set(
        pq.read_table(tmp_path / "readiness_check_with_model")[
            "nlp_model_used"
        ].to_pylist()
    ) == {False}


def test_score_csv_writes_all_outputs(spark, full_run, tmp_path):
    (tmp_path / "in.csv").write_text(
        f'test_id;text\n007;{BENIGN_TEXT}\n;" {PHISHING_TEXT}\n"\n9;\n'
    )
    summary = command(
        spark,
        "score-csv",
        tmp_path / "in.csv",
        tmp_path,
        full_run[0],
        "--sep",
        ";",
        "--csv-details",
    )

    submission = read_csv_rows(tmp_path / "submission")
    assert [list(row.values()) for row in submission[1:]] == [
        ["", PHISHING_TEXT, "0.72"],
        ["9", "", "0.92"],
    ]
    assert (
        list(submission[0]) == ["test_id", "text", "label"]
        and submission[0]["test_id"] == "007"
    )
    assert [
        summary[name]
        for name in ("rows_read", "texts_scored", "high_count", "risk_score_median")
    ] == [3, 3, 2, 0.72]
    assert (
        summary["top_reason_codes"]["WALLET_VERIFICATION_BAIT"]
        == summary["psychological_triggers"]["urgency_bait"]
        == 1
    )
    assert {
        row["metric"]: row["value"]
        for row in read_csv_rows(tmp_path / "summary_metrics")
    }["risk_score_max"] == "0.92"
    assert [row["source_row"] for row in read_csv_rows(tmp_path / "top_examples")] == [
        "3",
        "2",
        "1",
    ]
    details = pq.read_table(tmp_path / "details").sort_by("source_row")
    assert details["nlp_model_used"].to_pylist() == [True, True, False]
    assert [
        row["original_text"] for row in read_csv_rows(tmp_path / "csv" / "details")
    ] == [BENIGN_TEXT, PHISHING_TEXT, ""]


def test_score_csv_uses_row_numbers_without_id_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        f'{BENIGN_TEXT},"{PHISHING_TEXT}"\n,\n,{BENIGN_TEXT}\n'
    )
    summary = command(
        spark,
        "score-csv",
        tmp_path / "in.csv",
        tmp_path,
        tmp_path / "none",
        "--no-header",
        "--language",
        "en",
    )
    assert [row["test_id"] for row in read_csv_rows(tmp_path / "submission")] == [
        "1",
        "1",
        "3",
    ]
    assert (
        summary["rows_read"],
        summary["evidence_metadata_supported_count"],
        summary["nlp_text_risk_mean"],
    ) == (3, 3, None)


def test_score_csv_preserves_rows_across_part_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in {
        "xaa": f"id,text\n01,{BENIGN_TEXT}\n",
        "xab": f'02,"{PHISHING_TEXT}"\n03,\n',
    }.items():
        (tmp_path / "in" / name).write_text(content)
    command(
        spark,
        "score-csv",
        tmp_path / "in",
        tmp_path,
        tmp_path / "none",
        "--header-once",
    )
    submission = [
        (row["test_id"], row["text"]) for row in read_csv_rows(tmp_path / "submission")
    ]
    assert submission == [("01", BENIGN_TEXT), ("02", PHISHING_TEXT), ("03", "")]


def test_score_text_returns_verdict(spark, tmp_path):
    verdict = command(
        spark, "score-text", PHISHING_TEXT, tmp_path, "--author-hash", "someone"
    )
    assert (verdict["label"], verdict["top_reasons"][-1]) == (
        "Manipulative",
        "AUTHOR_NOT_SEEN_IN_CONTEXT",
    )


def test_alert_stream_accepts_full_run_output_as_context(
    spark, small_data, full_run, tmp_path
):
    command(
        spark,
        "stream",
        "burst-alerts",
        inputs.table_path(small_data, "live_posts"),
        tmp_path,
        "--context",
        full_run[0],
    )
    assert not spark.read.parquet(f"{tmp_path}/hours").isEmpty()


def test_post_is_not_duplicated_when_date_partition_changes(spark, rules, tmp_path):
    def publish(second_date):
        scored_df = score_history(
            make_posts_df(spark, [{"date": at()}, {"date": second_date}]), rules
        ).posts
        return sorted(
            publish_by_day(scored_df, str(tmp_path))
            .select("post_id", "post_day")
            .collect()
        )

    assert publish(None) == [(1, "2025-03-04"), (2, "undated")]
    assert publish(at(60)) == [(1, "2025-03-04"), (2, "2025-03-04")]


def test_read_posts_handles_missing_ids_and_columns(spark, tmp_path):
    for name, texts in {"b": ["third"], "a": ["first", "second"]}.items():
        dates = pa.array([START] * len(texts), pa.timestamp("us", "UTC"))
        pq.write_table(
            pa.table(
                {
                    "original_text": texts,
                    "sentiment": ["high"] * len(texts),
                    "date": dates,
                }
            ),
            tmp_path / f"{name}.parquet",
        )
    posts = collect_by_key(read_posts(spark, str(tmp_path)), "post_id")
    assert {post_id: row["original_text"] for post_id, row in posts.items()} == {
        1: "first",
        2: "second",
        3: "third",
    }
    assert [posts[1][name] for name in ("sentiment", "url", "date")] == [
        None,
        None,
        "2025-03-04 00:00:00",
    ]
    assert (
        command(spark, "profile", tmp_path)["column_types"] == "string;string;timestamp"
    )
    with pytest.raises(ValueError, match="need a post_id"):
        command(spark, "refresh", tmp_path, tmp_path / "context")


def test_write_json_converts_non_finite_values_to_null(spark, tmp_path):
    write_json(
        make_df(
            spark, [(float("nan"), float("-inf"), 0.5)], "a double, b double, c double"
        ),
        str(tmp_path),
        "out",
    )
    assert json.loads(
        "".join(part.read_text() for part in tmp_path.glob("out/*.json"))
    ) == {"a": None, "b": None, "c": 0.5}


def test_heatmap_matrix_handles_arbitrary_platform_names(spark, tmp_path):
    posts = [
        ("en", "a.example", "t", "High", 0.7),
        ("en", "a.example", "u", "Review", 0.5),
        ("", "language", "t", "High", 0.7),
    ]
    scored_df = make_df(
        spark,
        posts,
        "language string, platform_domain string, primary_theme string, risk_band string, risk_score double",
    )
    write_csv(
        segments.heatmap_matrix(
            segments.risk_heatmap(segments.segment_tallies(scored_df))
        ),
        str(tmp_path),
        "matrix",
    )
    assert read_csv_rows(tmp_path / "matrix") == [
        {"language / platform": "", "a.example": "0", "language": "1"},
        {"language / platform": "en", "a.example": "2", "language": "0"},
    ]


def test_burst_requires_two_standard_deviations_and_100_posts(spark):
    def collect_burst_labels(*hourly_counts):
        hourly_df = make_df(
            spark,
            [(hour, *counts) for hour, counts in enumerate(hourly_counts)],
            "hour_start int, posts int, suspicious_posts int, high_posts int",
        )
        return [
            (round(row.burst_score, 6), row.burst_label)
            for row in sorted(timeline.campaign_burst_hours(hourly_df).collect())
        ]

    baseline = [(100, 10, 0)] * 4
    assert collect_burst_labels(*baseline, (100, 50, 0)) == [(0, "Normal")] * 4 + [
        (2, "Campaign Burst")
    ]
    assert collect_burst_labels(*baseline, (98, 49, 0))[-1] == (2, "Normal")
