"""Output tables for a scored upload: the submission, prediction details and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurescope.functions.formula import (
    derive_columns,
    round_score,
    safe_divide,
    score_bin,
    summarize,
)
from lurescope.functions.reasons import split_reasons
from lurescope.operators.batch import CELL_ID_COLUMNS, DISPLAY_FEATURES
from lurescope.operators.live import EVIDENCE_LEVELS, MODEL_VERSION
from lurescope.operators.verdict import BANDS, IS_HIGH, IS_SUSPICIOUS
from lurescope.rulebook import RuleBook
from lurescope.toolkit.frames import literal_table
from lurescope.toolkit.ordering import top_k

_SCORE_BINS = 30
_TOP_REASONS = 12
_PREVIEW_LENGTH = 220

_WORKLOAD_CONDITIONS = {band.lower(): f"risk_band = '{band}'" for band in BANDS} | {
    "review_high": IS_SUSPICIOUS
}
# Scores have four decimals here, so the exact percentiles need at most 10,001 counters.
_SCORE_STATS = {
    "risk_score_mean": "zeroifnull(avg(risk_score))",
    "risk_score_median": "zeroifnull(percentile(risk_score, 0.5))",
    "risk_score_p90": "zeroifnull(percentile(risk_score, 0.9))",
    "risk_score_max": "zeroifnull(max(risk_score))",
    "content_risk_mean": "zeroifnull(avg(content_risk))",
}


def prediction_details(scored_df: DataFrame) -> DataFrame:
    """Return one flat record per text, with scores rounded to four decimals. The other batch reports build on it."""

    def round_columns(*columns: str) -> list[str]:
        return [f"{round_score(column)} AS {column}" for column in columns]

    return scored_df.selectExpr(
        "test_id",
        *CELL_ID_COLUMNS,
        "source_column",
        "text AS original_text",
        "label",
        "risk_band",
        *round_columns("risk_score", "organic_score"),
        "evidence_level",
        *round_columns("nlp_text_risk"),
        "nlp_raw_text_risk IS NOT NULL AS nlp_model_used",
        "top_reasons",
        "psychological_triggers",
        *round_columns(
            "content_risk", "author_risk", "coordination_risk", "nlp_raw_text_risk"
        ),
        "nlp_support_allowed",
        "narrative_signature",
        *DISPLAY_FEATURES,
        f"'{MODEL_VERSION}' AS model_version",
    )


def submission(details_df: DataFrame) -> DataFrame:
    """Return ``test_id``, ``text`` and the risk as ``label``, in input order; use row numbers if all ids are null."""
    id_expr = (
        "string(source_row)"
        if details_df.filter("test_id IS NOT NULL").isEmpty()
        else "test_id"
    )
    sorted_df = details_df.orderBy(*CELL_ID_COLUMNS)
    return sorted_df.selectExpr(
        f"{id_expr} AS test_id", "original_text AS text", "risk_score AS label"
    )


def batch_summary(details_df: DataFrame) -> DataFrame:
    """Summarize the review workload per band and the score distribution in one row."""
    return summarize(
        details_df,
        [],
        texts_scored="count(*)",
        **_count_and_share_exprs(_WORKLOAD_CONDITIONS),
        **_SCORE_STATS,
    )


def evidence_summary(details_df: DataFrame) -> DataFrame:
    """Return one row with the count and share of texts labelled manipulative and at each evidence level."""
    level_conditions = {
        f"evidence_{level}": f"evidence_level = '{level}'" for level in EVIDENCE_LEVELS
    }
    agg_exprs = _count_and_share_exprs({"manipulative": IS_HIGH} | level_conditions)
    return summarize(
        details_df, [], **agg_exprs, nlp_text_risk_mean="avg(nlp_text_risk)"
    )


def unpivot_metrics(summary_df: DataFrame) -> DataFrame:
    """Unpivot a one-row numeric summary into ``metric`` and ``value`` columns."""
    return summary_df.unpivot([], summary_df.columns, "metric", "value")


def batch_breakdowns(details_df: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the texts by band, evidence level, reason, trigger and score bin, in one pass."""
    dimension_exprs = {
        "band": "array(risk_band)",
        "evidence": "array(evidence_level)",
        "reason": split_reasons("top_reasons"),
        "trigger": split_reasons("psychological_triggers"),
        "score_bin": f"array(string({score_bin('risk_score', _SCORE_BINS)}))",
    }
    triggers = [group.group_name for group in rules.triggers]
    required_items = {
        "band": BANDS,
        "trigger": triggers,
        "score_bin": range(_SCORE_BINS),
    }
    zero_count_rows = [
        (dimension, str(item), 0)
        for dimension, items in required_items.items()
        for item in items
    ]

    map_args = ", ".join(
        f"'{dimension}', {expr}" for dimension, expr in dimension_exprs.items()
    )
    exploded_df = details_df.selectExpr(
        f"explode(map({map_args})) AS (dimension, items)"
    ).selectExpr("dimension", "explode(items) AS item", "1L AS texts")
    zero_counts_df = literal_table(
        details_df.sparkSession,
        zero_count_rows,
        "dimension string, item string, texts bigint",
    )
    # After aggregation there is one row per band, code, trigger or bin, so these windows are cheap.
    counts_df = summarize(
        exploded_df.union(zero_counts_df), ["dimension", "item"], texts="sum(texts)"
    ).withColumns(
        {
            "place": F.row_number().over(
                Window.partitionBy("dimension").orderBy(F.desc("texts"), "item")
            ),
            "all_texts": F.expr("sum(if(dimension = 'band', texts, 0)) OVER ()"),
        }
    )
    filtered_df = counts_df.filter(f"dimension != 'reason' OR place <= {_TOP_REASONS}")
    return derive_columns(
        filtered_df, {"text_share": safe_divide("texts", "all_texts")}
    ).drop("place", "all_texts")


def batch_top_examples(details_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return previews of the highest-risk texts."""
    output_columns = [
        "test_id",
        "source_row",
        "source_column",
        "risk_score",
        "risk_band",
        "label",
        "top_reasons",
        "psychological_triggers",
    ]
    top_df = top_k(details_df, [F.desc("risk_score"), *CELL_ID_COLUMNS], limit)
    return top_df.selectExpr(
        "place",
        *output_columns,
        f"left(original_text, {_PREVIEW_LENGTH}) AS text_preview",
    )


def _count_and_share_exprs(conditions: dict[str, str]) -> dict[str, str]:
    count_exprs = {
        f"{name}_count": f"count_if({condition})"
        for name, condition in conditions.items()
    }
    return count_exprs | {
        f"{name}_share": safe_divide(count_exprs[f"{name}_count"], "count(*)")
        for name in conditions
    }
