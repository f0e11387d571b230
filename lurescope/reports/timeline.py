"""Risk time series and hourly burst detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.formula import at_least, derive_columns, summarize
from lurescope.functions.times import HOUR
from lurescope.operators.verdict import IS_HIGH, IS_SUSPICIOUS
from lurescope.reports.tallies import ScoredSource, AggregationSpec, get_aggregates

BURST_LABEL = "Campaign Burst"
# An hour is a burst if it is at least two standard deviations above the baseline and meets a minimum post count.
IS_BURST = f"{at_least('burst_score', 2)} AND posts >= 100"

_SHARES = {
    "suspicious_share": "suspicious_posts / posts",
    "high_share": "high_posts / posts",
}
_MIN_STDDEV = 1e-12
_TOTALS = {
    "posts": "count(*)",
    "suspicious_posts": f"count_if({IS_SUSPICIOUS})",
    "high_posts": f"count_if({IS_HIGH})",
    "avg_risk": "avg(risk_score)",
    "suspicious_share": f"count_if({IS_SUSPICIOUS}) / count(*)",
}
_HOUR_START = (
    f"timestamp_micros(unix_micros(date_ts) - pmod(unix_micros(date_ts), {HOUR}))"
)

HOURLY_AGGREGATION = AggregationSpec(
    ("hour_start",), _TOTALS, {"hour_start": _HOUR_START}
)


def risk_by_period(scored_df: DataFrame, period: Column | str) -> DataFrame:
    """Compute post counts, mean risk and suspicious share per period."""
    return summarize(scored_df, [period], **_TOTALS)


def hourly_risk(source: ScoredSource) -> DataFrame:
    """Compute the ``risk_by_period`` metrics per UTC hour, excluding posts without a timestamp."""
    return get_aggregates(source, HOURLY_AGGREGATION).filter("hour_start IS NOT NULL")


def burst_baseline(hourly_df: DataFrame) -> DataFrame:
    """Return one row with the mean and population standard deviation of both shares, weighting hours equally."""
    means = {f"{name}_mean": f"avg({expr})" for name, expr in _SHARES.items()}
    stddevs = {
        f"{name}_deviation": f"stddev_pop({expr})" for name, expr in _SHARES.items()
    }
    return summarize(hourly_df, [], **means, **stddevs)


def with_burst_score(hourly_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add both shares, their z-scores against the baseline, and the larger z-score as ``burst_score``."""

    def build_z_score_expr(share: str) -> str:
        stddev = f"usual.{share}_deviation"
        return f"if({stddev} > {_MIN_STDDEV}, ({share} - usual.{share}_mean) / {stddev}, 0)"

    z_scores = {f"{share}_zscore": build_z_score_expr(share) for share in _SHARES}
    enriched_df = hourly_df.withColumn(
        "usual", baseline_df.select(F.struct("*")).scalar()
    )
    return derive_columns(
        enriched_df,
        _SHARES,
        z_scores,
        {"burst_score": f"greatest({', '.join(z_scores)})"},
    ).drop("usual")


def campaign_burst_hours(hourly_df: DataFrame) -> DataFrame:
    """Label bursts in a materialized ``hourly_risk`` result, using all of its hours as the baseline."""
    return with_burst_score(hourly_df, burst_baseline(hourly_df)).selectExpr(
        "hour_start",
        "posts",
        *_SHARES,
        *(f"{name}_zscore" for name in _SHARES),
        "burst_score",
        f"if({IS_BURST}, '{BURST_LABEL}', 'Normal') AS burst_label",
    )
