"""Explainable manipulation-risk scoring of social-media posts on Spark."""

from lurescope.operators.backtest import compare_rule_books
from lurescope.operators.batch import BatchOptions, Sheet, score_sheet
from lurescope.operators.context import ScoringContext, build_context
from lurescope.operators.history import ScoredHistory, score_history
from lurescope.operators.live import score_messages
from lurescope.plans.batch_run import score_csv_file, score_upload_table
from lurescope.plans.csv_bundle import write_csv_bundle
from lurescope.plans.publishing import publish_by_day
from lurescope.plans.readiness import check_stored_model
from lurescope.plans.release_review import compare_releases
from lurescope.plans.rescoring import (
    export_current_scores,
    merge_and_rescore,
    read_band_changes,
    read_scores,
)
from lurescope.plans.retention import expire_posts
from lurescope.plans.scoring_run import run_full_scoring, run_sampled_scoring
from lurescope.rulebook import RuleBook
from lurescope.session import build_session
from lurescope.sources.context_store import load_context, save_context
from lurescope.sources.releases import Catalog
from lurescope.sources.rules import read_rules, standard_rules
from lurescope.sources.tables import read_posts

__all__ = [
    "BatchOptions",
    "Catalog",
    "RuleBook",
    "ScoredHistory",
    "ScoringContext",
    "Sheet",
    "build_context",
    "build_session",
    "check_stored_model",
    "compare_releases",
    "compare_rule_books",
    "expire_posts",
    "export_current_scores",
    "load_context",
    "merge_and_rescore",
    "publish_by_day",
    "read_band_changes",
    "read_posts",
    "read_rules",
    "read_scores",
    "run_full_scoring",
    "run_sampled_scoring",
    "save_context",
    "score_csv_file",
    "score_history",
    "score_messages",
    "score_sheet",
    "score_upload_table",
    "standard_rules",
    "write_csv_bundle",
]
