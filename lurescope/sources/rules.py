"""Load rule books from Parquet tables, a TOML document or the built-in defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession

from lurescope.rulebook import Lexicon, LureGroup, LurePattern, RuleBook
from lurescope.sources.tables import SCENARIOS_SCHEMA
from lurescope.toolkit.frames import literal_table, union_all

# Rules are inlined into the query plan, so oversized rule tables are rejected.
MAX_RULES = 50_000

_SCHEMAS = {
    "lexicon_terms": "term string, list_name string",
    "lure_groups": "group_name string, reason_code string, reason_rank int, is_strong boolean, trigger_rank int",
    "lure_patterns": "pattern_id bigint, group_name string, pattern_regex string",
}


def read_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Read the word lists from ``lexicon_terms.parquet``."""
    return _build_lexicon(
        _collect_tables(spark, folder, ["lexicon_terms"])["lexicon_terms"]
    )


def read_rules(spark: SparkSession, folder: str) -> RuleBook:
    """Read ``lexicon_terms.parquet``, ``lure_groups.parquet`` and ``lure_patterns.parquet``."""
    tables = _collect_tables(spark, folder, list(_SCHEMAS))
    return RuleBook(
        _build_lexicon(tables["lexicon_terms"]),
        tuple(sorted(LureGroup(*row) for row in tables["lure_groups"])),
        tuple(sorted(LurePattern(*row) for row in tables["lure_patterns"])),
    )


def standard_rules() -> RuleBook:
    """Load the built-in rule book for English and Turkish posts."""
    return rules_from_toml(_read_standard_rules_toml())


def standard_scenarios(spark: SparkSession) -> DataFrame:
    """Load the readiness check scenarios for ``standard_rules``."""
    scenarios_by_band = tomllib.loads(_read_standard_rules_toml())["scenarios"]
    cases = (
        (category, band, text)
        for band, texts in scenarios_by_band.items()
        for category, text in texts.items()
    )
    return literal_table(
        spark,
        [(case_no, *case) for case_no, case in enumerate(cases, start=1)],
        SCENARIOS_SCHEMA,
    )


def rules_from_toml(toml_text: str) -> RuleBook:
    """Parse a rule book in the format of ``standard_rules.toml``. Groups are ranked in definition order."""
    config = tomllib.loads(toml_text)
    lures = config["lures"]
    groups = (
        LureGroup(
            name,
            lure["reason"],
            rank,
            lure.get("strong", False),
            lure.get("trigger_rank"),
        )
        for rank, (name, lure) in enumerate(lures.items(), start=1)
    )
    patterns = (
        (name, regex) for name, lure in lures.items() for regex in lure["patterns"]
    )
    return RuleBook(
        Lexicon(**{name: tuple(terms) for name, terms in config["lexicon"].items()}),
        tuple(groups),
        tuple(
            LurePattern(pattern_id, *pattern)
            for pattern_id, pattern in enumerate(patterns, start=1)
        ),
    )


def _read_standard_rules_toml() -> str:
    return (
        resources.files(__package__)
        .joinpath("standard_rules.toml")
        .read_text(encoding="utf-8")
    )


def _build_lexicon(rows: Iterable[Row]) -> Lexicon:
    entries = sorted(set(rows))
    return Lexicon(
        *(
            tuple(term for term, list_name in entries if list_name == name)
            for name in Lexicon._fields
        )
    )


def _collect_tables(
    spark: SparkSession, folder: str, table_names: list[str]
) -> dict[str, list[Row]]:
    """Collect several small tables in one Spark job by unioning them, with one struct column per table."""
    tables = {
        name: spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
        for name in table_names
    }
    union_df = union_all(
        df.selectExpr(f"struct(*) AS {name}") for name, df in tables.items()
    )
    rows = union_df.coalesce(1).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"The rule tables in {folder} have more than {MAX_RULES} rows")
    return {
        name: [row[name] for row in rows if row[name] is not None]
        for name in table_names
    }
