"""The ledger of analysed posts that a stored context is built from, with one part per load.

Each table derived from the ledger records a watermark in its release. An incremental update reads
only the loads after that watermark; earlier loads are reread only when posts expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lurescope.functions.formula import derive_columns
from lurescope.operators.context import CONTENT_COLUMNS, FACT_COLUMNS, SOURCE_COLUMNS
from lurescope.operators.prepare import conform_to_schema
from lurescope.sources.releases import Draft, Release
from lurescope.toolkit.scratch import stage

LEDGER = "post_ledger"

_COLUMNS = (*FACT_COLUMNS, *SOURCE_COLUMNS, *CONTENT_COLUMNS)
_CONTENT_TYPES = dict(zip(CONTENT_COLUMNS, ("int", "double", "string"), strict=True))


def append_load(draft: Draft, facts: DataFrame, load_no: int | None = None) -> None:
    """Append prepared posts as load ``load_no`` (default: the next). Content columns are null if not assessed."""
    draft.notes["load_no"] = (
        get_last_load_number(draft) + 1 if load_no is None else load_no
    )
    draft.put(LEDGER, _build_ledger_entries(draft, facts), draft.parts.get(LEDGER, []))


def open_ledger(draft: Draft, facts: DataFrame) -> DataFrame:
    """Initialize the ledger with prepared posts and return them materialized, so the caller need not write them again.

    Extra columns remain in the part's files but are not visible to later readers of the ledger.
    """
    if dict(facts.dtypes)["post_id"] != "bigint":
        # The ledger casts post_id to bigint, but the caller needs the original ids.
        facts = stage(facts)
        append_load(draft, facts)
        return facts
    draft.notes["load_no"] = 0
    stored_df = draft.put(
        LEDGER, _build_ledger_entries(draft, facts, facts.drop(*_COLUMNS).columns)
    )
    draft.schemas[LEDGER] = stored_df.select(
        _build_ledger_entries(draft, stored_df).columns
    ).schema.toDDL()
    return stored_df.select(*facts.columns)


def get_last_load_number(release: Release) -> int:
    """Return the latest load number, or -1 if nothing has been loaded."""
    return release.notes.get("load_no", -1)


def can_update_incrementally(release: Release, table: str) -> bool:
    """Return whether a table has a watermark and can be updated without a full rebuild."""
    return _watermark_key(table) in release.notes


def read_pending_loads(release: Release, table: str) -> DataFrame | None:
    """Read the posts loaded after a table's watermark, or return None if it is up to date."""
    if LEDGER not in release.parts:
        return None
    pending = [
        part
        for part in release.parts[LEDGER]
        if part.added_in > release.notes.get(_watermark_key(table), -1)
    ]
    return (
        release.scan(LEDGER, pending)
        if pending or not can_update_incrementally(release, table)
        else None
    )


def mark_up_to_date(draft: Draft, table: str) -> None:
    """Advance a table's watermark to cover all loads, including this draft's."""
    draft.notes[_watermark_key(table)] = draft.number


def mark_for_rebuild(draft: Draft, table: str) -> None:
    """Clear a table's watermark to force a full rebuild."""
    draft.notes.pop(_watermark_key(table), None)


def _build_ledger_entries(
    draft: Draft, facts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    entries = conform_to_schema(facts, _CONTENT_TYPES).select(*_COLUMNS, *extra_columns)
    return derive_columns(
        entries,
        {
            "post_id": "bigint(post_id)",
            "load_no": f"int({get_last_load_number(draft)})",
        },
    )


def _watermark_key(table: str) -> str:
    return f"{table}_follows_ledger_to"
