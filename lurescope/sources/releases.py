"""Versioned snapshots (releases) of a folder's tables, each published by one small atomic write.

A release lists the Parquet *parts* of each of its tables and shares unchanged parts with its base
release. A draft writes only to part folders that no retained release references, then replaces the
folder's catalog. Readers therefore see a consistent release, even if a publish is in progress or has
crashed. Later drafts reuse the folders of unreferenced parts.

The catalog also holds a *timeline*, which records when each release takes effect.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.times import Instant, to_micros
from lurescope.sources.sinks import write_table
from lurescope.toolkit.files import (
    AtomicPointer,
    hadoop_path,
    list_names,
    read_state_file,
    write_state_file,
)
from lurescope.toolkit.frames import empty_table
from lurescope.toolkit.parallel import estimated_bytes

CATALOG = "releases"
# Number of recent releases to retain. Releases activated with an explicit effective time are retained too.
RETAINED_RELEASES = 3
ALWAYS = -(2**63)

# Marker file in each part's folder that identifies the Spark application that wrote it.
_ORIGIN_FILE = "_origin.json"


class Part(NamedTuple):
    """A part stored at ``<table>/<slot>``, with its size in bytes and the release that first included its rows."""

    slot: int
    size: int
    added_in: int


@dataclass
class Release:
    """A snapshot of tables, with job metadata in ``notes``. ``number`` is None if there is no release."""

    spark: SparkSession
    folder: str
    number: int | None = None
    schemas: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def scan(
        self, table: str, parts: Sequence[Part] | None = None, *extra_fields: str
    ) -> DataFrame:
        """Read the given parts of a table (all by default). Extra fields are null for parts that lack them."""
        schema = ", ".join([self.schemas[table], *extra_fields])
        paths = [
            f"{self.folder}/{table}/{part.slot}"
            for part in (self.parts[table] if parts is None else parts)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )


class Catalog:
    """A folder's releases and their timeline, as of the time the catalog was read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._pointer = AtomicPointer(spark, f"{folder}/{CATALOG}")
        self._revision, state = self._pointer.latest() or (-1, {})
        self._contents: dict[int, dict] = dict(state.get("releases", []))
        self._pinned: set[int | None] = set(state.get("pinned", []))
        self.timeline: dict[int, int | None] = dict(
            state.get("timeline", [(ALWAYS, None)])
        )

    @property
    def numbers(self) -> list[int]:
        """The retained release numbers, oldest first."""
        return sorted(self._contents)

    def in_force(self, at: Instant | None = None) -> Release:
        """Return the active release as of ``at`` (default: now)."""
        micros = to_micros(datetime.now(UTC) if at is None else at)
        return self.release(
            self.timeline[
                max(valid_from for valid_from in self.timeline if valid_from <= micros)
            ]
        )

    def release(self, number: int | None) -> Release:
        """Return the release with the given number, or an empty release for None."""
        if number is None:
            return Release(self.spark, self.folder)
        if number not in self._contents:
            raise LookupError(
                f"{self.folder} has no release {number}; it keeps {self.numbers}"
            )
        manifest = deepcopy(self._contents[number])
        parts = {
            table: [Part(*entry) for entry in entries]
            for table, entries in manifest["parts"].items()
        }
        return Release(
            self.spark,
            self.folder,
            number,
            manifest["schemas"],
            parts,
            manifest["notes"],
        )

    def switch(self, number: int, at: Instant | None = None) -> None:
        """Activate a retained release from ``at`` onwards, or for the entire timeline if ``at`` is None."""
        self._schedule(self.release(number).number, at)
        self._save()

    def publish(
        self,
        release: Release,
        at: Instant | None = None,
        *,
        withdraw_others: bool = False,
    ) -> None:
        """Commit a fully written release and activate it as ``switch`` does."""
        self._contents[release.number] = {
            "schemas": release.schemas,
            "parts": release.parts,
            "notes": release.notes,
        }
        self._schedule(release.number, at)
        if withdraw_others:
            self._pinned.clear()
        retained = {
            *self.timeline.values(),
            *self._pinned,
            *([] if withdraw_others else self.numbers[-RETAINED_RELEASES:]),
        }
        self._contents = {
            number: manifest
            for number, manifest in self._contents.items()
            if number in retained
        }
        self._save()

    def listed_slots(self, table: str) -> set[int]:
        """Return the table's slots that are referenced by any retained release."""
        return {
            slot
            for manifest in self._contents.values()
            for slot, *_ in manifest["parts"].get(table, [])
        }

    def require_unchanged(self) -> None:
        """Raise if another writer has published or switched releases since this catalog was read."""
        if (self._pointer.latest() or (-1, {}))[0] != self._revision:
            raise RuntimeError(
                f"Another job has changed the releases of {self.folder} meanwhile; run this one again"
            )

    def _schedule(self, number: int, at: Instant | None) -> None:
        if at is None:
            self.timeline = {ALWAYS: number}
        else:
            self.timeline = dict(
                sorted({**self.timeline, to_micros(at): number}.items())
            )
            self._pinned.update(self.timeline.values())

    def _save(self) -> None:
        self.require_unchanged()
        self._revision += 1
        state = {
            "releases": self._contents.items(),
            "pinned": self._pinned,
            "timeline": self.timeline.items(),
        }
        self._pointer.write(
            self._revision, {name: list(entries) for name, entries in state.items()}
        )


class Draft(Release):
    """The next, uncommitted release. Threads may write different tables concurrently.

    A folder allows one draft at a time: once another starts writing, this one fails at its next step.
    In-flight writes cannot be cancelled, so a draft reserves each slot before writing to it, and
    the draft that supersedes it skips the reserved slots.
    """

    def __init__(
        self, spark: SparkSession, folder: str, at: Instant | None = None
    ) -> None:
        self._catalog = Catalog(spark, folder)
        self._at = at
        self._base = self._catalog.in_force(at)
        number = max(self._catalog.numbers, default=-1) + 1
        super().__init__(
            spark,
            folder,
            number,
            *deepcopy((self._base.schemas, self._base.parts, self._base.notes)),
        )
        self._claim: dict[str, Any] | None = None
        self._claim_path = f"{folder}/{CATALOG}/writer.json"
        self._origin = {"application": spark.sparkContext.applicationId}
        self._lock = Lock()

    def write_part(self, table: str, rows: DataFrame) -> Part:
        """Write ``rows`` as a new part without adding it to the release."""
        slot = self._take_slot(table)
        stored_df = write_table(rows, self.folder, f"{table}/{slot}")
        write_state_file(
            self.spark, f"{self.folder}/{table}/{slot}/{_ORIGIN_FILE}", self._origin
        )
        return Part(slot, estimated_bytes(stored_df), self.number)

    def put(self, table: str, rows: DataFrame, after: Sequence[Part] = ()) -> DataFrame:
        """Set a table to the ``after`` parts plus a new part holding ``rows``, and return the new part's rows.

        The table keeps its schema unless ``after`` is empty, in which case it takes the schema of ``rows``.
        """
        part = self.write_part(table, rows)
        self.parts[table] = [*after, part]
        if not after:
            self.schemas[table] = rows.schema.toNullable().toDDL()
        return self.scan(table, [part])

    def drop(self, *tables: str) -> None:
        """Drop tables from this release."""
        for table in tables:
            self.schemas.pop(table, None)
            self.parts.pop(table, None)

    def discard_retired_parts(self, table: str) -> list[str]:
        """Delete the table's parts that this Spark application wrote and no retained release references.

        Unreferenced parts from earlier applications are never deleted; their paths are returned instead.
        """
        self._require_sole_writer()
        referenced_slots = self._catalog.listed_slots(table)
        skipped_paths = []
        slots = {
            int(name)
            for name in list_names(self.spark, f"{self.folder}/{table}")
            if name.isdecimal()
        }
        for folder in (
            f"{self.folder}/{table}/{slot}" for slot in sorted(slots - referenced_slots)
        ):
            if read_state_file(self.spark, f"{folder}/{_ORIGIN_FILE}") == self._origin:
                file_system, part_path = hadoop_path(self.spark, folder)
                file_system.delete(part_path, True)
            else:
                skipped_paths.append(folder)
        return skipped_paths

    def publish(self, *, withdraw_others: bool = False) -> None:
        """Commit and activate this draft. This is a no-op if nothing has changed."""
        if (self.parts, self.notes) != (self._base.parts, self._base.notes):
            self._require_sole_writer()
            self._catalog.publish(self, self._at, withdraw_others=withdraw_others)

    def _take_slot(self, table: str) -> int:
        with self._lock:
            self._require_sole_writer()
            reserved = self._claim["slots"].setdefault(table, [])
            referenced = self._catalog.listed_slots(table)
            reserved.append(
                next(
                    slot
                    for slot in count()
                    if slot not in referenced and slot not in reserved
                )
            )
            write_state_file(self.spark, self._claim_path, self._claim)
            return reserved[-1]

    def _require_sole_writer(self) -> None:
        self._catalog.require_unchanged()
        stored_claim = read_state_file(self.spark, self._claim_path)
        if self._claim is None:
            # A claim with the same release number belongs to an unpublished draft that may still be writing.
            reserved_slots = (
                stored_claim["slots"]
                if stored_claim.get("number") == self.number
                else {}
            )
            self._claim = {
                "writer": uuid.uuid4().hex,
                "number": self.number,
                "slots": reserved_slots,
            }
            write_state_file(self.spark, self._claim_path, self._claim)
        elif stored_claim != self._claim:
            raise RuntimeError(
                f"Another job has begun to write to {self.folder}; run one at a time"
            )


@contextmanager
def drafting(
    spark: SparkSession, folder: str, at: Instant | None = None
) -> Iterator[Draft]:
    """Yield a draft based on the active release and publish it on success, effective from ``at`` or immediately."""
    draft = Draft(spark, folder, at)
    yield draft
    draft.publish()
