"""Timestamped snapshots: sets of tables that are published atomically.

    ROOT/RESOURCE/20260403T020000Z-1a2b3c4d/TABLE/part-*    data files
    ROOT/RESOURCE/manifests/0000000007.json                 manifest for snapshot version 7

Readers resolve tables only through manifests, which are written last. A failed job leaves at most
an orphaned folder, and published data is never modified or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import ConcurrentWriteError, MissingSnapshotError
from orderloom.sources.files import Folder
from orderloom.sources.saved_tables import SavedTable, save_table

log = logging.getLogger(__name__)

RECORDS = "records"
MAX_FOLDERS_PER_TABLE = 16


@dataclass(frozen=True)
class Snapshot:
    """A published set of tables and the rows quarantined while building them.

    ``details`` holds the lineage recorded by the writing job. ``progress`` holds the last batch
    applied by each stream and is carried forward to the next snapshot.
    """

    spark: SparkSession = field(repr=False, compare=False)
    resource: str
    version: int
    path: str
    generated_at: str
    details: Mapping[str, Any]
    progress: Mapping[str, int]
    tables: Mapping[str, SavedTable]
    quarantine: Mapping[str, SavedTable]

    def read(self, table_name: str = RECORDS) -> DataFrame:
        """Read a table from this snapshot."""
        return self.tables[table_name].read(self.spark)

    def rejected(self, name: str) -> DataFrame:
        """Read an input's quarantined rows with their rejection reasons."""
        return self.quarantine[name].read(self.spark)

    def record_count(self, table_name: str = RECORDS) -> int:
        """Return a table's row count, using the manifest value if available."""
        manifest_count = self.tables[table_name].record_count
        return (
            self.read(table_name).count() if manifest_count is None else manifest_count
        )


class SnapshotStore:
    """Versioned snapshot storage for one resource."""

    def __init__(self, spark: SparkSession, root: str, resource: str):
        self.spark, self.resource = spark, resource
        self.manifests = Folder(spark, f"{root}/{resource}/manifests")
        self.path = self.manifests.path.removesuffix("/manifests")
        self._version_seen = 0

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, if any. Skips the folder listing once a version has been seen."""
        if not self._version_seen:
            self._version_seen = max(self._versions(), default=0)
        while self.manifests.exists(_manifest_name(self._version_seen + 1)):
            self._version_seen += 1
        return self.at(self._version_seen) if self._version_seen else None

    def current(self) -> Snapshot:
        """Return the latest snapshot, raising ``MissingSnapshotError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise MissingSnapshotError(f"There is no snapshot in {self.path}.")
        return snapshot

    def history(self) -> list[Snapshot]:
        """Return all snapshots, oldest first."""
        return [self.at(version) for version in self._versions()]

    def all_rejected(self, name: str) -> DataFrame:
        """Read an input's quarantined rows across all snapshots."""
        tables = [
            snapshot.quarantine[name]
            for snapshot in self.history()
            if name in snapshot.quarantine
        ]
        if not tables:
            raise MissingSnapshotError(
                f"No snapshot in {self.path} has screened {name}."
            )
        return replace(
            tables[-1], paths=tuple(path for table in tables for path in table.paths)
        ).read(self.spark)

    def initial_tables(self) -> dict[str, SavedTable]:
        """Return the empty tables that every snapshot starts with."""
        return {}

    def draft(self) -> SnapshotDraft:
        """Create an empty snapshot draft."""
        return SnapshotDraft(self, self.latest())

    def revise(self, base: Snapshot | None = None) -> SnapshotDraft:
        """Create a draft with the tables of the latest snapshot, or of ``base``, which must still be the latest."""
        draft = SnapshotDraft(self, base or self.latest())
        if draft.base is not None:
            draft.tables.update(draft.base.tables)
        return draft

    def at(self, version: int) -> Snapshot:
        """Load the snapshot with the given version."""
        manifest = json.loads(self.manifests.read_text(_manifest_name(version)))
        for section in ("tables", "quarantine"):
            manifest[section] = {
                name: SavedTable.from_manifest(entry)
                for name, entry in manifest[section].items()
            }
        return Snapshot(self.spark, **manifest)

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json")) for name in self.manifests.names(".json")
        ]


class SnapshotDraft:
    """An unpublished snapshot. Different tables may be written from different threads."""

    def __init__(self, store: SnapshotStore, base: Snapshot | None):
        self.store = store
        self.spark = store.spark
        self.base = base
        self.version = base.version + 1 if base else 1
        self.progress = dict(base.progress) if base else {}
        self.tables = store.initial_tables()
        self.quarantined: dict[str, SavedTable] = {}
        self.started_at = datetime.now(timezone.utc)
        self.path = (
            f"{store.path}/{self.started_at:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a table, including this draft's unpublished changes."""
        return self.tables[table_name].read(self.spark)

    def write(
        self,
        table_name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> int:
        """Replace the table's contents with ``df`` and return the row count."""
        self.tables[table_name] = save_table(
            df, f"{self.path}/{table_name}", key, file_format
        )
        return self.tables[table_name].record_count

    def add(
        self, table_name: str, df: DataFrame, key: Sequence[str] = ()
    ) -> SavedTable:
        """Append rows to a table, or upsert them if ``key`` is given. Upserted rows must have unique keys.

        Returns the added rows as a separate table.
        """
        saved = save_table(df, f"{self.path}/{table_name}", key)
        self.attach(table_name, saved)
        return saved

    def attach(self, table_name: str, saved: SavedTable) -> None:
        """Append or upsert rows that have already been saved. See ``add``."""
        self.tables[table_name] = (
            self.tables[table_name].followed_by(*saved.paths)
            if table_name in self.tables
            else saved
        )
        if len(self.tables[table_name].paths) > MAX_FOLDERS_PER_TABLE:
            self._compact(table_name)

    def quarantine(self, name: str, rejected_df: DataFrame) -> int:
        """Write an input's rejected rows to quarantine and return the row count."""
        saved = self.quarantined[name] = save_table(
            rejected_df, f"{self.path}/rejected_{name}"
        )
        if saved.record_count:
            log.warning(
                "Quarantined %d rows of %s in %s",
                saved.record_count,
                name,
                *saved.paths,
            )
        return saved.record_count

    def publish(self, **details: Any) -> Snapshot:
        """Commit the snapshot, raising ``ConcurrentWriteError`` if another job published this version first."""
        generated_at = f"{self.started_at:%Y-%m-%dT%H:%M:%SZ}"
        manifest = {
            "resource": self.store.resource,
            "version": self.version,
            "path": self.path,
            "generated_at": generated_at,
            "details": details,
            "progress": self.progress,
            "tables": self.tables,
            "quarantine": self.quarantined,
        }
        manifest_json = json.dumps(manifest, default=SavedTable.to_manifest)
        if not self.store.manifests.publish_text(
            _manifest_name(self.version), manifest_json
        ):
            raise ConcurrentWriteError(
                f"Another job published version {self.version} of {self.store.path} first."
            )
        log.info(
            "Published version %d of %s at %s",
            self.version,
            self.store.resource,
            self.path,
        )
        return Snapshot(self.spark, **manifest)

    def _compact(self, name: str) -> None:
        """Compact a table's newest folders, skipping leading folders that are larger than all later ones combined.

        Each row is therefore rewritten O(log n) times. The output is sorted by the key, or by the first
        column if there is no key, to enable data skipping on range scans.
        """
        table = self.tables[name]
        sizes = [Folder(self.spark, path).size() for path in table.paths]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = (
            replace(table, paths=table.paths[start:])
            .read(self.spark)
            .orderBy(*(table.key or table.schema.names[:1]))
        )
        compacted = save_table(
            df, f"{self.path}/{name}_merged", table.key, table.file_format
        )
        self.tables[name] = replace(
            table, paths=(*table.paths[:start], *compacted.paths)
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
