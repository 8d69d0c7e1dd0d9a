"""Mutable tables. Each change is written to new files and then committed atomically."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from sealbook.folders import Folder, CreatedPath
from sealbook.operators.frames import empty, union_by_name
from sealbook.operators.joins import anti_join
from sealbook.operators.packing import apply_with_packed_hex
from sealbook.scratch import staged, written
from sealbook.store.blocks import COMPRESSION
from sealbook.store.state import KEPT_FOR_READERS, TableState

State = dict[str, Any]

# A point lookup in a sorted table reads about this many rows.
ROWS_PER_PAGE = 1_000

_REMOVED = "_removed"


class StagedVersion(NamedTuple):
    """A table version that has been written but is not yet visible to readers."""

    folder: CreatedPath
    rows: DataFrame


class DerivedTable:
    """A merge-on-read table that supports atomic overwrites and upserts.

    Data is stored in immutable Parquet directories: a `base` and, after an upsert, the `changes`
    that override it. The table state points to the current ones, so a new version becomes
    visible in full when the state is saved. With `sorted_by`, a selective filter on that column
    skips nearly all Parquet pages.
    """

    def __init__(self, folder: Folder, sorted_by: str | None = None):
        self.folder = folder
        self._sorted_by = sorted_by
        self._state = TableState(folder)
        self._made: dict[str, CreatedPath] = {}
        self._retired: list[CreatedPath] = []

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._state.read())

    def read(self, else_empty: str | None = None) -> DataFrame:
        """Read the current version.

        If nothing has been published, return an empty DataFrame with the schema `else_empty`,
        or raise FileNotFoundError if no schema is given.
        """
        if state := self._state.read():
            return self._rows(state)
        if else_empty is None:
            raise FileNotFoundError(f"nothing is published at {self.folder.path}")
        return empty(self.folder.spark, else_empty)

    def note(self, name: str) -> Any:
        """Return a metadata value published with the current version, or None if it is absent."""
        return self._state.read().get("notes", {}).get(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced versions, for a retention job to delete while no writer is running."""
        current_versions = _versions(self._state.read())
        version_paths = self.folder.matching("version-*")
        return [
            path
            for path in version_paths
            if path.rpartition("/")[2] not in current_versions
        ]

    def draft(self, df: DataFrame) -> StagedVersion:
        """Stage a DataFrame in a new version directory without publishing it."""
        folder, options = self.folder.fresh("version"), {}
        if self._sorted_by:
            df = apply_with_packed_hex(self._sorted, df)
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        try:
            version = StagedVersion(
                folder, written(df, folder, compression=COMPRESSION, **options)
            )
        except Exception:
            folder.remove()
            raise
        self._made[folder.name] = folder
        return version

    def discard(self, version: StagedVersion) -> None:
        """Delete a staged version that will not be published."""
        self._made.pop(version.folder.name).remove()

    def publish(self, version: StagedVersion, **notes: Any) -> DataFrame:
        """Atomically commit a staged version and return its rows."""
        schema = version.rows.schema.jsonValue()
        self._switch({"base": version.folder.name, "schema": schema, "notes": notes})
        return version.rows

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the new files."""
        return self.publish(self.draft(df), **notes)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Delete all stored rows whose key appears in `df` or `remove`, and insert `df`.

        A key may have several rows, and key comparison is null-safe. Only the changes are
        rewritten. Once the cumulative bytes written reach the size of the base, the changes are
        compacted into a new base. This avoids rewriting a large table in every micro-batch.
        """
        state = self._state.read()
        if not state:
            self.replace(df, **notes)
            return
        if state.get("key", list(key)) != list(key):
            raise ValueError(f"{self.folder.path} is upserted by {state['key']}")

        changes = df.withColumn(_REMOVED, F.lit(False))
        if remove is not None:
            changes = union_by_name(
                [changes, remove.select(*key, F.lit(True).alias(_REMOVED))]
            )
        if "changes" in state:
            with staged(changes) as new_changes:
                retained_changes = anti_join(
                    self._load(state, "changes"), new_changes, key
                )
                delta = self.draft(
                    union_by_name([retained_changes, new_changes]).hint("rebalance")
                )
        else:
            delta = self.draft(changes)

        bytes_written = state.get("spent", 0) + delta.folder.size()
        state |= {
            "changes": delta.folder.name,
            "key": list(key),
            "spent": bytes_written,
            "notes": notes,
        }
        if bytes_written < (self.folder / state["base"]).size():
            self._switch(state)
        else:
            self.replace(self._rows(state).hint("rebalance"), **notes)
            self.discard(delta)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self._sorted_by).sortWithinPartitions(
            self._sorted_by
        )

    def _load(self, state: State, part: str) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add(_REMOVED, BooleanType())
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / state[part]).path
        )

    def _rows(self, state: State) -> DataFrame:
        df = self._load(state, "base")
        if "changes" in state:
            changes = self._load(state, "changes")
            unchanged_df = anti_join(df, changes, state["key"])
            df = union_by_name([unchanged_df, changes.filter(f"NOT {_REMOVED}")])
        return df.drop(_REMOVED)

    def _switch(self, state: State) -> None:
        """Commit a state and delete this run's superseded versions beyond the retention limit."""
        superseded = _versions(self._state.read()) - _versions(state)
        self._state.save(state)
        self._retired += [
            self._made.pop(name) for name in superseded if name in self._made
        ]
        while len(self._retired) > KEPT_FOR_READERS:
            self._retired.pop(0).remove()


def _versions(state: State) -> set[str]:
    return {state[part] for part in ("base", "changes") if part in state}
