"""The store's directory layout and table accessors."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, TypeVar
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from sealbook.folders import Folder
from sealbook.functions.names import normalize_name
from sealbook.operators.frames import empty, conform_to_schema
from sealbook.schemas import SCHEMAS, row_key_column
from sealbook.scratch import new_scratch_folder
from sealbook.store.blocks import BlockTable
from sealbook.store.derived import DerivedTable

Table = TypeVar("Table")

log = logging.getLogger("sealbook")

_ESCAPE_PREFIX = "~"


def _folder_name(table_name: str) -> str:
    """Escape a table name from input data to prevent hidden directories and path traversal."""
    name = quote(table_name, safe="").replace("%", "+")
    return name if name[:1].isalnum() else _ESCAPE_PREFIX + name


def _table_name(folder_name: str) -> str:
    return unquote(folder_name.removeprefix(_ESCAPE_PREFIX).replace("+", "%"))


class Store:
    """The root directory for all job output.

    tables/      one keyed table per event, and the L1 transactions
    archive/     all landed logs, deduplicated
    derived/     tables computed from other tables
    indexes/     lookup tables for streaming micro-batches, sorted by key
    quarantine/  rejected input, with the rejection reason
    exports/     files for consumers outside Spark
    models/      fitted models
    reports/     run and micro-batch reports, as JSON Lines
    progress/    streaming checkpoints
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at `path`, or a new one in the shared checkpoint directory."""
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_folder(spark, "store").path)
        self._open: dict[str, Any] = {}

    def _opened(self, path: str, factory: Callable[..., Table], *args: Any) -> Table:
        if path not in self._open:
            self._open[path] = factory(self.folder / path, *args)
        return self._open[path]

    def table(self, name: str) -> BlockTable:
        """Return an event's keyed table, ignoring case and surrounding whitespace in `name`."""
        name = normalize_name(name)
        key = ["block_number", row_key_column(name)]
        return self._opened(f"tables/{_folder_name(name)}", BlockTable, key)

    def table_names(self) -> list[str]:
        """Return the sorted names of all keyed tables."""
        names = map(_table_name, (self.folder / "tables").names())
        return sorted(name for name in names if self.table(name).exists())

    def rows(
        self, name: str, also: str | None = None, since: int | None = None
    ) -> DataFrame:
        """Read a known table with its declared schema plus the columns in the DDL string `also`.

        Missing columns are filled with nulls, and a table that does not exist yet reads as empty.
        If `since` is given, only the rows appended after that version are read.
        """
        table = self.table(name)
        schema = f"{SCHEMAS[name]}, {also}" if also else SCHEMAS[name]
        if not table.exists():
            return empty(self.spark, schema)
        return conform_to_schema(
            table.read() if since is None else table.added_since(since), schema
        )

    def keyed_table(
        self, path: str, key: Sequence[str], partition_by: Sequence[str]
    ) -> BlockTable:
        """Return the append-only table at `path`, partitioned by `partition_by` and block range."""
        return self._opened(path, BlockTable, key, partition_by)

    def derived(self, name: str) -> DerivedTable:
        """Return the named derived table."""
        return self._opened(f"derived/{name}", DerivedTable)

    def index(self, name: str, sorted_by: str) -> DerivedTable:
        """Return a lookup table for streaming jobs, sorted by its lookup column."""
        return self._opened(f"indexes/{name}", DerivedTable, sorted_by)

    def quarantine(self, name: str) -> DerivedTable:
        """Return the named quarantine table for rejected input."""
        return self._opened(f"quarantine/{name}", DerivedTable)

    def report(self, subject: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Log report records and write them as JSON Lines under `reports/<subject>`."""
        lines = "".join(json.dumps(record, default=str) + "\n" for record in records)
        log.info("%s\n%s", subject, lines.rstrip())
        file_name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.json"
        (self.folder / f"reports/{subject}").write_text(file_name, lines)

    def reports(self, subject: str) -> DataFrame:
        """Read all report records for a subject."""
        return self.spark.read.json((self.folder / f"reports/{subject}").path)
