"""Table state, stored as a small JSON document that is replaced atomically."""

import json
from collections import deque
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError

from sealbook.folders import Folder, CreatedPath

# Number of recent state files and table versions a running job retains for concurrent readers.
KEPT_FOR_READERS = 20

_POINTER_FILE = "latest"


class TableState:
    """Versioned files in a table's `_state` directory. The highest version is current.

    A pointer file records that version to avoid a directory listing. The pointer is only a hint
    and is ignored if it is missing, partially written or stale.
    """

    def __init__(self, table_folder: Folder):
        self._folder = table_folder / "_state"
        self._made: deque[CreatedPath] = deque()

    def number(self) -> int:
        """Return the current version number, or 0 if no state has been saved."""
        if not self._folder.exists():
            return 0
        with suppress(Py4JJavaError, ValueError):
            version_hint = int(self._folder.read_text(_POINTER_FILE))
            if self._is_saved(version_hint) and not self._is_saved(version_hint + 1):
                return version_hint
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def read(self) -> dict[str, Any]:
        """Return the current state, or an empty dict if none has been saved."""
        version = self.number()
        return (
            json.loads(self._folder.read_text(_file_name(version))) if version else {}
        )

    def save(self, state: dict[str, Any]) -> int:
        """Commit `state` and return its version number."""
        version = self.number() + 1
        self._made.append(
            self._folder.write_text(_file_name(version), json.dumps(state))
        )
        self._folder.overwrite_text(_POINTER_FILE, str(version))
        if len(self._made) > KEPT_FOR_READERS:
            self._made.popleft().remove()
        return version

    def _is_saved(self, version: int) -> bool:
        return (self._folder / _file_name(version)).exists()


def _file_name(version: int) -> str:
    return f"{version:012}.json"
