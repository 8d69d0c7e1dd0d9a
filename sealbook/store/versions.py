"""Source table version tracking for incremental updates of derived tables."""

from collections.abc import Sequence

from sealbook.store.blocks import BlockTable
from sealbook.store.derived import DerivedTable


def get_table_versions(tables: Sequence[BlockTable]) -> dict[str, int]:
    """Return each table's version by name, for derived tables to store as metadata."""
    return {table.folder.name: table.version() for table in tables}


def get_processed_versions(
    targets: Sequence[DerivedTable], sources: Sequence[BlockTable]
) -> dict[str, int] | None:
    """Return the source versions processed by all targets, or None if a full refresh is needed.

    A full refresh is needed if a target's `versions` metadata is missing or lists different
    sources, or if source rows have been deleted since those versions.
    """
    saved = [t.note("versions") or {} for t in targets]
    names = get_table_versions(sources).keys()
    if any(versions.keys() != names for versions in saved):
        return None
    oldest = {name: min(versions[name] for versions in saved) for name in names}
    return (
        oldest
        if all(t.has_only_grown_since(oldest[t.folder.name]) for t in sources)
        else None
    )
