"""Table maintenance, separate from the daily run: compact merges and clean up files of expired versions."""

from dataclasses import dataclass

from tillhouse.errors import UsageError
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Storage:
    """File count and total size of the data folders that a table owns."""

    files: int
    bytes: int

    @classmethod
    def of(cls, table: Table) -> "Storage":
        sizes = [folder.total_size() for folder in table.folders()]
        return cls(
            sum(file_count for file_count, _ in sizes), sum(size for _, size in sizes)
        )


@dataclass(frozen=True)
class CompactionReport:
    """The current version, storage usage before and after compaction, and the expired folders not yet deleted."""

    version: int
    before: Storage
    after: Storage
    left_to_remove: list[str]


def run_compaction(table: Table, earlier_versions: int = 1) -> CompactionReport:
    """Compact a table into one folder, retain `earlier_versions` previous versions and expire the rest.

    Readers see the same rows throughout, and an interrupted compaction leaves the table intact. Only expired
    folders written by the current application are deleted. The others are reported for the storage owner to delete;
    adopted files are never deleted or reported. A published view must be republished if its version expires.
    """
    if earlier_versions < 0:
        raise UsageError("the number of earlier versions cannot be negative")
    before = Storage.of(table)
    version = table.fold()
    remaining = [
        folder.path
        for folder in table.unused_paths(earlier_versions + 1)
        if not folder.remove_if_claimed()
    ]
    return CompactionReport(version.number, before, Storage.of(table), remaining)
