"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old rows before the new ones are durable. Instead, each write goes to a new
directory and then commits a numbered manifest listing the table's directories. Readers use the latest manifest,
so uncommitted output from an interrupted job is never visible. A table supports one writer at a time.

Upserts are merge-on-read: each writes its own rows plus tombstones for the keys it updates or deletes. Readers apply
them with an anti-join and a union until `Table.fold` compacts the result into a new base. A version holds at most
`MOST_MERGES` changesets. Beyond that, older ones are compacted so reads stay fast even if a stream never calls `fold`.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import ConcurrentWriteError, UsageError
from tillhouse.location import Location, escape_glob
from tillhouse.operators.joins import (
    choose_join_strategy,
    semi_join_keys,
    anti_join_keys,
    with_join_hint,
)
from tillhouse.operators.upsert import check_merge_keys
from tillhouse.schemas import build_cast_exprs, to_ddl
from tillhouse.session import create_small_df

MOST_MERGES = MOST_APPENDS = 64

_DATA = "data"


class MergeChangeset(NamedTuple):
    """Paths written by one merge: upserted `rows` and tombstones for the existing `keys` it updated or deleted.

    Both datasets store the merge's version `number` in the `_merge` column.
    """

    number: int
    rows: str
    keys: str
    overwritten: int


@dataclass(frozen=True)
class Version:
    """Manifest of a table version: its `base` directories and the `merges` that record changes since `base_number`.

    Paths under the table root are relative to it.
    """

    number: int
    columns: dict[str, str]
    base: list[str]
    base_number: int
    merges: list[MergeChangeset] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [
            *self.base,
            *(path for merge in self.merges for path in (merge.rows, merge.keys)),
        ]

    def as_of(self, number: int) -> "Version":
        """Return this version without the merges committed after version `number`."""
        return replace(
            self,
            number=number,
            merges=[merge for merge in self.merges if merge.number <= number],
        )


@dataclass
class Table:
    """A versioned table. Metadata passed as `notes` is committed with each write and kept until the table is replaced."""

    root: Location
    keys: Sequence[str] = ()
    _newest_seen: int = field(default=0, init=False, repr=False, compare=False)

    def current(self) -> Version | None:
        """Return the latest version, or None before the first write. Versions are contiguous, so no listing is needed."""
        number, stride = self._newest_seen, 1
        while stride:
            if self._version_file(number + stride).exists():
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        self._newest_seen = number
        return self.version(number) if number else None

    def require(self) -> Version:
        """Return the latest version, raising FileNotFoundError if the table does not exist."""
        if (version := self.current()) is None:
            raise FileNotFoundError(f"no table has been stored in {self.root}")
        return version

    def version(self, number: int) -> Version:
        manifest = json.loads(self._version_file(number).first_line())
        return Version(
            **manifest
            | {"merges": [MergeChangeset(*merge) for merge in manifest["merges"]]}
        )

    def note(self, name: str) -> Any:
        """Return a metadata value from the latest version, or None if it is not set."""
        version = self.current()
        return version.notes.get(name) if version else None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later writes don't affect the result."""
        version = version or self.require()
        base_df = self._scan(version.base, version.columns)
        if not version.merges:
            return base_df
        return self._without(base_df, version, version.merges).union(
            self._merged_rows(version, version.merges)
        )

    def read_or_empty(self, columns: Mapping[str, str]) -> DataFrame:
        """Read the current version, or return an empty DataFrame with `columns` if the table does not exist."""
        return self.read(self._current_or_empty(columns))

    def as_sql(self) -> str:
        """Build a standalone Spark SQL query that reads the current version directly from its Parquet directories."""
        version = self.require()

        def build_union_sql(paths: Sequence[str], columns: Mapping[str, str]) -> str:
            return " UNION ALL ".join(
                self._select(path, {**columns, "_merge": "int"}) for path in paths
            )

        data_sql = build_union_sql(
            [*version.base, *(merge.rows for merge in version.merges)], version.columns
        )
        select_body = f"{', '.join(f'`{name}`' for name in version.columns)} FROM ({data_sql}) stored"
        if not version.merges:
            return f"SELECT {select_body}"
        tombstones_sql = build_union_sql(
            [merge.keys for merge in version.merges], self._key_columns(version)
        )
        hint = f"/*+ {choose_join_strategy(sum(merge.overwritten for merge in version.merges))}(gone) */"
        return f"SELECT {hint} {select_body} ANTI JOIN ({tombstones_sql}) gone ON {self._is_overwritten()}"

    def replace(self, rows: DataFrame, **notes: Any) -> Version:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        number = self._current_or_empty({}).number + 1
        return self._commit(
            Version(number, dict(rows.dtypes), [self._write(rows)], number, notes=notes)
        )

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        """Append `rows` without checking keys, creating the table if needed.

        If the table already has `MOST_APPENDS` managed directories, the smaller half are first compacted into one.
        """
        previous = self._current_or_empty(dict(rows.dtypes))
        if previous.merges:
            raise UsageError(f"fold the merges of {self.root} before appending to it")
        base = [
            *self._combine_appends(previous),
            self._write(rows.select(*previous.columns)),
        ]
        number = previous.number + 1
        return self._commit(
            Version(
                number, previous.columns, base, number, notes=previous.notes | notes
            )
        )

    def adopt(self, location: Location, columns: dict[str, str]) -> Version:
        """Create a table with external, unpartitioned Parquet data as its base. The files are never moved or modified.

        Columns missing from the files are read as null.
        """
        if not location.exists():
            raise FileNotFoundError(f"{location} does not exist")
        if location.is_partitioned():
            raise UsageError(
                f"{location} is partitioned, so its files lack columns; store it with `replace` instead"
            )
        return self._commit(Version(1, columns, [location.absolute], 1))

    def merge(
        self, source_df: DataFrame, deletes: DataFrame | None = None, **notes: Any
    ) -> Version:
        """Upsert `source_df` on the table's keys and delete the keys in `deletes`, creating the table if needed.

        Only the base's key columns are read, and no base data is rewritten. Duplicate or null keys raise an error.
        """
        previous = self._current_or_empty(dict(source_df.dtypes))
        if len(previous.merges) >= MOST_MERGES:
            previous = self._combine_merges(
                previous, len(previous.merges) - MOST_MERGES // 4
            )
        number = previous.number + 1
        keys = list(self.keys)
        # Materialize the source first to avoid recomputing it each time its keys are read.
        rows_path = self._write(
            source_df.selectExpr(
                *build_cast_exprs(previous.columns), f"{number} AS _merge"
            )
        )
        changed_keys_df = self._scan([rows_path], previous.columns).select(keys)
        if deletes is not None:
            changed_keys_df = changed_keys_df.unionByName(deletes.select(keys))
        matched_keys_df = semi_join_keys(
            self.read(previous).select(keys),
            changed_keys_df,
            check_merge_keys(changed_keys_df),
        )
        merge = self._store_merge(number, rows_path, matched_keys_df)
        return self._commit(
            replace(
                previous,
                number=number,
                merges=[*previous.merges, merge],
                notes=previous.notes | notes,
            )
        )

    def fold(self) -> Version:
        """Compact the table into a single managed base directory, unless it already is one. The data is unchanged."""
        previous = self.require()
        if len(previous.paths) == 1 and "://" not in previous.base[0]:
            return previous
        base = [self._write(self.read(previous))]
        return self._commit(
            Version(
                previous.number + 1,
                previous.columns,
                base,
                previous.number,
                notes=previous.notes,
            )
        )

    def displaced(self, version: Version, since: int | None = None) -> DataFrame:
        """Return the rows of version `since` (default: the previous one) updated or deleted by merges up to `version`."""
        start_version = version.as_of(version.number - 1 if since is None else since)
        tombstones_df = self._overwritten_keys(
            version, version.merges[len(start_version.merges) :]
        )
        return (
            self.read(start_version)
            .join(tombstones_df, list(self.keys), "semi")
            .select(*version.columns)
        )

    def read_with_actions(self, version: Version) -> DataFrame:
        """Read the table after a merge, labeling each row with a `merge_action` of 'inserted', 'updated' or 'kept'."""
        last_merge = version.merges[-1:]
        unchanged_df = self._without(
            self.read(version.as_of(version.number - 1)), version, last_merge
        )
        upserted_df = self._merged_rows(version, last_merge).join(
            self._overwritten_keys(version, last_merge), list(self.keys), "left"
        )
        return unchanged_df.withColumn("merge_action", F.lit("kept")).union(
            upserted_df.selectExpr(
                *version.columns, "IF(_merge IS NULL, 'inserted', 'updated')"
            )
        )

    def changes(self, since: int, until: Version) -> DataFrame | None:
        """Return the rows added (`sign` 1) and removed (`sign` -1) between versions `since` and `until`.

        Return None if the base has changed since then or the required changesets have been compacted.
        """
        if since < until.base_number:
            return None
        added_df = self._merged_rows(
            until, [merge for merge in until.merges if merge.number > since]
        )
        return added_df.withColumn("sign", F.lit(1)).union(
            self.displaced(until, since).withColumn("sign", F.lit(-1))
        )

    def folders(self) -> list[Location]:
        """List all data directories under the table root, including those that no version references."""
        return [
            self.root / name
            for name in self.root.names()
            if name.startswith(f"{_DATA}-")
        ]

    def unused_paths(self, keep_versions: int = 1) -> list[Location]:
        """List data directories that the retained versions don't reference. Only clean them up while no job is writing."""
        if keep_versions < 1:
            raise UsageError("at least the current version must be kept")
        retained_numbers = range(1, self.require().number + 1)[-keep_versions:]
        referenced_paths = {
            path
            for version in map(self.version, retained_numbers)
            for path in version.paths
        }
        return [
            data_dir
            for data_dir in self.folders()
            if data_dir.name not in referenced_paths
        ]

    def _current_or_empty(self, columns: Mapping[str, str]) -> Version:
        return self.current() or Version(0, dict(columns), [], 0)

    def _store_merge(
        self, number: int, rows: str, tombstones_df: DataFrame
    ) -> MergeChangeset:
        observation = Observation()
        keys_path = self._write(
            tombstones_df.selectExpr(*self.keys, f"{number} AS _merge").observe(
                observation, F.count("*")
            )
        )
        return MergeChangeset(number, rows, keys_path, sum(observation.get.values()))

    def _combine_merges(self, version: Version, count: int) -> Version:
        """Return an equivalent version with the oldest `count` merges compacted into one. The base is not read."""
        oldest_merges = version.merges[:count]
        number = version.merges[count - 1].number
        rows_path = self._write(
            self._merged_rows(version, oldest_merges).withColumn(
                "_merge", F.lit(number)
            )
        )
        tombstones_df = self._scan(
            [merge.keys for merge in oldest_merges], self._key_columns(version)
        ).distinct()
        merges = [
            self._store_merge(number, rows_path, tombstones_df),
            *version.merges[count:],
        ]
        return replace(version, base_number=number, merges=merges)

    def _combine_appends(self, version: Version) -> list[str]:
        """Return the base paths, compacted to fewer than `MOST_APPENDS` managed ones. Large and external ones are untouched."""
        managed_paths = [path for path in version.base if "://" not in path]
        if len(managed_paths) < MOST_APPENDS:
            return version.base
        small_paths = sorted(
            managed_paths, key=lambda path: (self.root / path).total_size()[1]
        )[: len(managed_paths) - MOST_APPENDS // 2]
        return [
            *(path for path in version.base if path not in small_paths),
            self._write(self._scan(small_paths, version.columns)),
        ]

    def _without(
        self, rows: DataFrame, version: Version, merges: Sequence[MergeChangeset]
    ) -> DataFrame:
        """Filter out rows updated or deleted by `merges`. The input `rows` must predate all of these merges."""
        if not (tombstone_count := sum(merge.overwritten for merge in merges)):
            return rows
        return anti_join_keys(
            rows,
            self._scan([merge.keys for merge in merges], self._key_columns(version)),
            tombstone_count,
        )

    def _merged_rows(
        self, version: Version, merges: Sequence[MergeChangeset]
    ) -> DataFrame:
        """Return the rows upserted by `merges`, excluding those updated or deleted by a later merge in the sequence."""
        upserted_df = self._scan(
            [merge.rows for merge in merges], {**version.columns, "_merge": "int"}
        )
        if any(merge.overwritten for merge in merges[1:]):
            tombstones_df = self._overwritten_keys(version, merges[1:]).alias("gone")
            upserted_df = upserted_df.alias("stored").join(
                tombstones_df, F.expr(self._is_overwritten()), "anti"
            )
        return upserted_df.select(*version.columns)

    def _overwritten_keys(
        self, version: Version, merges: Sequence[MergeChangeset]
    ) -> DataFrame:
        tombstones_df = self._scan(
            [merge.keys for merge in merges],
            {**self._key_columns(version), "_merge": "int"},
        )
        return with_join_hint(tombstones_df, sum(merge.overwritten for merge in merges))

    def _is_overwritten(self) -> str:
        key_conditions = (f"stored.`{key}` = gone.`{key}`" for key in self.keys)
        return " AND ".join(
            [*key_conditions, "coalesce(stored._merge, 0) < gone._merge"]
        )

    def _key_columns(self, version: Version) -> dict[str, str]:
        return {key: version.columns[key] for key in self.keys}

    def _scan(self, paths: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not paths:
            return create_small_df(self.root.spark, [], to_ddl(columns))
        return self.root.spark.read.schema(to_ddl(columns)).parquet(
            *map(self._glob, paths)
        )

    def _select(self, path: str, columns: Mapping[str, str]) -> str:
        file_columns = self.root.spark.read.parquet(self._glob(path)).columns
        exprs = (
            (
                f"`{name}`"
                if name in file_columns
                else f"CAST(NULL AS {columns[name]}) AS `{name}`"
            )
            for name in columns
        )
        return f"SELECT {', '.join(exprs)} FROM parquet.`{self._glob(path).replace('`', '``')}`"

    def _glob(self, path: str) -> str:
        return escape_glob(path if "://" in path else f"{self.root.absolute}/{path}")

    def _write(self, rows: DataFrame) -> str:
        data_dir = self.root.claim_name(_DATA)
        rows.write.parquet(data_dir.path)
        return data_dir.name

    def _commit(self, version: Version) -> Version:
        try:
            (self.root / "_versions").publish(
                self._version_file(version.number).name, json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has a version {version.number}"
            ) from error
        return version

    def _version_file(self, number: int) -> Location:
        return self.root / f"_versions/{number:010d}.json"
