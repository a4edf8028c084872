"""The landing zone, where the shop's feeds arrive as `<feed>/<feed>_YYYY-MM-DD.csv`."""

import logging
import re
from collections.abc import Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.conditions import date_literal
from tillhouse.location import FileFingerprint, Location, is_hidden
from tillhouse.operators.snapshots import Snapshot, require_snapshot
from tillhouse.schemas import Feed
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Header

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_ROWS_PER_PART = 250_000


class IngestResult(NamedTuple):
    """The rows read from the `accepted` files, and the rejection reason for each file name in `refused`."""

    rows: DataFrame
    accepted: list[Location]
    refused: dict[str, str]


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes dated deliveries. Each row's `file_date` is taken from its file name.

    A delivery is either one CSV file, which must appear atomically, or a directory of part files with that name,
    which is complete once it has a `_SUCCESS` marker. `text_ids` lists the id columns to read as strings.
    """

    root: Location
    dialect: csv_files.Dialect = csv_files.DEFAULT_DIALECT
    text_ids: Collection[str] = ()

    def file(self, feed: Feed, day: date) -> Location:
        """Return the location of the delivery for `day`, whether or not it exists."""
        return self.root / feed.name / f"{feed.name}_{day.isoformat()}.csv"

    def footprints(self, feed: Feed) -> dict[str, FileFingerprint]:
        """Return the fingerprints of complete deliveries in name order, listing the feed's directory once."""
        feed_dir = self.root / feed.name
        entries = (
            entry for entry in feed_dir.entries() if is_delivery_name(feed, entry.name)
        )
        fingerprints = {
            name: self.footprint(feed_dir / name) if is_dir else fingerprint
            for name, is_dir, fingerprint in entries
        }
        return {
            name: fingerprint
            for name, fingerprint in fingerprints.items()
            if fingerprint
        }

    def footprint(self, delivery: Location) -> FileFingerprint | None:
        """Return a fingerprint that changes on redelivery, or None if the delivery is missing or incomplete."""
        tracked_file = delivery / SUCCESS_MARKER if delivery.is_folder() else delivery
        return tracked_file.footprint() if tracked_file.exists() else None

    def dates(self, feed: Feed) -> list[date]:
        """Return a feed's delivery dates, oldest first."""
        return [
            day
            for name in self.footprints(feed)
            if (day := parse_file_date(feed, name))
        ]

    def files(self, feed: Feed) -> list[Location]:
        """List a feed's complete deliveries in name order."""
        return [self.root / feed.name / name for name in self.footprints(feed)]

    def require_files(self, feed: Feed) -> list[Location]:
        """List a feed's complete deliveries, raising if there are none."""
        if not (files := self.files(feed)):
            raise FileNotFoundError(f"no {feed.name} file in {self.root / feed.name}")
        return files

    def take_in(self, feed: Feed, files: Iterable[Location]) -> IngestResult:
        """Ingest the files that have the feed's required columns, and report the rest as rejected."""
        headers = [Header.read(file, self.dialect) for file in files]
        errors = {
            header.file.name: error
            for header in headers
            if (error := header.fault(feed))
        }
        for error in errors.values():
            log.warning("%s", error)
        valid_headers = [header for header in headers if header.file.name not in errors]
        return IngestResult(
            self._read(feed, valid_headers),
            [header.file for header in valid_headers],
            errors,
        )

    def read_files(self, feed: Feed, files: Iterable[Location]) -> DataFrame:
        """Read the given deliveries, skipping empty files. Raise if any other file lacks a required column."""
        headers = (Header.read(file, self.dialect) for file in files)
        return self._read(feed, [header for header in headers if header.names])

    def read(self, feed: Feed, days: Iterable[date]) -> DataFrame:
        """Read the deliveries for `days`."""
        return self.read_files(feed, (self.file(feed, day) for day in days))

    def read_all(self, feed: Feed) -> DataFrame:
        """Read every delivery of a feed, raising if there are none."""
        return self.read_files(feed, self.require_files(feed))

    def read_day(self, feed: Feed, day: date) -> DataFrame:
        """Read the delivery for `day`, raising if it is missing or completely empty."""
        file = self.file(feed, day)
        if not self.footprint(file):
            raise FileNotFoundError(f"{file} has not been delivered")
        return self._read(feed, [Header.read(file, self.dialect)], date_literal(day))

    def snapshot(self, feed: Feed, as_of: date) -> Snapshot:
        """Return the latest snapshot dated on or before `as_of`."""
        snapshot_date = require_snapshot(self.dates(feed), as_of, feed.name)
        return Snapshot(feed, snapshot_date, self.read_day(feed, snapshot_date))

    def read_inferred(self, feed: Feed) -> DataFrame:
        """Read all columns of all deliveries, inferring the schema instead of using the declared one."""
        return csv_files.read_inferred_csv(
            self.root.spark, self.require_files(feed), self.dialect
        )

    def prepare(self, feed: Feed, df: DataFrame) -> dict[date, Location]:
        """Stage one delivery per `file_date`, writing part files in parallel to a directory hidden from readers."""
        staging_dir = (self.root / feed.name).temporary_folder("_incoming") / "drafts"
        writer = df.write.options(
            **self.dialect.options, maxRecordsPerFile=_ROWS_PER_PART
        )
        writer.partitionBy("file_date").csv(staging_dir.path)
        return {
            date.fromisoformat(name.removeprefix("file_date=")): staging_dir / name
            for name in staging_dir.data_names()
        }

    def release(self, feed: Feed, day: date, staged_delivery: Location) -> None:
        """Publish a staged delivery. An existing delivery for the same date is never overwritten."""
        (staged_delivery / SUCCESS_MARKER).create(b"")
        staged_delivery.move_to(self.file(feed, day))

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        """Stage and publish one delivery per `file_date` in `df`."""
        for day, staged_delivery in self.prepare(feed, df).items():
            self.release(feed, day, staged_delivery)

    def _read(
        self, feed: Feed, headers: list[Header], date_expr: str | None = None
    ) -> DataFrame:
        df = csv_files.read_csv(
            self.root.spark, headers, feed.with_text_ids(self.text_ids), self.dialect
        )
        # Avoid a regex here, since the expression is evaluated for every row.
        date_expr = (
            date_expr
            or f"try_cast(left(substring_index(file_path, '/{feed.name}/{feed.name}_', -1), 10) AS date)"
        )
        return df.selectExpr("* EXCEPT (file_path)", f"{date_expr} AS file_date")


def parse_file_date(feed: Feed, name: str) -> date | None:
    """Parse the date from `<feed>_YYYY-MM-DD.csv`. Return None for any other name or an invalid date."""
    if match := re.fullmatch(rf"{feed.name}_(\d{{4}}-\d\d-\d\d)\.csv", name, re.ASCII):
        with suppress(ValueError):
            return date.fromisoformat(match[1])
    return None


def is_delivery_name(feed: Feed, name: str) -> bool:
    """Return whether a file with this name in the feed's directory should be ingested."""
    return (
        name.endswith(".csv") and not is_hidden(name)
        if feed.is_log
        else parse_file_date(feed, name) is not None
    )
