"""Read CSV files using each file's own header, with results that do not depend on file size.

A directory of part files that share a header is accepted wherever a file is expected.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import MissingColumnsError
from tillhouse.functions.parsing import parse_as
from tillhouse.location import Location, escape_glob
from tillhouse.schemas import UNREADABLE_ID, Feed, to_ddl
from tillhouse.session import create_small_df

# Quotes are doubled as in RFC 4180, surrounding whitespace is preserved, and timestamps keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_MULTILINE_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


@dataclass(frozen=True)
class Dialect:
    """The CSV format used by upstream systems. It is never inferred.

    By default each line is one record, so large files are splittable and a malformed line affects no others.
    With `multiline`, quoted fields may contain line breaks. Each file is then read by one task, and a malformed
    record fails the read, because subsequent records could be parsed as part of it.

    `escape` precedes a quote inside a field; Spark's own writer defaults to a backslash. Unless `literal` is set,
    column names are case-insensitive and an integer may be written as `17.0`.
    """

    multiline: bool = False
    escape: str = CSV_OPTIONS["escape"]
    literal: bool = False

    @property
    def options(self) -> dict[str, str]:
        return {
            **CSV_OPTIONS,
            "escape": self.escape,
            **(_MULTILINE_OPTIONS if self.multiline else {}),
        }

    @property
    def quoted_field(self) -> str:
        """A regex, valid in both Python and Java, that captures a quoted field's text and its closing quote."""
        escape = re.escape(self.escape)
        escape_sequence = '""' if self.escape == '"' else f'{escape}["{escape}]?'
        return f'(?<![^,])"((?:[^"{escape}]++|{escape_sequence})*+)("?)'

    def split(self, line: str) -> tuple[str, ...]:
        """Split a CSV line into unescaped fields."""
        escape = re.escape(self.escape)
        fields = re.findall(f",(?:{self.quoted_field})?([^,]*)", f",{line}")
        return tuple(
            re.sub(f'{escape}(["{escape}])', r"\1", quoted) + unquoted
            for quoted, _, unquoted in fields
        )


DEFAULT_DIALECT = Dialect()


class Header(NamedTuple):
    """A file's first non-blank line and its normalized column names. Both are empty for an empty file."""

    file: Location
    line: str
    names: tuple[str, ...]
    has_parts: bool

    @classmethod
    def read(cls, file: Location, dialect: Dialect) -> "Header":
        data_file = file.first_data_file()
        line = data_file.first_line() if data_file else ""
        names = dialect.split(line if dialect.literal else line.lower()) if line else ()
        return cls(file, line, names, file.is_folder())

    def missing(self, feed: Feed) -> list[str]:
        return [name for name in feed.required if name not in self.names]

    def fault(self, feed: Feed) -> str | None:
        """Return an error message if the header lacks columns required by `feed`, otherwise None."""
        if missing := self.missing(feed):
            return f"{self.file} {'lacks' if self.names else 'has no header with'} the columns {', '.join(missing)}"
        return None


def read_csv(
    spark: SparkSession,
    headers: Iterable[Header],
    feed: Feed,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read a feed's columns by name, plus each row's `file_path`. Raise if a file lacks a required column.

    Files may have reordered or extra columns; for duplicate names, the first is used. Empty, missing and
    unparseable fields become null. See `Feed` for how unparseable keys are handled.
    """
    files_by_layout = defaultdict(list)
    for header in headers:
        if error := header.fault(feed):
            raise MissingColumnsError(error)
        files_by_layout[header.names, header.has_parts].append(header.file)
    if not files_by_layout:
        empty_df = create_small_df(
            spark, [], to_ddl({feed.key: "string", "file_path": "string"})
        )
        return empty_df.select(
            *_feed_columns([(feed.key, F.col(feed.key))], feed, dialect), "file_path"
        )
    scans = (
        _scan(spark, files, *layout, feed, dialect)
        for layout, files in files_by_layout.items()
    )
    return reduce(DataFrame.unionByName, scans)


def read_inferred_csv(
    spark: SparkSession, files: Sequence[Location], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read files that share a header using schema inference, which costs an extra pass over the data."""
    return spark.read.options(**dialect.options).csv(
        to_escaped_globs(files), inferSchema=True, enforceSchema=False
    )


def to_escaped_globs(files: Iterable[Location]) -> list[str]:
    return [escape_glob(file.path) for file in files]


def _scan(
    spark: SparkSession,
    files: list[Location],
    names: Sequence[str],
    has_parts: bool,
    feed: Feed,
    dialect: Dialect,
) -> DataFrame:
    """Read all fields as strings before parsing, so an invalid value does not invalidate the whole row."""
    # Only one part file's header has been checked, so pass the real names for Spark to validate the other parts.
    schema_names = (
        names if has_parts else [f"_c{position}" for position in range(len(names))]
    )
    schema = StructType([StructField(name, StringType()) for name in schema_names])
    raw_df = spark.read.options(**dialect.options).csv(
        to_escaped_globs(files), schema, enforceSchema=not has_parts
    )
    fields = [F.col(f"`{name.replace('`', '``')}`") for name in schema_names]
    if dialect.multiline:
        row_text = F.concat_ws('"', *fields)
        has_line_break = row_text.contains("\n") | row_text.contains("\r")
        has_embedded_record = has_line_break & row_text.rlike(
            f'[\r\n](?:[^,"\r\n]*+,){{{len(names) - 1}}}'
        )
        message = F.concat(
            "_metadata.file_path",
            F.lit(" has a whole record inside a field; is a quote left open?"),
        )
        raw_df = raw_df.filter(
            F.when(has_embedded_record, F.raise_error(message)).isNull()
        )
    return raw_df.select(
        *_feed_columns(list(zip(names, fields)), feed, dialect), "_metadata.file_path"
    )


def _feed_columns(
    fields: list[tuple[str, Column]], feed: Feed, dialect: Dialect
) -> list[Column]:
    raw = defaultdict(lambda: F.lit(None).cast("string"), reversed(fields))
    parsed = {
        name: parse_as(raw[name], sql_type, dialect.literal)
        for name, sql_type in feed.columns.items()
    }
    parsed[UNREADABLE_ID] = F.when(
        parsed[feed.key].isNull() & raw[feed.key].rlike(r"\S"), raw[feed.key]
    )
    if feed.keeps_other_fields:
        extras = (
            F.concat(F.lit(f"{name}="), field)
            for name, field in fields
            if name and name not in feed.columns
        )
        parsed["other_fields"] = F.sort_array(
            F.array_compact(F.array(*extras).cast("array<string>"))
        )
    return [column.alias(name) for name, column in parsed.items()]
