"""Output tables partitioned by `process_date=YYYY-MM-DD`, so a rerun overwrites only its own partitions."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter

from tillhouse.functions.conditions import date_literal
from tillhouse.location import Location, escape_glob
from tillhouse.schemas import to_ddl
from tillhouse.session import create_small_df

ROWS_PER_SLICE = 100_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by `process_date`, which is named `file_date` in input and output DataFrames."""

    root: Location
    columns: Mapping[str, str]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, day: date) -> Location:
        return self.root / f"process_date={day.isoformat()}"

    def replace_dates(self, rows: DataFrame, row_counts: Mapping[date, int]) -> None:
        """Overwrite the partition for each date in `row_counts`. A count of zero writes an empty partition."""
        if nonzero_counts := {day: count for day, count in row_counts.items() if count}:
            df = _repartition_for_write(rows, nonzero_counts).selectExpr(
                *self.columns, "file_date AS process_date"
            )
            writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("process_date").save(self.root.path)
        for day in row_counts.keys() - nonzero_counts.keys():
            self.store_empty(day)

    def store_empty(self, day: date) -> None:
        """Overwrite the partition for `day` with an empty one."""
        self._writer(create_small_df(self.root.spark, [], to_ddl(self.columns))).save(
            self.folder(day).path
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for `days`, which avoids listing the others."""
        locations = [self.root] if days is None else map(self.folder, days)
        if not (
            paths := [
                escape_glob(location.path)
                for location in locations
                if location.exists()
            ]
        ):
            return create_small_df(
                self.root.spark, [], to_ddl({"file_date": "date", **self.columns})
            )
        schema = to_ddl({**self.columns, "process_date": "date"})
        df = self.root.spark.read.load(
            paths, self.file_format, schema, basePath=self.root.path, **self.options
        )
        return df.selectExpr("process_date AS file_date", *self.columns)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .options(**self.options)
            .mode("overwrite")
        )


def _repartition_for_write(
    rows: DataFrame, row_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition by date and salt, so a small date partition becomes one file and a large one spans many tasks.

    The salt is a hash of all columns, so a retried task sends each row to the same partition.
    """
    cases = " ".join(
        f"WHEN {date_literal(day)} THEN {math.ceil(count / ROWS_PER_SLICE)}"
        for day, count in row_counts.items()
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64(*), CASE file_date {cases} END) AS _slice"
    )
    return salted_df.repartition("file_date", "_slice").drop("_slice")
