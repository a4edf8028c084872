"""A Parquet copy of the shop's data: every delivery of each feed, the fact table and the deployed model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.functions.conditions import is_in_dates
from tillhouse.location import Location, escape_glob
from tillhouse.operators.snapshots import Snapshot, require_snapshot
from tillhouse.schemas import STAGED_ORDER_SCHEMA, Feed, to_ddl


class Archive:
    """A folder holding `raw_<feed>.parquet`, `fact_history.parquet`, `segment_model.parquet` and `feed_lines.parquet`.

    It is only ever read. Feeds come out of it with the same columns as out of a `Landing`.
    """

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self.root = Location(spark, str(archive_dir))
        self.fact_history = self.root / "fact_history.parquet"
        self.model_dir = (self.root / "segment_model.parquet").path

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records, including undeclared columns."""
        return self.spark.read.parquet(self._table(feed))

    def read_all(self, feed: Feed) -> DataFrame:
        """Read a feed's declared columns and `file_date`. Empty strings become null, as in the CSV reader."""
        df = self.spark.read.schema(
            to_ddl({**feed.columns, "file_date": "date"})
        ).parquet(self._table(feed))
        columns = [
            f"IF({name} = '', NULL, {name}) AS {name}" if sql_type == "string" else name
            for name, sql_type in feed.columns.items()
        ]
        return df.selectExpr(*columns, "file_date")

    def dates(self, feed: Feed) -> list[date]:
        """Return a feed's delivery dates, oldest first."""
        return sorted(
            row.file_date
            for row in self.read_all(feed).select("file_date").distinct().collect()
        )

    def snapshot(self, feed: Feed, as_of: date) -> Snapshot:
        """Return the latest snapshot dated on or before `as_of`."""
        snapshot_date = require_snapshot(self.dates(feed), as_of, feed.name)
        return Snapshot(
            feed,
            snapshot_date,
            self.read_all(feed).filter(is_in_dates("file_date", [snapshot_date])),
        )

    def facts(self) -> DataFrame:
        """Read the archived fact table, which has one row per order and customer."""
        return self.spark.read.schema(to_ddl(STAGED_ORDER_SCHEMA)).parquet(
            escape_glob(self.fact_history.path)
        )

    def restore_sent_files(
        self, staging_dir: Location, feed: Feed | None = None
    ) -> dict[tuple[str, str], Location]:
        """Restore the source files in `feed_lines`, byte for byte, into a new directory.

        Returns their locations, keyed by feed name and file name.
        """
        lines_df = self.spark.read.parquet(
            escape_glob((self.root / "feed_lines.parquet").path)
        )
        lines_df = lines_df.filter(F.col("feed") == feed.name) if feed else lines_df
        lines_df = lines_df.withColumn(
            "file", F.md5(F.concat_ws("/", "feed", "file_name"))
        )
        sorted_df = lines_df.repartition("file").sortWithinPartitions("file", "line_id")
        sorted_df.select("file", "line").write.partitionBy("file").text(
            staging_dir.path
        )

        restored = {}
        file_sizes_df = lines_df.groupBy("feed", "file_name", "file").agg(
            F.sum(F.octet_length("line") + 1)
        )
        for feed_name, file_name, file_key, size in sorted(file_sizes_df.collect()):
            if any(
                "/" in part or part in ("", ".", "..")
                for part in (feed_name, file_name)
            ):
                raise UsageError(
                    f"{feed_name}/{file_name} is no name of a delivered file"
                )
            partition_dir = staging_dir / f"file={file_key}"
            restored[feed_name, file_name] = partition_dir.first_data_file()
            # A single empty line represents a zero-byte file.
            if size == 1:
                restored[feed_name, file_name] = partition_dir / "empty"
                restored[feed_name, file_name].create(b"")
        return restored

    def _table(self, feed: Feed) -> str:
        return escape_glob((self.root / f"raw_{feed.name}.parquet").path)
