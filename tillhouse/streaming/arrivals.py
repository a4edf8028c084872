"""Streaming file discovery for a feed's landing directory.

The stream only discovers files. Handlers read them as the batch jobs do, so each file is parsed with its own header
and large files are split across tasks. On restart, Spark replays the interrupted micro-batch, so every handler in
this package is idempotent.
"""

from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.location import Location, escape_glob
from tillhouse.schemas import Feed
from tillhouse.sources.landing import is_delivery_name
from tillhouse.sources.warehouse import Warehouse

# By default, Spark skips files modified over a week before the newest file, such as those restored from a backup.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_feed_stream(
    warehouse: Warehouse,
    feed: Feed,
    job_name: str,
    handler: Callable[[list[Location]], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each batch of new deliveries to `handler`, resuming from the `job_name` checkpoint.

    By default, the query stops after processing the available files. Set `every` to a trigger interval such as
    '1 minute' to keep it running. Incomplete delivery directories are deferred and rechecked on each later
    micro-batch and at startup.
    """
    landing_dir = warehouse.landing.root / feed.name
    checkpoint_dir = warehouse.stream_checkpoints / job_name
    deferred_dir = checkpoint_dir / "put_off"
    resolved_dir = checkpoint_dir / "caught_up"

    def process_deliveries(new_names: Iterable[str]) -> None:
        deferred_names = set(deferred_dir.data_names())
        pending_names = deferred_names.difference(resolved_dir.data_names())
        candidate_names = pending_names.union(
            name for name in new_names if is_delivery_name(feed, name)
        )
        complete_names = {
            name
            for name in candidate_names
            if warehouse.landing.footprint(landing_dir / name)
        }
        for name in candidate_names - complete_names - deferred_names:
            deferred_dir.publish(name, "")
        if complete_names:
            handler([landing_dir / name for name in sorted(complete_names)])
        for name in pending_names & complete_names:
            resolved_dir.publish(name, "")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        names_df = batch_df.selectExpr(
            f"substring_index(substring_index(file_path, '/{feed.name}/', -1), '/', 1)"
        )
        process_deliveries(unquote(name) for (name,) in names_df.collect())

    process_deliveries([])
    return (
        warehouse.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        .load(
            f"{escape_glob(landing_dir.path)}/[!_.]*.csv",
            "binaryFile",
            _BINARY_FILE_SCHEMA,
        )
        .select("_metadata.file_path")
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (checkpoint_dir / "files").path)
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
        .start()
    )
