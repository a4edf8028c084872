"""Shared query inputs, derived from an archive."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.location import Location
from tillhouse.operators import marts
from tillhouse.operators.dimensions import build_dimension
from tillhouse.operators.upsert import apply_staged
from tillhouse.operators.validation import check_orders, filter_valid_rows
from tillhouse.plans.exchange import adopt_facts
from tillhouse.plans.load import replace_dimension
from tillhouse.schemas import CUSTOMERS, EVENTS, FACT_KEY, ORDERS, PRODUCTS, Feed
from tillhouse.scratch import create_scratch_dir
from tillhouse.segmentation.features import customer_features
from tillhouse.segmentation.model import SegmentModel, load_model
from tillhouse.segmentation.scoring import assign_clusters
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.csv_files import Dialect
from tillhouse.sources.warehouse import Warehouse

PROCESS_DATE_CONF_KEY = "spark.tillhouse.processDate"
CAUGHT_UP_DATE_CONF_KEY = "spark.tillhouse.caughtUpDate"

# Archived fields can contain arbitrary text, including newlines.
ARCHIVE_DIALECT = Dialect(multiline=True)


class QueryContext(Archive):
    """An archive with its derived tables and a scratch warehouse for running jobs.

    The archived facts reflect the state before the run for `process_date`. All order files have arrived
    by `caught_up_date`. Both dates are read from the Spark session config.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        dialect: Dialect = ARCHIVE_DIALECT,
        text_ids: Collection[str] = (),
    ):
        super().__init__(spark, data_dir)
        self.dialect, self.text_ids = dialect, text_ids
        self.process_date = date.fromisoformat(
            spark.conf.get(PROCESS_DATE_CONF_KEY, "2026-03-01")
        )
        self.caught_up_date = date.fromisoformat(
            spark.conf.get(CAUGHT_UP_DATE_CONF_KEY, "2026-03-15")
        )

    def customers(self) -> DataFrame:
        """Return the customer dimension as of the process date."""
        return build_dimension(self.snapshot(CUSTOMERS, self.process_date))

    def products(self) -> DataFrame:
        """Return the product dimension as of the process date."""
        return build_dimension(self.snapshot(PRODUCTS, self.process_date))

    def stored_dimensions(self, *feeds: Feed) -> list[DataFrame]:
        """Materialize dimensions as tables so Spark knows their size when choosing a broadcast or shuffle join."""
        warehouse = self.warehouse

        def write_dimension(feed: Feed) -> DataFrame:
            return replace_dimension(
                warehouse, self.snapshot(feed, self.process_date)
            ).read()

        return run_concurrently(
            self.spark, *(partial(write_dimension, feed) for feed in feeds)
        )

    def checked_orders(self) -> DataFrame:
        """Return the orders from all files, parsed and tagged with the validation rules they fail."""
        return check_orders(self.read_all(ORDERS))

    def staged_orders(self) -> DataFrame:
        """Return the valid orders from all files."""
        return filter_valid_rows(self.checked_orders())

    def caught_up_facts(self, *columns: str) -> DataFrame:
        """Return the fact key and the given columns after upserting all order files."""
        projection = [*FACT_KEY, *columns]
        return apply_staged(
            self.facts().select(projection),
            self.staged_orders().select("file_date", *projection),
        )

    def features(self) -> DataFrame:
        """Build the feature table from the archived facts, as of the process date."""
        return customer_features(
            marts.customer_360(self.facts(), self.customers()), self.process_date
        )

    def caught_up_features(self) -> DataFrame:
        """Build the feature table after merging all order files, using customers as of `caught_up_date`."""
        facts_df = self.caught_up_facts("order_date", "quantity", "net_amount")
        customers_df = build_dimension(self.snapshot(CUSTOMERS, self.caught_up_date))
        return customer_features(
            marts.customer_360(facts_df, customers_df), self.caught_up_date
        )

    def assigned_customers(self) -> DataFrame:
        """Return `features` with each customer's cluster assignment from the deployed model."""
        return assign_clusters(self.features(), self.model)

    @cached_property
    def model(self) -> SegmentModel:
        """The deployed model."""
        return load_model(self.spark, self.model_dir)

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty scratch warehouse, private to this context."""
        return Warehouse(
            self.spark, create_scratch_dir(self.spark).path, self.dialect, self.text_ids
        )

    @property
    def new_model_dir(self) -> str:
        """The output directory for new models, so jobs do not overwrite the deployed model."""
        return (self.warehouse.root / "models/segments").path

    def restore_facts(self) -> None:
        """Initialize the warehouse's fact table with a copy of the archived facts."""
        adopt_facts(self.warehouse, self.fact_history.path, keys_are_checked=True)

    def deliver(self, *feeds: Feed) -> None:
        """Write all archived files for `feeds` to the warehouse's landing zone."""
        self._land([(feed, self.lines(feed)) for feed in feeds])

    def deliver_for_load(self, *feeds: Feed) -> None:
        """Land the inputs for the process date's load: that day's orders, snapshots up to that day and all events."""
        file_date = F.col("file_date")
        day = self.process_date
        filters = {ORDERS.name: file_date == day, EVENTS.name: F.lit(True)}
        self._land(
            [
                (
                    feed,
                    self.lines(feed).filter(filters.get(feed.name, file_date <= day)),
                )
                for feed in feeds
            ]
        )

    def draft_sent_files(
        self, feed: Feed | None = None
    ) -> list[tuple[Location, Location]]:
        """Restore the original source files for one or all feeds and return (temp path, landing path) pairs."""
        temp_paths = self.restore_sent_files(self.warehouse.root / "drafts", feed)
        return [
            (path, self.warehouse.landing.root / folder / name)
            for (folder, name), path in temp_paths.items()
        ]

    def replay(
        self,
        feed: Feed,
        start_stream: Callable[[Warehouse], StreamingQuery],
        *setup_steps: Callable[[], object]
    ) -> None:
        """Replay a feed in two batches, oldest first, stopping and restarting the stream between them.

        All `setup_steps` complete before the first file lands.
        """
        landing = self.warehouse.landing
        temp_paths, *_ = run_concurrently(
            self.spark, partial(landing.prepare, feed, self.lines(feed)), *setup_steps
        )
        pending_files = sorted(temp_paths.items())
        for batch in (
            pending_files[: len(pending_files) // 2],
            pending_files[len(pending_files) // 2 :],
        ):
            for file_date, temp_path in batch:
                landing.release(feed, file_date, temp_path)
            start_stream(self.warehouse).awaitTermination()

    def _land(self, batches: Sequence[tuple[Feed, DataFrame]]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.warehouse.landing.deliver, *batch) for batch in batches)
        )
