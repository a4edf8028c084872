"""Directory layout of the warehouse, from raw input files to published segments."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from tillhouse.errors import UsageError
from tillhouse.location import Location
from tillhouse.schemas import (
    CUSTOMERS,
    FACT_SCHEMA,
    FACT_KEY,
    PRODUCTS,
    REJECTED_ORDER_SCHEMA,
    STAGED_ORDER_SCHEMA,
    TEXT_ID_COLUMNS,
    Feed,
    with_text_ids,
)
from tillhouse.sources.csv_files import CSV_OPTIONS, DEFAULT_DIALECT, Dialect
from tillhouse.sources.dated import DatePartitionedTable
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import Table


class Warehouse:
    """Catalog of all inputs and outputs under one root directory. Creating an instance performs no file I/O.

    IDs are 64-bit integers, except for the columns in `text_ids`. Jobs sharing a root must use the same `text_ids`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dialect: Dialect = DEFAULT_DIALECT,
        text_ids: Collection[str] = (),
    ):
        if not set(text_ids) <= set(TEXT_ID_COLUMNS):
            raise UsageError(f"only {', '.join(TEXT_ID_COLUMNS)} can be text")
        self.spark = spark
        self.root = Location(spark, str(root))
        self.fact_columns = with_text_ids(FACT_SCHEMA, text_ids)
        self.landing = LandingZone(self.root / "raw", dialect, text_ids)
        self.staging = DatePartitionedTable(
            self.root / "staging/fact_orders",
            with_text_ids(STAGED_ORDER_SCHEMA, text_ids),
        )
        rejected_schema = with_text_ids(REJECTED_ORDER_SCHEMA, text_ids)
        lossless_options = {**CSV_OPTIONS, "multiLine": "true"}
        self.quarantine = DatePartitionedTable(
            self.root / "rejected/orders", rejected_schema, "csv", lossless_options
        )
        self.unreadable_lines = self.root / "rejected"
        self.runs = self.root / "runs"
        self.stream_checkpoints = self.root / "streams"

        curated = self.root / "curated"
        self.dim_customer = Table(curated / "dim_customer", ["customer_id"])
        self.dim_product = Table(curated / "dim_product", ["product_id"])
        self.fact_orders = Table(curated / "fact_orders", FACT_KEY)
        self.events = Table(curated / "events", ["event_id"])
        self.event_lines = Table(curated / "event_lines", ["event_id"])

        analytics = self.root / "analytics"
        self.order_quality = Table(analytics / "order_quality", ["file_date"])
        self.daily_sales = Table(analytics / "daily_sales", ["order_date"])
        self.product_totals = Table(analytics / "product_totals", ["product_id"])
        self.product_performance = Table(
            analytics / "product_performance", ["product_id"]
        )
        self.customer_totals = Table(analytics / "customer_totals", ["customer_id"])
        self.customer_360 = Table(analytics / "customer_360", ["customer_id"])
        self.order_star = Table(analytics / "order_star", FACT_KEY)
        self.features = Table(analytics / "customer_ml_features", ["customer_id"])
        self.scoring_input = Table(
            analytics / "customer_segmentation_input", ["customer_id"]
        )
        self.predictions = Table(
            analytics / "customer_segmentation_predictions", ["customer_id"]
        )
        self.segments = Table(analytics / "customer_segments", ["customer_id"])

    def dimension(self, feed: Feed) -> Table:
        """Return the dimension table for a snapshot feed."""
        return {CUSTOMERS.name: self.dim_customer, PRODUCTS.name: self.dim_product}[
            feed.name
        ]

    def event_log(self, feed: Feed) -> Table:
        """Return the target table for an event feed."""
        return self.event_lines if feed.keeps_other_fields else self.events

    def tables(self) -> dict[str, Table]:
        """Return all tables keyed by directory name, including those not yet written."""
        return {
            table.root.name: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }

    def table(self, name: str) -> Table:
        tables = self.tables()
        if name not in tables:
            raise UsageError(
                f"there is no table {name}; choose from {', '.join(tables)}"
            )
        return tables[name]

    def stored_tables(self) -> dict[str, Table]:
        """Return the tables that have a committed version."""
        return {name: table for name, table in self.tables().items() if table.current()}

    def create_views(self) -> None:
        """Register the current version of each stored table as a temporary view with the same name."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)
