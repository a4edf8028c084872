"""Schemas of the source feeds and warehouse tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"

# Id columns that can be configured as strings. `customer_id` is always numeric.
TEXT_ID_COLUMNS = ("order_id", "product_id", "event_id")
UNREADABLE_ID = "unreadable_id"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def build_cast_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that cast each column to its declared type."""
    return [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in columns.items()
    ]


def with_text_ids(
    columns: Mapping[str, str], text_ids: Collection[str]
) -> dict[str, str]:
    """Return `columns` with `text_ids` typed as strings. String ids are case- and whitespace-sensitive."""
    return {
        name: "string" if name in text_ids else sql_type
        for name, sql_type in columns.items()
    }


@dataclass(frozen=True)
class Feed:
    """A source feed of dated files. Its rows have `columns` plus the file's date as `file_date`.

    Files of a log feed may have any name ending in `.csv`, and only the key column is required.

    A key that fails to parse as its type is never silently nulled: the raw value is kept in the
    `UNREADABLE_ID` column, and the row is quarantined on load. With `keeps_other_fields`, undeclared
    columns are preserved in `other_fields`, a sorted array of `name=value` strings.
    """

    name: str
    key: str
    columns: Mapping[str, str]
    is_log: bool = False
    keeps_other_fields: bool = False

    def with_text_ids(self, text_ids: Collection[str]) -> "Feed":
        return replace(self, columns=with_text_ids(self.columns, text_ids))

    def as_text(self) -> "Feed":
        """Return a copy of this feed that reads every column as a raw string."""
        return self.with_text_ids(self.columns)

    @property
    def required(self) -> list[str]:
        """The required columns. A file missing any of them is rejected."""
        return [self.key] if self.is_log else list(self.columns)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column != self.key]


# Order dates and numeric measures remain strings until the orders have been deduplicated.
ORDERS = Feed(
    "orders",
    "order_id",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": "string",
        "quantity": "string",
        "price": "string",
        "discount": "string",
        "payment_method": "string",
    },
)

CUSTOMERS = Feed(
    "customers",
    "customer_id",
    {
        "customer_id": "bigint",
        "name": "string",
        "age": "int",
        "city": "string",
        "signup_date": "date",
    },
)

PRODUCTS = Feed(
    "products",
    "product_id",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "price": MONEY,
        "cost": MONEY,
    },
)

EVENTS = Feed(
    "events",
    "event_id",
    {
        "event_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp_ntz",
        "referrer": "string",
    },
    is_log=True,
)
EVENT_LINES = replace(EVENTS.as_text(), keeps_other_fields=True)

FEEDS = (ORDERS, CUSTOMERS, PRODUCTS, EVENTS)

TYPED_ORDER_SCHEMA = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_date": "date",
    "quantity": "int",
    "price": MONEY,
    "discount": MONEY,
    "gross_amount": MONEY,
    "net_amount": MONEY,
    "payment_method": "string",
}
STAGED_ORDER_SCHEMA = {**TYPED_ORDER_SCHEMA, "etl_loaded_at": "timestamp_ntz"}
REJECTED_ORDER_SCHEMA = {**STAGED_ORDER_SCHEMA, "rejection_reason": "string"}

# `source_date` is the process date that last wrote the row; it is null for imported historical rows.
FACT_SCHEMA = {**STAGED_ORDER_SCHEMA, "source_date": "date"}
FACT_KEY = ["order_id", "customer_id"]
