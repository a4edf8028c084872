"""Parse raw order rows into typed orders and compute their amounts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_day, parse_money, parse_quantity
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.schemas import MONEY, ORDERS, UNREADABLE_ID

# Deduplication is per file. The id comes first because Spark sorts fastest on a high-cardinality prefix.
ORDER_FILE_KEY = ["order_id", "file_date"]

FIELD_PARSERS = {
    "order_date": parse_day,
    "quantity": parse_quantity,
    "price": parse_money,
    "discount": parse_money,
}


def select_order_fields(raw: DataFrame) -> DataFrame:
    """Select `file_date`, the feed's columns and, for rows read from files, the raw text of unparseable ids."""
    return raw.select(
        "file_date", *ORDERS.columns, *{UNREADABLE_ID}.intersection(raw.columns)
    )


def deduplicate_orders(raw: DataFrame) -> DataFrame:
    """Keep the first row by raw text per file and order id (parseable or not). Rows with no id are dropped."""
    id_columns = ["order_id", *{UNREADABLE_ID}.intersection(raw.columns)]
    orders_with_id = select_order_fields(raw).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in id_columns)
    )
    return deduplicate_by_key(orders_with_id, [*ORDER_FILE_KEY, *id_columns[1:]])


def parse_orders(raw: DataFrame) -> DataFrame:
    """Parse dates and numbers and add the amounts. Missing discounts default to 0; unparseable ones become null."""
    parsed_columns = {name: parse(F.col(name)) for name, parse in FIELD_PARSERS.items()}
    return add_amounts(raw.fillna({"discount": "0"}).withColumns(parsed_columns))


def add_amounts(orders: DataFrame) -> DataFrame:
    """Add `gross_amount` and `net_amount`. The discount is an absolute amount per order line, not a rate.

    Each amount is null if an operand is null or the result overflows.
    """
    with_gross = orders.selectExpr(
        "*", f"try_cast(quantity * price AS {MONEY}) AS gross_amount"
    )
    return with_gross.selectExpr(
        "*", f"try_cast(gross_amount - discount AS {MONEY}) AS net_amount"
    )


def add_load_timestamp(orders: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add `etl_loaded_at`. The timestamp is passed in so that all outputs of a run share the same value."""
    return orders.withColumn(
        "etl_loaded_at", F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )
