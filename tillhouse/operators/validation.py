"""Order validation rules, and helpers for splitting orders into valid and rejected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import concat_true_condition_names
from tillhouse.operators.dedupe import rank_duplicates
from tillhouse.operators.orders import (
    ORDER_FILE_KEY,
    select_order_fields,
    deduplicate_orders,
    parse_orders,
)
from tillhouse.schemas import UNREADABLE_ID

# Rejection codes mapped to their failure conditions, in reporting order.
# A null quantity or price does not violate any rule.
ORDER_RULES = {
    "NULL_CUSTOMER_ID": "customer_id IS NULL",
    "NULL_PRODUCT_ID": "product_id IS NULL",
    "NULL_ORDER_DATE": "order_date IS NULL",
    "INVALID_QUANTITY": "quantity <= 0",
    "INVALID_PRICE": "price <= 0",
}
# Rows with no id are dropped before these rules apply, so a null id here means it failed to parse.
STANDARD_RULES = {"UNREADABLE_ORDER_ID": "order_id IS NULL", **ORDER_RULES}
STRICT_RULES = {
    "NULL_ORDER_ID": "order_id IS NULL",
    **ORDER_RULES,
    "DUPLICATE_ORDER_ID": "duplicate_rank > 1",
}
KNOWN_ID_RULES = {
    "UNKNOWN_CUSTOMER": "customer_id IS NOT NULL AND NOT customer_known",
    "UNKNOWN_PRODUCT": "product_id IS NOT NULL AND NOT product_known",
}

IS_VALID = "rejection_reason = ''"
IS_REJECTED = "rejection_reason != ''"

PREVIEW_COLUMNS = [
    "order_id",
    "quantity",
    "price",
    "customer_id",
    "product_id",
    "order_date",
    "rejection_reason",
]


def tag_rejections(
    orders: DataFrame, rules: Mapping[str, str] = ORDER_RULES
) -> DataFrame:
    """Add `rejection_reason` with the codes of all failed rules, or an empty string for valid rows."""
    rejection_reason = concat_true_condition_names(
        {code: F.expr(condition) for code, condition in rules.items()}
    )
    return orders.withColumn("rejection_reason", rejection_reason)


def check_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate raw orders. Deduplication runs first, so it may keep an invalid duplicate."""
    return tag_rejections(parse_orders(deduplicate_orders(raw)), STANDARD_RULES)


def check_orders_strictly(raw: DataFrame) -> DataFrame:
    """Parse and validate every row, rejecting missing ids and duplicates instead of dropping them.

    Produces the same valid rows as `check_orders`.
    """
    ranked = rank_duplicates(select_order_fields(raw), ORDER_FILE_KEY)
    return tag_rejections(parse_orders(ranked), STRICT_RULES)


def filter_valid_rows(tagged_orders: DataFrame) -> DataFrame:
    """Return the orders that pass all rules, dropping the validation columns."""
    return tagged_orders.filter(IS_VALID).drop(
        "rejection_reason", "duplicate_rank", UNREADABLE_ID
    )


def filter_rejected_rows(tagged_orders: DataFrame) -> DataFrame:
    """Return the orders that fail at least one rule, with their `rejection_reason`."""
    return append_unreadable_ids_to_reasons(tagged_orders.filter(IS_REJECTED)).drop(
        "duplicate_rank"
    )


def append_unreadable_ids_to_reasons(rejected: DataFrame) -> DataFrame:
    """Append the raw text of an unparseable id to `rejection_reason`, since no other output column can hold it."""
    if UNREADABLE_ID not in rejected.columns:
        return rejected
    reason_with_id = F.concat_ws(": ", "rejection_reason", UNREADABLE_ID)
    return rejected.withColumn("rejection_reason", reason_with_id).drop(UNREADABLE_ID)


def quality_counts(raw: DataFrame, tagged_orders: DataFrame) -> DataFrame:
    """Compute raw row and validation counts per file. `passed` is true if the file has any valid order."""
    raw_counts = raw.groupBy("file_date").agg(
        F.count("*").alias("raw_rows"),
        F.expr("count_if(order_id IS NULL) AS null_id_rows"),
    )
    counts = raw_counts.join(
        validation_counts(tagged_orders), "file_date", "left"
    ).fillna(0)
    return counts.selectExpr("*", "valid_count > 0 AS passed")


def validation_counts(tagged_orders: DataFrame) -> DataFrame:
    """Count total, valid and rejected orders per file. Files with no orders are omitted."""
    return tagged_orders.groupBy("file_date").agg(
        F.count("*").alias("total_count"),
        F.expr(f"count_if({IS_VALID}) AS valid_count"),
        F.expr(f"count_if({IS_REJECTED}) AS rejected_count"),
    )


def rejection_preview(rejected: DataFrame, limit: int = 20) -> DataFrame:
    """Return up to `limit` rejected orders per file, taking those with the lowest ids."""
    row_number = F.row_number().over(
        Window.partitionBy("file_date").orderBy("order_id")
    )
    preview = rejected.withColumn("position", row_number).filter(
        F.col("position") <= limit
    )
    return preview.select("file_date", *PREVIEW_COLUMNS)
