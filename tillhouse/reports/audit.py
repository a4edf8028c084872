"""Audit and reconciliation reports on how loads affect the fact table and the marts.

Window partitions hold at most one row per file for each order because the input is already deduplicated.
`staged_df` and `tagged_df` are scanned more than once, so they should be backed by a table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import (
    changed_columns,
    concat_true_condition_names,
    is_in_dates,
)
from tillhouse.functions.money import to_decimal, null_to_zero
from tillhouse.operators.dimensions import flag_known_ids
from tillhouse.operators.joins import (
    HotIds,
    prefilter_by_ids,
    semi_join_keys,
    anti_join_keys,
)
from tillhouse.operators.marts import daily_sales
from tillhouse.operators.upsert import check_merge_keys, get_latest_versions
from tillhouse.operators.validation import IS_REJECTED, IS_VALID, filter_rejected_rows
from tillhouse.schemas import FACT_KEY, MONEY_TOTAL
from tillhouse.scratch import materialize

COMPARED_COLUMNS = [
    "product_id",
    "order_date",
    "quantity",
    "price",
    "discount",
    "payment_method",
]

ANOMALY_RULES = {
    "NULL_QUANTITY": "quantity IS NULL",
    "NULL_PRICE": "price IS NULL",
    "NULL_DISCOUNT": "discount IS NULL",
    "NEGATIVE_NET": "net_amount < 0",
    "FUTURE_DATE": "order_date > CAST(etl_loaded_at AS date)",
    "UNKNOWN_CUSTOMER": "NOT customer_known",
    "UNKNOWN_PRODUCT": "NOT product_known",
}


def change_log(facts_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Classify each staged order as an insert, an update or unchanged, and list the changed columns."""
    version_expr = f"struct({', '.join(COMPARED_COLUMNS)}, net_amount)"
    previous_version = F.lag(F.expr(version_expr)).over(
        Window.partitionBy(*FACT_KEY).orderBy("file_date")
    )
    existing_df = prefilter_by_ids(facts_df, staged_df, "order_id").selectExpr(
        *FACT_KEY, f"{version_expr} AS stored"
    )
    return (
        staged_df.withColumn("previous", previous_version)
        .join(existing_df, FACT_KEY, "left")
        .withColumn("previous", F.coalesce("previous", "stored"))
        .withColumn("changed", changed_columns(COMPARED_COLUMNS, "previous"))
        .selectExpr(
            "file_date",
            *FACT_KEY,
            "IF(previous IS NULL, 'insert', IF(changed = '', 'unchanged', 'update')) AS change_type",
            "IF(previous IS NULL, '', changed) AS changed_columns",
            "order_date",
            "net_amount",
            "previous.order_date AS previous_order_date",
            "previous.net_amount AS previous_net_amount",
        )
    )


def load_reconciliation(
    facts_df: DataFrame, staged_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Reconcile each file's row count by load outcome. `counts_df` is the result of `validation.quality_counts`."""
    inserts_df = (
        staged_df.groupBy(*FACT_KEY)
        .agg(F.min("file_date").alias("file_date"))
        .join(prefilter_by_ids(facts_df, staged_df, "order_id"), FACT_KEY, "anti")
        .groupBy("file_date")
        .agg(F.count("*").alias("inserted_rows"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_inserts = F.sum("inserted_rows").over(Window.orderBy("file_date"))
    return (
        counts_df.join(inserts_df, "file_date", "left")
        .fillna(0, ["inserted_rows"])
        .withColumn(
            "fact_rows_after",
            facts_df.selectExpr("count(*)").scalar() + cumulative_inserts,
        )
        .selectExpr(
            "file_date",
            "raw_rows",
            "null_id_rows",
            "raw_rows - null_id_rows - total_count AS duplicate_rows",
            "rejected_count AS rejected_rows",
            "valid_count - inserted_rows AS updated_rows",
            "inserted_rows",
            "fact_rows_after",
        )
    )


def quarantine_resolution(facts_df: DataFrame, tagged_df: DataFrame) -> DataFrame:
    """Classify each rejected order as resolved (resent as valid), stale (an older version remains) or missing."""
    valid_file_date = F.expr(f"IF({IS_VALID}, file_date, NULL)")
    order_window = Window.partitionBy("order_id")
    rejected_df = tagged_df.select(
        "file_date",
        "order_id",
        "rejection_reason",
        F.min(valid_file_date)
        .over(order_window.orderBy(F.desc("file_date")))
        .alias("resolved_date"),
        F.count(valid_file_date).over(order_window).alias("times_staged"),
    ).filter(IS_REJECTED)
    existing_df = (
        prefilter_by_ids(facts_df, filter_rejected_rows(tagged_df), "order_id")
        .select("order_id")
        .distinct()
    )
    return flag_known_ids(rejected_df, existing_df, "order_id").selectExpr(
        "file_date",
        "order_id",
        "rejection_reason",
        """CASE WHEN resolved_date IS NOT NULL THEN 'resolved'
                WHEN order_known OR times_staged > 0 THEN 'stale'
                ELSE 'missing' END AS status""",
        "resolved_date",
        "datediff(resolved_date, file_date) AS days_to_resolve",
    )


def sales_restatement(facts_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the dates whose `daily_sales` change if `staged_df` is merged. Only affected dates are aggregated."""
    updates_df = materialize(get_latest_versions(staged_df))
    keys_df = updates_df.select(FACT_KEY)
    old_df = materialize(
        semi_join_keys(
            facts_df.select(*FACT_KEY, "order_date"), keys_df, check_merge_keys(keys_df)
        )
    )
    affected_dates = (
        updates_df.select("order_date")
        .union(old_df.select("order_date"))
        .distinct()
        .collect()
    )
    affected_df = facts_df.filter(
        is_in_dates("order_date", (day for (day,) in affected_dates))
    )
    retained_df = anti_join_keys(affected_df, old_df.select(FACT_KEY), old_df.count())
    before = daily_sales(affected_df)
    after = daily_sales(retained_df.unionByName(updates_df, allowMissingColumns=True))

    def select_measures(mart_df: DataFrame, side: str) -> DataFrame:
        return mart_df.selectExpr(
            "order_date",
            f"total_orders AS orders_{side}",
            f"total_units AS units_{side}",
            f"net_sales AS net_{side}",
        )

    return (
        select_measures(before, "before")
        .join(select_measures(after, "after"), "order_date", "full")
        .filter(
            "NOT (orders_before <=> orders_after AND units_before <=> units_after AND net_before <=> net_after)"
        )
        .selectExpr(
            "order_date",
            "IF(orders_before IS NULL, 'added', IF(orders_after IS NULL, 'removed', 'restated')) AS change_type",
            *[
                "orders_before",
                "orders_after",
                "units_before",
                "units_after",
                "net_before",
                "net_after",
            ],
        )
        .withColumn(
            "net_change",
            (
                null_to_zero(to_decimal("net_after"))
                - null_to_zero(to_decimal("net_before"))
            ).cast("double"),
        )
    )


def multi_customer_orders(facts_df: DataFrame) -> DataFrame:
    """Find orders stored under multiple customers, whose sales are therefore counted more than once.

    `customer_ids` grows with the number of customers on an order. Drop that column to avoid building the arrays.
    """
    # Count by order_id first so collect_list skips the many single-customer orders.
    duplicate_ids_df = materialize(
        facts_df.groupBy("order_id").count().filter("count > 1")
    )
    return (
        prefilter_by_ids(facts_df, duplicate_ids_df, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("net_amount").alias("net_total"),
        )
        .filter("customer_count > 1")
    )


def mart_reconciliation(
    facts_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return monthly net sales in the product and customer marts, and the amounts excluded due to unknown IDs."""

    def sum_net_if(condition: str, alias: str):
        return F.expr(
            f"CAST(coalesce(sum(IF({condition}, net, NULL)), 0) AS {MONEY_TOTAL}) AS {alias}"
        )

    def reconcile_dimension(entity: str, dimension_df: DataFrame) -> DataFrame:
        join_key = f"{entity}_id"
        known_col = f"{entity}_known"
        sales_df = facts_df.groupBy(
            join_key, F.trunc("order_date", "month").alias("order_month")
        ).agg(F.count("*").alias("facts"), F.sum("net_amount").alias("net"))
        return (
            flag_known_ids(sales_df, dimension_df, join_key)
            .groupBy("order_month")
            .agg(
                F.sum("facts").alias("fact_rows"),
                sum_net_if("true", "net_total"),
                sum_net_if(known_col, f"{entity}_mart_net"),
                F.expr(f"sum(IF({known_col}, 0, facts)) AS unknown_{entity}_rows"),
                sum_net_if(f"NOT {known_col}", f"unknown_{entity}_net"),
            )
        )

    customer_totals_df = reconcile_dimension("customer", customers_df).drop(
        "fact_rows", "net_total"
    )
    return reconcile_dimension("product", products_df).join(
        customer_totals_df, "order_month"
    )


def anomalous_facts(
    facts_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return fact rows that passed validation but distort the marts, listing every anomaly in `findings`."""
    hot_ids = HotIds.find(facts_df, "customer_id", "product_id")
    flagged_df = flag_known_ids(
        flag_known_ids(facts_df, customers_df, "customer_id", hot_ids),
        products_df,
        "product_id",
        hot_ids,
    )
    findings = concat_true_condition_names(
        {code: F.expr(condition) for code, condition in ANOMALY_RULES.items()}
    )
    return flagged_df.filter(" OR ".join(ANOMALY_RULES.values())).select(
        *FACT_KEY, "product_id", "order_date", "net_amount", findings.alias("findings")
    )
