"""The daily, product and customer marts built from the fact table, and the denormalized order table.

Facts are aggregated before they are joined to a dimension. A high-volume product or customer then enters the
join as one row, and the dimension's string columns are never shuffled with the facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_mean, null_to_zero, round_to_cents
from tillhouse.operators.aggregates import aggregate_order_totals, with_order_counts
from tillhouse.operators.joins import HotIds
from tillhouse.schemas import CUSTOMERS, MONEY_TOTAL

# Profit for a group of facts with the same product, computed from `profit_terms` and the product's cost.
GROUP_PROFIT = "costed_net - costed_units * cost"
ROW_PROFIT = "net_amount - quantity * cost"

# Maps each sum column in `product_totals` to the SQL expression it aggregates.
PRODUCT_SUMS = {
    "units_sold": "quantity",
    "gross_sales": "gross_amount",
    "discounts": "discount",
    "net_sales": "net_amount",
    "costed_net": "IF(quantity IS NULL, NULL, net_amount)",
    "costed_units": "IF(net_amount IS NULL, NULL, quantity)",
}

STAR_COLUMNS = (
    "order_id customer_id product_id order_date quantity price net_amount "
    "city age product_name category subcategory list_price cost"
).split()


def profit_terms() -> list[Column]:
    """Return the sums needed to compute profit. Facts with a null net amount or quantity are excluded."""
    return [
        F.expr(f"sum({PRODUCT_SUMS[name]}) AS {name}")
        for name in ("costed_net", "costed_units")
    ]


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate sales by order date. Each sum skips nulls independently, so gross minus discount may not equal net."""
    money_sums = {
        "gross_sales": "gross_amount",
        "total_discount": "discount",
        "net_sales": "net_amount",
    }
    totals = aggregate_order_totals(
        facts, ["order_date"], {"total_units": "quantity", **money_sums}
    )
    return totals.withColumns({name: round_to_cents(name) for name in money_sums})


def product_totals(facts: DataFrame) -> DataFrame:
    """Compute exact totals per product id, including unknown ids, with non-null counts as `<total>_count`."""
    sums = facts.groupBy("product_id").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in PRODUCT_SUMS.items()),
        *(
            F.expr(f"count({expr}) AS {name}_count")
            for name, expr in PRODUCT_SUMS.items()
        ),
    )
    return with_order_counts(sums, facts, ["product_id"])


def build_product_mart(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the product mart from the product dimension and `product_totals`."""
    return products.join(totals, "product_id").select(
        *[
            "product_id",
            "product_name",
            "category",
            "subcategory",
            "total_orders",
            "units_sold",
        ],
        *(
            round_to_cents(name).alias(name)
            for name in ("gross_sales", "discounts", "net_sales")
        ),
        round_to_cents(F.expr(GROUP_PROFIT)).alias("profit"),
    )


def product_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales and profit for each known product with orders. The current cost is applied to all history."""
    return build_product_mart(products, product_totals(facts))


def customer_totals(facts: DataFrame, *periods: str) -> DataFrame:
    """Compute exact, additive totals grouped by customer id (including unknown ids) and the `periods` columns."""
    return facts.groupBy("customer_id", *periods).agg(
        # The fact key is (order, customer), so a customer's row count is their distinct order count.
        F.count("*").alias("total_orders"),
        null_to_zero(F.sum("quantity")).alias("total_units"),
        F.sum("net_amount").alias("net_total"),
        F.count("net_amount").alias("net_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_measures() -> list[Column | str]:
    """Return the output columns derived from `customer_totals`. The average excludes orders with a null amount."""
    return [
        null_to_zero("total_orders").alias("total_orders"),
        null_to_zero("total_units").alias("total_units"),
        null_to_zero(round_to_cents("net_total")).alias("total_spend"),
        null_to_zero(
            round_to_cents(exact_mean(F.col("net_total"), F.col("net_count")))
        ).alias("average_order_value"),
        "first_order_date",
        "last_order_date",
    ]


def build_customer_mart(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the customer mart from the customer dimension and `customer_totals`."""
    return customers.join(totals, "customer_id", "left").select(
        *CUSTOMERS.columns, *customer_measures()
    )


def customer_360(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime totals for every known customer. Customers with no orders get zeros and null dates."""
    return build_customer_mart(customers, customer_totals(facts))


def order_star(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every fact with customer and product attributes, which are null for unknown ids."""
    hot_ids = HotIds.find(facts, "customer_id", "product_id")
    enriched = hot_ids.join(
        facts, customers.select("customer_id", "city", "age"), "customer_id", "left"
    )
    enriched = hot_ids.join(
        enriched,
        products.withColumnRenamed("price", "list_price"),
        "product_id",
        "left",
    )
    return enriched.selectExpr(
        *STAR_COLUMNS, f"try_cast({ROW_PROFIT} AS {MONEY_TOTAL}) AS profit"
    )
