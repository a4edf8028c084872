"""Registry of named reports over a live warehouse. Each is documented on the query function it calls."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.operators import marts, validation
from tillhouse.operators.dimensions import build_dimension_history
from tillhouse.reports import (
    audit,
    deliveries,
    estimates,
    feeds,
    history,
    sales,
    segments,
)
from tillhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, Feed
from tillhouse.segmentation import diagnostics
from tillhouse.segmentation.model import SegmentModel, load_model
from tillhouse.segmentation.scoring import assign_clusters
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportInputs:
    """Report inputs, loaded lazily on first access."""

    warehouse: Warehouse
    model_dir: str | None

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read()

    def snapshots(self, feed: Feed) -> tuple[DataFrame, list[date]]:
        """Return the dimension history built from all delivered snapshots, and the snapshot dates."""
        dates = self.warehouse.landing.dates(feed)
        return (
            build_dimension_history(self.warehouse.landing.read(feed, dates), feed),
            dates,
        )

    @cached_property
    def facts(self) -> DataFrame:
        return self.warehouse.fact_orders.read()

    @cached_property
    def customers(self) -> DataFrame:
        return self.warehouse.dim_customer.read()

    @cached_property
    def products(self) -> DataFrame:
        return self.warehouse.dim_product.read()

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.warehouse.landing.read_all(ORDERS)

    @cached_property
    def features(self) -> DataFrame:
        return self.warehouse.features.read()

    @cached_property
    def model(self) -> SegmentModel:
        return load_model(self.warehouse.spark, self.model_dir)

    @cached_property
    def assigned(self) -> DataFrame:
        return assign_clusters(self.features, self.model)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Source feeds
    "snapshot_selection": lambda inputs: feeds.snapshot_usage(
        inputs.warehouse.landing, inputs.warehouse.landing.dates(ORDERS)
    ),
    "order_quality_counts": lambda inputs: feeds.order_validation_summary(
        inputs.order_lines
    ),
    "rejection_preview": lambda inputs: validation.rejection_preview(
        inputs.warehouse.quarantine.read()
    ),
    "rejection_reason_counts": lambda inputs: feeds.rule_failures(inputs.order_lines),
    "order_duplicate_conflicts": lambda inputs: feeds.duplicate_conflicts(
        inputs.order_lines
    ),
    "order_field_profile": lambda inputs: feeds.field_profile(inputs.order_lines),
    "late_order_profile": lambda inputs: feeds.order_lateness(
        inputs.warehouse.staging.read()
    ),
    "event_redelivery_counts": lambda inputs: feeds.event_redeliveries(
        inputs.warehouse.landing.read_all(EVENTS)
    ),
    "feed_delivery_audit": lambda inputs: deliveries.delivery_audit(
        inputs.warehouse.landing
    ),
    # Dimension history
    "customer_snapshot_changes": lambda inputs: history.snapshot_changes(
        *inputs.snapshots(CUSTOMERS), CUSTOMERS
    ),
    "product_price_history": lambda inputs: history.price_periods(
        *inputs.snapshots(PRODUCTS)
    ),
    "profit_at_historic_cost": lambda inputs: history.historic_profit(
        inputs.facts, *inputs.snapshots(PRODUCTS), inputs.products
    ),
    # Fact table audits
    "mart_reconciliation": lambda inputs: audit.mart_reconciliation(
        inputs.facts, inputs.customers, inputs.products
    ),
    "suspect_facts": lambda inputs: audit.anomalous_facts(
        inputs.facts, inputs.customers, inputs.products
    ),
    "orders_with_several_customers": lambda inputs: audit.multi_customer_orders(
        inputs.facts
    ),
    # Sales
    "order_star_view": lambda inputs: marts.order_star(
        inputs.facts, inputs.customers, inputs.products
    ),
    "category_sales_rollup": lambda inputs: sales.category_rollup(
        inputs.facts, inputs.products
    ),
    "top_products_by_category": lambda inputs: sales.top_products(
        inputs.table("product_performance")
    ),
    "daily_sales_trend": lambda inputs: sales.sales_trend(inputs.table("daily_sales")),
    "payment_method_mix": lambda inputs: sales.payment_mix(inputs.facts),
    "signup_cohort_activity": lambda inputs: sales.cohort_activity(
        inputs.facts, inputs.customers
    ),
    "active_customers_approx": lambda inputs: estimates.active_customers(inputs.facts),
    "best_sellers_approx": lambda inputs: estimates.best_sellers(inputs.facts),
    # Segments
    "segment_category_sales": lambda inputs: segments.category_sales(
        inputs.facts, inputs.table("customer_segments"), inputs.products
    ),
    "segment_count_sweep": lambda inputs: diagnostics.sweep_cluster_counts(
        inputs.features
    ),
    "segment_start_stability": lambda inputs: diagnostics.initialization_stability(
        inputs.features
    ),
    # Saved model diagnostics
    "cluster_profile": lambda inputs: diagnostics.cluster_profile(inputs.assigned),
    "deployed_model_inertia": lambda inputs: diagnostics.cluster_inertia(
        inputs.assigned, inputs.model
    ),
    "feature_drift": lambda inputs: diagnostics.feature_drift(
        inputs.features, inputs.model
    ),
    "feature_quantiles_approx": lambda inputs: diagnostics.feature_quantiles(
        inputs.assigned
    ),
    "segment_outliers": lambda inputs: diagnostics.outliers(
        inputs.assigned, inputs.model
    ),
    "segment_silhouette": lambda inputs: diagnostics.silhouette(inputs.assigned),
}


def build_report(
    warehouse: Warehouse, name: str, model_dir: str | None = None
) -> DataFrame:
    """Build one of `REPORTS` from the current warehouse state. Reports on a saved model require `model_dir`."""
    return REPORTS[name](ReportInputs(warehouse, model_dir))
