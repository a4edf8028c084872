"""Customer feature engineering and scaling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.errors import TrainingDataError, UsageError
from tillhouse.functions.conditions import date_literal

# The model's inputs, in feature vector order.
FEATURES = (
    "age",
    "total_orders",
    "total_units",
    "total_spend",
    "average_order_value",
    "customer_lifetime_days",
    "recency_days",
)
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)


def customer_features(
    customers: DataFrame, as_of: date, lifetime: str = "activity"
) -> DataFrame:
    """Build the feature table from `customer_360`. See `with_lifetime_and_recency` for `lifetime`."""
    return with_lifetime_and_recency(customers, date_literal(as_of), lifetime).select(
        "customer_id", *FEATURES
    )


def with_lifetime_and_recency(
    customers: DataFrame, as_of: str, lifetime: str = "activity"
) -> DataFrame:
    """Add `customer_lifetime_days` and `recency_days`, relative to the SQL date expression `as_of`.

    Lifetime runs from the first to the last order ('activity') or from signup to `as_of` ('tenure').
    Recency is negative if the last order is after `as_of`, and null for a customer without orders.
    """
    datediff_args = {
        "activity": "last_order_date, first_order_date",
        "tenure": f"{as_of}, signup_date",
    }
    if lifetime not in datediff_args:
        raise UsageError(f"lifetime must be one of {', '.join(datediff_args)}")
    return customers.selectExpr(
        "*",
        f"datediff({datediff_args[lifetime]}) AS customer_lifetime_days",
        f"datediff({as_of}, last_order_date) AS recency_days",
    )


def filled(name: str) -> str:
    """Return SQL that casts a feature to double and imputes 0 for null or NaN, for use as model input.

    A customer without orders therefore gets the same recency as one who bought on the as-of date.
    """
    return f"coalesce(nanvl(CAST({name} AS double), 0D), 0D)"


def scoring_input(features: DataFrame) -> DataFrame:
    """Assemble each customer's imputed, unscaled features into an array column."""
    return features.selectExpr(
        "customer_id", f"array({', '.join(map(filled, FEATURES))}) AS features"
    )


def feature_statistics(features: DataFrame) -> DataFrame:
    """Compute each feature's null count, and its mean and population standard deviation after imputation."""

    def build_summary_expr(name: str) -> str:
        value = filled(name)
        # Floating-point error must not give a constant feature a tiny standard deviation, which scaling would amplify.
        is_constant = f"min({value}) = max({value})"
        return f"""struct(
            '{name}' AS feature,
            count_if({name} IS NULL) AS null_count,
            IF({is_constant}, min({value}), avg({value})) AS mean,
            IF({is_constant}, 0D, stddev_pop({value})) AS deviation)"""

    summaries = features.selectExpr(
        f"array({', '.join(map(build_summary_expr, FEATURES))}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")


@dataclass(frozen=True)
class Scaler:
    """Standardizes each imputed feature as `(value - mean) / scale`."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaler":
        """Fit a scaler giving `features` zero mean and unit population variance. A constant feature gets scale 1."""
        statistics = {
            row.feature: row for row in feature_statistics(features).collect()
        }
        means = tuple(statistics[name].mean or 0.0 for name in FEATURES)
        scales = tuple(statistics[name].deviation or 1.0 for name in FEATURES)
        if not all(map(math.isfinite, means + scales)):
            raise TrainingDataError("the feature table holds infinite values")
        return cls(means, scales)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add a standardized `z_` column for each feature."""
        scaled_exprs = (
            f"({filled(name)} - {double(mean)}) / {double(scale)} AS z_{name}"
            for name, mean, scale in zip(FEATURES, self.means, self.scales, strict=True)
        )
        return features.selectExpr("*", *scaled_exprs)


def double(value: float) -> str:
    """Format a float as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"
