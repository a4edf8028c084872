"""A segment model: a scaler, cluster centres in scaled space and a name for each cluster."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import InvalidModelError, UsageError
from tillhouse.location import Location, escape_glob
from tillhouse.segmentation.features import FEATURES, Scaler
from tillhouse.session import create_small_df
from tillhouse.sources.tables import Table

HIGH_VALUE = "High-Value Customers"
REGULAR = "Regular Customers"
EMERGING = "Emerging Customers"
UNKNOWN = "Unknown"

# Segment names by cluster id, used for models stored without names.
DEFAULT_NAMES = {0: REGULAR, 1: HIGH_VALUE, 2: EMERGING}


@dataclass(frozen=True)
class SegmentModel:
    """A segmentation model, validated on construction. Every vector follows the order of `FEATURES`.

    `lifetime` is the definition of the lifetime feature used in training, if known.
    """

    scaler: Scaler
    centers: Sequence[Sequence[float]]
    names: Mapping[int, str] = field(default_factory=DEFAULT_NAMES.copy)
    lifetime: str | None = None

    def __post_init__(self):
        vectors = [self.scaler.means, self.scaler.scales, *self.centers]
        if len(self.centers) == 0 or any(
            len(vector) != len(FEATURES) for vector in vectors
        ):
            raise InvalidModelError(
                f"a model needs centres, and {len(FEATURES)} numbers in every vector"
            )
        if not all(
            value is not None and math.isfinite(value) for value in chain(*vectors)
        ):
            raise InvalidModelError(
                "a model's means, scales and centres must be finite numbers"
            )
        if min(self.scaler.scales) <= 0:
            raise InvalidModelError("a model's scales must be positive")

    def agreed_lifetime(self, lifetime: str | None) -> str:
        """Resolve the lifetime definition to use, raising if the requested one conflicts with the model's."""
        if lifetime and self.lifetime and lifetime != self.lifetime:
            raise InvalidModelError(
                f"the model was trained on '{self.lifetime}' lifetimes, not on '{lifetime}' ones"
            )
        return lifetime or self.lifetime or "activity"

    @classmethod
    def from_table(
        cls, df: DataFrame, names: Mapping[int, str] = DEFAULT_NAMES
    ) -> "SegmentModel":
        """Build a model from the `to_table` schema. Rows are matched by feature name, and other rows are ignored."""
        rows = df.filter(df.feature.isin(*FEATURES)).take(len(FEATURES) + 1)
        if sorted(row.feature for row in rows) != sorted(FEATURES):
            raise InvalidModelError(
                f"a model needs exactly one row for each of {', '.join(FEATURES)}"
            )
        rows.sort(key=lambda row: FEATURES.index(row.feature))

        def get_vector(column: str) -> tuple[float, ...]:
            return tuple(row[column] for row in rows)

        center_columns = takewhile(
            df.columns.__contains__, (f"center_{cluster_id}" for cluster_id in count())
        )
        scaler = Scaler(get_vector("feature_mean"), get_vector("feature_scale"))
        return cls(scaler, tuple(map(get_vector, center_columns)), dict(names))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its position, scaling parameters and coordinate in each centre."""
        centers_ddl = ", ".join(
            f"center_{cluster_id} double" for cluster_id in range(len(self.centers))
        )
        return create_small_df(
            spark,
            zip(
                FEATURES, count(1), self.scaler.means, self.scaler.scales, *self.centers
            ),
            f"feature string, feature_pos int, feature_mean double, feature_scale double, {centers_ddl}",
        )


def name_clusters_by_spend(mean_spend: Mapping[int, Any]) -> dict[int, str]:
    """Assign segment names by descending mean spend. On a tie, the lower cluster id ranks higher."""
    ranked = sorted(
        mean_spend, key=lambda cluster_id: (-(mean_spend[cluster_id] or 0), cluster_id)
    )
    return dict.fromkeys(ranked, REGULAR) | {
        ranked[-1]: EMERGING,
        ranked[0]: HIGH_VALUE,
    }


def get_model_table(spark: SparkSession, model_dir: str | None) -> Table:
    """Return the versioned table in `model_dir`, raising if no directory is set."""
    if not model_dir:
        raise UsageError("no model folder is set")
    return Table(Location(spark, str(model_dir)))


def save_model(
    spark: SparkSession, model: SegmentModel, model_dir: str, **metadata: Any
) -> None:
    """Save the scaler, feature order, lifetime definition, centres and names as a new version in `model_dir`."""
    names = {str(cluster_id): name for cluster_id, name in model.names.items()}
    model_df = model.to_table(spark).coalesce(1)
    get_model_table(spark, model_dir).replace(
        model_df, names=names, lifetime=model.lifetime, **metadata
    )


def load_model(spark: SparkSession, model_dir: str) -> SegmentModel:
    """Load and validate the latest model version, or a plain Parquet table with the same schema."""
    table = get_model_table(spark, model_dir)
    if version := table.current():
        names = {
            int(cluster_id): name for cluster_id, name in version.notes["names"].items()
        }
        return replace(
            SegmentModel.from_table(table.read(version), names),
            lifetime=version.notes["lifetime"],
        )
    if not table.root.exists():
        raise FileNotFoundError(f"no model in {model_dir}")
    return SegmentModel.from_table(spark.read.parquet(escape_glob(table.root.path)))
