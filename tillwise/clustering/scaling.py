"""Feature scaling for customer clustering: a power transform followed by standardisation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise.clustering.power_transform import fit_exponents
from tillwise.functions.numeric import yeo_johnson
from tillwise.operators.exploration import aggregate_per_feature, skewness
from tillwise.runtime.staging import stage
from tillwise.schemas import require_columns

# The features that customers are clustered on.
CLUSTERING_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_total",
    "avg_order_value",
    "distinct_categories_purchased",
    "return_rate",
    "tenure_months",
    "orders_per_tenure_month",
    "spend_per_tenure_month",
    "engagement_score",
)

# Fixed Yeo-Johnson exponents that the scoring model applies to the right-skewed features.
SCORING_EXPONENTS = {
    "recency_days": 0.1,
    "frequency": 0.0,
    "monetary_total": 0.2,
    "avg_order_value": 0.6,
    "orders_per_tenure_month": -1.0,
    "spend_per_tenure_month": 0.15,
}

SKEWED_FEATURES = tuple(SCORING_EXPONENTS)


@dataclass(frozen=True)
class Scaler:
    """Power transform exponents, plus each feature's mean and population standard deviation."""

    exponents: Mapping[str, float]
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.means)

    def transform(
        self, df: DataFrame, keep: Sequence[str | Column] = ("customer_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and the scaled features. Constant features become 0."""
        require_columns(df, self.features, "the table to be scaled")
        return df.select(
            *keep, *(self._scaled(name).alias(name) for name in self.features)
        )

    def _scaled(self, name: str) -> Column:
        if not self.deviations[name]:
            return lit(0.0)
        return (
            _apply_power_transform(name, self.exponents) - self.means[name]
        ) / self.deviations[name]


def fit_scaler(
    df: DataFrame,
    features: Sequence[str] = CLUSTERING_FEATURES,
    exponents: Mapping[str, float] | None = None,
) -> Scaler:
    """Fit a scaler. If ``exponents`` is omitted, also fit exponents for the skewed features."""
    if exponents is None:
        fits = fit_exponents(df, [name for name in features if name in SKEWED_FEATURES])
        exponents = {name: fit.exponent for name, fit in fits.items()}
    feature_stats = aggregate_per_feature(
        df.select(
            *(_apply_power_transform(name, exponents).alias(name) for name in features)
        ),
        features,
        gaps="count(*) - count({x})",
        mean="zeroifnull(avg({x}))",
        deviation="if(min({x}) < max({x}), stddev_pop({x}), 0)",
    ).collect()
    if features_with_nulls := [row.feature for row in feature_stats if row.gaps]:
        raise ValueError(
            f"cannot cluster on features with nulls: {', '.join(features_with_nulls)}"
        )
    return Scaler(
        {name: float(exponents[name]) for name in features if name in exponents},
        {row.feature: row.mean for row in feature_stats},
        {row.feature: row.deviation for row in feature_stats},
    )


@dataclass(frozen=True)
class Matrix:
    """Feature matrix of ``customer_id`` and numeric features, materialised for repeated scans."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(cls, customers_df: DataFrame, scaler: Scaler) -> "Matrix":
        return cls(stage(scaler.transform(customers_df), "matrix"), scaler.features)


def skew_reduction(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each feature's skewness before and after the power transform."""
    transformed_df = df.withColumns(
        {
            name: yeo_johnson(name, exponent)
            for name, exponent in scaler.exponents.items()
        }
    )
    before_df = skewness(df, scaler.features).withColumnRenamed(
        "skewness", "skew_before"
    )
    after_df = skewness(transformed_df, scaler.features).withColumnRenamed(
        "skewness", "skew_after"
    )
    is_transformed = col("feature").isin(list(scaler.exponents))
    return before_df.join(after_df, "feature").select(
        "feature",
        is_transformed.alias("is_transformed"),
        "skew_before",
        coalesce(when(is_transformed, col("skew_after")), "skew_before").alias(
            "skew_after"
        ),
    )


def _apply_power_transform(name: str, exponents: Mapping[str, float]) -> Column:
    return yeo_johnson(name, exponents[name]) if name in exponents else col(name)
