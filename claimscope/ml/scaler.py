"""Standardize features to zero mean and unit variance."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from claimscope.functions.columns import quoted
from claimscope.functions.numeric import stable_mean
from claimscope.operators.reshape import unpivot_columns
from claimscope.operators.validation import require_columns
from claimscope.sources.files import read_json, write_json

# Some features are row counts, so their sums need this many bits at 100 billion rows.
SUM_BITS, SUM_OF_SQUARES_BITS = 73, 110


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature using its mean and population standard deviation.

    Spark's `StandardScaler` is unsuitable because it uses the sample standard deviation, and its
    floating-point rounding depends on partitioning.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    row_count: int | None = None

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Return a scaler that leaves feature values unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit on finite features. Constant features get standard deviation 1 and scale to 0."""
        moments = _compute_moments(df, features)
        if not moments:
            return cls.identity(features)
        means = tuple(stats.mean for stats in moments)
        variances = [stats.variance for stats in moments]
        scales = [1.0] * len(features)
        if not all(stats.is_precise for stats in moments):
            # Recompute on mean-centered, range-scaled values to avoid catastrophic cancellation.
            scales = [stats.spread or 1.0 for stats in moments]
            normalized_df = cls(tuple(features), means, tuple(scales)).transform(df)
            variances = [
                stats.variance for stats in _compute_moments(normalized_df, features)
            ]
        stddevs = (
            scale * math.sqrt(variance) or 1.0
            for scale, variance in zip(scales, variances)
        )
        return cls(tuple(features), means, tuple(stddevs), moments[0].row_count)

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler for the given subset of features."""
        indices = [self.features.index(name) for name in features]
        return Scaler(
            tuple(features),
            tuple(self.means[i] for i in indices),
            tuple(self.deviations[i] for i in indices),
            self.row_count,
        )

    def scaled(self, sql_exprs: Sequence[str] | None = None) -> list[Column]:
        """Return scaled columns in feature order, using `sql_exprs` as the inputs if provided."""
        return [
            F.expr(f"(double({expr}) - double('{mean!r}')) / double('{stddev!r}')")
            for expr, mean, stddev in zip(
                sql_exprs or map(quoted, self.features),
                self.means,
                self.deviations,
                strict=True,
            )
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        require_columns(df, self.features)
        return df.withColumns(dict(zip(self.features, self.scaled())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature order, means, standard deviations and row count to a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler from a JSON file written by `save`."""
        params = read_json(spark, path)
        row_count = params.pop("row_count")
        return cls(
            **{name: tuple(values) for name, values in params.items()},
            row_count=row_count,
        )


class _Moments(NamedTuple):
    row_count: int
    spread: float
    mean: float
    mean_square: float

    @property
    def variance(self) -> float:
        return self.mean_square - self.mean * self.mean if self.spread else 0.0

    @property
    def is_precise(self) -> bool:
        """Whether `variance` loses at most four significant digits to cancellation."""
        return not self.spread or self.mean_square * 1e-4 < self.variance


def _compute_moments(df: DataFrame, features: Sequence[str]) -> list[_Moments]:
    """Compute moments in feature order in a single pass. Return an empty list for empty input."""
    value_range = F.max("value") - F.min("value")
    mean = when(value_range > 0, stable_mean("value", SUM_BITS)).otherwise(
        F.min("value")
    )
    moments_df = (
        unpivot_columns(df, features)
        .withColumn("square", F.expr("value * value"))
        .groupBy("column_name")
        .agg(count("*"), value_range, mean, stable_mean("square", SUM_OF_SQUARES_BITS))
    )
    moments_by_feature = {row[0]: _Moments(*row[1:]) for row in moments_df.collect()}
    return [moments_by_feature[name] for name in features if moments_by_feature]
