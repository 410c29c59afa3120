"""Feature scaling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, stddev_samp, struct

# Relative tolerance below which differences are treated as floating-point noise.
_EPSILON = 1e-14


def is_constant(min_value: float | None, max_value: float | None) -> bool:
    """Check whether a feature is constant from its range, since its computed stddev may not be exactly 0."""
    return min_value is None or math.isclose(min_value, max_value, rel_tol=_EPSILON)


@dataclass(frozen=True)
class ScalingParams:
    """Per-feature scaling parameters, applied as `(value - offset) * factor`."""

    offsets: dict[str, float]
    factors: dict[str, float]

    @classmethod
    def z_scores(cls, df: DataFrame, features: Sequence[str]) -> ScalingParams:
        """Fit scaling to zero mean and unit population standard deviation. Constant features are only centred."""
        moments = _compute_moments(df, features, stddev_pop)
        return cls(
            offsets={name: mean for name, (mean, _) in moments.items()},
            factors={
                name: 1 / stddev if stddev else 1.0
                for name, (_, stddev) in moments.items()
            },
        )

    @classmethod
    def unit_deviation(cls, df: DataFrame, features: Sequence[str]) -> ScalingParams:
        """Fit scaling to unit sample standard deviation, without centring. Constant features scale to 0."""
        moments = _compute_moments(df, features, stddev_samp)
        return cls(
            offsets=dict.fromkeys(features, 0.0),
            factors={
                name: 1 / stddev if stddev else 0.0
                for name, (_, stddev) in moments.items()
            },
        )

    def scaled(self, feature: str, value: Column | None = None) -> Column:
        """Apply the feature's scaling to `value`, which defaults to the column named `feature`."""
        value = col(feature) if value is None else value
        return (value.cast("double") - self.offsets[feature]) * self.factors[feature]


def _compute_moments(
    df: DataFrame, features: Sequence[str], stddev_fn: Callable
) -> dict[str, tuple[float, float]]:
    feature_cols = [col(name).cast("double") for name in features]
    summary = df.agg(
        *(struct(avg(x), stddev_fn(x), F.min(x), F.max(x)) for x in feature_cols)
    ).first()
    return {
        name: (
            (min_value or 0.0, 0.0)
            if is_constant(min_value, max_value)
            else (mean, stddev)
        )
        for name, (mean, stddev, min_value, max_value) in zip(features, summary)
    }
