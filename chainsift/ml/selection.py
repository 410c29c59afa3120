"""Univariate feature selection for binary labels, using the ANOVA F statistic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, posexplode, var_pop

from chainsift.ml.features import CANDIDATE_FEATURES, model_input
from chainsift.ml.scaling import is_constant
from chainsift.settings import TrainingSettings

# Relative tolerance for ties: the F statistics of a feature and a multiple of it differ only by rounding error.
_TIE_TOLERANCE = 1e-9


def rank_features(
    labelled: DataFrame, training: TrainingSettings = TrainingSettings()
) -> list[tuple[str, float | None]]:
    """Rank candidates by descending one-way ANOVA F statistic, with undefined values last and ties in candidate order."""
    candidates = [
        name for name in CANDIDATE_FEATURES if name not in training.excluded_features
    ]
    remaining = compute_f_statistics(labelled, candidates)
    ranking = []
    while defined_stats := {
        name: value for name, value in remaining.items() if value is not None
    }:
        max_f = max(defined_stats.values())
        name = next(
            name
            for name, value in defined_stats.items()
            if math.isclose(value, max_f, rel_tol=_TIE_TOLERANCE)
        )
        ranking.append((name, remaining.pop(name)))
    return ranking + list(remaining.items())


def select_features(
    labelled: DataFrame, training: TrainingSettings = TrainingSettings()
) -> list[str]:
    """Return the top `training.feature_count` features, in candidate order."""
    top_features = {
        name for name, _ in rank_features(labelled, training)[: training.feature_count]
    }
    return [name for name in CANDIDATE_FEATURES if name in top_features]


def compute_f_statistics(
    labelled: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Compute each feature's F statistic in a single pass, collecting one summary row per feature and class."""
    summaries = (
        labelled.select(
            "label",
            posexplode(array(*map(model_input, features))).alias("feature", "value"),
        )
        .groupBy("feature", "label")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .collect()
    )
    return {
        name: _compute_f_statistic([row for row in summaries if row.feature == i])
        for i, name in enumerate(features)
    }


def _compute_f_statistic(class_stats: list[Row]) -> float | None:
    total = sum(group.size for group in class_stats)
    if len(class_stats) < 2 or total < 3:
        return None
    class_a, class_b = class_stats
    if all(is_constant(group.lowest, group.highest) for group in class_stats):
        return None if is_constant(class_a.lowest, class_b.lowest) else math.inf
    ss_between = (
        class_a.size * class_b.size / total * (class_a.mean - class_b.mean) ** 2
    )
    ss_within = class_a.size * class_a.variance + class_b.size * class_b.variance
    return ss_between / (ss_within / (total - 2))
