"""Tests for classifier data preparation, training, evaluation, persistence and inference."""

from __future__ import annotations

import math
import threading
import time
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from chainsift.errors import ModelNotFoundError
from chainsift.ml import features, metrics, selection
from chainsift.ml.classifier import LOGISTIC_REGRESSION, MODEL_TYPES, load_classifier
from chainsift.operators.rows import create_literal_df
from chainsift.plans.models import predict_wallets, train_classifier
from chainsift.queries import models
from chainsift.session import MemoryBudget, run_concurrently
from chainsift.settings import Settings, TrainingSettings
from chainsift.sources.dataset import Dataset
from tests.builders import make_transaction, transactions
from tests.support import collect_by_key, rows, collect_sorted_tuples

# Small models for tests that cover the training workflow rather than model quality.
FAST_TRAINING_SETTINGS = Settings(
    training=TrainingSettings(
        forest_trees=10, boosting_iterations=3, boosting_depth=4, logistic_iterations=20
    )
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def profiles(spark, folder):
    return Dataset(spark, folder).table("wallet_features")


def pairwise_auc(predictions, label="label", score="probability"):
    positives, negatives = (
        np.array([row[score] for row in predictions if row[label] == class_label])
        for class_label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.mark.parametrize("sizes", [(1, 2), (3, 7), (8, 104)])
def test_split_is_stratified_and_independent_of_partitioning(spark, sizes):
    wallets = [
        (f"0x{label}{i:03}", label)
        for label, size in enumerate(sizes)
        for i in range(size)
    ]
    labelled_df = create_literal_df(spark, wallets, "from_address string, label int")
    split_rows = collect_sorted_tuples(features.with_split(labelled_df))
    for label, size in enumerate(sizes):
        counts = Counter(
            (split, fold)
            for _, row_label, split, fold in split_rows
            if row_label == label
        )
        fold_sizes = [counts["train", fold] for fold in range(5)]
        assert counts["test", None] == round(size / 5) == size - sum(fold_sizes)
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert (
        collect_sorted_tuples(features.with_split(labelled_df.repartition(5)))
        == split_rows
    )


def test_f_statistics_of_degenerate_features(spark):
    wallets = [
        (0, 0.1, 1.0, 1.0),
        (0, 0.1, 1.0, None),
        (1, 0.1, 2.0, 2.0),
        (1, 0.1, 2.0, 5.0),
    ]
    labelled_df = create_literal_df(
        spark, wallets, "label int, constant double, perfect double, usual double"
    )
    feature_names = ["constant", "perfect", "usual"]
    assert selection.compute_f_statistics(labelled_df, feature_names) == {
        "constant": None,
        "perfect": math.inf,
        "usual": pytest.approx(3.6),
    }
    assert selection.compute_f_statistics(
        labelled_df.filter("label = 1"), feature_names
    ) == dict.fromkeys(feature_names)


def test_roc_auc_per_group_gives_ties_half_weight(spark, at_any_size):
    rng = np.random.default_rng(5)
    predictions = [
        {"run": run, "label": int(rng.integers(2)), "x": float(rng.integers(20))}
        for run in "ab"
        for _ in range(200)
    ]
    df = create_literal_df(
        spark,
        [*(row.values() for row in predictions), ("c", 1, 0.0)],
        "run string, label int, x double",
    )
    expected = {
        run: pairwise_auc([row for row in predictions if row["run"] == run], score="x")
        for run in "ab"
    }
    assert collect_by_key(
        metrics.roc_auc(df, "x", ["run"]), "run", "auc"
    ) == pytest.approx(expected | {"c": None})


def test_training_records_all_model_metrics_and_saves_best_model(profiles, warehouse):
    model_metrics = rows(train_classifier(profiles, warehouse, FAST_TRAINING_SETTINGS))
    (best,) = [row for row in model_metrics if row["is_best"]]
    assert [row["model"] for row in model_metrics] == list(MODEL_TYPES)
    assert best["cv_mean"] == max(row["cv_mean"] for row in model_metrics)
    assert all(
        row["auc"] >= 0.9 and row["cv_mean"] >= 0.9 and 0 <= row["cv_std"] < 0.1
        for row in model_metrics
    )
    assert (
        best["train_rows"] + best["test_rows"]
        == features.build_training_set(profiles).count()
    )

    assert load_classifier(warehouse.classifiers).kind == best["model"]
    assert collect_by_key(warehouse.model_metrics.read(), "model", "auc") == {
        row["model"]: row["auc"] for row in model_metrics
    }
    accuracy_df = warehouse.classification_reports.read().filter("entry = 'accuracy'")
    assert collect_by_key(accuracy_df, "model", "support") == dict.fromkeys(
        MODEL_TYPES, best["test_rows"]
    )
    assert warehouse.feature_importances.read().count() == (
        0 if best["model"] == LOGISTIC_REGRESSION else 15
    )


def test_training_query_compares_all_models_and_meets_auc_threshold(spark, folder):
    model_metrics = rows(models.train_wallet_classifier(spark, folder))
    assert [row["model"] for row in model_metrics] == list(MODEL_TYPES)
    assert sum(row["is_best"] for row in model_metrics) == 1 and all(
        row["auc"] >= 0.9 for row in model_metrics
    )


def test_memory_budget_is_exceeded_only_by_action_running_alone(spark):
    budget = MemoryBudget(10)
    active_reservations = []
    snapshots = []

    def reserve_memory(size):
        with budget.reserved(size):
            active_reservations.append(size)
            time.sleep(0.05)
            snapshots.append(list(active_reservations))
            active_reservations.remove(size)

    with pytest.raises(ValueError), budget.reserved(10):
        raise ValueError
    run_concurrently(
        spark, [partial(reserve_memory, size) for size in (4, 4, 4, 25, 7, 3, 10)]
    )
    assert len(snapshots) == 7 and all(
        sum(sizes) <= 10 or sizes == [25] for sizes in snapshots
    )


def test_predict_raises_when_model_is_missing(spark, warehouse):
    with pytest.raises(ModelNotFoundError, match="run the training job"):
        predict_wallets(transactions(spark, make_transaction()), warehouse)
