"""Model training and batch inference on wallet profiles."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chainsift import schemas
from chainsift.functions.scores import comparable
from chainsift.ml import features, metrics, training
from chainsift.ml.classifier import WalletClassifier, load_classifier, save_classifier
from chainsift.operators.rows import create_literal_df
from chainsift.operators.scoring import scored_wallets
from chainsift.session import checkpoint
from chainsift.settings import Settings
from chainsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_classifier(
    profiles: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Train classifiers on stored profiles, record their metrics, save the best and return the comparison.

    The best model has the highest mean cross-validation ROC AUC; the test set is not used for model selection.
    Raises `InsufficientWalletsError` if a class is too small.
    """
    label_balance = features.label_balance(
        features.build_training_set(profiles, settings.scoring)
    ).first()
    log.info(
        "%d of %d wallets have a positive label (%s)",
        label_balance.positives,
        label_balance.wallets,
        label_balance.positive_rate,
    )
    if label_balance.is_too_low:
        log.warning(
            "under 1% of the labels are positive; the limits of the label may be too strict"
        )

    dataset = training.prepare(profiles, settings)
    results = training.compare(dataset)
    best_result = max(results, key=lambda result: result.cv_mean)

    record_metrics(results, warehouse)
    test_predictions = (
        training.classify(result.classifier, dataset.unseen_rows()).withColumn(
            "model", lit(result.classifier.kind)
        )
        for result in results
    )
    warehouse.classification_reports.replace(
        metrics.classification_report(
            reduce(DataFrame.union, test_predictions), ["model"]
        )
    )
    record_importances(best_result.classifier, warehouse)
    save_classifier(best_result.classifier, warehouse.classifiers)

    train_count = sum(dataset.class_sizes())
    test_count = sum(dataset.sizes.values()) - train_count
    comparison = [
        (
            result.classifier.kind,
            train_count,
            test_count,
            result.auc,
            result.cv_mean,
            result.cv_std,
            result is best_result,
        )
        for result in results
    ]
    return create_literal_df(warehouse.spark, comparison, schemas.MODEL_COMPARISON)


def record_metrics(
    results: Iterable[training.Assessment], warehouse: Warehouse
) -> None:
    """Append a training run's evaluation results to the metrics table."""
    rows = [
        (
            result.classifier.kind,
            result.auc,
            result.cv_mean,
            result.cv_std,
            result.classifier.trained_at,
        )
        for result in results
    ]
    table = warehouse.model_metrics
    table.append(
        create_literal_df(warehouse.spark, rows, schemas.MODEL_METRICS),
        table.next_batch(),
    )


def record_importances(classifier: WalletClassifier, warehouse: Warehouse) -> None:
    """Overwrite the feature importance table. A linear model leaves it empty, so no stale importances remain."""
    importances = classifier.importances()
    for rank, feature, importance in importances:
        log.info("feature %d: %s (%.4f)", rank, feature, importance)
    warehouse.feature_importances.replace(
        create_literal_df(warehouse.spark, importances, schemas.FEATURE_IMPORTANCES)
    )


def predict_wallets(
    transactions: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Apply the saved classifier to every sender, store the positive predictions and return all predictions.

    `rule_label` is the training label of the newly computed profile, which has no category. Raises
    `ModelNotFoundError` if no classifier has been saved.
    """
    classifier = load_classifier(warehouse.classifiers)
    profiles = scored_wallets(transactions, settings.scoring).select(
        "from_address", *features.STORED_FEATURES
    )
    predictions = checkpoint(
        classifier.predict(
            profiles.withColumn("category", lit(None).cast("string"))
        ).select(
            "from_address",
            "transaction_count",
            "score",
            features.label(settings.scoring, read=comparable).alias("rule_label"),
            "probability",
            (col("probability") >= settings.scoring.threshold)
            .cast("int")
            .alias("prediction"),
        )
    )
    warehouse.predicted_wallets.replace(predictions.filter(col("prediction") == 1))
    return predictions
