"""Queries for each stage of the wallet classifier pipeline, from stored profiles to predictions.

If a class has too few wallets for training, queries that require a model log a warning and return an empty DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from chainsift import schemas
from chainsift.errors import InsufficientWalletsError
from chainsift.functions.signals import null_as_false
from chainsift.ml import features, metrics, selection
from chainsift.ml.classifier import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    load_classifier,
    save_classifier,
)
from chainsift.ml.scaling import ScalingParams
from chainsift.operators.rows import create_literal_df
from chainsift.plans import models
from chainsift.settings import ScoringSettings, TrainingSettings
from chainsift.sources.dataset import Dataset
from chainsift.sources.inputs import create_empty_df
from chainsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_Query = Callable[[SparkSession, str], DataFrame]

_CLASSIFIED_SCHEMA = (
    "from_address string, label int, split string, probability double, prediction int"
)
_RELOADED_SCHEMA = "from_address string, probability_before double, probability_after double, prediction int"
_PREDICTED_SCHEMA = """from_address string, transaction_count bigint, score double, rule_label int, probability double,
    prediction int"""


def _requires_model(schema: str) -> Callable[[_Query], _Query]:
    def decorator(query: _Query) -> _Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except InsufficientWalletsError as exc:
                log.warning("nothing was trained: %s", exc)
                return create_empty_df(spark, schema)

        return wrapper

    return decorator


def label_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based label for each wallet in the training set."""
    return _load_training_set(spark, data_dir).select("from_address", "label")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate and flag it if it is too low for training."""
    return features.label_balance(_load_training_set(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine derived features for each wallet in the training set."""
    return _load_engineered_features(spark, data_dir).select(
        "from_address", *features.DERIVED_FEATURES
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 23 candidate features by F-value and flag the selected ones."""
    ranking = enumerate(
        selection.rank_features(_load_engineered_features(spark, data_dir)), start=1
    )
    rows = [
        (name, f_value, rank, rank <= TrainingSettings().feature_count)
        for rank, (name, f_value) in ranking
    ]
    return create_literal_df(
        spark, rows, "feature string, f_value double, rank int, is_selected boolean"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled wallets to an 80/20 train/test split, with a cross-validation fold for each training row."""
    return features.with_split(label_wallets(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC using the stored score as the only predictor."""
    return metrics.roc_auc(
        _load_training_set(spark, data_dir).withColumn("score", zeroifnull("score")),
        "score",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1, treating a stored score above 0.5 as a positive prediction."""
    prediction = null_as_false(col("score") > 0.5).cast("int")
    return metrics.classification_report(
        _load_training_set(spark, data_dir).withColumn("prediction", prediction)
    )


@_requires_model(schemas.MODEL_COMPARISON)
def train_wallet_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers and return the model comparison."""
    return models.train_classifier(_profiles(spark, data_dir), Warehouse.scratch(spark))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("wallet_features")


def _load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_set(_profiles(spark, data_dir))


def _load_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    training_set = _load_training_set(spark, data_dir)
    return features.with_derived_features(
        training_set, features.gas_quantile(training_set)
    )
