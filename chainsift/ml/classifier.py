"""A fitted wallet classifier bundled with its preprocessing parameters, and functions to save and load it."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, struct

from chainsift.errors import ModelNotFoundError
from chainsift.ml.features import model_input, with_derived_features
from chainsift.ml.scaling import ScalingParams
from chainsift.settings import Settings, TrainingSettings
from chainsift.sources.folders import Folder

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
LOGISTIC_REGRESSION = "logistic_regression"

# Supported model types, in tie-breaking order.
MODEL_TYPES = {
    RANDOM_FOREST: RandomForestClassificationModel,
    GRADIENT_BOOSTING: GBTClassificationModel,
    LOGISTIC_REGRESSION: LogisticRegressionModel,
}

_MANIFEST_FILE = "classifier.json"


@dataclass(frozen=True)
class WalletClassifier:
    """A fitted model and its preprocessing. Each wallet's probability depends only on its own profile."""

    kind: str
    model: Model
    features: list[str]
    scaling: ScalingParams | None
    gas_quantile: float | None
    training: TrainingSettings
    trained_at: datetime

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add a `probability` column with the predicted probability that each wallet is skilled."""
        vector = feature_vector(self.features, self.scaling)
        inputs = with_derived_features(
            profiles.withColumn("_profile", struct("*")), self.gas_quantile
        )
        return self.apply(inputs.select("_profile", vector.alias("features"))).select(
            "_profile.*", "probability"
        )

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Score assembled feature vectors, replacing the `features` column with `probability`."""
        probability = vector_to_array("probability")[1].alias("probability")
        return self.model.transform(vectors).select(
            *vectors.drop("features").columns, probability
        )

    def importances(self) -> list[tuple[int, str, float]]:
        """Return impurity-based feature importances as (rank, name, importance). Empty for a linear model."""
        if self.kind == LOGISTIC_REGRESSION:
            return []
        importances = zip(
            self.features, self.model.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
        return [
            (rank, name, importance)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]


def feature_vector(features: list[str], scaling: ScalingParams | None) -> Column:
    """Assemble the model's feature vector, applying `scaling` if provided."""
    columns = {name: model_input(name) for name in features}
    return array_to_vector(
        array(
            *(scaling.scaled(*item) if scaling else item[1] for item in columns.items())
        )
    )


def save_classifier(classifier: WalletClassifier, store: Folder) -> None:
    """Save the classifier as a new version. The manifest is written last and acts as the commit marker."""
    version = (
        store
        / f"version-{max(map(int, store.children('version-')), default=0) + 1:08d}"
    )
    classifier.model.save((version / "model").path)
    manifest = {
        "kind": classifier.kind,
        "features": classifier.features,
        "scaling": classifier.scaling and asdict(classifier.scaling),
        "gas_quantile": classifier.gas_quantile,
        "training": asdict(classifier.training),
        "trained_at": classifier.trained_at.isoformat(),
    }
    version.write_json(_MANIFEST_FILE, manifest)


def load_classifier(store: Folder) -> WalletClassifier:
    """Load the latest committed version of the classifier."""
    versions = (
        store / f"version-{number}" for number in reversed(store.children("version-"))
    )
    version = next(
        (version for version in versions if (version / _MANIFEST_FILE).exists()), None
    )
    if version is None:
        raise ModelNotFoundError(
            f"no classifier has been saved in {store.path}; run the training job first"
        )
    manifest = version.read_json(_MANIFEST_FILE)
    return WalletClassifier(
        kind=manifest["kind"],
        model=MODEL_TYPES[manifest["kind"]].load((version / "model").path),
        features=manifest["features"],
        scaling=manifest["scaling"] and ScalingParams(**manifest["scaling"]),
        gas_quantile=manifest["gas_quantile"],
        training=Settings().updated({"training": manifest["training"]}).training,
        trained_at=datetime.fromisoformat(manifest["trained_at"]),
    )
