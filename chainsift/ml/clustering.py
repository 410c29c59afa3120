"""Cluster wallets by behaviour with k-means and label each cluster with a category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    max_by,
    when,
    zip_with,
)

from chainsift.errors import InvalidSettingsError
from chainsift.functions.literals import literal_map
from chainsift.ml.scaling import ScalingParams
from chainsift.session import checkpoint

CLUSTER_FEATURES = (
    "total_volume",
    "avg_transaction_value",
    "transaction_count",
    "success_rate",
    "avg_gas_price",
    "unique_recipients",
    "unique_contracts",
    "transactions_per_day",
    "recipient_diversity",
    "contract_interaction_rate",
    "mev_score",
)

# With 'index' naming, cluster i is labelled CATEGORIES[i].
CATEGORIES = ("whale", "mev_bot", "active_trader", "institutional", "retail")

# With 'centroid' naming, each category is assigned in order to the unlabelled cluster with the highest mean of its
# feature. The remaining cluster gets the last entry of CATEGORIES.
CATEGORY_FEATURES = {
    "mev_bot": "mev_score",
    "whale": "avg_transaction_value",
    "institutional": "total_volume",
    "active_trader": "transactions_per_day",
}

_MAX_ITERATIONS = 50


def scale_features(profiles: DataFrame) -> DataFrame:
    """Return each wallet's clustering features, scaled to unit standard deviation across all wallets."""
    profiles = checkpoint(profiles.select("from_address", *CLUSTER_FEATURES))
    scaling = ScalingParams.unit_deviation(profiles, CLUSTER_FEATURES)
    return profiles.withColumns(
        {name: scaling.scaled(name) for name in CLUSTER_FEATURES}
    )


def with_clusters(
    profiles: DataFrame, naming: str = "centroid", seed: int = 42
) -> DataFrame:
    """Add `cluster` and `category` columns to wallet profiles.

    K-means cluster ids are arbitrary, so only 'centroid' naming keeps a category's meaning consistent
    across runs. 'index' naming is provided for consumers that depend on the cluster ids.
    """
    if naming not in ("centroid", "index"):
        raise InvalidSettingsError(
            f"cluster naming is 'centroid' or 'index', not {naming!r}"
        )
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumns(
            {"cluster": lit(None).cast("int"), "category": lit(None).cast("string")}
        )

    scaling = ScalingParams.unit_deviation(profiles, CLUSTER_FEATURES)
    points = profiles.withColumn(
        "_point", array(*map(scaling.scaled, CLUSTER_FEATURES))
    )
    points = points.withColumn("features", array_to_vector("_point"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=len(CATEGORIES),
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster",
    )
    clustered, centroids = _fill_empty_clusters(kmeans.fit(points).transform(points))

    labels = (
        _name_clusters_by_centroid(centroids)
        if naming == "centroid"
        else dict(enumerate(CATEGORIES))
    )
    category = literal_map(labels)[col("cluster")]
    return clustered.select(*profiles.columns, "cluster", category.alias("category"))


def _compute_centroids(clustered: DataFrame) -> dict[int, Row]:
    centre = array(
        *(avg(col("_point")[index]) for index in range(len(CLUSTER_FEATURES)))
    )
    means = (
        avg(col(feature).cast("double")).alias(feature)
        for feature in CATEGORY_FEATURES.values()
    )
    return {
        row["cluster"]: row
        for row in clustered.groupBy("cluster")
        .agg(centre.alias("centre"), *means)
        .collect()
    }


def _fill_empty_clusters(clustered: DataFrame) -> tuple[DataFrame, dict[int, Row]]:
    """Fill each cluster k-means left empty with the point farthest from its centroid, without emptying another."""
    while empty_ids := sorted(
        set(range(len(CATEGORIES))) - set(centroids := _compute_centroids(clustered))
    ):
        has_distinct_points = F.min("_point") != F.max("_point")
        splittable_ids = [
            row[0]
            for row in clustered.groupBy("cluster").agg(has_distinct_points).collect()
            if row[1]
        ]
        if not splittable_ids:
            break
        centres = literal_map(
            {
                cluster_id: centroids[cluster_id]["centre"]
                for cluster_id in splittable_ids
            }
        )
        squared_diffs = zip_with(
            "_point", centres[col("cluster")], lambda x, centre: (x - centre) ** 2
        )
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        outlier = clustered.agg(max_by("_point", squared_distance)).first()[0]
        reassigned = when(col("_point") == lit(outlier), empty_ids[0]).otherwise(
            col("cluster")
        )
        clustered = clustered.withColumn("cluster", reassigned)
    return clustered, centroids


def _name_clusters_by_centroid(centroids: dict[int, Row]) -> dict[int, str]:
    unlabelled_ids = sorted(centroids)
    labels = dict.fromkeys(unlabelled_ids, CATEGORIES[-1])
    for category, feature in list(CATEGORY_FEATURES.items())[: len(unlabelled_ids)]:
        best_id = max(
            unlabelled_ids, key=lambda cluster_id: centroids[cluster_id][feature]
        )
        labels[best_id] = category
        unlabelled_ids.remove(best_id)
    return labels
