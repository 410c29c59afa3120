"""Tests for clustering wallets by behaviour and assigning cluster categories."""

from __future__ import annotations

import numpy as np
import pytest

from chainsift.ml.clustering import (
    CATEGORIES,
    CLUSTER_FEATURES,
    CATEGORY_FEATURES,
    scale_features,
    with_clusters,
)
from chainsift.queries import wallets
from chainsift.queries.catalog import get_all_statements
from tests.builders import table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows,
    run_duckdb_query,
    collect_sorted_tuples,
)

PROFILE_SCHEMA = "from_address string, " + ", ".join(
    f"{name} double" for name in CLUSTER_FEATURES
)


def make_profiles_df(spark, overrides_by_address: dict[str, dict]):
    defaults = dict.fromkeys(CLUSTER_FEATURES, 0.1)
    return table(
        spark,
        PROFILE_SCHEMA,
        [
            {"from_address": address} | defaults | overrides
            for address, overrides in overrides_by_address.items()
        ],
    )


def test_synthetic_clusters_get_expected_categories(spark):
    overrides_by_category = {
        category: {feature: 9.0} for category, feature in CATEGORY_FEATURES.items()
    } | {"retail": {}}
    profiles_df = make_profiles_df(
        spark,
        {
            f"{category} {n}": overrides
            for category, overrides in overrides_by_category.items()
            for n in range(20)
        },
    )
    assert all(
        address.startswith(category)
        for address, category in collect_sorted_tuples(
            with_clusters(profiles_df), "from_address", "category"
        )
    )
    assert set(
        collect_sorted_tuples(
            with_clusters(profiles_df, naming="index"), "cluster", "category"
        )
    ) == set(enumerate(CATEGORIES))


@pytest.mark.parametrize("distinct", [1, 3, 5, 7])
def test_uses_all_clusters_given_enough_distinct_wallets(spark, distinct):
    # Volumes grow exponentially, so distance-weighted sampling almost never picks the small ones.
    profiles_df = make_profiles_df(
        spark,
        {
            f"0x{n}": {"total_volume": 1_000.0 ** (n % distinct)}
            for n in range(4 * distinct)
        },
    )
    clustered_df = with_clusters(profiles_df)
    assert (
        len(set(collect_sorted_tuples(clustered_df, "cluster")))
        == len(set(collect_sorted_tuples(clustered_df, "category")))
        == min(distinct, 5)
    )
    assert (
        len(set(collect_sorted_tuples(clustered_df, "total_volume", "cluster")))
        == distinct
    )


def test_constant_feature_scales_to_zero(spark):
    scaled_df = scale_features(
        make_profiles_df(
            spark,
            {f"0x{volume}": {"total_volume": volume} for volume in (1.0, 3.0, 5.0)},
        )
    )
    assert collect_sorted_tuples(scaled_df, "total_volume", "mev_score") == [
        (0.5, 0.0),
        (1.5, 0.0),
        (2.5, 0.0),
    ]


def test_sample_wallets_are_assigned_to_nearest_centroid(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    clustered_rows = rows(wallets.cluster_wallets(spark, data_dir))
    scaled_by_address = collect_by_key(
        wallets.scale_cluster_features(spark, data_dir), "from_address"
    )
    points = np.array(
        [
            [scaled_by_address[row["from_address"]][name] for name in CLUSTER_FEATURES]
            for row in clustered_rows
        ]
    )
    cluster_ids = np.array([row["cluster"] for row in clustered_rows])
    assert len(clustered_rows) == len(scaled_by_address) and set(cluster_ids) == set(
        range(5)
    )

    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.9
    remaining_clusters = {row["category"]: row["cluster"] for row in clustered_rows}
    for category, feature in CATEGORY_FEATURES.items():
        feature_means = centroids[:, CLUSTER_FEATURES.index(feature)]
        assert (
            feature_means[remaining_clusters.pop(category)]
            >= feature_means[list(remaining_clusters.values())].max()
        )


def test_batch_scoring_matches_latest_backfill_run(spark, data_root):
    columns = "from_address, transaction_count, total_volume, score, rank"
    latest_run_sql = f"""SELECT {columns}, rank IS NOT NULL AS is_qualified FROM ({get_all_statements()["backfill_daily_scores"]})
        QUALIFY run_date = max(run_date) OVER ()"""
    scored_df = wallets.batch_wallet_scoring(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        rows(scored_df.select(*columns.split(", "), "is_qualified")),
        run_duckdb_query(data_root / "sf0.01", latest_run_sql),
    )
    assert sorted(
        category
        for _, category in set(collect_sorted_tuples(scored_df, "cluster", "category"))
    ) == sorted(CATEGORIES)
