"""Approximate maximum inner product search (MIPS) using collision counting in query-centred windows.

Vectors are hash-partitioned into shards, and each shard's index holds one sorted array per random projection. A
vector collides with a query in a projection if it falls within a window around the query's projected value, so
nearby vectors collide more often than distant ones. Vectors that reach the collision threshold are scored exactly.
The windows expand, without rehashing, until they cover the distance to the k-th neighbour. See Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).

Every query block is searched against every shard, so total work scales with blocks x shards, while per-task memory
stays constant.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from chainsift.errors import InvalidSettingsError
from chainsift.session import ship_library

# With 255 projections of 256 pages each, collision counts and page numbers both fit in a byte.
_PROJECTIONS = 255
_PAGES = 256
# Window half-width as a multiple of the search radius. Values near 1 discriminate best between distances.
_INITIAL_RADIUS_FACTOR = 1.2
_RADIUS_GROWTH_FACTOR = 2.0
_SMALLEST_RADIUS, _DIAMETER = 1e-3, 2.0
# Number of vectors sampled from a shard to estimate the initial radius, which only affects performance.
_INITIAL_CANDIDATES = 32
_MAX_TASKS = 100_000

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    miss_chance: float = 0.05,
    seed: int = 0,
    shard_rows: int = 16_384,
    block_queries: int = 1_024,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours by inner product.

    Both inputs have `vec_id` and `embedding`. The output has `query_id`, a 1-based `rank`, `vec_id` and the exact
    `score`. The probability of missing a true neighbour is at most about `miss_chance`. Ties go to the smaller id,
    and a query never matches its own id. Rows are ignored if the id is null, or the vector is null, zero or has a
    null or non-finite component. Only vectors of the same dimension are compared. Duplicate rows count once.
    Each task processes about `shard_rows` vectors and `block_queries` queries.
    """
    if min(k, shard_rows, block_queries) < 1 or not 0 < miss_chance < 1:
        raise InvalidSettingsError(
            "k and the sizes must be positive, and the miss chance must lie between 0 and 1"
        )
    ship_library(vectors.sparkSession)
    index_df = _select_valid_vectors(vectors)
    query_df = _select_valid_vectors(queries)
    n_shards = index_df.count() // shard_rows + 1
    n_blocks = query_df.count() // block_queries + 1
    index_df = index_df.withColumns(
        {"shard": _hash_bucket(n_shards), "block": _explode_buckets(n_blocks)}
    )
    query_df = query_df.withColumns(
        {"shard": _explode_buckets(n_shards), "block": _hash_bucket(n_blocks)}
    )

    def group_by_cell(df: DataFrame):
        # Each (shard, block) cell is small but compute-heavy, so partition explicitly to stop Spark coalescing them.
        n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
        cells = df.withColumn(
            "task",
            pmod(col("shard") * n_blocks + col("block"), lit(n_tasks)).cast("int"),
        )
        return cells.repartitionById(n_tasks, "task").groupBy(
            "task", "shard", "block", "width"
        )

    search = partial(_search_shard, k, miss_chance, seed)
    matches = group_by_cell(query_df).cogroup(group_by_cell(index_df))
    matches = matches.applyInArrow(
        search, "query_id long, vec_id array<long>, score array<double>"
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", inline(arrays_zip("vec_id", "score")))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


class CollisionIndex:
    """LSH index over the sorted random projections of one shard's vectors.

    Vectors are scaled into the unit ball and augmented with one extra dimension so they lie on the unit sphere.
    The nearest neighbour of a unit query is then the vector with the largest inner product.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, miss_chance: float, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        norms = _lengths(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        directions = np.random.default_rng(seed).standard_normal(
            (_PROJECTIONS, augmented.shape[1])
        )
        self._directions = directions[:, :-1]

        projected = directions @ augmented.T
        order = np.argsort(projected, axis=1)
        page_size = -(-len(ids) // _PAGES)
        self._page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        ).astype(np.float32)
        self._page_of = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._page_of, order, np.arange(len(ids))[None] // page_size, axis=1
        )

        collision_prob = 2 * NormalDist().cdf(_INITIAL_RADIUS_FACTOR) - 1
        collisions_at_radius = NormalDist(
            _PROJECTIONS * collision_prob,
            math.sqrt(_PROJECTIONS * collision_prob * (1 - collision_prob)),
        )
        self._threshold = int(collisions_at_radius.inv_cdf(miss_chance))

    def usual_radius(self, k: int) -> float:
        """Estimate a radius that contains `k` neighbours for most queries distributed like the indexed vectors."""
        sample = self._vectors[:: -(-len(self._ids) // _INITIAL_CANDIDATES)]
        scores = np.sort((sample / _lengths(sample)[:, None]) @ self._vectors.T, axis=1)
        return self._distance(np.quantile(scores[:, -min(k + 1, len(self._ids))], 0.1))

    def candidates(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that reach the collision threshold for a unit query at the given radius.

        Windows are rounded outwards to page boundaries.
        """
        if radius >= _DIAMETER:
            return np.ones(len(self._ids), bool)
        centres = (self._directions @ query).astype(np.float32)[:, None]
        first_page = (
            self._page_starts < centres - _INITIAL_RADIUS_FACTOR * radius
        ).sum(axis=1, dtype=np.uint8, keepdims=True)
        last_page = (
            self._page_starts <= centres + _INITIAL_RADIUS_FACTOR * radius
        ).sum(axis=1, dtype=np.uint8, keepdims=True)
        counts = np.zeros(len(self._ids), np.uint8)
        # Process projections in chunks small enough to fit in the CPU cache.
        for chunk in (slice(start, start + 16) for start in range(0, _PROJECTIONS, 16)):
            # Pages before `first_page` underflow to large uint8 values, so one comparison checks both bounds.
            collides = (
                self._page_of[chunk] - first_page[chunk]
                <= last_page[chunk] - first_page[chunk]
            )
            counts += collides.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return counts >= self._threshold

    def search(
        self, query_id: int, query: np.ndarray, k: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors found, in descending score order."""
        query_norm = _lengths(query)
        ids = self._ids[:0]
        scores = np.empty(0)
        unseen = self._ids != query_id
        while unseen.any():
            new_candidates = np.flatnonzero(
                unseen & self.candidates(query / query_norm, radius)
            )
            unseen[new_candidates] = False
            ids = np.append(ids, self._ids[new_candidates])
            # Unlike matmul, einsum gives identical vectors exactly equal scores regardless of row position.
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self._vectors.take(new_candidates, axis=0), query),
            )
            top_k = _top_k_indices(ids, scores, k)
            ids, scores = ids[top_k], scores[top_k]
            required_radius = (
                self._distance(scores[-1] / query_norm) if len(ids) == k else _DIAMETER
            )
            if required_radius <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH_FACTOR, required_radius)
        return ids, scores

    def _distance(self, unit_score: float) -> float:
        return max(
            math.sqrt(max(2 - 2 * unit_score / self._scale, 0)), _SMALLEST_RADIUS
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(vector, lambda component: component != 0)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        size("embedding").alias("width"),
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors), axis=-1)


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in descending order, breaking ties by id.

    Only scores at or above the k-th highest are sorted.
    """
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(ids) > k
        else np.arange(len(ids))
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return (
        ids,
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)[first_indices],
    )


def _search_shard(
    k: int, miss_chance: float, seed: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    if not (len(queries) and len(shard)):
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(*_to_matrix(shard), miss_chance, seed)
    radius, (query_ids, vectors) = index.usual_radius(k), _to_matrix(queries)
    ids, scores = zip(
        *(
            index.search(query_id, query, k, radius)
            for query_id, query in zip(query_ids, vectors)
        )
    )
    return pa.table([query_ids, list(ids), list(scores)], schema=_RESULT_SCHEMA)
