"""Graph analysis of large transfers: fund tracing by reachability and wallet grouping by connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    struct,
    try_add,
    when,
    zeroifnull,
)

from chainsift.functions import signals
from chainsift.functions.amounts import eth_literal
from chainsift.operators.candidates import normalize_watchlist
from chainsift.operators.skew import lookup_join, semi_join_stored
from chainsift.session import WorkTable, checkpoint, checkpoint_to_parquet

# A plain transfer of more ETH than this suggests a common owner or a trading ring.
MIN_EDGE_VALUE_ETH = 100

# Most searches converge within this many iterations, where path compression would cost more than it saves.
_SHALLOW_ITERATIONS = 16
# Edges into settled addresses are pruned once doing so is likely to remove this fraction of all edges.
_PRUNING_RATIO = 0.1


def trace_funds(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find every address reachable from a watchlist wallet through successful large transfers, at any depth."""
    edges = transactions.filter(
        signals.is_successful()
        & signals.is_large()
        & signals.is_non_empty("to_address")
    ).select(
        lower("from_address").alias("address"), lower("to_address").alias("neighbour")
    )
    return find_reachable_addresses(
        edges, normalize_watchlist(watchlist).filter(signals.is_non_empty("address"))
    )


def find_linked_groups(transactions: DataFrame) -> DataFrame:
    """Return addresses connected by large plain transfers, each with its group's ID (smallest address) and size."""
    is_plain_transfer = coalesce("input_data", lit("")).isin(
        "", "0x"
    ) & signals.is_non_empty("to_address")
    edges = transactions.filter(
        signals.is_successful()
        & is_plain_transfer
        & (col("value") > eth_literal(MIN_EDGE_VALUE_ETH))
    )
    members = find_connected_components(
        edges.select(
            col("from_address").alias("address"), col("to_address").alias("neighbour")
        )
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_id"], spread_by="address").select(
        "address", "group_id", "group_size"
    )


def find_reachable_addresses(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each address reachable over directed (address, neighbour) edges, with its minimum `hops` from a source.

    `origin` is the smallest source address at that distance. Each iteration expands the frontier (addresses whose
    path improved in the previous iteration) and stores only newly improved paths. Funds often move through peel
    chains of thousands of single-use addresses, so deep searches also apply path compression, which halves every
    such chain in each iteration.
    """

    def get_shortest_paths(paths: DataFrame) -> DataFrame:
        return paths.groupBy("address").agg(F.min("path").alias("path"))

    edge_table = WorkTable(edges.distinct().withColumn("length", lit(1)))
    initial_path = struct(lit(0).alias("hops"), col("address").alias("origin"))
    visited = frontier = checkpoint(
        sources.select("address", initial_path.alias("path"))
    )
    n_edges, n_improved = edge_table.rows.count(), 0
    for iteration in count():
        frontier_size = frontier.count()
        if frontier_size == 0:
            return get_shortest_paths(visited).select(
                "address", "path.hops", "path.origin"
            )
        n_improved += frontier_size
        if n_improved > n_edges * _PRUNING_RATIO:
            # All paths up to this length have been explored, so edges into their endpoints cannot improve any path.
            settled = visited.filter(col("path.hops") <= iteration).select(
                col("address").alias("neighbour")
            )
            edge_table.replace(
                lookup_join(
                    edge_table.rows,
                    settled,
                    ["neighbour"],
                    spread_by="address",
                    how="left_anti",
                )
            )
            n_edges, n_improved = edge_table.rows.count(), 0
        if iteration >= _SHALLOW_ITERATIONS:
            edge_table.replace(_compress_paths(edge_table.rows, visited))

        extended_path = struct(
            (col("path.hops") + col("length")).alias("hops"), "path.origin"
        )
        out_edges = lookup_join(
            edge_table.rows,
            frontier,
            ["address"],
            spread_by="neighbour",
            how="inner",
            lookup_rows=frontier_size,
        )
        candidates = checkpoint(
            get_shortest_paths(
                out_edges.select(
                    col("neighbour").alias("address"), extended_path.alias("path")
                )
            )
        )
        known_paths = get_shortest_paths(
            semi_join_stored(visited, candidates, ["address"])
        ).withColumnRenamed("path", "known")
        improved = candidates.join(known_paths, "address", "left").filter(
            "known IS NULL OR path < known"
        )
        frontier = checkpoint_to_parquet(improved.drop("known"))
        visited = visited.union(frontier)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each address connected to another with the smallest address in its component as `group_id`.

    Edges are redirected towards smaller addresses until every component is a star. The number of iterations
    grows with the logarithm of the component size, not with its diameter. See Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    address = col("address")
    neighbour = col("neighbour")
    min_neighbour = col("smallest")

    def with_min_neighbour(
        df: DataFrame, join_key: str, spread_by: str, how: str
    ) -> DataFrame:
        min_neighbours = df.groupBy(address.alias(join_key)).agg(
            F.min(neighbour).alias("smallest")
        )
        return lookup_join(df, min_neighbours, [join_key], spread_by=spread_by, how=how)

    # Edges always point from the larger address to the smaller.
    edge_table = WorkTable(
        edges.filter(address != neighbour)
        .select(
            greatest(address, neighbour).alias("address"),
            least(address, neighbour).alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edge_table.rows):
        # Large-star step: redirect each edge to the smallest address that its target points to.
        large_star = with_min_neighbour(edge_table.rows, "neighbour", "address", "left")
        large_star = checkpoint(
            large_star.select(
                address, coalesce(min_neighbour, neighbour).alias("neighbour")
            ).distinct()
        )
        # Small-star step: connect each address and its out-neighbours to the smallest of those neighbours.
        small_star = with_min_neighbour(large_star, "address", "neighbour", "inner")
        new_source = when(neighbour == min_neighbour, address).otherwise(neighbour)
        edge_table.replace(
            small_star.select(
                new_source.alias("address"), min_neighbour.alias("neighbour")
            ).distinct()
        )
    roots = edge_table.rows.select(neighbour, neighbour).distinct()
    return edge_table.rows.union(roots).toDF("address", "group_id")


def _compress_paths(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Rewrite edges leaving an unvisited address with in-degree 1 to start at its predecessor, summing the lengths."""
    relays = (
        edges.groupBy(col("neighbour").alias("relay"))
        .agg(
            F.count("*").alias("ways_in"),
            F.min("address").alias("before"),
            F.min("length").alias("lead_in"),
        )
        .filter(col("ways_in") == 1)
        .withColumnRenamed("relay", "address")
        .join(visited, "address", "left_anti")
    )
    # In a cycle of relays, lengths double indefinitely. Such a cycle is unreachable, so dropping it on overflow is safe.
    return (
        lookup_join(edges, relays, ["address"], spread_by="neighbour")
        .groupBy(coalesce("before", "address").alias("address"), "neighbour")
        .agg(F.min(try_add("length", zeroifnull("lead_in"))).alias("length"))
        .filter((col("address") != col("neighbour")) & col("length").isNotNull())
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every address with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("address", "neighbour")).alias("end", "address")
    )
    degrees = endpoints.groupBy("address").agg(
        F.count("*").alias("links"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()
