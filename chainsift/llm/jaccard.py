"""Exact Jaccard similarity join on word shingles, using T-occurrence search over a sharded inverted index.

A document's shingle set contains its distinct `width`-word n-grams after ASCII lowercasing. A shorter document gets
one shingle for its whole word sequence, and a document with no words has an empty set and matches nothing.
Shingles are compared by 64-bit fingerprint.

1. Group documents with identical sets into an equivalence class, represented by its smallest id.
2. Prune documents with too many unique shingles to reach the threshold. Most shingles occur only once, so this
   removes most documents.
3. Index the remaining documents in size-bounded shards, co-locating similar ones, and search them with DivideSkip.
4. Route each document to every other shard containing a document that shares one of its rarest shingles (prefix
   filtering). Two similar sets always share one, so no match is lost.

Duplicate rows are preserved in the output. Rows with the same id are expected to be identical; if they differ, the
id represents all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    sizes_to_bounds,
    splitmix64,
    find_run_bounds,
    slice_batches,
)
from chainsift.llm.divide_skip import InvertedIndex
from chainsift.llm.frames import (
    checkpoint_and_clean_shuffles,
    select_texts,
    exclude_documents,
)
from chainsift.llm.parcels import PACKED_BLOCK_SCHEMA, Buckets
from chainsift.llm.words import Words
from chainsift.operators.graph import find_connected_components
from chainsift.operators.skew import lookup_join, salted_join, semi_join_stored
from chainsift.session import checkpoint

_LINKS_SCHEMA = (
    "doc_id long, other_id long, group long, other_group long, overlap long, union long"
)


def find_similarity_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = 500_000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Two documents are linked when their Jaccard similarity is at least `threshold`. Pairs that are already connected
    are skipped, so the cost of a large near-duplicate cluster is roughly linear in its total text size.
    `shard_shingles` controls the index shard size and does not affect the result.
    """
    join = _SimilarityJoin(documents, width, threshold, shard_shingles)
    members = join.grouped_in_shards()
    leader_edges = members.filter("is_led").groupBy("group").agg(F.min("doc_id"))
    edges = (
        join.links(members, at_home=False)
        .select("group", "other_group")
        .union(leader_edges)
    )
    components = find_connected_components(edges.toDF("address", "neighbour")).toDF(
        "group", "merged"
    )

    labelled = lookup_join(
        members.select("doc_id", "group"), components, ["group"], spread_by="doc_id"
    )
    classes = join.classes.join(labelled, "doc_id", "left").filter(
        col("group").isNotNull() | (col("count") > 1)
    )
    labels = classes.select(
        "digest", coalesce("merged", "group", "doc_id").alias("label")
    )
    return join.with_class_labels(labels).select(
        "doc_id", "n_shingles", col("label").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and each row's class membership.

    The pairs have `doc_id`, `other_id` and `similarity`. Each class is identified by its smallest id, and
    `other_id` < `doc_id`. The membership DataFrame has `doc_id` and `class_id`.
    """
    join = _SimilarityJoin(documents, width, threshold, shard_shingles)
    pairs = join.links(join.alone_in_shards(), at_home=True)
    membership = join.with_class_labels(
        join.classes.select("digest", col("doc_id").alias("label"))
    )
    return (
        pairs.select(
            "doc_id", "other_id", (col("overlap") / col("union")).alias("similarity")
        ),
        membership.select("doc_id", col("label").alias("class_id")),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each similarity component, preserving all columns."""
    components = find_similarity_components(documents, width, threshold)
    return exclude_documents(
        documents, components.filter(col("doc_id") != col("component_id"))
    )


class _SimilarityJoin:
    """Join stages shared by `find_similarity_components` and `find_similar_pairs`."""

    def __init__(
        self, documents: DataFrame, width: int, threshold: float, shard_shingles: int
    ):
        if width < 1 or not 0.001 <= threshold <= 1:
            raise InvalidSettingsError(
                "shingles need at least one word, and the threshold must lie between 0.001 and 1"
            )
        self._corpus = select_texts(documents)
        self._width = width
        self._shard_shingles = shard_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._profiles = checkpoint(
            self._corpus.mapInArrow(
                partial(_profile_documents, width),
                "doc_id long, n_shingles long, digest binary",
            )
        )
        self.classes = checkpoint(
            self._profiles.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("count"))
        )

    def with_class_labels(self, labels: DataFrame) -> DataFrame:
        """Add a `label` to each row by joining on its shingle set digest, falling back to its own id."""
        labelled = lookup_join(self._profiles, labels, ["digest"], spread_by="doc_id")
        return labelled.withColumn("label", coalesce("label", "doc_id"))

    def alone_in_shards(self) -> DataFrame:
        """Return the indexed documents, each assigned to a singleton group."""
        return self._placed().withColumns(
            {"group": col("doc_id"), "is_led": lit(False)}
        )

    def grouped_in_shards(self) -> DataFrame:
        """Return the indexed documents with `group` set to their shard-local connected component.

        When a family spans several shards, its leader is replicated to each of them. All documents connected to the
        leader then form one group, whose members do not need to search each other's shards.
        """
        sharded = self._placed().withColumn("home", col("shard"))
        family_shards = transform(F.sequence(lit(0), col("parts") - 1), _family_shard)
        shards = when(col("doc_id") == col("leader"), family_shards).otherwise(
            array("home")
        )
        replicated = sharded.withColumn("shard", explode(shards)).drop("parts")
        schema = "doc_id long, size long, shingles array<long>, shard long, group long, is_led boolean"
        threshold = self._threshold
        return checkpoint_and_clean_shuffles(
            replicated.groupBy("shard").applyInArrow(
                lambda shard: _group_shard(threshold, shard), schema
            )
        )

    def links(self, members: DataFrame, at_home: bool) -> DataFrame:
        """Return one link from each member to every lower-ranked group in which it has a match."""
        routes = checkpoint_and_clean_shuffles(self._routes(members, at_home))
        columns = ("shard", "doc_id", "size", "shingles", "group", "is_led")
        probe_side = members.drop("shard").join(routes, "doc_id").select(*columns)
        # Both sides derive from the same DataFrame, so alias the columns to disambiguate them in the cogroup.
        build_side = members.select(*(col(name).alias(name) for name in columns))
        search = partial(_search_shard, self._threshold)
        return (
            probe_side.groupBy("shard")
            .cogroup(build_side.groupBy("shard"))
            .applyInArrow(search, _LINKS_SCHEMA)
        )

    def _routes(self, members: DataFrame, at_home: bool) -> DataFrame:
        """Return the shards each member must search, using prefix and positional filtering.

        The rarest shingle shared by two matching sets is in both prefixes, and enough shingles must follow it to
        reach the required overlap. A member is therefore routed only to shards where a lower-ranked, sufficiently
        small set shares a prefix shingle with it.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        n_shared = F.size("shingles").cast("long")
        prefix = F.slice("shingles", 1, n_shared - self._least_overlap(col("size")) + 1)
        prefix_postings = members.select(
            *("doc_id", "shard", "size", n_shared.alias("listed")),
            struct((~col("is_led")).alias("follows"), "group").alias("rank"),
            posexplode(prefix).alias("at", "shingle"),
        )
        shard_stats = prefix_postings.groupBy(
            "shingle", col("shard").alias("target")
        ).agg(
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
            F.min("size").alias("smallest"),
            count("*").alias("count"),
        )
        shard_stats = checkpoint(shard_stats)
        cross_group_shingles = (
            shard_stats.groupBy("shingle")
            .agg(
                *(F.min(name).alias(name) for name in ("lowest", "smallest")),
                (
                    (F.min("lowest") < F.max("highest"))
                    & (lit(at_home) | (count("*") > 1))
                ).alias("is_contested"),
            )
            .filter("is_contested")
        )
        positional_filter = (col("listed") - col("at")) * (numerator + denominator) >= (
            col("size") + col("smallest")
        ) * numerator
        is_candidate = (col("rank") > col("lowest")) & positional_filter
        # Filter on global statistics first, so members of a large group are not joined to every shard it spans.
        probes = (
            lookup_join(
                prefix_postings, cross_group_shingles, ["shingle"], "doc_id", "inner"
            )
            .filter(is_candidate)
            .select(*prefix_postings.columns)
        )
        max_probe_counts = shard_stats.groupBy("shingle").agg(
            F.sum("count").alias("count")
        )
        return (
            salted_join(
                probes,
                shard_stats,
                ["shingle"],
                spread_by="doc_id",
                key_counts=max_probe_counts,
            )
            .filter(is_candidate & (lit(at_home) | (col("target") != col("shard"))))
            .select("doc_id", col("target").alias("shard"))
            .distinct()
        )

    def _least_overlap(self, size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return ceil(size * numerator / denominator)

    def _hopeful_sets(self) -> DataFrame:
        """Return the sets of candidate classes: those sharing enough shingles with the rest of the corpus to match."""
        total_shingles = self._profiles.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = Buckets(total_shingles, width=2)
        postings = self._corpus.mapInArrow(
            partial(_emit_shingle_postings, self._width, buckets), PACKED_BLOCK_SCHEMA
        )
        partial_counts = buckets.stream(
            postings, partial(_count_private_shingles, buckets), PACKED_BLOCK_SCHEMA
        )
        private_counts = buckets.apply(
            partial_counts, _sum_counts_by_document, "doc_id long, n_private long"
        )
        n_shared = col("n_shingles") - zeroifnull("n_private")
        candidates = self.classes.join(private_counts, "doc_id", "left").filter(
            n_shared >= self._least_overlap(col("n_shingles"))
        )
        candidate_docs = semi_join_stored(
            self._corpus,
            checkpoint_and_clean_shuffles(candidates.select("doc_id")),
            ["doc_id"],
        )
        return checkpoint_and_clean_shuffles(
            candidate_docs.mapInArrow(
                partial(_list_shingles, self._width),
                "doc_id long, shingles array<long>",
            )
        )

    def _records(self) -> DataFrame:
        """Return each candidate's `size`, shared `shingles` (rarest first) and `family`, a MinHash blocking key."""
        size = F.size("shingles").cast("long").alias("size")
        postings = self._hopeful_sets().select("doc_id", size, "shingles")
        postings = postings.select(
            "doc_id", "size", explode("shingles").alias("shingle")
        )
        frequencies = checkpoint_and_clean_shuffles(
            postings.groupBy("shingle").count().filter(col("count") > 1)
        )
        shared_postings = lookup_join(
            postings,
            frequencies,
            ["shingle"],
            "doc_id",
            "inner",
            lookup_rows=frequencies.count(),
            key_counts=frequencies,
        )
        rarest_first = array_distinct(
            sort_array(collect_list(struct("count", "shingle")))["shingle"]
        )
        return checkpoint_and_clean_shuffles(
            shared_postings.repartition("doc_id")
            .groupBy("doc_id", "size")
            .agg(rarest_first.alias("shingles"))
            .filter(F.size("shingles") >= self._least_overlap(col("size")))
            .withColumns(
                {
                    "family": array_min("shingles"),
                    "oddness": col("size") / F.size("shingles"),
                }
            )
        )

    def _placed(self) -> DataFrame:
        """Assign each record a `shard`. Small families share shards; a large one gets `parts` dedicated shards."""
        records = self._records()
        shingle_count = F.sum(F.size("shingles"))
        n_shared_shards = (
            2 * (records.agg(shingle_count).first()[0] or 0) // self._shard_shingles + 1
        )
        families = records.groupBy("family").agg(
            least(ceil(shingle_count / self._shard_shingles), count("*")).alias(
                "parts"
            ),
            F.min(struct("oddness", "doc_id"))["doc_id"].alias("leader"),
        )
        dedicated_shard = _family_shard(pmod(xxhash64("doc_id"), col("parts")))
        shard = when(
            col("parts").isNull(), pmod("family", lit(n_shared_shards))
        ).otherwise(dedicated_shard)
        return lookup_join(
            records, families.filter("parts > 1"), ["family"], "doc_id"
        ).withColumn("shard", shard)


def _family_shard(part: Column) -> Column:
    return xxhash64("family", part.cast("long"))


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle fingerprints in ascending order."""
    words = Words(pc.ascii_lower(texts))
    fingerprints, _, counts = words.windows(width)
    shingle_sets = []
    for text_idx, (start, stop) in enumerate(
        pairwise(sizes_to_bounds(counts).tolist())
    ):
        shingles = np.sort(fingerprints[start:stop])
        if start < stop:
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif words.counts[text_idx]:
            sequence = words.fingerprints[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            shingles = np.array([xxhash.xxh3_64_intdigest(sequence)], np.uint64)
        shingle_sets.append(shingles)
    return shingle_sets


def _profile_documents(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = _compute_shingle_sets(batch["text"], width)
        sizes = [len(shingles) for shingles in shingle_sets]
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _list_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in _compute_shingle_sets(batch["text"], width)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def _emit_shingle_postings(
    width: int, buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit (shingle, doc_id) postings, at most two per shingle per batch slice, which is enough to mark it as shared.

    Only the high bits of each fingerprint are shuffled. Colliding shingles are treated as shared, so no document is
    pruned incorrectly.
    """
    dropped_bits = 36 - buckets.count.bit_length()
    for batch in slice_batches(batches):
        shingle_sets = _compute_shingle_sets(batch["text"], width)
        shingles = np.concatenate(shingle_sets)
        selected = _select_two_per_shingle(shingles)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        shingles = shingles[selected]
        doc_ids = doc_ids[selected]
        yield buckets.deal(buckets.of(shingles), shingles >> dropped_bits, doc_ids)


def _select_two_per_shingle(shingles: np.ndarray) -> np.ndarray:
    """Return the indices of up to two occurrences of each shingle, in ascending shingle order."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[2:] = sorted_shingles[2:] != sorted_shingles[:-2]
    return order[keep_mask]


def _count_private_shingles(
    buckets: Buckets, loads: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count the shingles in a bucket that are unique to each document, and re-bucket the counts by document id."""
    postings = np.empty((2, 0), np.int64)
    for chunk in loads:
        postings = np.concatenate([postings, chunk], axis=1)
        postings = postings.take(_select_two_per_shingle(postings[0]), axis=1)
    shingles, doc_ids = postings
    bounds = find_run_bounds(shingles)
    unique_ids, counts = np.unique(
        doc_ids[bounds[:-1][np.diff(bounds) == 1]], return_counts=True
    )
    yield buckets.deal(buckets.of(splitmix64(unique_ids)), unique_ids, counts)


def _sum_counts_by_document(doc_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return pa.record_batch(
        {
            "doc_id": unique_ids,
            "n_private": np.bincount(inverse, counts).astype(np.int64),
        }
    )


def _unpack_sets(records: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lists = records["shingles"].combine_chunks()
    return (
        lists.flatten().to_numpy(),
        sizes_to_bounds(lists.value_lengths().to_numpy()),
        records["size"].to_numpy(),
    )


def _group_shard(threshold: Fraction, records: pa.Table) -> pa.Table:
    """Find the connected components within a shard, processing each family's most representative documents first."""
    records = records.sort_by(
        [(name, "ascending") for name in ("family", "oddness", "doc_id")]
    )
    shingles, bounds, sizes = _unpack_sets(records)
    index = InvertedIndex(shingles, bounds, sizes, threshold)
    doc_ids = records["doc_id"].to_numpy()
    groups = doc_ids.copy()
    is_processed = np.zeros(len(records), bool)
    for row, (start, stop) in enumerate(pairwise(bounds)):
        if matches := index.search(
            shingles[start:stop], sizes[row], groups, is_processed
        ):
            groups_to_merge = groups[[row, *(match_idx for match_idx, _ in matches)]]
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        is_processed[row] = True

    in_leader_group = np.zeros(len(records), bool)
    for leader in records["leader"].drop_null().unique().to_pylist():
        group_mask = np.isin(groups, groups[doc_ids == leader])
        groups[group_mask], in_leader_group[group_mask] = leader, True
    grouped = records.select(["doc_id", "size", "shingles", "shard"])
    grouped = grouped.append_column("group", pa.array(groups)).append_column(
        "is_led", pa.array(in_leader_group)
    )
    return grouped.filter(pc.equal(records["shard"], records["home"]))


def _search_shard(
    threshold: Fraction, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    links = (
        list(_find_links_in_shard(threshold, visitors, members))
        if len(visitors)
        else []
    )
    columns = np.array(links, np.int64).reshape(-1, 6).T
    return pa.table(
        list(columns),
        names=["doc_id", "other_id", "group", "other_group", "overlap", "union"],
    )


def _find_links_in_shard(
    threshold: Fraction, visitors: pa.Table, members: pa.Table
) -> Iterator[tuple[int, ...]]:
    index = InvertedIndex(*_unpack_sets(members), threshold)
    ids, groups, leader_group_mask, member_sizes = (
        members[name].to_numpy() for name in ("doc_id", "group", "is_led", "size")
    )
    shingles, bounds, sizes = _unpack_sets(visitors)
    probes = zip(
        *(visitors[name].to_pylist() for name in ("doc_id", "group", "is_led"))
    )
    for (doc_id, group, in_leader_group), size, (start, stop) in zip(
        probes, sizes, pairwise(bounds)
    ):
        has_lower_rank = (leader_group_mask > in_leader_group) | (
            (leader_group_mask == in_leader_group) & (groups < group)
        )
        for match_idx, overlap in index.search(
            shingles[start:stop], size, groups, has_lower_rank
        ):
            yield doc_id, ids[match_idx], group, groups[
                match_idx
            ], overlap, size + member_sizes[match_idx] - overlap
