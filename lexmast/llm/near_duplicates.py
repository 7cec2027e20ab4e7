"""Cluster near-duplicate documents using BagMinHash over bags of word shingles.

Two texts share an edge if the weighted Jaccard similarity of their bags meets the threshold, and
each connected component forms a cluster (a "class" in the output). The following steps keep the
cost near linear even when a single cluster or passage spans a third of all documents:

1. Compute a signature per document, and collapse exact duplicates into one node before any join.
2. Split the signatures into LSH bands. Nodes that match on a band share a bucket.
3. Verify each bucket member against only the bucket's pivot, using exact overlap.
4. Apply an exact prefix filter to buckets that still span multiple components, then verify the
   few candidate pairs it produces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    Words,
    count_distinct,
    concat_ranges,
    window_hashes,
)
from lexmast.llm.bag_minhash import bag_signatures, band_keys
from lexmast.llm.columns import map_texts, text_of
from lexmast.llm.prefix_filter import find_candidate_pairs, meets_threshold
from lexmast.operators.components import connected_components
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.ordered import top_n_per_group
from lexmast.session import materialize, materialize_as_parquet

_PAIRS_PER_SLICE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults, this false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    Every edge is verified exactly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the sizes at least 1"
            )

    def bags(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the hashes and counts of each text's distinct lowercased word shingles."""
        word_hashes = Words.of(texts).lower_cased().hashes()
        pad_lengths = np.maximum(self.shingle_words - word_hashes.lengths, 0)
        padded_values = np.insert(
            word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
        )
        padded = Ragged.from_lengths(padded_values, word_hashes.lengths + pad_lengths)
        return count_distinct(window_hashes(padded, self.shingle_words))

    def buckets(self, texts: pa.Array) -> pa.Array:
        signatures = bag_signatures(
            *self.bags(texts), self.bands * self.band_rows, self.seed
        )
        keys = band_keys(signatures, self.bands).reshape(-1)
        return Ragged(keys, np.arange(len(texts) + 1) * self.bands).to_arrow()

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Convert each bag to a set with a distinct token for every occurrence of a shingle."""
        shingles, counts = self.bags(texts)
        tokens = (
            np.repeat(shingles.values, counts)
            + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
        )
        sizes = Ragged(counts, shingles.offsets).sums()
        return Ragged.from_lengths(tokens.view(np.int64), sizes).to_arrow()


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each (``doc_id``, ``text``) row.

    ``class_id`` is the lowest id in the cluster, and is null only if all its ids are null. A text
    shorter than the shingle size is treated as one shingle, so null, empty and blank texts form a
    single cluster. Long texts are not truncated. Duplicate rows count as separate cluster members,
    and rows with the same id but different texts are evaluated independently. Other columns are
    ignored.
    """
    doc_digests, clusters = _classify(docs, config)
    return lookup_join(doc_digests, clusters, ["digest"], "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` cluster, with all columns unchanged.

    The row with the lowest id is kept. Ties are broken by the lowest text digest, then by the
    lowest JSON representation of the row.
    """
    doc_digests, clusters = _classify(docs, config)
    grouped_members = lookup_join(doc_digests, clusters, ["digest"]).groupBy(
        _row_key().alias("key"), "first"
    )
    is_canonical = F.col("key") == F.col("first")
    duplicate_keys = Lookup(
        grouped_members.count().where(~is_canonical | (F.col("count") > 1))
    )

    keyed_docs = docs.select(
        _row_key(_digest()).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = duplicate_keys.join(keyed_docs, ["key"], "anti")
    tied_keys = duplicate_keys.table.where(is_canonical)
    if not tied_keys.isEmpty():
        tied_rows = lookup_join(keyed_docs, tied_keys, ["key"], "semi")
        canonical_rows = top_n_per_group(
            tied_rows, ["key"], [F.to_json("row")], 1, "place"
        )
        deduplicated = deduplicated.unionByName(canonical_rows.drop("place"))
    return deduplicated.select("row.*")


def _classify(docs: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, digest) per row, and (digest, first, class_size) for multi-row clusters."""
    buckets = map_texts(config.buckets, "array<long>", "text")
    hashed_docs = materialize_as_parquet(
        docs.select("doc_id", _digest().alias("digest"), buckets.alias("buckets"))
    )
    # The generated node ids are stable because they are only read from the materialized table.
    nodes = materialize_as_parquet(
        hashed_docs.groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes)
    shingle_sets = _shingle_sets(docs, nodes.join(members, "node", "semi"), config)

    non_pivots = members.where(F.col("node") != F.col("pivot"))
    pivot_pairs = non_pivots.select(
        F.col("pivot").alias("a"), F.col("node").alias("b")
    ).distinct()
    edges = _verify_pairs(pivot_pairs, shingle_sets, config.threshold)
    unresolved_sets = lookup_join(
        shingle_sets, _unresolved_bucket_members(non_pivots, edges), ["node"]
    )
    candidate_pairs = find_candidate_pairs(unresolved_sets, config.threshold)
    edges = edges.union(_verify_pairs(candidate_pairs, shingle_sets, config.threshold))

    clustered_nodes = (
        lookup_join(
            nodes.drop("buckets"), connected_components(edges), ["node"], "left"
        )
        .where(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    summaries = clustered_nodes.groupBy("component").agg(
        F.min(_row_key()).alias("first"), F.sum("n_rows").alias("class_size")
    )
    clusters = lookup_join(
        clustered_nodes.select("digest", "component"), summaries, ["component"]
    )
    return hashed_docs.drop("buckets"), clusters.drop("component")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, pivot) for buckets with more than one node.

    The pivot is the member with the most neighbours across all its buckets. Among edited copies of
    a document, this is the one closest to the original, which has the most edges.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    n_neighbours = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(node_buckets, shared_buckets, ["bucket"]).select(
            "bucket", "node", n_neighbours.alias("rank")
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("rank", "node"))["node"].alias("pivot")
    )
    return lookup_join(members.drop("rank"), pivots, ["bucket"])


def _shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute (node, tokens) for the given nodes from each node's representative document."""
    keyed_docs = docs.select(_row_key(_digest()).alias("key"), "text")
    texts = lookup_join(
        keyed_docs, nodes.select(_row_key().alias("key"), "node"), ["key"]
    )
    tokens = map_texts(config.occurrences, "array<long>", "text")
    return materialize(
        texts.dropDuplicates(["node"]).select("node", tokens.alias("tokens"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs (a, b) whose exact weighted Jaccard similarity meets the threshold.

    Only sets referenced by a pair are shuffled. Since ``a`` can be heavily skewed, its pairs are
    salted into slices: the set for ``a`` is shuffled once per slice, and the set for ``b`` once per
    pair. For a node with n pairs, both slice size and slice count are O(sqrt(n)).
    """
    pairs = materialize(pairs)
    n_slices = F.ceil(F.least(F.count("*") / _PAIRS_PER_SLICE, F.sqrt(F.count("*"))))
    slice_counts = pairs.groupBy("a").agg(n_slices.alias("slices"))
    salt = F.pmod(F.xxhash64("b"), "slices").alias("slice")
    salted_pairs = Lookup(
        lookup_join(pairs, slice_counts, ["a"]).select("a", "b", salt)
    )
    left_sets = lookup_join(
        shingle_sets.toDF("a", "a_tokens"),
        salted_pairs.table.drop("b").distinct(),
        ["a"],
    )
    paired_sets = left_sets.join(
        salted_pairs.join(shingle_sets.toDF("b", "b_tokens"), ["b"]), ["a", "slice"]
    )
    overlap = F.size(F.array_intersect("a_tokens", "b_tokens"))
    is_similar = meets_threshold(
        overlap, F.size("a_tokens"), F.size("b_tokens"), threshold
    )
    return materialize(paired_sets.where(is_similar).select("a", "b"))


def _unresolved_bucket_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component) for members of buckets that span multiple connected components."""
    labelled = lookup_join(
        members, connected_components(edges), ["node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    spans_components = F.min("component") < F.max("component")
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(spans_components.alias("is_divided"))
        .where("is_divided")
    )
    return (
        lookup_join(labelled, unresolved_buckets, ["bucket"], "semi")
        .select("node", "component")
        .distinct()
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_of("text"), 256))


def _row_key(digest: Column | None = None) -> Column:
    """Build a null-safe join key that sorts rows by id (nulls last), then by digest."""
    digest = F.col("digest") if digest is None else digest
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", digest.alias("digest")
    )
