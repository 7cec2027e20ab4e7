"""Compute connected components by contracting the graph until it fits in a single task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.operators.joins import lookup_join
from lexmast.session import materialize, materialize_as_parquet, rows_per_task

_LABELS_SCHEMA = "node long, component long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (a, b) with its component's minimum node id.

    Self-loops are ignored. Each task finds the local components of its range partition, and each
    node selects one of its local components by hash. The resulting groups become the supernodes of
    a smaller graph, which is solved recursively. Hashing shrinks even a long chain by a steady
    factor per level, which keeps the recursion shallow.
    """
    a = F.col("a").cast("long")
    b = F.col("b").cast("long")
    edges = materialize_as_parquet(
        edges.where(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )
    n_edges = edges.count()
    n_tasks = math.ceil(n_edges / rows_per_task(edges.sparkSession))
    if n_tasks <= 1:
        return edges.coalesce(1).mapInArrow(_union_find_partition, _LABELS_SCHEMA)

    symmetric_edges = edges.union(edges.select("b", "a")).repartitionByRange(
        2 * n_tasks, "a", "b"
    )
    assignments = materialize(
        symmetric_edges.mapInArrow(_union_find_partition, _LABELS_SCHEMA)
        .groupBy("node")
        .agg(
            F.min_by("component", F.xxhash64(F.lit(n_edges), "component")).alias("pick")
        )
    )
    supernode_ids = assignments.groupBy("pick").agg(F.min("node").alias("piece"))
    node_to_supernode = materialize(
        lookup_join(assignments, supernode_ids, ["pick"]).drop("pick")
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, node_to_supernode.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("piece", endpoint)
    return label_components(node_to_supernode, "piece", edges).drop("piece")


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column for ``node_col``. Isolated nodes are their own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return lookup_join(df, labels, [node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _union_find_partition(batches):
    """Run union-find on one partition's edges, with vectorised hooking and path compression."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
