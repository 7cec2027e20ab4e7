"""A random forest trained with MLlib and stored as arrays for inference inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.session import new_scratch_path
from lexmast.sources.storage import StoragePath

# Fraction of features considered at each split. With the usual square root strategy, many trees
# never sample a feature that is decisive for a minority class.
_FEATURE_SHARE = 0.5


class Forest(NamedTuple):
    """Flattened nodes of all trees. Leaves have feature -1; ``share`` is a node's P(label = 1)."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row, averaged over the trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            children = np.where(goes_left, self.left[nodes], self.right[nodes])
            nodes = np.where(is_internal, children, nodes)
        return self.share[nodes].mean(axis=1)


def fit_forest(train_df: DataFrame, n_trees: int, max_depth: int, seed: int) -> Forest:
    """Train a random forest on a DataFrame with a ``features`` array and a 0/1 ``label``.

    The forest has fewer than ``n_trees * 2 ** (max_depth + 1)`` nodes, regardless of input size.
    """
    spark = train_df.sparkSession
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=str(_FEATURE_SHARE),
        seed=seed,
    )
    model = classifier.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    StoragePath(spark, model_path).remove_on_exit()

    node = F.col("nodeData")
    n_neg, n_pos = (
        F.coalesce(F.get(node["impurityStats"], n), F.lit(0.0)) for n in (0, 1)
    )
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID",
        node["id"].alias("id"),
        node["split"]["featureIndex"],
        F.get(node["split"]["leftCategoriesOrThreshold"], 0),
        node["leftChild"],
        node["rightChild"],
        F.coalesce(F.try_divide(n_pos, n_neg + n_pos), F.lit(0.5)),
    )
    node_table = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, node_id, feature, threshold, left, right, prob = (
        c.to_numpy() for c in node_table.columns
    )
    root = np.arange(len(node_id)) - node_id
    return Forest(np.unique(root), feature, threshold, root + left, root + right, prob)
