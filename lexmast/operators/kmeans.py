"""K-means from given seeds (initial centroids), using Lloyd's algorithm.

Each iteration labels every point with the id of its nearest centroid, then replaces the
centroids with one mean per label. As a result:

* seeds that share an id are assigned points separately in the first iteration, then merge;
* empty clusters are dropped permanently;
* a seed's own position does not contribute to any mean;
* if there are no seeds, all points are assigned to cluster -1.

MLlib's k-means numbers clusters by position and keeps empty ones, so it cannot give these results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite
from lexmast.kernels.arrays import column, to_matrix
from lexmast.kernels.kdtree import TREE_EXPANSION
from lexmast.kernels.tally import ClusterAggregator
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.point_cache import PointCache
from lexmast.operators.sizes import measure
from lexmast.operators.tiled_points import TiledPoints
from lexmast.session import materialize_with_aggregates

DEFAULT_ITERATIONS = 10

Centroids = pa.Table | DataFrame

_METRIC_COLUMNS = ["n_points", "weight", "sse"]


@dataclass(frozen=True)
class KMeansModel:
    """The centroids after an iteration, with metrics for the assignment that produced them.

    Attributes:
        centroids: An Arrow table if within the broadcast limit, otherwise a DataFrame.
        previous: The centroids used to assign the labels.
        n_clusters: The number of non-empty clusters.
        largest: The number of points in the largest cluster.
        sse: The sum of squared distances from the points to ``previous``; None if there are none.
        n_changed: The number of points reassigned since the previous iteration, if counted.
        settled: Whether the model has converged, i.e. the centroids equal ``previous``.
    """

    centroids: Centroids
    iteration: int = 0
    previous: Centroids | None = None
    n_clusters: int = 0
    largest: int = 0
    sse: float | None = None
    n_changed: int | None = None
    settled: bool = False


def require_positive(**settings: int | None) -> None:
    """Raise ``ValueError`` if any setting is below 1. None values are ignored."""
    for name, value in settings.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def kmeans(
    points: DataFrame,
    seeds: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    coords: Sequence[str] = PLANAR_COLUMNS,
    by: Sequence[str] = (),
    weight: str | None = None,
    on_globe: bool = False,
    relabel: bool = False,
    skip_settled: bool = True,
) -> DataFrame:
    """Run k-means for a fixed number of iterations and return the centroids.

    Points and seeds without finite coordinates are ignored.

    Args:
        seeds: Initial centroids, with an integer ``id`` and the ``coords`` and ``by`` columns.
        by: Grouping columns. Groups are clustered separately; those without seeds get no centroids.
        weight: The name of the weight column. A point of weight w counts as w points in the mean.
        on_globe: Treat the coordinates as unit vectors and normalize the centroids to unit length.
        relabel: Reassign the points to the final centroids before counting them.
        skip_settled: Skip the remaining passes once the model has converged.

    Returns:
        The ``by`` columns, ``id``, the coordinates, and the ``n_points`` and total ``weight``
        of the points averaged into each centroid, or with ``relabel`` of those nearest to it.
    """
    require_positive(iterations=iterations)
    with PointCache(points, coords, by, weight) as cache:
        runner = LloydRunner(cache, on_globe=on_globe, skip_settled=skip_settled)
        [model] = runner.advance([runner.start(seeds)], iterations + relabel)
        return (
            runner.labelling(model) if relabel else runner.frame(model.centroids)
        ).drop("sse")


def weighted_kmeans(
    points: DataFrame,
    seeds: DataFrame,
    weight: str,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return centroids for integer weights, each with its exact ``n_points`` and ``total_weight``.

    The totals are summed as integers because doubles lose precision above 2^53.
    """
    centroids = kmeans(points, seeds, iterations, weight=weight).select(
        "id", *PLANAR_COLUMNS
    )
    totals = (
        assign_nearest(points.where(all_finite(*PLANAR_COLUMNS)), centroids)
        .groupBy(F.col("centroid").alias("id"))
        .agg(F.count("*").alias("n_points"), F.sum(weight).alias("total_weight"))
    )
    return centroids.join(totals, "id", "left").fillna(0, ["n_points", "total_weight"])


def update_centroids(
    labelled: DataFrame,
    *extra_aggs: Column,
    coords: Sequence[str] = PLANAR_COLUMNS,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean position and any ``extra_aggs`` per ``centroid``, renamed to ``id``."""
    weight_col = F.col(weight).cast("double") if weight else F.lit(1.0)
    means = (
        (F.sum(F.col(axis) * weight_col) / F.sum(weight_col)).alias(axis)
        for axis in coords
    )
    return labelled.groupBy(*by, F.col("centroid").alias("id")).agg(*means, *extra_aggs)


class LloydRunner:
    """Runs Lloyd iterations over cached points, for one model or several in shared passes.

    If the centroid index fits the broadcast limit, it is broadcast and the points are never
    shuffled. Otherwise the points are partitioned into tiles once, and each iteration shuffles the
    centroids to those tiles and checkpoints the result.
    """

    def __init__(
        self, points: PointCache, *, on_globe: bool = False, skip_settled: bool = True
    ):
        self.points = points
        self.on_globe = on_globe
        self.skip_settled = skip_settled
        self.coords, self.by = points.coords, points.by
        self._tiles: TiledPoints | None = None

    def start(self, seeds: DataFrame, iteration: int = 0) -> KMeansModel:
        """Initialize a model from seeds, or resume from centroids saved after ``iteration``."""
        return KMeansModel(self._usable(seeds), iteration)

    def start_variants(
        self, seeds: DataFrame, col_name: str, values: Sequence[int]
    ) -> list[KMeansModel]:
        """Initialize one model per value, from the seeds whose ``col_name`` equals that value."""
        centroids = self._usable(seeds, col_name)
        if isinstance(centroids, DataFrame):
            return [
                KMeansModel(centroids.where(F.col(col_name) == value).drop(col_name))
                for value in values
            ]
        return [
            KMeansModel(
                centroids.filter(pc.field(col_name) == value).drop_columns(col_name)
            )
            for value in values
        ]

    def frame(self, centroids: Centroids) -> DataFrame:
        """Return the centroids as a DataFrame, converting from Arrow if needed."""
        if isinstance(centroids, DataFrame):
            return centroids
        return self.points.spark.createDataFrame(centroids)

    def labelling(self, model: KMeansModel) -> DataFrame:
        """Return the centroids last used for labels, with ``n_points``, ``weight`` and ``sse``."""
        join_keys = [*self.by, "id"]
        metrics = self.frame(model.centroids).select(*join_keys, *_METRIC_COLUMNS)
        centroids = self.frame(model.previous).select(*join_keys, *self.coords)
        return centroids.join(metrics, join_keys, "left").fillna(0, _METRIC_COLUMNS)

    def advance(
        self, models: Sequence[KMeansModel], iterations: int
    ) -> list[KMeansModel]:
        """Run the given number of iterations and return the updated models."""
        for _ in range(iterations):
            models = self.step(models)
        return list(models)

    def history(
        self, model: KMeansModel, iterations: int, *, count_changes: bool = False
    ) -> Iterator[KMeansModel]:
        """Yield the updated model after each iteration."""
        for _ in range(iterations):
            [model] = self.step([model], count_changes=count_changes)
            yield model

    def step(
        self, models: Sequence[KMeansModel], *, count_changes: bool = False
    ) -> list[KMeansModel]:
        """Run one iteration for each model. Counting changed labels requires a second search."""
        updated, broadcastable = {}, {}
        for i, model in enumerate(models):
            previous = model.previous if count_changes else None
            if model.settled and self.skip_settled:
                updated[i] = replace(model, iteration=model.iteration + 1, n_changed=0)
            elif isinstance(model.centroids, DataFrame) or isinstance(
                previous, DataFrame
            ):
                updated[i] = self._tiled_step(model, previous)
            else:
                broadcastable[i] = (model, previous)
        if broadcastable:
            updated.update(
                zip(broadcastable, self._broadcast_step(list(broadcastable.values())))
            )
        return [updated[i] for i in range(len(models))]

    def _usable(self, seeds: DataFrame, *extra_cols: str) -> Centroids:
        cols_to_cast = {
            name for name, dtype in seeds.dtypes if dtype != "double"
        } & set(self.coords)
        seeds = seeds.withColumns(
            {axis: F.col(axis).cast("double") for axis in cols_to_cast}
        )
        return self._fetch_if_small(
            seeds.select(*extra_cols, *self.by, "id", *self.coords)
        )

    def _fetch_if_small(
        self, centroids: DataFrame, max_rows: int | None = None
    ) -> Centroids:
        centroids = centroids.where(all_finite(*self.coords))
        size = measure(
            centroids.select(*self.by, "id", *self.coords), TREE_EXPANSION, max_rows
        )
        return centroids.toArrow() if size.fits_broadcast else centroids

    def _broadcast_step(
        self, batch: list[tuple[KMeansModel, pa.Table | None]]
    ) -> Iterator[KMeansModel]:
        aggregators = [
            ClusterAggregator(model.centroids, self.coords, self.by, previous)
            for model, previous in batch
        ]
        offsets = np.cumsum([aggregator.shape[1] for aggregator in aggregators])

        def accumulate(block, sums):
            for aggregator, model_sums in zip(aggregators, np.hsplit(sums, offsets)):
                aggregator.add(block, model_sums)

        sums_by_model = np.hsplit(
            self.points.total(accumulate, (aggregators[0].shape[0], offsets[-1])),
            offsets,
        )
        for (model, previous), aggregator, model_sums in zip(
            batch, aggregators, sums_by_model
        ):
            old, clusters = model.centroids, aggregator.clusters(
                model_sums, self.on_globe
            )
            is_finite = np.isfinite(to_matrix(clusters, self.coords)).all(axis=0)
            new = clusters.drop_columns("n_changed").filter(is_finite)
            yield KMeansModel(
                centroids=new,
                iteration=model.iteration + 1,
                previous=old,
                n_clusters=clusters.num_rows,
                largest=int(column(clusters, "n_points").max(initial=0)),
                sse=(
                    math.fsum(column(clusters, "sse"))
                    if len(old) and len(clusters)
                    else None
                ),
                n_changed=(
                    None
                    if previous is None
                    else int(column(clusters, "n_changed").sum())
                ),
                settled=all(
                    new[name].equals(old[name])
                    for name in (*self.by, "id", *self.coords)
                ),
            )

    def _tiled_step(
        self, model: KMeansModel, previous: Centroids | None
    ) -> KMeansModel:
        centroid_dfs = [
            self.frame(table)
            for table in (model.centroids, previous)
            if table is not None
        ]
        n_centroids = model.n_clusters or centroid_dfs[0].count()
        self._tiles = self._tiles or TiledPoints(
            self.points, centroid_dfs[0], n_centroids
        )
        norm = F.sqrt(sum(F.col(axis) * F.col(axis) for axis in self.coords))
        divisor = norm if self.on_globe else F.col("weight")
        means = {axis: F.try_divide(axis, divisor) for axis in self.coords}
        label = F.col("id").cast(centroid_dfs[0].schema["id"].dataType)
        aggs = F.count("*"), F.max("n_points"), F.sum("sse"), F.sum("n_changed")
        with self._tiles.sums(centroid_dfs, n_centroids) as sums:
            updated = sums.withColumns({"id": label, **means})
            materialized, (n_clusters, largest, sse, n_changed) = (
                materialize_with_aggregates(updated, *aggs)
            )
        new = materialized.drop("n_changed")
        # Comparing all centroids requires a shuffle, so defer it until the SSE stops decreasing.
        sse_unchanged = None not in (sse, model.sse) and math.isclose(
            sse, model.sse, rel_tol=1e-12
        )
        return KMeansModel(
            centroids=self._fetch_if_small(new, n_clusters),
            iteration=model.iteration + 1,
            previous=model.centroids,
            n_clusters=n_clusters,
            largest=largest or 0,
            sse=sse,
            n_changed=None if previous is None else n_changed or 0,
            settled=sse_unchanged and self._are_equal(new, centroid_dfs[0]),
        )

    def _are_equal(self, new: DataFrame, old: DataFrame) -> bool:
        """Compare centroids. A one-way ``exceptAll`` suffices because their count never grows."""
        columns = [*self.by, "id", *self.coords]
        return old.select(columns).exceptAll(new.select(columns)).isEmpty()
