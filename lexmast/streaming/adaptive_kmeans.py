"""Streaming k-means with exponential decay that reallocates clusters to high-traffic regions."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.times import MICROS_PER_DAY
from lexmast.kernels.tally import NO_CLUSTER
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.towers import as_lon_lat, points_to_cluster
from lexmast.session import create_small_df
from lexmast.sources.batches import BatchLog
from lexmast.streaming.job import FeedJob

MAX_CLUSTERS = 10_000

_MODEL_SCHEMA = (
    "as_of long, id int, x double, y double, weight double, var_x double, var_y double, "
    "n_new long, split_from int, dropped boolean"
)


class AdaptiveKMeans(FeedJob):
    """Updates each centroid to the weighted mean of its reports after every micro-batch.

    A report's weight halves every ``half_life_days`` of event time (``arrived_at``). A cluster is
    dying when its weight falls below ``dying_share`` times the mean. It is then dropped and the
    highest-weight cluster is split in two, so the cluster count still equals the number of distinct
    seed positions. IDs start at 1 and are never reused. With no seeds, the first reports
    initialize a single cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        seeds: DataFrame,
        half_life_days: float = 3,
        dying_share: float = 0.1,
    ):
        super().__init__(spark, state_dir)
        self.half_life = half_life_days * MICROS_PER_DAY
        self.dying_share = dying_share
        self.saves = BatchLog(spark, f"{state_dir}/clusters")
        if not self.saves.batches:
            positions = seeds.select(*PLANAR_COLUMNS).distinct().take(MAX_CLUSTERS + 1)
            if len(positions) > MAX_CLUSTERS:
                raise ValueError(
                    f"an adaptive clustering takes at most {MAX_CLUSTERS} seeds"
                )
            indexed_seeds = enumerate(sorted(positions), 1)
            self._save(
                "seeds",
                None,
                [_Cluster(cluster_id, *xy) for cluster_id, xy in indexed_seeds],
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        points_df = points_to_cluster(
            batch_df, [F.unix_micros("arrived_at").alias("arrived")]
        )
        max_arrival_ts = points_df.agg(F.max("arrived")).collect()[0][0]
        if max_arrival_ts is None or str(batch_id) in self.saves:
            return
        model_df = self.saves.read("model", _MODEL_SCHEMA, self.saves.batches[-1:])
        model_rows = sorted(
            model_df.where("not dropped").collect(), key=lambda row: row.id
        )
        previous_as_of = (
            model_rows[0].as_of if len(self.saves.batches) > 1 else max_arrival_ts
        )
        as_of = max(previous_as_of, max_arrival_ts)
        sums = self._sums(
            assign_nearest(
                points_df, create_small_df(self.spark, model_rows, _MODEL_SCHEMA)
            ),
            as_of,
        )
        decay_factor = 0.5 ** ((as_of - previous_as_of) / self.half_life)
        clusters = [
            _Cluster(*row[1:]).faded(decay_factor).with_reports(sums.get(row.id))
            for row in model_rows
        ]
        if not model_rows:
            clusters = [_Cluster(1).with_reports(sums[NO_CLUSTER])]
        self._save(str(batch_id), as_of, self._replace_dying(clusters))

    def result(self) -> DataFrame:
        """Return the clusters after each batch, with the latest event time so far as ``as_of``.

        A cluster created by a split has its parent ID in ``split_from`` on its first row. A removed
        cluster has ``dropped`` set on its last row.
        """
        history_df = as_lon_lat(
            self.saves.read("model", _MODEL_SCHEMA, self.saves.batches[1:])
        )
        return history_df.withColumns(
            {
                "as_of": F.timestamp_micros("as_of"),
                "radius": F.expr("sqrt(var_x + var_y)"),
            }
        ).drop("var_x", "var_y")

    def _sums(self, assignments_df: DataFrame, as_of: int) -> dict[int, Row]:
        """Return each cluster's new report count and weighted sums of 1, x, y, x^2 and y^2."""
        weight = F.pow(0.5, (as_of - F.col("arrived")) / self.half_life)
        x, y = F.col("x"), F.col("y")
        terms = {"weight": F.lit(1), "x": x, "y": y, "xx": x * x, "yy": y * y}
        sum_exprs = (F.sum(weight * term).alias(name) for name, term in terms.items())
        sums_df = assignments_df.groupBy("centroid").agg(
            F.count("*").alias("n_new"), *sum_exprs
        )
        return {row.centroid: row for row in sums_df.collect()}

    def _replace_dying(self, clusters: list[_Cluster]) -> list[_Cluster]:
        min_weight = self.dying_share * sum(map(_get_weight, clusters)) / len(clusters)
        clusters_by_id = {cluster.id: cluster for cluster in clusters}
        for dying in sorted(
            (c for c in clusters if c.weight < min_weight), key=_get_weight
        ):
            largest = max(
                filter(_Cluster.can_split, clusters_by_id.values()),
                key=_get_weight,
                default=None,
            )
            if largest is None or largest.weight < 2 * min_weight:
                break
            updates = [
                replace(dying, dropped=True),
                *largest.halves(new_id=max(clusters_by_id) + 1),
            ]
            clusters_by_id.update({cluster.id: cluster for cluster in updates})
        return list(clusters_by_id.values())

    def _save(self, name: str, as_of: int | None, clusters: list[_Cluster]) -> None:
        rows = [(as_of, *astuple(cluster)) for cluster in clusters]
        self.saves.append(
            name, model=create_small_df(self.spark, rows, _MODEL_SCHEMA).coalesce(1)
        )


@dataclass(frozen=True)
class _Cluster:
    id: int
    x: float = 0.0
    y: float = 0.0
    weight: float = 0.0
    var_x: float = 0.0
    var_y: float = 0.0
    n_new: int = 0
    split_from: int | None = None
    dropped: bool = False

    def faded(self, decay_factor: float) -> _Cluster:
        return replace(
            self, weight=self.weight * decay_factor, n_new=0, split_from=None
        )

    def with_reports(self, sums: Row | None) -> _Cluster:
        if sums is None:
            return self
        weight = self.weight + sums.weight
        if not weight:
            return replace(self, n_new=sums.n_new)
        x = (self.weight * self.x + sums.x) / weight
        y = (self.weight * self.y + sums.y) / weight
        var_x = (self.weight * (self.var_x + self.x**2) + sums.xx) / weight - x**2
        var_y = (self.weight * (self.var_y + self.y**2) + sums.yy) / weight - y**2
        return _Cluster(
            self.id, x, y, weight, max(var_x, 0.0), max(var_y, 0.0), sums.n_new
        )

    def can_split(self) -> bool:
        """Return whether the cluster's variance exceeds floating-point rounding error."""
        return self.var_x + self.var_y > 1e-12 * (self.x**2 + self.y**2)

    def halves(self, new_id: int) -> list[_Cluster]:
        """Split the cluster, treated as a Gaussian, at the mean of its higher-variance axis."""
        axis = "x" if self.var_x >= self.var_y else "y"
        mean = getattr(self, axis)
        variance = getattr(self, f"var_{axis}")
        offset = math.sqrt(variance * 2 / math.pi)
        half = replace(
            self, weight=self.weight / 2, **{f"var_{axis}": variance - offset**2}
        )
        return [
            replace(half, **{axis: mean - offset}),
            replace(
                half, id=new_id, n_new=0, split_from=self.id, **{axis: mean + offset}
            ),
        ]


def _get_weight(cluster: _Cluster) -> float:
    return cluster.weight
