"""Cluster towers from CSV exports or a table and write CSV output, with optional checkpointing."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast import schemas
from lexmast.operators.kmeans import (
    DEFAULT_ITERATIONS,
    LloydRunner,
    kmeans,
    require_positive,
)
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.point_cache import PointCache
from lexmast.operators.tower_versions import to_tower_versions, latest_versions
from lexmast.operators.towers import (
    SEED_ORDER,
    as_lon_lat,
    cluster_towers,
    filter_networks,
    points_to_cluster,
    seed_centroids,
    find_excluded_towers,
)
from lexmast.session import materialize
from lexmast.sources.batches import BatchLog
from lexmast.sources.readers import LINE_ORDER, read_towers
from lexmast.sources.storage import validate_output_path
from lexmast.sources.tables import save_table
from lexmast.sources.writers import write_assignments, write_rejects

CHECKPOINT_INTERVAL = 5

log = logging.getLogger(__name__)


def cluster_tower_files(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    *,
    mnc: str | None = None,
    k: int | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    match: str = "substring",
    strict: bool = False,
) -> DataFrame:
    """Cluster towers from CSV exports, seeded with the first ``k`` LTE towers in file order.

    Invalid lines are written to the output's ``_rejects`` directory, or fail the job if ``strict``.

    Returns:
        ``centroid``, ``lon`` and ``lat`` for each non-LTE tower, matching the written values if
        ``output_path`` is set.
    """
    require_positive(k=k, iterations=iterations)
    validate_output_path(spark, output_path, input_path)
    records = read_towers(
        spark, input_path, keep=["radio", "net", "cell", "lon", "lat"]
    )
    towers = records.strict() if strict else records.good
    assignments = cluster_tower_table(
        towers,
        output_path,
        mnc=mnc,
        k=k,
        iterations=iterations,
        match=match,
        order_by=LINE_ORDER,
    )
    if output_path:
        write_rejects(output_path, lines=records.rejects)
    elif n_rejected := records.rejects.count():
        log.warning("%d bad lines of %s were set aside", n_rejected, input_path)
    return assignments


def cluster_tower_table(
    towers: DataFrame,
    output_path: str | None = None,
    *,
    mnc: str | None = None,
    k: int | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    match: str = "substring",
    order_by: Sequence[str] = SEED_ORDER,
) -> DataFrame:
    """Cluster a typed tower table, writing excluded rows to the output's ``_rejects`` directory."""
    assignments = cluster_towers(
        towers, k, iterations, mnc=mnc, match=match, order_by=order_by
    )
    if not output_path:
        return assignments
    output_df = write_assignments(assignments, output_path)
    write_rejects(output_path, towers=find_excluded_towers(towers, mnc, match))
    return output_df


def refresh_centroids(
    towers: DataFrame,
    updates: DataFrame,
    model_path: str,
    output_path: str,
    iterations: int,
) -> DataFrame:
    """Refit saved centroids on the latest version of each cell and save them with their ids."""
    spark = towers.sparkSession
    validate_output_path(spark, output_path, model_path)
    required_cols = [
        "radio",
        "mcc",
        "net",
        "area",
        "cell",
        "lon",
        "lat",
        "updated",
        "update_id",
        "row_id",
    ]
    current_towers = latest_versions(
        to_tower_versions(towers)
        .union(to_tower_versions(updates))
        .select(required_cols)
    )
    centroids = kmeans(
        materialize(points_to_cluster(current_towers)),
        spark.read.parquet(model_path),
        iterations,
    )
    return save_table(centroids, output_path)


@dataclass(frozen=True)
class ResumableClustering:
    """A tower clustering job that checkpoints its centroids so it can resume after interruption."""

    k: int | None
    iterations: int
    mnc: str | None = None
    match: str = "substring"
    order_by: tuple[str, ...] = SEED_ORDER

    def run(
        self,
        towers: DataFrame,
        checkpoint_path: str,
        output_path: str,
        save_every: int = CHECKPOINT_INTERVAL,
        stop_after: int | None = None,
    ) -> DataFrame | None:
        """Run the job, resuming from the latest complete checkpoint in ``checkpoint_path``, if any.

        Args:
            stop_after: Checkpoint and return None after this iteration, e.g. to limit run time.

        Returns:
            The final centroids with their ``n_points``, after writing all assignments as CSV.

        Raises:
            ValueError: If the checkpoint was created with different settings or input towers.
        """
        require_positive(
            k=self.k,
            iterations=self.iterations,
            save_every=save_every,
            stop_after=stop_after,
        )
        validate_output_path(towers.sparkSession, output_path, checkpoint_path)
        towers = filter_networks(towers, self.mnc, self.match)
        points = points_to_cluster(towers)
        initial_centroids = materialize(seed_centroids(towers, self.k, self.order_by))
        settings = json.dumps(
            {
                **asdict(self),
                "seeds": _fingerprint(initial_centroids),
                "points": _fingerprint(points),
            }
        )

        checkpoints = BatchLog(towers.sparkSession, checkpoint_path)
        completed_iterations = 0
        if checkpoints.batches:
            checkpoint = checkpoints.batches[-1]
            if checkpoints.note(checkpoint) != settings:
                raise ValueError(
                    f"{checkpoint_path} was saved with {checkpoints.note(checkpoint)}, not with {settings}"
                )
            initial_centroids = checkpoints.read(
                "centroids", schemas.CENTROID, [checkpoint]
            )
            completed_iterations = int(checkpoint.name)
            log.info("going on after iteration %d", completed_iterations)

        last_iteration = min(self.iterations, stop_after or self.iterations)
        with PointCache(points) as cache:
            runner = LloydRunner(cache)
            model = runner.start(initial_centroids, completed_iterations)
            while model.iteration < last_iteration:
                [model] = runner.step([model])
                checkpoint_due = model.iteration % save_every == 0 and not model.settled
                if checkpoint_due or model.iteration == last_iteration:
                    centroids = runner.frame(model.centroids)
                    checkpoints.append(
                        str(model.iteration), note=settings, centroids=centroids
                    )
            if last_iteration < self.iterations:
                return None
            final_centroids = runner.labelling(runner.step([model])[0]).drop(
                "weight", "sse"
            )
        write_assignments(
            as_lon_lat(assign_nearest(points, runner.frame(model.centroids))),
            output_path,
        )
        return as_lon_lat(final_centroids)


def _fingerprint(df: DataFrame) -> str:
    """Compute an order-independent digest of a DataFrame's rows."""
    row_hash = F.hash(*df.columns).cast("decimal(10,0)")
    count, digest = df.agg(F.count("*"), F.sum(row_hash)).collect()[0]
    return f"{count}:{digest}"
