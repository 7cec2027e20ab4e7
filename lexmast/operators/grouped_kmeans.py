"""K-means for a large number of independent groups, such as the regions of a map."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite, sum_or_zero
from lexmast.kernels.blocks import Block
from lexmast.kernels.tally import ClusterAggregator
from lexmast.kernels.worker import warm_up
from lexmast.operators.joins import Lookup
from lexmast.operators.kmeans import kmeans, require_positive
from lexmast.operators.tiles import TILE_FIELD, group_by_tile
from lexmast.session import materialize, rows_per_task


def kmeans_by_group(
    points: DataFrame, seeds: DataFrame, iterations: int, by: Sequence[str]
) -> DataFrame:
    """Compute the same centroids as ``kmeans`` with ``by``, for seeds that scale with the data.

    Small groups are hash-partitioned in a single shuffle and run all their iterations locally
    within a task. Groups too large for one task are processed together by distributed k-means.
    """
    require_positive(iterations=iterations)
    spark = points.sparkSession
    coord_cols = [F.col(axis).cast("double") for axis in PLANAR_COLUMNS]
    # The hash is only used for partitioning. Within a task, the key columns identify each group.
    group_hash = F.xxhash64(*by)
    points = points.where(all_finite(*PLANAR_COLUMNS)).select(
        *by, *coord_cols, group_hash.alias("_group")
    )
    seeds = seeds.where(all_finite(*PLANAR_COLUMNS)).select(
        *by, "id", *coord_cols, group_hash.alias("_group")
    )
    group_hashes = points.select("_group").union(seeds.select("_group"))
    group_sizes = materialize(group_hashes.groupBy("_group").count())
    n_rows = group_sizes.agg(sum_or_zero("count")).collect()[0][0]
    n_buckets = max(
        4 * spark.sparkContext.defaultParallelism, 4 * n_rows // rows_per_task(spark)
    )
    large_groups = Lookup(group_sizes.where(F.col("count") > n_rows // n_buckets))

    def run_local_kmeans(bucket_points: pa.Table, centroids: pa.Table) -> pa.Table:
        warm_up()
        blocks = (
            [Block.of(bucket_points, PLANAR_COLUMNS, by)]
            if bucket_points.num_rows
            else []
        )
        for _ in range(iterations):
            aggregator = ClusterAggregator(centroids, PLANAR_COLUMNS, by)
            sums = np.zeros(aggregator.shape)
            for block in blocks:
                aggregator.add(block, sums)
            centroids = aggregator.clusters(sums)
        return centroids.drop_columns(["sse", "n_changed"])

    def bucket_small_groups(df: DataFrame) -> GroupedData:
        small_df = large_groups.join(df, ["_group"], "anti")
        return group_by_tile(
            small_df.withColumn(TILE_FIELD.name, F.pmod("_group", n_buckets)), n_rows
        )

    schema = (
        StructType([*seeds.drop("_group").schema])
        .add("n_points", "long")
        .add("weight", "double")
    )
    centroids = (
        bucket_small_groups(points)
        .cogroup(bucket_small_groups(seeds))
        .applyInArrow(run_local_kmeans, schema)
    )
    if large_groups.size.rows:
        large_inputs = (
            large_groups.join(df, ["_group"], "semi") for df in (points, seeds)
        )
        centroids = centroids.union(kmeans(*large_inputs, iterations, by=by))
    return materialize(centroids)
