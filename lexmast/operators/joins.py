"""An equi-join that handles skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.operators.sizes import measure, materialize_with_size
from lexmast.session import materialize, rows_per_task

# A key outside the N most frequent keys accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 100_000
_SAMPLES_PER_PARTITION = 50


class Lookup:
    """A lookup table of any size, materialized and measured once for use in skewed joins.

    A small table is broadcast to avoid a shuffle. Otherwise both sides are shuffled: input rows
    with a hot key are salted, and the lookup rows for that key are replicated for every salt
    value.

    Args:
        stored: Whether the table is a view of already stored rows and needs no materialization.
    """

    def __init__(self, table: DataFrame, stored: bool = False):
        self.table, self.size = (
            (table, measure(table)) if stored else materialize_with_size(table)
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``keys``.

        Args:
            how: "inner", "left", "semi" or "anti".
            condition: An additional join predicate, using column names unique to one side.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"unsupported join type: {how}")
        keys, table = list(keys), self.table
        if self.size.fits_broadcast:
            return _join_on_keys(df, F.broadcast(table), keys, how, condition)

        hot_keys = F.broadcast(materialize(_find_hot_keys(df, keys)))
        is_hot = F.xxhash64(*keys) == F.col("_key_hash")
        n_salts = F.coalesce("_slices", F.lit(1))
        salted = df.join(hot_keys, is_hot, "left").select(
            *df.columns, F.pmod(salt_column(df), n_salts).alias("_slice")
        )
        replicated = (
            table.withColumns(
                {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
            )
            .join(hot_keys, is_hot, "left")
            .select(
                *table.columns,
                F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_slice"),
            )
        )
        return _join_on_keys(
            salted, replicated, [*keys, "_slice"], how, condition
        ).drop("_slice")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table).join(df, keys, how, condition)


def salt_column(df: DataFrame) -> Column:
    """Return a retry-stable salt that also spreads duplicate rows from different partitions."""
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find keys with too many rows for one task. Sampling error only affects load balancing."""
    task_rows = rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_PARTITION / task_rows)
    return (
        df.select(F.xxhash64(*keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .agg(F.ceil(F.count("*") / (fraction * task_rows)).alias("_slices"))
        .where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )


def _join_on_keys(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, condition: Column | None
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in keys}
    predicates = [F.col(key) == F.col(right_keys[key]) for key in keys]
    if condition is not None:
        predicates.append(condition)
    return df.join(table.withColumnsRenamed(right_keys), predicates, how).drop(
        *right_keys.values()
    )
