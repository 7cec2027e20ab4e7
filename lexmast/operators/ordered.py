"""Ranks and running totals that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions.numbers import as_column
from lexmast.operators.joins import lookup_join
from lexmast.session import materialize

_BLOCK_BITS = 14
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class Ordering:
    """Prefix scans over groups ordered by an integer ``position`` that is unique within each group.

    A window over a whole group would run in a single task. Instead, windows cover blocks of 16,384
    positions, and each block's carry-in comes from a recursive scan over the block totals.
    ``span``, an upper bound on the range of the positions, determines the recursion depth.
    """

    by: tuple[str, ...]
    position: str
    span: int

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], position: str) -> Ordering:
        """Build an ordering for ``df``, which is also valid for any subset of its rows."""
        low, high = df.agg(F.min(position), F.max(position)).collect()[0]
        return cls(tuple(by), position, 0 if low is None else high - low)

    def sum_before(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows; 0 for its first row."""
        summed = self._scan(df, as_column(value), output_col, F.sum, _null_safe_add)
        return summed.withColumn(output_col, F.coalesce(output_col, F.lit(0)))

    def last_before(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` among the group's preceding rows."""
        indexed = F.when(
            as_column(value).isNotNull(),
            F.struct(self.position, as_column(value).alias("v")),
        )
        return self._scan(df, indexed, output_col, F.max, F.coalesce).withColumn(
            output_col, F.col(output_col)["v"]
        )

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding = Window.orderBy(self.position).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if self.span < 1 << _BLOCK_BITS:
            return df.withColumn(
                output_col, agg_func(value).over(preceding.partitionBy(*self.by))
            )

        block = f"_{self.position}_block"
        total = f"_{output_col}_total"
        carry = f"_{output_col}_carry"
        df = df.withColumn(block, F.shiftright(self.position, _BLOCK_BITS))
        totals = df.groupBy(*self.by, block).agg(agg_func(value).alias(total))
        block_ordering = Ordering(self.by, block, (self.span >> _BLOCK_BITS) + 1)
        carries = block_ordering._scan(
            totals, F.col(total), carry, agg_func, combine
        ).drop(total)
        return (
            df.withColumn(
                output_col, agg_func(value).over(preceding.partitionBy(*self.by, block))
            )
            .join(carries, [*self.by, block])
            .withColumn(output_col, combine(F.col(output_col), F.col(carry)))
            .drop(block, carry)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit in every partition before the shuffle, so large groups do not cause skew. For larger
    ``n``, rows are numbered globally using range partitioning, and ranks are computed relative to
    each group's first row number.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        numbered = add_running_totals(df, [*by, *order_by], _number=F.lit(1))
        numbered = materialize(numbered.withColumn("_group", F.struct(*by)))
        group_starts = numbered.groupBy("_group").agg(F.min("_number").alias("_first"))
        rank = F.col("_number") - F.col("_first") + 1
        top_rows = lookup_join(numbered, group_starts, ["_group"]).where(rank <= n)
        return top_rows.select(*df.columns, rank.cast("int").alias(rank_col))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an inclusive running total for each value; ``order_by`` can be any total order.

    Rows are range-partitioned into roughly equal parts and checkpointed to keep the partitioning
    stable. Each partition is summed independently, then offset by the preceding partitions' totals.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        *(
            F.sum(F.sum(value)).over(preceding).alias(f"_{name}")
            for name, value in values.items()
        )
    )
    cumulative = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: _null_safe_add(F.sum(value).over(cumulative), F.col(f"_{name}"))
        for name, value in values.items()
    }
    # Safe to broadcast: there is only one offset row per shuffle partition.
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(totals)
        .select(*df.columns, *values)
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, inclusive.

    Requires ``last >= first``. Long ranges are split into chunks and repartitioned before they
    are exploded, to distribute the work.
    """
    step = 1 << _BLOCK_BITS
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumn(
            "_from", F.explode(F.sequence(first.cast("long"), last, F.lit(step)))
        )
        .repartition(num_partitions)
        .withColumn(
            output_col,
            F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, last))),
        )
        .drop("_from")
    )
