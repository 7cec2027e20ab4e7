"""Helpers for applying Arrow kernels to text columns and adding the results to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.functions.numbers import as_column
from lexmast.kernels.worker import warm_up
from lexmast.llm.arrays import text_slices


def text_of(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def map_texts(
    kernel: Callable[..., pa.Array], return_type: str, *texts: Column | str
) -> Column:
    """Apply ``kernel`` to text columns as an Arrow UDF, in slices of bounded size."""

    @F.arrow_udf(return_type)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        warm_up()
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in text_slices(*columns)
            ]
        )

    return apply_kernel(*map(text_of, texts))


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that a later filter on a field does not recompute it.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(c) for c in df.columns if c.lower() not in field_names), fields
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


class WorkerCachedModel:
    """A model built once per Python worker from broadcast bytes and cached across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[[bytes], object], model: bytes
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"model": model})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["model"])
        return cache["built"]
