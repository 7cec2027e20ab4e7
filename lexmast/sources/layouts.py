"""Record layouts and a strict line parser for delimited input files.

Spark's CSV reader trims numbers, accepts "NaN" and "1f", skips blank lines, and does not validate
pruned columns. This parser validates every field, regardless of which columns a query selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from lexmast import schemas
from lexmast.functions.geo import has_valid_coordinates
from lexmast.functions.numbers import DECIMAL, INTEGER, all_finite

WRONG_FIELD_COUNT = "wrong number of fields"
COORDINATES_OUT_OF_RANGE = "off the map"

_PADDING = " \t"


@dataclass(frozen=True)
class Layout:
    """A delimited record format with positional, unquoted fields.

    Attributes:
        has_header: Treat the first line of every file as a header, regardless of its content.
        optional: Fields that may be empty. Empty values are parsed as null.
        forgiving: Trim spaces and tabs around fields, and ignore extra trailing fields.
        on_map_only: Require ``lon`` and ``lat`` to be within the valid coordinate range.
    """

    record: StructType
    separator: str
    has_header: bool = False
    optional: frozenset[str] = frozenset()
    forgiving: bool = False
    on_map_only: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each ``line`` into typed columns, with a rejection ``reason`` if it is invalid.

        The raw text is retained only for invalid lines.
        """
        passthrough_cols = [name for name in lines.columns if name != "line"]
        # Fast path: lines that match the full pattern skip the per-field regex checks.
        line_pattern = self.separator.join(
            self._pattern(field) for field in self.record
        )
        split_df = lines.withColumns(
            {
                "_fields": F.split("line", self.separator),
                "_plain": F.col("line").rlike(rf"\A{line_pattern}\z"),
            }
        )
        typed_df = split_df.withColumns(
            {
                field.name: self._value(index, field)
                for index, field in enumerate(self.record)
            }
        )
        return typed_df.withColumn("reason", self._reason()).select(
            *passthrough_cols,
            *self.record.names,
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason",
        )

    def is_record(self) -> Column:
        """Return a predicate that excludes header lines."""
        return F.col("line_no") != 1 if self.has_header else F.lit(True)

    def _pattern(self, field: StructField) -> str:
        if isinstance(field.dataType, IntegralType):
            pattern = INTEGER
        elif isinstance(field.dataType, FractionalType):
            pattern = DECIMAL
        else:
            pattern = f"[^{self.separator}]+"
        return f"(?:{pattern})?" if field.name in self.optional else pattern

    def _text(self, index: int) -> Column:
        text = F.get("_fields", index)
        return F.btrim(text, F.lit(_PADDING)) if self.forgiving else text

    def _value(self, index: int, field: StructField) -> Column:
        text = self._text(index)
        is_parsable = (text != "") & (
            F.col("_plain") | text.rlike(rf"\A{self._pattern(field)}\z")
        )
        return F.when(is_parsable, text.try_cast(field.dataType))

    def _reason(self) -> Column:
        field_count = F.array_size("_fields")
        expected = len(self.record)
        reason = F.when(
            field_count < expected if self.forgiving else field_count != expected,
            WRONG_FIELD_COUNT,
        )
        for index, field in enumerate(self.record):
            is_fractional = isinstance(field.dataType, FractionalType)
            is_invalid = (
                ~all_finite(field.name) if is_fractional else F.isnull(field.name)
            )
            if field.name in self.optional:
                is_invalid &= self._text(index) != ""
            reason = reason.when(is_invalid, f"bad {field.name}")
        return (
            reason.when(~has_valid_coordinates(), COORDINATES_OUT_OF_RANGE)
            if self.on_map_only
            else reason
        )


_OPTIONAL_TOWER_FIELDS = frozenset(schemas.TOWER.names) - {"radio", "lon", "lat"}

TOWERS = Layout(schemas.TOWER, ",", has_header=True, optional=_OPTIONAL_TOWER_FIELDS)
POINTS = Layout(schemas.POINT, " ")
CENTROIDS = Layout(schemas.CENTROID, " ")
ASSIGNMENTS = Layout(schemas.ASSIGNMENT, ",", has_header=True, forgiving=True)
