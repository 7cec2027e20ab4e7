"""The record types of the input and output files."""

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in fields.items()])


# The first line of a tower export. Its fields are bound by position, not by these names.
TOWER_HEADER = "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"

TOWER = _build_schema(
    radio=StringType,
    mcc=LongType,
    net=LongType,
    area=LongType,
    cell=LongType,
    unit=LongType,
    lon=FloatType,
    lat=FloatType,
    range_m=LongType,
    samples=LongType,
    changeable=LongType,
    created=LongType,
    updated=LongType,
    average_signal=LongType,
)
TOWER_UPDATE = StructType(
    [*_build_schema(update_id=LongType, arrived_at=TimestampType), *TOWER]
)
POINT = _build_schema(x=DoubleType, y=DoubleType)
CENTROID = _build_schema(id=IntegerType, x=DoubleType, y=DoubleType)
ASSIGNMENT = _build_schema(centroid=IntegerType, lon=DoubleType, lat=DoubleType)
BOOK_LINE = _build_schema(
    book_id=LongType, line_no=LongType, text=StringType, sent_at=TimestampType
)
WORD_COUNT = _build_schema(word=StringType, occurences=LongType)
