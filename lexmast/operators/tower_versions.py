"""Selects the latest version of each cell from an export and its subsequent updates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.operators.towers import CELL_KEY
from lexmast.schemas import TOWER


def has_cell_key() -> Column:
    """True if every cell key column is non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in CELL_KEY))


def to_tower_versions(df: DataFrame) -> DataFrame:
    """Align export rows or updates to one schema: tower columns, ``update_id`` and ``row_id``."""
    sequence_cols = (
        (F.col(name) if name in df.columns else F.lit(None).cast("long")).alias(name)
        for name in ("update_id", "row_id")
    )
    return df.select(*TOWER.names, *sequence_cols)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by cell key, keeping the latest ``updated`` and dropping incomplete keys.

    Null timestamps sort earliest. Ties prefer updates over export rows, then the highest id. The
    operation is idempotent and does not depend on row order or duplicates.
    """
    value_cols = [name for name in versions.columns if name not in CELL_KEY]
    latest = F.max_by(F.struct(*value_cols), F.struct("updated", "update_id", "row_id"))
    grouped_by_cell = versions.where(has_cell_key()).groupBy(*CELL_KEY)
    return grouped_by_cell.agg(latest.alias("winner")).select(*CELL_KEY, "winner.*")
