"""Discovers the built-in analyses and indexes them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexmast.plans import clustering, files, learning, reports, spatial, towers, words


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the analysis modules' public functions, keyed by names such as "word-count"."""
    return {
        name.replace("_", "-"): function
        for module in (words, towers, files, clustering, spatial, learning, reports)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
