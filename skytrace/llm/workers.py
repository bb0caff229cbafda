"""Python functions on Arrow data inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytrace.session import importable


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """`df.mapInArrow` with this package importable."""
    return importable(df).mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """`applyInArrow` on the groups of `keys`, with this package importable."""
    return importable(df).groupBy(*keys).applyInArrow(function, schema)
