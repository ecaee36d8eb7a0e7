"""Joins of tables that both grow with the data.

Spark sends a table to the driver and on to all executors when it estimates that the
table is small. The estimate follows the size of the Parquet files: it knows neither
how well they were compressed nor how many rows ``explode`` adds, so a table of
accounts by days or hours can seem small and fill the driver's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` by sorting both sides, whatever their estimated sizes."""
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)
