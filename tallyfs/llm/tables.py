"""Intermediate tables of jobs with several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast table of this many narrow rows takes some tens of megabytes.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back. What follows neither
    computes it again nor depends on the executors that made it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= rows else table
