"""Helpers shared by the end-to-end jobs: stored outputs and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfs.session import scratch_path


def job_folder(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where one run of a job writes: ``out`` when given, else a fresh scratch folder."""
    return out.rstrip("/") if out else scratch_path(spark, name)


def store(df: DataFrame, path: str, partition_by: str | list | None = None,
          mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a read of what was written.

    Returning the read-back table (rather than ``df``) cuts the lineage and
    guarantees that downstream actions cannot recompute side effects.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
    # the declared schema also reads a table without rows
    reader = df.sparkSession.read.schema(df.schema)
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def write_quarantine(df: DataFrame, folder: str) -> str:
    """Store rejected rows as the job's quarantine table; returns its path."""
    path = f"{folder}/quarantine"
    df.write.mode("errorifexists").parquet(path)
    return path
