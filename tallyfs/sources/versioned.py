"""A keyed Parquet table kept current by merges, with an applied-batch log.

Layout below the table folder::

    v-000001/ ...        one Parquet folder per version
    _log/000001.json     commit record: version number and the batch ids merged

A merge reads the current version, writes the next one with Spark, then
commits it by writing the log record (the last step, written under a
temporary name and renamed). A version folder without a log record is
ignored and rewritten by the next attempt, and a batch id already in the log
is never merged again - so rerunning a merge after a stop changes nothing.

Log records are tiny and handled on the driver through the Hadoop file
system of the session, so the table may live on any storage Spark can write.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (e.g. its temporary folder), on any
    storage the session can reach."""
    fs = _FS(spark, path)
    fs.fs.delete(fs.Path(path), True)


def stored_path_exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


def stored(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker
    exists), checked through the session's Hadoop file system."""
    return _FS(spark, path).exists(f"{path.rstrip('/')}/_SUCCESS")


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.jvm = jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.Path(path))

    def list_names(self, path: str) -> list[str]:
        p = self.Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.Path(path))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> None:
        tmp = f"{path}.tmp"
        out = self.fs.create(self.Path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self.Path(tmp), self.Path(path)):
            raise IOError(f"could not commit {path}")


class VersionedTable:
    """A table folder holding successive versions and their commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = _FS(spark, self.path)

    def _log(self) -> list[dict]:
        names = sorted(n for n in self.fs.list_names(f"{self.path}/_log") if n.endswith(".json"))
        return [json.loads(self.fs.read_text(f"{self.path}/_log/{n}")) for n in names]

    def version(self) -> int:
        log = self._log()
        return log[-1]["version"] if log else 0

    def applied(self) -> set:
        out = set()
        for rec in self._log():
            out.update(rec["batches"])
        return out

    def read(self, schema=None) -> DataFrame | None:
        """The current version, or None before the first commit (or, given
        ``schema``, an empty table of that schema)."""
        v = self.version()
        if v == 0:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path}/v-{v:06d}")

    def commit(self, df: DataFrame, batches: list) -> int:
        """Write ``df`` as the next version and record ``batches`` as merged."""
        v = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v-{v:06d}")
        self.fs.write_text_atomic(f"{self.path}/_log/{v:06d}.json",
                                  json.dumps({"version": v, "batches": [str(b) for b in batches]}))
        return v
