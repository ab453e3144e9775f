"""Streaming ingest of files landing in a watched folder, each file once.

Spark's own file stream skips names starting with '.' or '_', and here every
file counts, so the folder is read through a small Python streaming data
source. Its offsets are positions in a discovery log kept next to the
checkpoint: each trigger appends newly seen files to the log (durably,
before the offset is returned) and a micro-batch reads the log slice between
two offsets, split into partitions that executors read. Spark's checkpoint
records which offsets were committed and the file sink's commit log makes
the output exactly-once, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "rel_path string, length bigint, content binary"
FILES_PER_PARTITION = 64


def watched_folder_source():
    """The ``watched_folder`` streaming data source class.

    Built inside a function so that Spark ships the classes by value to the
    Python processes that plan and read the stream, which need not have this
    package on their path.
    """
    import json
    import os

    class _Slice(InputPartition):
        def __init__(self, folder: str, paths: list):
            self.folder = folder
            self.paths = paths


    class _FolderReader(DataSourceStreamReader):
        def __init__(self, options):
            def local(uri):
                return uri[len("file://"):] if uri.startswith("file://") else \
                    uri[len("file:"):] if uri.startswith("file:") else uri
            self.folder = local(options["path"]).rstrip("/")
            self.log = local(options["discovery_log"])
            self._cache = None

        def _known(self) -> list:
            # read the durable log once per query run, then keep it in memory
            if self._cache is None:
                self._cache = []
                if os.path.exists(self.log):
                    with open(self.log, encoding="utf-8") as f:
                        self._cache = [json.loads(line) for line in f if line.strip()]
            return self._cache

        def initialOffset(self):
            return {"files": 0}

        def latestOffset(self):
            known = self._known()
            seen = set(known)
            new = []
            for d, _, files in os.walk(self.folder):
                for name in files:
                    rel = os.path.relpath(os.path.join(d, name), self.folder).replace(os.sep, "/")
                    if rel not in seen:
                        new.append(rel)
            if new:
                new.sort()
                os.makedirs(os.path.dirname(self.log), exist_ok=True)
                with open(self.log, "a", encoding="utf-8") as f:
                    for rel in new:
                        f.write(json.dumps(rel) + "\n")
                    f.flush()
                    os.fsync(f.fileno())
                known.extend(new)
            return {"files": len(known)}

        def partitions(self, start, end):
            paths = self._known()[start["files"]:end["files"]]
            return [_Slice(self.folder, paths[i:i + FILES_PER_PARTITION])
                    for i in range(0, len(paths), FILES_PER_PARTITION)]

        def read(self, partition):
            for rel in partition.paths:
                with open(os.path.join(partition.folder, rel), "rb") as f:
                    data = f.read()
                yield (rel, len(data), data)

        def commit(self, end):
            pass


    class WatchedFolder(DataSource):
        """Streaming source ``watched_folder``: one row per file below ``path``."""

        @classmethod
        def name(cls):
            return "watched_folder"

        def schema(self):
            return SCHEMA

        def streamReader(self, schema):
            return _FolderReader(self.options)

    return WatchedFolder


def file_ingest_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Load every file that has landed below ``folder`` into ``work/files``
    (rel_path, length, content) and return the table; rerunning picks up
    only files that landed since."""
    from tallyfs.session import ship_package
    ship_package(spark)
    spark.dataSource.register(watched_folder_source())
    stream = (spark.readStream.format("watched_folder").option("path", folder)
              .option("discovery_log", f"{work}/discovered.jsonl").load())
    q = (stream.writeStream.format("parquet").option("path", f"{work}/files")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{work}/files")
