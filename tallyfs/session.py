"""Session construction and shared scratch space.

Jobs that write intermediate or final tables put them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
on a real cluster; only a local-mode session without a setting gets a fresh
local folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # rows of file and archive tables carry whole contents; keep Arrow
    # batches handed to Python tasks small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyfs",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the master is local does this create a
    local folder and register it, so that tests run without configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="tallyfs-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Turn a ``file:`` URI or plain path into a local file-system path."""
    if uri.startswith("file://"):
        return uri[len("file://"):] or "/"
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Python-side operators (``mapInArrow``, ``applyInPandas``) refer to
    functions of this package by module name, so the workers need it on
    their path even when the driver was started from elsewhere.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="tallyfs-pkg-")
    archive = shutil.make_archive(os.path.join(out, "tallyfs"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tallyfs")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread(df):
    """Round-robin ``df`` over the cluster's cores when it has fewer input
    partitions than cores (a few large files); otherwise leave it as read.

    Used before Python-side stages whose cost is per row of content, so a
    small table stored as one file still uses every core. Meant for
    DataFrames read straight from files (or from a checkpoint): counting the
    partitions of a plan that contains a shuffle would run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
