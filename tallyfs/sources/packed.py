"""Packed 32-byte counter records: the keyed Parquet container and bare
concatenated record files.

The keyed container is a Parquet table ``(key string, record binary)``;
decoding it is pure column expressions. Bare record files are split into
byte ranges that are multiples of 32, read in parallel and decoded with NumPy
inside the tasks, so one large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfs.functions.kpi import RECORD_BYTES, is_decodable, pack_record, unpack_record
from tallyfs.operators.kpi import Split
from tallyfs.schemas import COUNTERS
from tallyfs.session import scratch_path, ship_package
from tallyfs.sources.listing import list_tree

RANGE_BYTES = 64 << 20  # bytes per read task; a multiple of the record size
RAW_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in COUNTERS])


def kpi_write_binary(kpi: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(key, record)`` with the packed 32-byte record to Parquet."""
    kpi.select("key", pack_record().alias("record")).write.mode(mode).parquet(path)


def decode_packed(df: DataFrame, record: str = "record", keep=("packed_id", "key")) -> Split:
    """Decode packed records; null or wrong-length records are set aside with
    their byte length."""
    ok = is_decodable(record)
    valid = df.filter(ok).select(*keep, *unpack_record(record))
    rejected = df.filter(~ok).select(*[c for c in keep if c != "key"],
                                     F.octet_length(record).cast("long").alias("length"))
    return Split(valid, rejected)


def kpi_read_binary(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Load packed records into typed counters.

    ``raw=False``: ``path`` is the keyed Parquet container; rows whose record
    is not 32 bytes raise. ``raw=True``: ``path`` holds bare concatenated
    records; a file whose length is not a multiple of 32 fails the job.
    """
    if not raw:
        df = spark.read.parquet(path)
        return df.select("key", *[F.when(is_decodable("record"), c).otherwise(
            F.raise_error(F.lit("packed record is not 32 bytes"))).alias(n)
            for c, n in zip(unpack_record("record"), COUNTERS)])
    return read_raw_records(spark, path)


def _decode_ranges(batches):
    import numpy as np
    import pyarrow as pa

    from tallyfs.sources.storage import read_range

    for batch in batches:
        for uri, offset, length in zip(batch.column("path").to_pylist(),
                                       batch.column("offset").to_pylist(),
                                       batch.column("length").to_pylist()):
            data = read_range(uri, offset, length)
            arr = np.frombuffer(data, dtype=">i8").reshape(-1, 4).astype(np.int64)
            # a range at a time, so a task never holds more than one
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(arr[:, i]), pa.int64()) for i in range(4)], names=list(COUNTERS))


def read_raw_records(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read bare concatenated 32-byte records below ``path`` in parallel.

    Every file counts, also those whose names start with ``_`` or ``.``. Each file is cut into
    ranges of ``range_bytes`` (a multiple of 32); ranges are spread over tasks
    by a round-robin repartition and decoded with NumPy.
    """
    assert range_bytes % RECORD_BYTES == 0
    roots = spark.createDataFrame([(path, path)], "root string, dir string")
    files = list_tree(spark, roots, scratch_path(spark, "raw-files")).filter(~F.col("is_dir")).select("path", "length")
    checked = files.select(
        "path",
        F.when(F.col("length") % RECORD_BYTES == 0, F.col("length"))
        .otherwise(F.raise_error(F.concat(F.lit("raw record file length is not a multiple of 32: "),
                                          F.col("path")))).alias("length"))
    ranges = (checked.filter(F.col("length") > 0)
              .select("path", "length",
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           ((F.col("length") - 1) / range_bytes).cast("long")))
                      .alias("i"))
              .select("path", (F.col("i") * range_bytes).alias("offset"),
                      F.least(F.lit(range_bytes).cast("long"),
                              F.col("length") - F.col("i") * range_bytes).alias("length")))
    ship_package(spark)
    n = max(spark.sparkContext.defaultParallelism, 1)
    return ranges.repartition(n).mapInArrow(_decode_ranges, RAW_SCHEMA)
