"""Operators over tables of stored files (``rel_path``, ``length``, ``content``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfs.session import scratch_path, ship_package


def dir_of(rel_path="rel_path") -> Column:
    """Directory part of a relative path: everything before its last '/'."""
    return F.regexp_extract(F.col(rel_path), r"^(.*)/", 1)


def name_of(rel_path="rel_path") -> Column:
    return F.substring_index(F.col(rel_path), "/", -1)


def blob_checksums(blobs: DataFrame) -> DataFrame:
    """True byte length, MD5 and SHA-256 of every stored file (raw bytes)."""
    c = F.col("content")
    return blobs.select("blob_id", "rel_path", F.octet_length(c).cast("long").alias("length"),
                        F.md5(c).alias("content_md5"), F.sha2(c, 256).alias("content_sha256"))


def blob_length_mismatch(blobs: DataFrame) -> DataFrame:
    """Files whose recorded length is missing or differs from the stored bytes."""
    actual = F.octet_length("content").cast("long")
    return (blobs.filter(F.col("length").isNull() | (F.col("length") != actual))
            .select("blob_id", "rel_path", F.col("length").alias("recorded_length"),
                    actual.alias("actual_length")))


def duplicate_content_files(blobs: DataFrame) -> DataFrame:
    """Files whose non-empty content occurs in two or more files.

    Every file is read and digested once. The digests are stored in the
    checkpoint folder, so only paths, lengths and digests are shuffled. Group
    sizes come from an aggregation joined back on the digest, so a very common
    content value is a skewed join that adaptive execution splits, not one
    task's group.
    """
    spark, folder = blobs.sparkSession, scratch_path(blobs.sparkSession, "digests")
    digests = blobs.filter(F.octet_length("content") > 0).select(
        "rel_path", F.sha2("content", 256).alias("content_sha256"), F.octet_length("content").cast("long").alias("length"))
    digests.write.parquet(folder)
    keyed = spark.read.schema(digests.schema).parquet(folder)
    groups = (keyed.groupBy("content_sha256", "length").agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    return keyed.join(groups, ["content_sha256", "length"]).select(
        "rel_path", "content_sha256", "copies", "length")


PLAN_SCHEMA = T.StructType([
    T.StructField("rel_path", T.StringType()), T.StructField("dir", T.StringType()),
    T.StructField("group_no", T.IntegerType()), T.StructField("size", T.LongType())])


def _fill_groups(target_bytes: int):
    def fill(batches):
        import pyarrow as pa
        cur_dir, group, used = None, -1, 0
        for batch in batches:
            paths = batch.column("rel_path").to_pylist()
            dirs = batch.column("dir").to_pylist()
            sizes = batch.column("size").to_pylist()
            groups = []
            for d, s in zip(dirs, sizes):
                if d != cur_dir:
                    cur_dir, group, used = d, 0, s
                elif used + s > target_bytes:
                    group, used = group + 1, s
                else:
                    used += s
                groups.append(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(dirs, pa.string()),
                 pa.array(groups, pa.int32()), pa.array(sizes, pa.int64())],
                schema=pa.schema([("rel_path", pa.string()), ("dir", pa.string()),
                                  ("group_no", pa.int32()), ("size", pa.int64())]))
    return fill


def compaction_plan(blobs: DataFrame, target_bytes: int = 1 << 26) -> DataFrame:
    """Assign each directory's files, in byte order of path, to merge groups
    of at most ``target_bytes`` (a larger file sits alone).

    The fill is sequential by definition, so it is a streaming pass over
    sorted rows: hash-partition by directory, sort within partitions by
    (dir, rel_path), then one ``mapInArrow`` carries the running fill across
    batches. Only (rel_path, size) travel - never content - and memory per
    task is constant however many files one directory holds.
    """
    ship_package(blobs.sparkSession)
    sized = blobs.select("rel_path", dir_of().alias("dir"),
                         F.octet_length("content").cast("long").alias("size"))
    ordered = sized.repartition("dir").sortWithinPartitions("dir", "rel_path")
    return ordered.mapInArrow(_fill_groups(target_bytes), PLAN_SCHEMA)
