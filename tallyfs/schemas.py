"""Declared schemas of the input tables and of the canonical outputs.

Every reader declares its schema; nothing is inferred.
"""

from pyspark.sql import types as T

COUNTERS = ("up_pack_num", "down_pack_num", "up_payload", "down_payload")

FLOW_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("key", T.StringType()),
    T.StructField("up_pack_num", T.LongType()),
    T.StructField("down_pack_num", T.LongType()),
    T.StructField("up_payload", T.LongType()),
    T.StructField("down_payload", T.LongType()),
])

FLOW_PACKED = T.StructType([
    T.StructField("packed_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("record", T.BinaryType()),
])

FS_ROOTS = T.StructType([
    T.StructField("root_id", T.LongType()),
    T.StructField("root", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("default_block_size", T.LongType()),
    T.StructField("default_replication", T.IntegerType()),
])

FS_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("root_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("is_symlink", T.BooleanType()),
    T.StructField("link_target", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("permission", T.StringType()),
    T.StructField("replication", T.IntegerType()),
    T.StructField("block_size", T.LongType()),
])

FILE_BLOBS = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

COPY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("overwrite", T.BooleanType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLES = {
    "flow_records": FLOW_RECORDS,
    "flow_packed": FLOW_PACKED,
    "fs_roots": FS_ROOTS,
    "fs_entries": FS_ENTRIES,
    "file_blobs": FILE_BLOBS,
    "archives": ARCHIVES,
    "copy_requests": COPY_REQUESTS,
}

# Canonical table shapes used between operators.
KPI = T.StructType([T.StructField("key", T.StringType())]
                   + [T.StructField(c, T.LongType()) for c in COUNTERS])

LISTING = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("is_symlink", T.BooleanType()),
    T.StructField("length", T.LongType()),
])

FILE_STATUS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("replication", T.IntegerType()),
    T.StructField("block_size", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("permission", T.StringType()),
])

BLOBS = T.StructType([
    T.StructField("rel_path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MEMBERS = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
