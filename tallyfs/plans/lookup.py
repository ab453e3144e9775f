"""Flow records in key order, in files of equal size with an index.

One subscriber's records are then found by opening a few files. Layout below the
export's folder::

    records/file_no=0/...    records in order of key, capture time and record id
    index/...                the first and last record of every file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyfs.operators.traffic import valid_flows
from tallyfs.plans.common import job_folder, store
from tallyfs.schemas import FLOW_RECORDS
from tallyfs.session import scratch_path
from tallyfs.sources.tables import read_table

ORDER = ("key", "ts", "record_id")

LOOKUP_INDEX_SQL = """
WITH o AS (SELECT key, ts, row_number() OVER (ORDER BY key, ts NULLS FIRST, record_id) - 1 AS place FROM flow_records
           WHERE key IS NOT NULL AND up_pack_num IS NOT NULL AND down_pack_num IS NOT NULL
             AND up_payload IS NOT NULL AND down_payload IS NOT NULL)
SELECT (place // 10000)::BIGINT AS file_no, arg_min_null(key, place) AS first_key, arg_min_null(ts, place) AS first_ts,
       arg_max_null(key, place) AS last_key, arg_max_null(ts, place) AS last_ts, count(*)::BIGINT AS records
FROM o GROUP BY 1
"""


def write_in_order(flows: DataFrame, folder: str, rows_per_file: int = 10_000) -> DataFrame:
    """Write ``flows`` below ``folder`` in key order and return the index of the files.

    The records are sorted by range and stored once. The number of records in each range
    then gives every record its place among all, and with it its file. Ranges are
    cut by key, time and id, so a key with many records is spread over several tasks.
    """
    spark = flows.sparkSession
    # the upper bits of the id are the range, the lower 33 the place in it
    ranges = store(flows.orderBy(*ORDER).withColumn("id", F.monotonically_increasing_id())
                   .withColumn("range", F.shiftright("id", 33)), scratch_path(spark, "ordered"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
              .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)
    files = (ranges.join(before, "range").withColumn("file_no", F.floor(place / rows_per_file))
             .repartition("file_no").sortWithinPartitions("file_no", "id").select(*flows.columns, "file_no"))
    records = store(files, f"{folder}/records", "file_no")
    at = F.struct("key", "ts")
    index = (records.groupBy("file_no").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("records"))
             .select("file_no", F.col("first.key").alias("first_key"), F.col("first.ts").alias("first_ts"),
                     F.col("last.key").alias("last_key"), F.col("last.ts").alias("last_ts"), "records"))
    return store(index, f"{folder}/index")


def records_of_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """One key's records, read from the files that may hold it."""
    files = (spark.read.parquet(f"{folder}/index").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
             .agg(F.min("file_no"), F.max("file_no")).first())
    records = spark.read.schema(StructType([*FLOW_RECORDS, StructField("file_no", LongType())])).parquet(f"{folder}/records")
    return records.where(F.col("file_no").between(*files) & (F.col("key") == key)).drop("file_no")


def keyed_lookup_export(spark: SparkSession, tables_dir: str, out: str | None = None, rows_per_file: int = 10_000) -> DataFrame:
    """Write all valid flow records in key order and return the index of the files."""
    return write_in_order(valid_flows(read_table(spark, tables_dir, "flow_records")),
                          job_folder(spark, "keyed_lookup", out), rows_per_file)
