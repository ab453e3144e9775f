"""Structured Streaming jobs over flow records landing as Parquet files.

Each job reads a landing folder as a stream with the declared schema, keeps
its progress in a checkpoint folder, and can be stopped and started again at
any point without losing or double-counting a row:

* appends go to Spark's file sink, whose commit log makes them exactly-once;
* running totals keep their state in Spark's checkpointed state store and
  write each batch's changed keys under the batch id, so a replayed batch
  overwrites its own output;
* keyed upserts append each batch's rows under the batch id and fold the
  change log with the merge rule when read;
* the small hourly table is merged in ``foreachBatch`` into a
  :class:`~tallyfs.sources.versioned.VersionedTable` whose log records the
  micro-batch ids already merged, so a replayed batch is skipped.

``run`` processes everything available and returns (``availableNow``);
the same query definitions run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfs.functions.kpi import is_valid_kpi, route_of
from tallyfs.operators.upserts import newest_wins
from tallyfs.schemas import COUNTERS, FLOW_RECORDS
from tallyfs.sources.versioned import VersionedTable, stored_path_exists

FLOW_COLUMNS = ("record_id", "received_at", "ts", "key") + COUNTERS
HOURLY_SCHEMA = "hour timestamp_ntz, route int, records bigint, up_payload bigint, down_payload bigint"


def flow_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of flow records (declared schema). A batch
    takes all files that wait, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(FLOW_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def route_totals(spark: SparkSession, landing: str, work: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Running per-key totals with routes; invalid rows go to
    ``work/quarantine``. Returns the current totals.

    The totals are a stateful streaming aggregation (its state store is
    checkpointed), run in update mode: each micro-batch emits only the keys
    whose totals changed, and ``foreachBatch`` writes them to
    ``work/changes/batch_id=N``, overwriting that folder if the batch is
    replayed. Per batch the work is proportional to the changed keys, not
    to the whole table. The current totals are the latest change per key,
    read with ``max_by`` aggregates that combine map-side.
    """
    stream = flow_stream(spark, landing, files_per_batch)
    ok = is_valid_kpi()
    _run(stream.filter(~ok).writeStream.format("parquet").option("path", f"{work}/quarantine"),
         f"{work}/checkpoint-quarantine")
    totals = stream.filter(ok).groupBy("key").agg(*[F.sum(c).alias(c) for c in COUNTERS])

    def changes(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")

    _run(totals.writeStream.outputMode("update").foreachBatch(changes), f"{work}/checkpoint")
    return current_totals(spark, f"{work}/changes")


def current_totals(spark: SparkSession, changes: str) -> DataFrame:
    """Latest totals per key from a folder of per-batch changes."""
    schema = "key string, " + ", ".join(f"{c} bigint" for c in COUNTERS) + ", batch_id bigint"
    if stored_path_exists(spark, changes):
        log = spark.read.schema(schema).parquet(changes)
    else:
        log = spark.createDataFrame([], schema)
    latest = log.groupBy("key").agg(*[F.max_by(c, "batch_id").alias(c) for c in COUNTERS])
    return latest.select("key", route_of("key").alias("route"), *COUNTERS)


def route_sink(spark: SparkSession, landing: str, work: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Append every valid record with its route to ``work/routed``
    (partitioned by route) and invalid ones to ``work/quarantine``; both are
    file sinks, exactly-once across restarts. Returns the routed folder."""
    stream = flow_stream(spark, landing, files_per_batch)
    ok = is_valid_kpi()
    routed = stream.filter(ok).select("record_id", "received_at", "key", *COUNTERS,
                                      route_of("key").alias("route"))
    _run(routed.writeStream.format("parquet").option("path", f"{work}/routed").partitionBy("route"),
         f"{work}/checkpoint-routed")
    _run(stream.filter(~ok).writeStream.format("parquet").option("path", f"{work}/quarantine"),
         f"{work}/checkpoint-quarantine")
    out = spark.read.parquet(f"{work}/routed")
    return out.select("record_id", "received_at", "key", *COUNTERS, F.col("route").cast("int").alias("route"))


def _hourly(stream: DataFrame) -> DataFrame:
    return stream.groupBy(F.window("ts", "1 hour").alias("w"), route_of("key").alias("route")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("up_payload").alias("up_payload"),
        F.sum("down_payload").alias("down_payload"))


def hourly_traffic(spark: SparkSession, landing: str, work: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Hourly per-route windows on capture time that keep counting late rows.

    No watermark: the state holds one row per (hour, route), which grows by
    48 rows a day, so every late row still updates its window. Updated
    windows are merged into ``work/hourly`` by key in ``foreachBatch``.
    """
    table = VersionedTable(spark, f"{work}/hourly")
    valid = flow_stream(spark, landing, files_per_batch).filter(is_valid_kpi() & F.col("ts").isNotNull())
    agg = _hourly(valid).select(F.col("w.start").alias("hour"), "route", "records", "up_payload",
                                "down_payload")

    def merge(batch: DataFrame, batch_id: int):
        if str(batch_id) in table.applied():
            return
        current = table.read()
        merged = batch if current is None else \
            current.join(batch.select("hour", "route"), ["hour", "route"], "left_anti").unionByName(batch)
        table.commit(merged, [batch_id])

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), f"{work}/checkpoint")
    return table.read(HOURLY_SCHEMA).select(F.col("hour").cast("timestamp_ntz").alias("hour"),
                               F.col("route").cast("int").alias("route"), "records", "up_payload",
                               "down_payload")


def hourly_traffic_watermarked(spark: SparkSession, landing: str, work: str,
                               delay: str = "2 hours",
        files_per_batch: int | None = None) -> DataFrame:
    """Hourly per-route windows with a watermark: each window is appended
    once, after the watermark passes its end, and rows later than the
    watermark are dropped.

    Rows whose capture time is after their arrival (clock skew) go to the
    quarantine instead of moving the watermark a day ahead, which would
    drop the on-time rows behind them.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        raise ValueError("event-time watermarks need a UTC session (spark.sql.session.timeZone)")
    stream = flow_stream(spark, landing, files_per_batch)
    ok = is_valid_kpi() & F.col("ts").isNotNull() & (F.col("ts") <= F.col("received_at"))
    # watermarks need a zoned timestamp; in a UTC session the cast keeps the wall-clock value
    timed = stream.filter(ok).withColumn("ts", F.col("ts").cast("timestamp"))
    agg = _hourly(timed.withWatermark("ts", delay)).select(
        F.col("w.start").alias("hour"), "route", "records", "up_payload", "down_payload")
    _run(agg.writeStream.outputMode("append").format("parquet").option("path", f"{work}/hourly"),
         f"{work}/checkpoint")
    _run(stream.filter(~ok).writeStream.format("parquet").option("path", f"{work}/quarantine"),
         f"{work}/checkpoint-quarantine")
    return spark.read.parquet(f"{work}/hourly").select(
        F.col("hour").cast("timestamp_ntz").alias("hour"), F.col("route").cast("int").alias("route"),
        "records", "up_payload", "down_payload")


def flow_upsert(spark: SparkSession, landing: str, work: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Merge streamed records into a table keyed by record id: a later
    ``received_at`` replaces the stored row, an equal or earlier one changes
    nothing.

    Each micro-batch appends its rows under its batch id
    (``work/changes/batch_id=N``, overwritten if the batch is replayed), so a
    batch costs what it holds, not the size of the table. The current table
    folds the change log with the merge rule: per record id the greatest
    ``received_at`` wins, and among equal ones the earliest batch.
    """
    def changes(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")

    _run(flow_stream(spark, landing, files_per_batch).writeStream.foreachBatch(changes), f"{work}/checkpoint")
    schema = T.StructType(FLOW_RECORDS.fields + [T.StructField("batch_id", T.LongType())])
    if stored_path_exists(spark, f"{work}/changes"):
        log = spark.read.schema(schema).parquet(f"{work}/changes")
    else:
        log = spark.createDataFrame([], schema)
    return newest_wins(None, log, "record_id", "received_at", FLOW_COLUMNS, seq="batch_id")
