"""Traffic analytics over flow records: daily and hourly views, top keys,
deduplication, lateness, distinct keys and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfs.functions.kpi import is_valid_kpi, route_of
from tallyfs.schemas import COUNTERS
from tallyfs.session import checkpoint_root

FLOW_COLUMNS = ("record_id", "received_at", "ts", "key") + COUNTERS


def valid_flows(flows: DataFrame) -> DataFrame:
    return flows.filter(is_valid_kpi())


def valid_timed_flows(flows: DataFrame) -> DataFrame:
    return flows.filter(is_valid_kpi() & F.col("ts").isNotNull())


def capture_day(ts="ts"):
    """Calendar date of a zone-less (UTC) capture time."""
    return F.to_date(F.col(ts))


def capture_hour(ts="ts"):
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def key_totals_with_records(flows: DataFrame) -> DataFrame:
    """Per-key record count and counter sums over valid rows."""
    return (valid_flows(flows).groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in COUNTERS]))


def route_summary(flows: DataFrame) -> DataFrame:
    """Distinct keys, records and counter totals per route.

    Aggregates per key first (partial sums collapse hot keys map-side), then
    routes each key once and folds the per-key rows into at most two groups.
    """
    per_key = key_totals_with_records(flows).withColumn("route", route_of("key"))
    return (per_key.groupBy("route")
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("records").alias("records"),
                 *[F.sum(c).alias(c) for c in COUNTERS]))


def daily_key_totals(flows: DataFrame) -> DataFrame:
    """Counter totals per key and capture day (late rows count on their capture day)."""
    return (valid_timed_flows(flows)
            .groupBy("key", capture_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in COUNTERS]))


def hourly_route_traffic(flows: DataFrame) -> DataFrame:
    """Records and payload bytes per capture hour and route."""
    return (valid_timed_flows(flows)
            .groupBy(capture_hour().alias("hour"), route_of("key").alias("route"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("up_payload").alias("up_payload"),
                 F.sum("down_payload").alias("down_payload")))


def top_payload_keys(flows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most up plus down payload; ties by key bytes.

    The limit is the feature here: ``orderBy().limit()`` plans as a per-partition
    top-n followed by one small merge, never a global sort.
    """
    checkpoint_root(flows.sparkSession)
    per_key = (valid_flows(flows).groupBy("key")
               .agg((F.sum("up_payload") + F.sum("down_payload")).alias("total_payload"),
                    F.count(F.lit(1)).alias("records")))
    top = per_key.orderBy(F.col("total_payload").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("total_payload").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "key", "total_payload", "records")


def flow_record_dedup(flows: DataFrame) -> DataFrame:
    """One current version per record id: the row with the latest ``received_at``.

    ``max(struct(received_at, ...))`` is an ordinary aggregate, so it is
    combined map-side and a record id repeated many times costs one partial
    row per task. Ties on ``received_at`` resolve deterministically to the
    greatest row by (ts, key, counters), nulls lowest.
    """
    rest = [c for c in FLOW_COLUMNS if c not in ("record_id", "received_at")]
    latest = F.max(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("v")
    return (flows.groupBy("record_id").agg(latest)
            .select("record_id", *[F.col(f"v.{c}").alias(c) for c in ("received_at",) + tuple(rest)]))


def flow_failures(flows: DataFrame) -> DataFrame:
    """Every row failing a validation check, with its reasons in check order.

    Checks: null_key, null_counter, negative_counter, null_ts, ts_after_arrival.
    """
    any_null = None
    any_neg = None
    for c in COUNTERS:
        n = F.col(c).isNull()
        g = F.col(c) < 0
        any_null = n if any_null is None else any_null | n
        any_neg = g if any_neg is None else any_neg | g
    checks = [
        ("null_key", F.col("key").isNull()),
        ("null_counter", any_null),
        ("negative_counter", F.coalesce(any_neg, F.lit(False))),
        ("null_ts", F.col("ts").isNull()),
        ("ts_after_arrival", F.coalesce(F.col("ts") > F.col("received_at"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (flows.select("record_id", "received_at", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def late_flow_records(flows: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Rows whose arrival trails capture by strictly more than ``limit_seconds``."""
    lag = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(secs=F.lit(limit_seconds))
    return (flows.filter(F.col("ts").isNotNull() & late)
            .select("record_id", "key", "ts", "received_at", lag.cast("long").alias("lag_seconds")))


def daily_active_keys(flows: DataFrame) -> DataFrame:
    """Exact distinct keys and records per capture day and route.

    Two aggregations: (day, key) first, so each key's route is computed once
    and hot keys collapse map-side, then (day, route).
    """
    per_key = (valid_timed_flows(flows)
               .groupBy(capture_day().alias("day"), "key")
               .agg(F.count(F.lit(1)).alias("records")))
    return (per_key.groupBy("day", route_of("key").alias("route"))
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("records").alias("records")))


def approx_daily_active_keys(flows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog distinct-key estimate per capture day and route.

    Uses the DataSketches HLL aggregate: each task keeps one compact binary
    sketch per (day, route) and only sketches shuffle, so the cost does not
    grow with the number of distinct keys. With ``lg_config_k`` 14 the
    relative standard error is about 0.8%; small counts are exact. The
    sketches are mergeable, so weekly or per-route rollups can union them.
    """
    # the sketch skips empty strings, and the empty key is a key: a fixed
    # prefix keeps every key non-empty and distinct keys distinct
    sketch = F.hll_sketch_agg(F.concat(F.lit("k"), F.col("key")), lg_config_k)
    return (valid_timed_flows(flows)
            .groupBy(capture_day().alias("day"), route_of("key").alias("route"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("keys_estimate"),
                 F.count(F.lit(1)).alias("records")))


def approx_payload_percentiles(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of down payload per route from quantile sketches.

    Rank error is at most 1/accuracy of the route's row count.
    """
    q = F.percentile_approx("down_payload", [0.5, 0.9, 0.99], accuracy)
    return (valid_flows(flows)
            .groupBy(route_of("key").alias("route"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("route", "records", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitter_keys(flows: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all valid records, with their counts.

    One pass over the records: a per-key count (combined map-side, so a hot
    key costs one partial row per task) is stored in the checkpoint folder,
    the total comes from summing that much smaller table, and the same
    table is filtered against it. The counts are exact, which satisfies any
    error bound on the estimate.
    """
    checkpoint_root(flows.sparkSession)
    per_key = (valid_flows(flows).groupBy("key")
               .agg(F.count(F.lit(1)).alias("records_estimate")).checkpoint())
    n = per_key.agg(F.sum("records_estimate")).first()[0] or 0
    return per_key.filter(F.col("records_estimate") >= F.lit(share * n))


def traffic_sessions(flows: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Usage sessions of each key: records that follow each other within the pause.

    Time is cut into slots as long as the pause. All of a key's records in one slot
    belong to one session, so slots are ordinary aggregates, combined map-side, and a
    hot key costs a row per slot. Only these rows are then put in order per key.
    """
    pause = F.lit(pause_seconds * 1_000_000).cast("long")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    totals = ("records", "up_payload", "down_payload")
    slots = valid_timed_flows(flows).groupBy("key", (micros - F.pmod(micros, pause)).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("records"),
        F.sum("up_payload").alias("up_payload"), F.sum("down_payload").alias("down_payload"))
    by_time = Window.partitionBy("key").orderBy("slot")
    silence = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_time), F.col("first"))
    return (slots.withColumn("starts", F.coalesce((silence > pause).cast("int"), F.lit(1)))
            .withColumn("session", F.sum("starts").over(by_time))
            .groupBy("key", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in totals])
            .select("key", "session_start", "session_end", *totals))


def daily_total_restatements(flows: DataFrame) -> DataFrame:
    """Keys and days whose totals changed after the midnight that closed the day.

    A record's versions are put in order of arrival. A version is current until the next
    one arrives, so it counts for the closing figures if that happens after its day was
    closed, and for the final figures if it is the last. Repeated rows count once, because the
    last of them replaces the others at once.
    """
    rest = [c for c in FLOW_COLUMNS if c not in ("record_id", "received_at")]
    arrival = Window.partitionBy("record_id").orderBy("received_at", *rest)
    closed = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    versions = (flows.withColumn("replaced_at", F.lead("received_at").over(arrival))
                .filter(is_valid_kpi() & F.col("ts").isNotNull())
                .select("key", capture_day().alias("day"), "received_at", "replaced_at",
                        (F.col("up_payload") + F.col("down_payload")).alias("payload"))
                .withColumn("final", F.col("replaced_at").isNull())
                .withColumn("closing", (F.col("received_at") < closed) & (F.col("final") | (F.col("replaced_at") >= closed))))
    count = lambda which: F.count_if(F.col(which)).alias(f"{which}_records")
    payload = lambda which: F.sum(F.when(F.col(which), F.col("payload")).otherwise(0)).alias(f"{which}_payload")
    return (versions.groupBy("key", "day").agg(count("closing"), count("final"), payload("closing"), payload("final"))
            .filter("closing_records != final_records OR closing_payload != final_payload"))


def allowance_crossings(flows: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """The first moment at which each key's usage reaches ``allowance`` bytes.

    Usage is the running sum of up and down payload over the current version of every
    record. A corrected counter may be negative, so usage can fall again. Running sums
    are taken within each minute and then over the minutes, so that no task orders all
    records of a hot key. Records of the same moment count together.
    """
    minute = F.unix_date(capture_day()) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    within = Window.partitionBy("key", "minute").orderBy("ts")
    running = (valid_timed_flows(flow_record_dedup(flows))
               .select("key", "ts", minute.alias("minute"), (F.col("up_payload") + F.col("down_payload")).alias("bytes"))
               .withColumn("used", F.sum("bytes").over(within)))
    earlier = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    crossed = (running.groupBy("key", "minute").agg(F.sum("bytes").alias("bytes"), F.max("used").alias("peak"))
               .withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
               .groupBy("key").agg(F.sum("bytes").alias("total_bytes"), F.min(
                   F.when(F.col("before") + F.col("peak") >= allowance, F.struct("minute", "before"))).alias("first"))
               .where("first is not null").select("key", "total_bytes", "first.minute", "first.before"))
    used = F.col("before") + F.col("used")
    return (running.join(crossed, ["key", "minute"]).where(used >= allowance)
            .groupBy("key", "total_bytes").agg(F.min(F.struct("ts", used.alias("used"))).alias("at"))
            .select("key", F.col("at.ts").alias("crossed_at"), F.col("at.used").alias("used_bytes"), "total_bytes"))
