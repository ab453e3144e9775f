"""Jobs over the ``flow_records`` table (probe flow records).

Every job takes the session and the folder holding the input tables, reads
``flow_records`` with its declared schema and returns a DataFrame. Jobs whose
purpose includes validation store the rejected rows as a quarantine table
below the job folder (see :mod:`tallyfs.plans.common`).

The ``*_SQL`` constants state the same results in plain SQL over a view named
``flow_records``; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.functions.kpi import (counters_text, is_valid_kpi, keyed_text, line_safe_key, pack_record,
                                  record_hex, route_of)
from tallyfs.operators import traffic as ops
from tallyfs.operators.kpi import route_totals, split_valid
from tallyfs.plans.common import job_folder, store, write_quarantine
from tallyfs.schemas import COUNTERS
from tallyfs.sources.tables import read_table

# Route of a key in SQL: UTF-16 length is code points plus one per
# supplementary-plane character.
ROUTE_SQL = (r"CASE WHEN length(key) + length(regexp_replace(key, '[^\x{10000}-\x{10FFFF}]', '', 'g')) = 11"
             r" THEN 0 ELSE 1 END")
VALID_SQL = ("key IS NOT NULL AND up_pack_num IS NOT NULL AND down_pack_num IS NOT NULL"
             " AND up_payload IS NOT NULL AND down_payload IS NOT NULL")


def flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_records")


# ---------------------------------------------------------------- entry job

ROUTE_TOTALS_SQL = f"""
SELECT key, {ROUTE_SQL} AS route,
       sum(up_pack_num)::BIGINT AS up_pack_num, sum(down_pack_num)::BIGINT AS down_pack_num,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM flow_records WHERE {VALID_SQL} GROUP BY key
"""


def traffic_route_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate flow records, total the counters per key, route keys and store
    the totals partitioned by route.

    Plan: one column-pruned scan, partial aggregation per key, one shuffle on
    the key, final aggregation; routing is computed once per key. The totals
    are written with ``partitionBy('route')`` so readers prune by route; the
    returned DataFrame is a read of that table.
    """
    folder = job_folder(spark, "traffic_route_totals", out)
    split = split_valid(flows(spark, tables_dir))
    write_quarantine(split.rejected, folder)
    totals = store(route_totals(split.valid), f"{folder}/totals", partition_by="route")
    return totals.select("key", F.col("route").cast("int").alias("route"), *COUNTERS)


# --------------------------------------------------- record-level projections

KPI_PROJECTION_SQL = f"""
SELECT record_id, key, up_pack_num, down_pack_num, up_payload, down_payload
FROM flow_records WHERE {VALID_SQL}
"""

KPI_ROUTING_SQL = f"SELECT record_id, key, {ROUTE_SQL} AS route FROM flow_records WHERE {VALID_SQL}"

KPI_TEXT_LINES_SQL = f"""
SELECT record_id, concat_ws(chr(9), up_pack_num, down_pack_num, up_payload, down_payload) AS line
FROM flow_records WHERE {VALID_SQL}
"""

KPI_RECORD_HEX_SQL = f"""
SELECT record_id, key,
       lpad(upper(hex(up_pack_num)), 16, '0') || lpad(upper(hex(down_pack_num)), 16, '0') ||
       lpad(upper(hex(up_payload)), 16, '0') || lpad(upper(hex(down_payload)), 16, '0') AS record_hex
FROM flow_records WHERE {VALID_SQL}
"""


def _valid_with_quarantine(spark: SparkSession, tables_dir: str, name: str, out: str | None):
    folder = job_folder(spark, name, out)
    split = split_valid(flows(spark, tables_dir))
    write_quarantine(split.rejected, folder)
    return split.valid


def kpi_projection(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Project flow records to record id, key and the four counters; rows with a
    null key or counter go to the quarantine table."""
    valid = _valid_with_quarantine(spark, tables_dir, "kpi_projection", out)
    return valid.select("record_id", "key", *COUNTERS)


def kpi_routing(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Tag every valid flow record with its route."""
    valid = _valid_with_quarantine(spark, tables_dir, "kpi_routing", out)
    return valid.select("record_id", "key", route_of("key").alias("route"))


def kpi_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each valid record's counters in the record's text form (no key)."""
    valid = _valid_with_quarantine(spark, tables_dir, "kpi_text_lines", out)
    return valid.select("record_id", counters_text().alias("line"))


def kpi_record_encoding(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each valid record's packed 32-byte form as 64 upper-case hex digits."""
    valid = _valid_with_quarantine(spark, tables_dir, "kpi_record_encoding", out)
    return valid.select("record_id", "key", record_hex().alias("record_hex"))


# ------------------------------------------------------------------ exports

TEXT_EXPORT_SQL = f"""
SELECT {ROUTE_SQL} AS route,
       concat_ws(chr(9), key, up_pack_num, down_pack_num, up_payload, down_payload) AS line
FROM flow_records
WHERE {VALID_SQL} AND NOT regexp_matches(key, '[\\t\\r\\n]')
"""

BINARY_EXPORT_SQL = f"""
SELECT key, unhex(lpad(hex(up_pack_num), 16, '0') || lpad(hex(down_pack_num), 16, '0') ||
                  lpad(hex(up_payload), 16, '0') || lpad(hex(down_payload), 16, '0')) AS record
FROM flow_records WHERE {VALID_SQL}
"""


def write_text_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write ``(route, line)`` rows as text files partitioned by route and return
    the lines read back from the folder (a route without rows has no folder)."""
    lines.write.mode("errorifexists").partitionBy("route").option("lineSep", "\n").text(path)
    back = (lines.sparkSession.read.schema("value string, route int").option("lineSep", "\n")
            .option("basePath", path).text(path))
    return back.select(F.col("route").cast("int").alias("route"), F.col("value").alias("line"))


def traffic_text_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write valid flow records as ``key TAB counters`` lines split by route.

    Keys holding a tab, CR or LF cannot be written as one line and are
    quarantined with the null rows. Text output is used (not CSV), so keys
    keep leading and trailing spaces and are never quoted.
    """
    folder = job_folder(spark, "traffic_text_export", out)
    src = flows(spark, tables_dir)
    writable = is_valid_kpi() & line_safe_key("key")
    write_quarantine(src.filter(~writable), folder)
    lines = src.filter(writable).select(route_of("key").alias("route"), keyed_text().alias("line"))
    return write_text_lines(lines, f"{folder}/lines")


def traffic_binary_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every valid record as ``(key, record)`` with the packed 32-byte
    record and return what is read back from the written table."""
    folder = job_folder(spark, "traffic_binary_export", out)
    split = split_valid(flows(spark, tables_dir))
    write_quarantine(split.rejected, folder)
    return store(split.valid.select("key", pack_record().alias("record")), f"{folder}/records")


# ----------------------------------------------------------- per-key totals

KEY_TOTALS_SQL = f"""
SELECT key, count(*)::BIGINT AS records,
       sum(up_pack_num)::BIGINT AS up_pack_num, sum(down_pack_num)::BIGINT AS down_pack_num,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM flow_records WHERE {VALID_SQL} GROUP BY key
"""


def kpi_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count and the four counter sums per key over valid records."""
    return ops.key_totals_with_records(flows(spark, tables_dir))


ROUTE_SUMMARY_SQL = f"""
SELECT {ROUTE_SQL} AS route, count(DISTINCT key)::BIGINT AS keys, count(*)::BIGINT AS records,
       sum(up_pack_num)::BIGINT AS up_pack_num, sum(down_pack_num)::BIGINT AS down_pack_num,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM flow_records WHERE {VALID_SQL} GROUP BY 1
"""


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys, records and counter totals for each of the two routes."""
    return ops.route_summary(flows(spark, tables_dir))


DAILY_KEY_TOTALS_SQL = f"""
SELECT key, CAST(ts AS DATE) AS day, count(*)::BIGINT AS records,
       sum(up_pack_num)::BIGINT AS up_pack_num, sum(down_pack_num)::BIGINT AS down_pack_num,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM flow_records WHERE {VALID_SQL} AND ts IS NOT NULL GROUP BY 1, 2
"""


def daily_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter totals per key and capture day."""
    return ops.daily_key_totals(flows(spark, tables_dir))


HOURLY_ROUTE_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, {ROUTE_SQL} AS route, count(*)::BIGINT AS records,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM flow_records WHERE {VALID_SQL} AND ts IS NOT NULL GROUP BY 1, 2
"""


def hourly_route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per capture hour and route, for load curves."""
    return ops.hourly_route_traffic(flows(spark, tables_dir))


TOP_PAYLOAD_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_payload DESC, key) AS INTEGER) AS rank,
       key, total_payload, records
FROM (SELECT key, (sum(up_payload) + sum(down_payload))::BIGINT AS total_payload,
             count(*)::BIGINT AS records
      FROM flow_records WHERE {VALID_SQL} GROUP BY key)
ORDER BY total_payload DESC, key LIMIT 100
"""


def top_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred keys with the most up plus down payload bytes."""
    return ops.top_payload_keys(flows(spark, tables_dir), 100)


FLOW_DEDUP_SQL = """
SELECT record_id, received_at, ts, key, up_pack_num, down_pack_num, up_payload, down_payload
FROM flow_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, ts DESC NULLS LAST,
    key DESC NULLS LAST, up_pack_num DESC NULLS LAST, down_pack_num DESC NULLS LAST,
    up_payload DESC NULLS LAST, down_payload DESC NULLS LAST) = 1
"""


def flow_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per record id (latest re-sent correction wins)."""
    return ops.flow_record_dedup(flows(spark, tables_dir))


FLOW_QUARANTINE_SQL = """
SELECT record_id, received_at, reasons FROM (
  SELECT record_id, received_at, list_filter([
    CASE WHEN key IS NULL THEN 'null_key' END,
    CASE WHEN up_pack_num IS NULL OR down_pack_num IS NULL OR up_payload IS NULL
              OR down_payload IS NULL THEN 'null_counter' END,
    CASE WHEN up_pack_num < 0 OR down_pack_num < 0 OR up_payload < 0 OR down_payload < 0
         THEN 'negative_counter' END,
    CASE WHEN ts IS NULL THEN 'null_ts' END,
    CASE WHEN ts > received_at THEN 'ts_after_arrival' END], lambda x: x IS NOT NULL) AS reasons
  FROM flow_records)
WHERE len(reasons) > 0
"""


def flow_record_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate raw flow records and store every failing row with its reasons."""
    folder = job_folder(spark, "flow_record_quarantine", out)
    return store(ops.flow_failures(flows(spark, tables_dir)), f"{folder}/quarantine")


LATE_FLOW_RECORDS_SQL = """
SELECT record_id, key, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM flow_records
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000::BIGINT
"""


def late_flow_records(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Records that arrived more than ``limit_seconds`` after capture."""
    return ops.late_flow_records(flows(spark, tables_dir), limit_seconds)


DAILY_ACTIVE_KEYS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, {ROUTE_SQL} AS route, count(DISTINCT key)::BIGINT AS keys,
       count(*)::BIGINT AS records
FROM flow_records WHERE {VALID_SQL} AND ts IS NOT NULL GROUP BY 1, 2
"""


def daily_active_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct keys and records per capture day and route."""
    return ops.daily_active_keys(flows(spark, tables_dir))


def approx_daily_active_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct keys per capture day and route (under 1% error)."""
    return ops.approx_daily_active_keys(flows(spark, tables_dir))


def approx_payload_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Down-payload median, p90 and p99 per route from quantile sketches."""
    return ops.approx_payload_percentiles(flows(spark, tables_dir))


HEAVY_HITTER_KEYS_SQL = f"""
WITH v AS (SELECT key FROM flow_records WHERE {VALID_SQL}),
     k AS (SELECT key, count(*)::BIGINT AS records_estimate FROM v GROUP BY key)
SELECT key, records_estimate FROM k WHERE records_estimate >= 0.01 * (SELECT count(*) FROM v)
"""


def heavy_hitter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying at least one percent of all valid flow records."""
    return ops.heavy_hitter_keys(flows(spark, tables_dir), 0.01)


# ------------------------------------------------- sessions and restatements

TRAFFIC_SESSIONS_SQL = f"""
WITH f AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts) AS before
           FROM flow_records WHERE {VALID_SQL} AND ts IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY key ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM f)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS records,
       sum(up_payload)::BIGINT AS up_payload, sum(down_payload)::BIGINT AS down_payload
FROM n GROUP BY key, session
"""

DAILY_TOTAL_RESTATEMENTS_SQL = f"""
WITH days AS (SELECT DISTINCT record_id, CAST(ts AS DATE) AS day FROM flow_records WHERE ts IS NOT NULL),
current AS (SELECT d.day AS asked, w.closing, f.*, row_number() OVER (PARTITION BY d.record_id, d.day, w.closing ORDER BY
             received_at DESC, ts DESC NULLS LAST, key DESC NULLS LAST, up_pack_num DESC NULLS LAST,
             down_pack_num DESC NULLS LAST, up_payload DESC NULLS LAST, down_payload DESC NULLS LAST) AS place
         FROM days d JOIN flow_records f USING (record_id) CROSS JOIN (VALUES (true), (false)) w(closing)
         WHERE NOT w.closing OR f.received_at < d.day + INTERVAL 1 DAY),
t AS (SELECT key, asked AS day, count_if(closing) AS closing_records, count_if(NOT closing) AS final_records,
             coalesce(sum(up_payload + down_payload) FILTER (closing), 0)::BIGINT AS closing_payload,
             coalesce(sum(up_payload + down_payload) FILTER (NOT closing), 0)::BIGINT AS final_payload
      FROM current WHERE place = 1 AND CAST(ts AS DATE) = asked AND {VALID_SQL} GROUP BY 1, 2)
SELECT key, day, closing_records::BIGINT AS closing_records, final_records::BIGINT AS final_records, closing_payload, final_payload
FROM t WHERE closing_records <> final_records OR closing_payload <> final_payload
"""

ALLOWANCE_CROSSINGS_SQL = f"""
WITH current AS (SELECT * FROM flow_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY
             received_at DESC, ts DESC NULLS LAST, key DESC NULLS LAST, up_pack_num DESC NULLS LAST,
             down_pack_num DESC NULLS LAST, up_payload DESC NULLS LAST, down_payload DESC NULLS LAST) = 1),
u AS (SELECT key, ts, sum(up_payload + down_payload) OVER (PARTITION BY key ORDER BY ts) AS used,
             sum(up_payload + down_payload) OVER (PARTITION BY key) AS total
      FROM current WHERE {VALID_SQL} AND ts IS NOT NULL)
SELECT key, min(ts) AS crossed_at, arg_min(used, ts)::BIGINT AS used_bytes, any_value(total)::BIGINT AS total_bytes
FROM u WHERE used >= 1000000 GROUP BY key
"""


def traffic_sessions(spark: SparkSession, tables_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Usage sessions per key, separated by more than half an hour of silence."""
    return ops.traffic_sessions(flows(spark, tables_dir), pause_seconds)


def daily_total_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per key and day that late or corrected records changed after the day closed."""
    return ops.daily_total_restatements(flows(spark, tables_dir))


def allowance_crossings(spark: SparkSession, tables_dir: str, allowance: int = 1_000_000) -> DataFrame:
    """When each key used up its data allowance, to notify or throttle subscribers."""
    return ops.allowance_crossings(flows(spark, tables_dir), allowance)
