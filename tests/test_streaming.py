"""Streaming jobs on small built landing files: restarts count every row once."""

import datetime as dt
import os

from tallyfs.schemas import FLOW_RECORDS
from tallyfs.streaming import flows as S
from tallyfs.streaming.files import file_ingest_stream

T0 = dt.datetime(2026, 11, 1, 10, 30)
H = dt.timedelta(hours=1)

WAVE1 = [
    (1, T0, T0, "13800000000", 1, 2, 3, 4),
    (1, T0, T0, "13800000000", 1, 2, 3, 4),            # repeated delivery
    (2, T0, T0 - 2 * H, "abc", 5, 5, 5, 5),
    (3, T0, T0, None, 1, 1, 1, 1),                      # invalid: null key
]
WAVE2 = [
    (2, T0 + H, T0 - 2 * H, "abc", 6, 6, 6, 6),        # re-sent correction
    (4, T0 + 72 * H, T0, "abc", 1, 1, 1, 1),           # 72 hours late
    (5, T0 + H, T0 + H, "x", None, 1, 1, 1),            # invalid: null counter
]


def land(spark, folder, name, rows):
    tmp = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, FLOW_RECORDS).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def run_twice(spark, scratch, job):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, "w1", WAVE1)
    job(spark, landing, os.path.join(scratch, "job"))
    land(spark, landing, "w2", WAVE2)
    job(spark, landing, os.path.join(scratch, "job"))
    return job(spark, landing, os.path.join(scratch, "job"))  # nothing new: no change


def test_route_totals(spark, scratch):
    rows = {r.key: tuple(r) for r in run_twice(spark, scratch, S.route_totals).collect()}
    assert rows == {"13800000000": ("13800000000", 0, 2, 4, 6, 8), "abc": ("abc", 1, 12, 12, 12, 12)}


def test_route_sink(spark, scratch):
    rows = run_twice(spark, scratch, S.route_sink).collect()
    assert sorted(r.record_id for r in rows) == [1, 1, 2, 2, 4]
    assert {r.route for r in rows if r.key == "abc"} == {1}


def test_hourly_keeps_late_rows(spark, scratch):
    rows = {(r.hour, r.route): r.records for r in run_twice(spark, scratch, S.hourly_traffic).collect()}
    assert rows == {(dt.datetime(2026, 11, 1, 10), 0): 2, (dt.datetime(2026, 11, 1, 8), 1): 2,
                    (dt.datetime(2026, 11, 1, 10), 1): 1}


def test_flow_upsert(spark, scratch):
    rows = {r.record_id: r for r in run_twice(spark, scratch, S.flow_upsert).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].up_pack_num == 6 and rows[2].received_at == T0 + H


def test_file_ingest_stream(spark, scratch):
    watched = os.path.join(scratch, "watched")
    os.makedirs(os.path.join(watched, "d"))
    with open(os.path.join(watched, ".hidden"), "wb") as f:
        f.write(b"h")
    with open(os.path.join(watched, "d", "_SUCCESS"), "wb"):
        pass
    work = "file:" + os.path.join(scratch, "job")  # URIs with a scheme work as well as plain paths
    file_ingest_stream(spark, "file:" + watched, work)
    with open(os.path.join(watched, "d", "late.bin"), "wb") as f:
        f.write(b"\xff\x00")
    rows = {r.rel_path: (r.length, bytes(r.content))
            for r in file_ingest_stream(spark, "file:" + watched, work).collect()}
    assert rows == {".hidden": (1, b"h"), "d/_SUCCESS": (0, b""), "d/late.bin": (2, b"\xff\x00")}
    again = file_ingest_stream(spark, "file:" + watched, work).count()
    assert again == 3


def test_watermarked_windows_drop_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch, "job")
    t = dt.datetime(2026, 11, 1, 10, 30)
    m = dt.timedelta(minutes=1)
    land(spark, landing, "w1", [(1, t + m, t, "a", 1, 1, 1, 1)])
    land(spark, landing, "w2", [(2, t + 5 * H + m, t + 5 * H, "a", 1, 1, 1, 1),
                                (3, t + 5 * H, t + 30 * H, "a", 1, 1, 1, 1)])   # clock skew: quarantined
    S.hourly_traffic_watermarked(spark, landing, work)
    land(spark, landing, "w3", [(4, t + 6 * H, t + 10 * m, "a", 1, 1, 1, 1),      # behind the watermark
                                (5, t + 10 * H + m, t + 10 * H, "a", 1, 1, 1, 1)])
    land(spark, landing, "w4", [(6, t + 13 * H + m, t + 13 * H, "a", 1, 1, 1, 1)])
    rows = S.hourly_traffic_watermarked(spark, landing, work).collect()
    hours = [(r.hour, r.records) for r in rows]
    assert len(hours) == len({h for h, _ in hours})                     # each window once
    assert (dt.datetime(2026, 11, 1, 10), 1) in hours                   # the late row was dropped
    assert dt.datetime(2026, 11, 1, 23) not in {h for h, _ in hours}   # still open
    quarantined = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [r.record_id for r in quarantined] == [3]
