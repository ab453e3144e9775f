"""Incremental tables: restart safety and merge rules on small built rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyfs.operators.upserts import newest_wins
from tallyfs.plans.upserts import merge_catalog, traffic_totals_upsert
from tallyfs.schemas import FLOW_RECORDS


def flows_folder(spark, folder):
    t = dt.datetime(2026, 11, 1, 10)
    day = dt.timedelta(days=1)
    rows = [
        (1, t, t, "13800000000", 1, 2, 3, 4),
        (1, t, t, "13800000000", 1, 2, 3, 4),          # repeated delivery counts again
        (2, t + day, t, "13800000000", -1, 0, 0, 0),   # negative counters count as they are
        (3, t + day, t, "abc", 5, 5, 5, 5),
        (4, t + 2 * day, None, "abc ", 1, 1, 1, 1),
        (5, t + 2 * day, t, None, 1, 1, 1, 1),         # invalid: no key
        (6, t + 2 * day, t, "x", None, 1, 1, 1),       # invalid: null counter
    ]
    spark.createDataFrame(rows, FLOW_RECORDS).write.parquet(os.path.join(folder, "flow_records.parquet"))
    return folder


def test_totals_restart(spark, scratch):
    folder = flows_folder(spark, scratch)
    table = os.path.join(scratch, "totals")
    first = traffic_totals_upsert(spark, folder, table, stop_after=1)
    assert {r.key for r in first.collect()} == {"13800000000"}
    full = {tuple(r) for r in traffic_totals_upsert(spark, folder, table).collect()}
    again = {tuple(r) for r in traffic_totals_upsert(spark, folder, table).collect()}
    assert full == again
    assert full == {("13800000000", 0, 1, 4, 6, 8), ("abc", 1, 5, 5, 5, 5), ("abc ", 1, 1, 1, 1, 1)}


def test_newest_wins_keeps_earlier_on_ties(spark):
    table = spark.createDataFrame([("p", 1, 10)], "path string, entry_id long, modification_time long")
    ups = spark.createDataFrame([("p", 2, 10, 1), ("p", 3, 9, 2), ("q", 4, 1, 1), ("p", 5, 11, 3)],
                                "path string, entry_id long, modification_time long, batch_seq long")
    out = {r.path: r.entry_id for r in newest_wins(table, ups, "path", "modification_time",
                                                   ["path", "entry_id", "modification_time"]).collect()}
    assert out == {"p": 5, "q": 4}
    only_tie = ups.filter(F.col("batch_seq") == 1)
    out = {r.path: r.entry_id for r in newest_wins(table, only_tie, "path", "modification_time",
                                                   ["path", "entry_id", "modification_time"]).collect()}
    assert out == {"p": 1, "q": 4}


def test_catalog_reapply_changes_nothing(spark, scratch):
    cols = "path string, entry_id long, root_id long, parent string, name string, is_dir boolean, " \
           "is_symlink boolean, length long, modification_time long, batch string, batch_seq long"
    b1 = [("/r/a", 1, 1, "/r", "a", False, False, 5, 100, "d1", 1)]
    b2 = [("/r/a", 2, 1, "/r", "a", False, False, 7, 200, "d2", 2),
          ("/r/a", 1, 1, "/r", "a", False, False, 5, 100, "d2", 2)]
    table = os.path.join(scratch, "catalog")
    merge_catalog(spark, table, spark.createDataFrame(b1, cols))
    after = {tuple(r) for r in merge_catalog(spark, table, spark.createDataFrame(b2, cols)).collect()}
    again = {tuple(r) for r in merge_catalog(spark, table, spark.createDataFrame(b1 + b2, cols)).collect()}
    assert after == again and [r[1] for r in after] == [2]
