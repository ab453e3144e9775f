"""Incremental jobs that keep persistent keyed tables current.

Both keep a :class:`~tallyfs.sources.versioned.VersionedTable`: each merge
writes a new version and records the batch ids it merged, so a job stopped
mid-run can simply be run again - merged batches are skipped, and a batch
whose version was not committed is merged again from the last version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.operators.kpi import kpi_totals, split_valid
from tallyfs.operators.upserts import CATALOG_COLUMNS, add_totals, newest_wins
from tallyfs.schemas import COUNTERS
from tallyfs.session import scratch_path
from tallyfs.sources.tables import read_table
from tallyfs.sources.versioned import VersionedTable


def arrival_days(flows: DataFrame) -> list[dt.date]:
    """Distinct UTC arrival days, oldest first (a calendar-sized list)."""
    days = flows.select(F.to_date("received_at").alias("d")).distinct().collect()
    return sorted(r.d for r in days)


def merge_arrival_day(spark: SparkSession, flows: DataFrame, day: dt.date, table: VersionedTable) -> bool:
    """Merge one arrival day's valid rows into the totals table, once.

    Returns False when that day was merged before. The day is selected with
    a range predicate on ``received_at``, which Parquet row-group statistics
    can prune.
    """
    if str(day) in table.applied():
        return False
    start = dt.datetime.combine(day, dt.time())
    batch = flows.filter((F.col("received_at") >= F.lit(start))
                         & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    batch_totals = kpi_totals(split_valid(batch).valid)
    table.commit(add_totals(table.read(), batch_totals), [str(day)])
    return True


def traffic_totals_upsert(spark: SparkSession, tables_dir: str, table: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Keep a per-key totals table current by merging one arrival day of flow
    records at a time (sums add, new keys are inserted with their route).

    ``table`` is the persistent table folder; rerunning with the same folder
    merges only days not merged before. ``stop_after`` ends the run after
    that many newly merged days (used to exercise restarts).
    """
    vt = VersionedTable(spark, table or scratch_path(spark, "traffic_totals"))
    flows = read_table(spark, tables_dir, "flow_records")
    merged = 0
    for day in arrival_days(flows):
        if stop_after is not None and merged >= stop_after:
            break
        merged += merge_arrival_day(spark, flows, day, vt)
    current = vt.read()
    return current.select("key", F.col("route").cast("int").alias("route"), *COUNTERS)


def merge_catalog(spark: SparkSession, table: str, updates: DataFrame, batch_col: str = "batch",
                  order_col: str = "batch_seq") -> DataFrame:
    """Merge listing batches into a file catalog keyed by path.

    ``updates`` holds the rows of one or more batches, each tagged with its
    batch id (``batch_col``) and apply position (``order_col``). Batches
    already in the catalog's log are skipped; the rest are merged in one
    version: a new path is inserted and an existing path is replaced only by
    a row with a greater modification_time.
    """
    vt = VersionedTable(spark, table)
    done = vt.applied()
    ids = [r[0] for r in updates.select(F.col(batch_col).cast("string")).distinct().collect()]
    todo = sorted(set(ids) - done)
    if todo:
        fresh = updates.filter(F.col(batch_col).cast("string").isin(todo))
        merged = newest_wins(vt.read(), fresh, "path", "modification_time", CATALOG_COLUMNS, seq=order_col)
        vt.commit(merged, todo)
    return vt.read()
