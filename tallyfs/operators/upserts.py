"""Merge rules for keyed tables that are kept current batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfs.functions.kpi import route_of
from tallyfs.schemas import COUNTERS

CATALOG_COLUMNS = ("path", "entry_id", "root_id", "parent", "name", "is_dir", "is_symlink", "length",
                   "modification_time")


def add_totals(table: DataFrame | None, batch_totals: DataFrame) -> DataFrame:
    """Totals table plus one batch's per-key totals: sums add per key, new
    keys are inserted with their route. Re-aggregating the union keeps the
    merge a single shuffle on the key."""
    cols = ["key", *COUNTERS]
    both = batch_totals.select(*cols) if table is None else \
        table.select(*cols).unionByName(batch_totals.select(*cols))
    return (both.groupBy("key").agg(*[F.sum(c).alias(c) for c in COUNTERS])
            .select("key", route_of("key").alias("route"), *COUNTERS))


def newest_wins(table: DataFrame | None, updates: DataFrame, key: str, order: str, columns,
                seq: str = "batch_seq") -> DataFrame:
    """Merge update rows into a table keyed by ``key``.

    ``updates`` carries ``seq``, the position of each row's batch in apply
    order (1, 2, ...). A row replaces the current one only when its ``order``
    value is strictly greater, so ties keep the earlier row and reapplying a
    batch changes nothing. All batches fold into one aggregation: per key the
    maximum of (order, -seq) picks the greatest order value and, among
    equals, the earliest applied row (the table itself is sequence 0). The
    aggregation is combined map-side, so a key repeated across many batches
    costs one partial row per task.
    """
    cols = list(columns)
    ups = updates.select(*cols, F.col(seq).cast("long").alias("_seq"))
    both = ups if table is None else table.select(*cols).withColumn("_seq", F.lit(0).cast("long")).unionByName(ups)
    rest = [c for c in cols if c not in (key, order)]
    best = F.max(F.struct(F.col(order), (-F.col("_seq")).alias("_neg"), *[F.col(c) for c in rest])).alias("v")
    merged = both.groupBy(key).agg(best)
    return merged.select(key, *[F.col(f"v.{c}").alias(c) for c in [order] + rest]).select(*cols)
