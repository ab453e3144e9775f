"""Text output of traffic records: one tab-separated line per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfs.functions.kpi import counters_text, keyed_text, line_safe_key


def kpi_write_tsv(kpi: DataFrame, path: str, with_key: bool = True, mode: str = "errorifexists") -> None:
    """Write records as text lines: the key and a tab first (``with_key``),
    then the four counters in plain signed decimal joined by tabs.

    Text output keeps every byte of the key (no quoting, no trimming). A key
    holding a tab, CR or LF cannot be one line and fails the job, as does a
    null key or counter. A ``route`` column, when present, partitions the
    output folder.
    """
    guard = F.when(~line_safe_key("key"), F.raise_error(F.lit("key holds a tab or line break")))
    line = keyed_text() if with_key else counters_text()
    for c in kpi.columns:
        if c in ("key", "up_pack_num", "down_pack_num", "up_payload", "down_payload"):
            guard = guard.when(F.col(c).isNull(), F.raise_error(F.lit(f"null {c}")))
    cols = [guard.otherwise(line).alias("value")]
    writer_df = kpi.select(*cols, *(["route"] if "route" in kpi.columns else []))
    w = writer_df.write.mode(mode).option("lineSep", "\n")
    if "route" in kpi.columns:
        w = w.partitionBy("route")
    w.text(path)
