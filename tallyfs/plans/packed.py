"""Jobs over packed 32-byte counter records (the ``flow_packed`` table and
bare record files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.functions.kpi import keyed_text, line_safe_key, route_of
from tallyfs.plans.common import job_folder, write_quarantine
from tallyfs.plans.traffic import write_text_lines
from tallyfs.schemas import COUNTERS
from tallyfs.sources.packed import decode_packed, read_raw_records
from tallyfs.sources.tables import read_table


def _field_sql(i: int) -> str:
    h = f"substr(hex(record), {1 + 16 * i}, 16)"
    return (f"((('0x' || {h})::UBIGINT::HUGEINT) - CASE WHEN substr({h}, 1, 1) >= '8' "
            f"THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT")


DECODED_SQL = ", ".join(f"{_field_sql(i)} AS {c}" for i, c in enumerate(COUNTERS))

PACKED_IMPORT_SQL = f"""
SELECT packed_id, key, {DECODED_SQL}
FROM flow_packed WHERE record IS NOT NULL AND octet_length(record) = 32
"""

PACKED_TEXT_EXPORT_SQL = r"""
SELECT CASE WHEN length(key) + length(regexp_replace(key, '[^\x{10000}-\x{10FFFF}]', '', 'g')) = 11
            THEN 0 ELSE 1 END AS route,
       concat_ws(chr(9), key, up_pack_num, down_pack_num, up_payload, down_payload) AS line
FROM (""" + PACKED_IMPORT_SQL + r""")
WHERE key IS NOT NULL AND NOT regexp_matches(key, '[\t\r\n]')
"""

RAW_IMPORT_SQL = f"""
SELECT {DECODED_SQL}
FROM flow_packed WHERE record IS NOT NULL AND octet_length(record) = 32
"""


def packed_kpi_import(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode packed records into typed counters; null and wrong-length
    records are stored in the quarantine table with their byte length."""
    folder = job_folder(spark, "packed_kpi_import", out)
    split = decode_packed(read_table(spark, tables_dir, "flow_packed"))
    write_quarantine(split.rejected, folder)
    return split.valid


def packed_to_text_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode packed records and write ``key TAB counters`` lines split by route.

    Undecodable records, null keys and keys holding a tab or line break are
    quarantined; the returned rows are read back from the written folder.
    """
    folder = job_folder(spark, "packed_to_text_export", out)
    split = decode_packed(read_table(spark, tables_dir, "flow_packed"))
    writable = F.col("key").isNotNull() & line_safe_key("key")
    bad_keys = split.valid.filter(~writable).select(
        "packed_id", F.lit(32).cast("long").alias("length"))
    write_quarantine(split.rejected.unionByName(bad_keys), folder)
    lines = split.valid.filter(writable).select(route_of("key").alias("route"),
                                                keyed_text().alias("line"))
    return write_text_lines(lines, f"{folder}/lines")


def raw_kpi_import(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the bare 32-byte records stored below ``raw_dir`` into four counters."""
    return read_raw_records(spark, raw_dir)
