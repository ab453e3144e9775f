"""Jobs over the storage listing snapshot (``fs_entries``) and the storage
roots (``fs_roots``): usage, footprint, audits and link resolution.

The ``*_SQL`` constants state each result in plain SQL over views named
``fs_entries`` and ``fs_roots``; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfs.operators import catalog as C
from tallyfs.sources.tables import read_table

# Repeated listing rows are copies; every statement reads them once.
UNIQUE_ENTRIES_SQL = "(SELECT DISTINCT * FROM fs_entries)"
FILES_SQL = f"(SELECT * FROM {UNIQUE_ENTRIES_SQL} WHERE NOT is_dir AND NOT is_symlink)"


def entries(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return C.unique_entries(read_table(spark, tables_dir, "fs_entries"), columns)


def roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fs_roots")


DIRECTORY_USAGE_SQL = f"""
WITH f AS (SELECT path, length FROM {FILES_SQL}),
     d AS (SELECT path AS dir FROM {UNIQUE_ENTRIES_SQL} WHERE is_dir UNION SELECT root FROM fs_roots)
SELECT d.dir, coalesce(sum(f.length), 0)::BIGINT AS total_bytes
FROM d LEFT JOIN f ON starts_with(f.path, d.dir || '/')
GROUP BY d.dir
"""


def directory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total file bytes below every directory and root, at any depth."""
    e = entries(spark, tables_dir, ["root_id", "path", "parent", "is_dir", "is_symlink", "length"])
    return C.dir_usage(e, roots(spark, tables_dir))


OWNER_USAGE_SQL = f"""
SELECT owner, group_name, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       sum(length * replication)::BIGINT AS replicated_bytes
FROM {FILES_SQL} GROUP BY owner, group_name
"""


def owner_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count, bytes and replicated bytes per owner and group."""
    e = entries(spark, tables_dir, ["owner", "group_name", "is_dir", "is_symlink", "length", "replication"])
    return C.owner_usage(e)


STORAGE_FOOTPRINT_SQL = f"""
WITH e AS {UNIQUE_ENTRIES_SQL},
     s AS (SELECT root_id,
             count(*) FILTER (WHERE NOT is_dir AND NOT is_symlink) AS files,
             count(*) FILTER (WHERE is_dir AND NOT is_symlink) AS dirs,
             count(*) FILTER (WHERE is_symlink) AS links,
             sum(length) FILTER (WHERE NOT is_dir AND NOT is_symlink) AS bytes,
             sum(length * replication) FILTER (WHERE NOT is_dir AND NOT is_symlink) AS replicated_bytes,
             sum(CASE WHEN length > 0 AND block_size > 0 THEN (length + block_size - 1) // block_size ELSE 0 END)
               FILTER (WHERE NOT is_dir AND NOT is_symlink) AS blocks
           FROM e GROUP BY root_id)
SELECT r.root_id, r.root, coalesce(files, 0)::BIGINT AS files, coalesce(dirs, 0)::BIGINT AS dirs,
       coalesce(links, 0)::BIGINT AS links, coalesce(bytes, 0)::BIGINT AS bytes,
       coalesce(replicated_bytes, 0)::BIGINT AS replicated_bytes, coalesce(blocks, 0)::BIGINT AS blocks
FROM fs_roots r LEFT JOIN s USING (root_id)
"""


def storage_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root: counts of files, directories and links; logical and
    replicated bytes; blocks occupied."""
    e = entries(spark, tables_dir, ["root_id", "is_dir", "is_symlink", "length", "replication", "block_size"])
    return C.storage_footprint(e, roots(spark, tables_dir))


SMALL_FILE_DIRECTORIES_SQL = f"""
SELECT parent AS dir,
       count(*) FILTER (WHERE length < block_size // 16)::BIGINT AS small_files,
       coalesce(sum(length) FILTER (WHERE length < block_size // 16), 0)::BIGINT AS small_bytes,
       count(*)::BIGINT AS all_files
FROM {FILES_SQL} GROUP BY parent
HAVING count(*) FILTER (WHERE length < block_size // 16) >= 10
"""


def small_file_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories crowded with files far smaller than a storage block."""
    e = entries(spark, tables_dir, ["parent", "is_dir", "is_symlink", "length", "block_size"])
    return C.small_file_directories(e)


WORLD_WRITABLE_SQL = f"""
SELECT path, is_dir, owner, permission FROM {UNIQUE_ENTRIES_SQL}
WHERE NOT is_symlink AND substr(permission, 8, 1) = 'w' AND substr(permission, 9, 1) NOT IN ('t', 'T')
"""


def world_writable_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries any user may modify, excluding sticky shared folders and links."""
    e = entries(spark, tables_dir, ["path", "is_dir", "is_symlink", "owner", "permission"])
    return C.world_writable_entries(e)


EMPTY_DIRECTORIES_SQL = f"""
SELECT path, root_id, owner, modification_time FROM {UNIQUE_ENTRIES_SQL} d
WHERE is_dir AND NOT EXISTS (SELECT 1 FROM fs_entries c WHERE c.parent = d.path)
"""


def empty_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories that contain no entries at all."""
    e = entries(spark, tables_dir, ["path", "parent", "root_id", "is_dir", "owner", "modification_time"])
    return C.empty_directories(e)


FILES_BY_EXTENSION_SQL = f"""
SELECT root_id,
       CASE WHEN strpos(reverse(name), '.') > 1 AND strpos(reverse(name), '.') < length(name)
            THEN lower(split_part(name, '.', -1)) ELSE '' END AS extension,
       count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes
FROM {FILES_SQL} GROUP BY 1, 2
"""


def files_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per root and lower-cased file extension."""
    e = entries(spark, tables_dir, ["root_id", "name", "is_dir", "is_symlink", "length"])
    return C.files_by_extension(e)


FILES_BY_MONTH_SQL = f"""
SELECT root_id, date_trunc('month', make_timestamp(modification_time * 1000))::DATE AS month,
       count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes
FROM {FILES_SQL} GROUP BY 1, 2
"""


def files_by_modified_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per root and UTC month of last modification."""
    e = entries(spark, tables_dir, ["root_id", "modification_time", "is_dir", "is_symlink", "length"])
    return C.files_by_modified_month(e)


def approx_file_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact file counts with sketch-based median and p99 file length per root."""
    e = entries(spark, tables_dir, ["root_id", "is_dir", "is_symlink", "length"])
    return C.approx_file_size_percentiles(e)


SYMLINK_RESOLUTION_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT path, is_dir, is_symlink, link_target FROM fs_entries),
walk(path, cur, hops, seen) AS (
  SELECT path, link_target, 1, [path] FROM e WHERE is_symlink
  UNION ALL
  SELECT w.path, x.link_target, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN e x ON x.path = w.cur AND x.is_symlink
  WHERE NOT list_contains(w.seen, w.cur)
)
SELECT w.path, w.cur AS final_target, w.hops::INTEGER AS hops,
       CASE WHEN list_contains(w.seen, w.cur) THEN 'cycle' WHEN x.path IS NULL THEN 'missing'
            WHEN x.is_dir THEN 'dir' ELSE 'file' END AS status
FROM walk w LEFT JOIN e x ON x.path = w.cur
QUALIFY row_number() OVER (PARTITION BY w.path ORDER BY w.hops DESC) = 1
"""


def symlink_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final target, hop count and status of every symlink."""
    e = entries(spark, tables_dir, ["path", "is_dir", "is_symlink", "link_target"])
    return C.symlink_resolution(e)


REPLICATION_MISMATCH_SQL = f"""
SELECT f.path, f.root_id, f.length, f.replication, r.default_replication, f.block_size,
       r.default_block_size,
       list_filter([CASE WHEN f.replication < r.default_replication THEN 'under_replicated' END,
                    CASE WHEN f.replication > r.default_replication THEN 'over_replicated' END,
                    CASE WHEN f.block_size <> r.default_block_size THEN 'block_size' END],
                   lambda x: x IS NOT NULL) AS issues,
       ((f.replication - r.default_replication) * f.length)::BIGINT AS extra_bytes
FROM {FILES_SQL} f JOIN fs_roots r USING (root_id)
WHERE f.replication <> r.default_replication OR f.block_size <> r.default_block_size
"""


def replication_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files stored with a replication or block size other than their root's
    defaults, with the bytes gained or lost against the default."""
    e = entries(spark, tables_dir, ["root_id", "path", "is_dir", "is_symlink", "length", "replication",
                                    "block_size"])
    return C.replication_mismatch(e, roots(spark, tables_dir))


LEFTOVER_ENTRIES_SQL = f"""
WITH e AS {UNIQUE_ENTRIES_SQL}
SELECT d.path, 'temporary_dir' AS kind,
       (SELECT coalesce(sum(f.length), 0) FROM e f
        WHERE NOT f.is_dir AND NOT f.is_symlink AND starts_with(f.path, d.path || '/'))::BIGINT AS bytes,
       d.modification_time, d.owner
FROM e d WHERE d.is_dir AND NOT d.is_symlink AND d.name = '_temporary'
UNION ALL
SELECT path, 'partial_copy', length, modification_time, owner FROM e
WHERE NOT is_dir AND NOT is_symlink AND (starts_with(name, '._COPYING_') OR ends_with(name, '._COPYING_'))
UNION ALL
SELECT c.path, 'orphan_checksum', c.length, c.modification_time, c.owner FROM e c
WHERE NOT c.is_dir AND NOT c.is_symlink AND starts_with(c.name, '.') AND ends_with(c.name, '.crc')
  AND length(c.name) > 5
  AND NOT EXISTS (SELECT 1 FROM e x WHERE x.path = c.parent || '/' || substr(c.name, 2, length(c.name) - 5))
"""


def leftover_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temporary folders, partial copies and orphaned checksum files that
    interrupted jobs left behind, with the bytes each holds."""
    e = entries(spark, tables_dir, ["root_id", "path", "parent", "name", "is_dir", "is_symlink", "length",
                                    "modification_time", "owner"])
    return C.leftover_entries(e, roots(spark, tables_dir))
