"""Analytics over a file listing (one row per directory, file or symlink).

A listing row carries ``path``, ``parent``, ``name``, ``is_dir``,
``is_symlink``, ``length`` and, when known, the status attributes
(``owner``, ``group_name``, ``permission``, ``replication``, ``block_size``,
``modification_time``). A *file* is an entry that is neither a directory nor
a symlink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfs.session import checkpoint_root


def unique_entries(entries: DataFrame, columns=None, key: str = "entry_id") -> DataFrame:
    """Drop repeated listing rows (rows equal in ``key`` are copies).

    Columns are pruned first so only what the caller needs is shuffled.
    Because repeated rows are exact copies, a ``distinct`` over the key plus
    the needed columns equals one row per key; it plans as a hash aggregate
    combined map-side (``dropDuplicates`` on the key alone would fall back to
    a sort-based aggregate for the string columns).
    """
    if columns:
        cols = list(dict.fromkeys([key] + list(columns)))
        entries = entries.select(*cols)
    return entries.distinct()


def is_file() -> Column:
    return ~F.col("is_dir") & ~F.col("is_symlink")


def files_of(entries: DataFrame) -> DataFrame:
    return entries.filter(is_file())


def dir_usage(entries: DataFrame, roots: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Total bytes of all files below every directory and root, in one pass.

    Two aggregation levels keep the work proportional to folders, not files:
    first the files are summed per parent folder (combined map-side, so a
    crowded folder costs one partial row per task), then each folder's
    direct sum is added to the folder and all its ancestors up to its root
    (an ``explode`` of the path prefixes relative to the root) and summed
    again. Directories and roots are left-joined to the sums, so empty ones
    get 0. Symlinks are neither counted nor followed.

    ``roots`` has ``root_id`` and ``root``; it is the small dimension of
    storage roots and is joined by ``root_id``. ``only`` (one column of
    folder paths) limits the result to those folders.
    """
    direct = (files_of(entries).groupBy("root_id", "parent")
              .agg(F.sum("length").alias("direct_bytes")))
    located = direct.join(roots.select("root_id", "root"), "root_id")
    rel = F.substring(F.col("parent"), F.length("root") + 2, 1 << 30)
    parts = F.split(rel, "/", -1)
    depth = F.when(F.col("parent") == F.col("root"), F.lit(0)).otherwise(F.size(parts))
    # the root itself (0 components) down to the parent folder (all components)
    ancestors = F.transform(
        F.sequence(F.lit(0), depth),
        lambda i: F.when(i == 0, F.col("root")).otherwise(
            F.concat(F.col("root"), F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))))
    pairs = located.select(F.explode(ancestors).alias("dir"), "direct_bytes")
    dirs = (entries.filter(F.col("is_dir") & ~F.col("is_symlink")).select(F.col("path").alias("dir"))
            .unionByName(roots.select(F.col("root").alias("dir"))).distinct())
    if only is not None:
        # totals for a given set of folders only: filter the pairs before they shuffle
        wanted = only.select(F.col(only.columns[0]).alias("dir")).distinct()
        pairs = pairs.join(wanted, "dir", "left_semi")
        dirs = dirs.join(wanted, "dir", "left_semi")
    sums = pairs.groupBy("dir").agg(F.sum("direct_bytes").alias("total_bytes"))
    return (dirs.join(sums, "dir", "left")
            .select("dir", F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes")))


def owner_usage(entries: DataFrame) -> DataFrame:
    """Files, bytes and replicated bytes per (owner, group) pair."""
    return (files_of(entries).groupBy("owner", "group_name")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.sum(F.col("length") * F.col("replication")).alias("replicated_bytes")))


def blocks_of(length="length", block_size="block_size") -> Column:
    """Blocks a file occupies: length divided by block size, rounded up."""
    ln, bs = F.col(length), F.col(block_size)
    return F.when((ln > 0) & (bs > 0), F.expr(f"({length} + {block_size} - 1) div {block_size}")) \
        .otherwise(F.lit(0)).cast("long")


def storage_footprint(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Per root: file, directory and link counts, logical and replicated
    bytes, and blocks; roots without entries get zeros."""
    f = is_file()
    per_root = entries.groupBy("root_id").agg(
        F.count(F.when(f, 1)).alias("files"),
        F.count(F.when(F.col("is_dir") & ~F.col("is_symlink"), 1)).alias("dirs"),
        F.count(F.when(F.col("is_symlink"), 1)).alias("links"),
        F.sum(F.when(f, F.col("length")).otherwise(0)).alias("bytes"),
        F.sum(F.when(f, F.col("length") * F.col("replication")).otherwise(0)).alias("replicated_bytes"),
        F.sum(F.when(f, blocks_of()).otherwise(0)).alias("blocks"))
    cols = ["files", "dirs", "links", "bytes", "replicated_bytes", "blocks"]
    return (roots.select("root_id", "root").join(per_root, "root_id", "left")
            .select("root_id", "root", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def small_file_directories(entries: DataFrame, min_files: int = 10, block_fraction: int = 16) -> DataFrame:
    """Directories with at least ``min_files`` immediate files smaller than
    their block size divided by ``block_fraction``."""
    small = F.col("length") < F.expr(f"block_size div {block_fraction}")
    return (files_of(entries).groupBy(F.col("parent").alias("dir"))
            .agg(F.count(F.when(small, 1)).alias("small_files"),
                 F.sum(F.when(small, F.col("length")).otherwise(0)).alias("small_bytes"),
                 F.count(F.lit(1)).alias("all_files"))
            .filter(F.col("small_files") >= min_files))


def world_writable_entries(entries: DataFrame) -> DataFrame:
    """Entries any user may modify (other-write bit), except sticky folders
    and symlinks."""
    p = F.col("permission")
    return (entries.filter(~F.col("is_symlink") & (F.substring(p, 8, 1) == "w")
                           & ~F.substring(p, 9, 1).isin("t", "T"))
            .select("path", "is_dir", "owner", "permission"))


def empty_directories(entries: DataFrame) -> DataFrame:
    """Directories that are the parent of no entry."""
    parents = entries.select(F.col("parent").alias("path")).distinct()
    return (entries.filter(F.col("is_dir")).join(parents, "path", "left_anti")
            .select("path", "root_id", "owner", "modification_time"))


def extension_of(name="name") -> Column:
    """Lower-cased part after the last '.', unless that dot is the first or
    last character (then the empty string)."""
    n = F.col(name)
    from_end = F.locate(".", F.reverse(n))  # 1-based position of the last dot, counted from the end
    has_ext = (from_end > 1) & (from_end < F.length(n))
    return F.when(has_ext, F.lower(F.substring_index(n, ".", -1))).otherwise(F.lit(""))


def files_by_extension(entries: DataFrame) -> DataFrame:
    return (files_of(entries).groupBy("root_id", extension_of().alias("extension"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def utc_date_of_millis(millis="modification_time") -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col(millis) / F.lit(86400000)).cast("int"))


def files_by_modified_month(entries: DataFrame) -> DataFrame:
    return (files_of(entries)
            .groupBy("root_id", F.trunc(utc_date_of_millis(), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def approx_file_size_percentiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact file count and sketch-based median and p99 length per root."""
    q = F.percentile_approx("length", [0.5, 0.99], accuracy)
    return (files_of(entries).groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
            .select("root_id", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def symlink_resolution(entries: DataFrame) -> DataFrame:
    """Follow every symlink through chains of links to its final target.

    Iterative frontier expansion: each round joins the unresolved links'
    current position with the listing on the path (an equi-join, never a
    product); the listing is first cut down, in one pass, to the links and
    the paths they point at. A chain stops at a path that is not a link ('file', 'dir' or
    'missing'), or when a path repeats ('cycle'; the final target is the
    first repeated path). The visited paths travel with each chain, so memory
    per row grows with that chain's length only. Each round's state is
    checkpointed to the shared checkpoint folder, which cuts the lineage.
    """
    spark = entries.sparkSession
    checkpoint_root(spark)
    listing = entries.select("path", "is_dir", "is_symlink", "link_target")
    # every round only looks up links and link targets: restrict the listing
    # to those paths once and store that small table
    link_rows = listing.filter(F.col("is_symlink"))
    needed = (link_rows.select("path")
              .unionByName(link_rows.select(F.col("link_target").alias("path")))
              .filter(F.col("path").isNotNull()).distinct())
    kinds = listing.join(needed, "path", "left_semi").checkpoint()
    links = kinds.filter(F.col("is_symlink")).select(
        F.col("path").alias("lpath"), F.col("link_target").alias("next"))
    state = links.select(F.col("lpath").alias("path"), F.col("next").alias("cur"),
                         F.lit(1).alias("hops"), F.array(F.col("lpath")).alias("seen"))
    done_parts = []
    while True:
        cycle = F.array_contains("seen", F.col("cur"))
        state = state.join(kinds.select(F.col("path").alias("cur"), "is_dir", "is_symlink",
                                        F.col("link_target").alias("next")), "cur", "left")
        status = (F.when(cycle, F.lit("cycle"))
                  .when(F.col("is_symlink").isNull(), F.lit("missing"))
                  .when(F.col("is_symlink"), F.lit(None))
                  .when(F.col("is_dir"), F.lit("dir")).otherwise(F.lit("file")))
        state = state.withColumn("status", status).checkpoint()
        finished = state.filter(F.col("status").isNotNull()).select(
            "path", F.col("cur").alias("final_target"), F.col("hops").cast("int").alias("hops"), "status")
        done_parts.append(finished)
        state = (state.filter(F.col("status").isNull())
                 .select("path", F.col("next").alias("cur"), (F.col("hops") + 1).alias("hops"),
                         F.concat("seen", F.array(F.col("cur"))).alias("seen")))
        if state.isEmpty():
            break
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out


def replication_mismatch(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Files whose replication or block size differs from their root's
    defaults: under-replicated files risk loss, over-replicated ones waste
    space, odd block sizes skew split planning. ``roots`` is the small
    dimension of storage roots (root_id, default_replication,
    default_block_size), joined by ``root_id``."""
    r = roots.select("root_id", "default_replication", "default_block_size")
    files = files_of(entries).join(r, "root_id")
    under = F.col("replication") < F.col("default_replication")
    over = F.col("replication") > F.col("default_replication")
    odd_block = F.col("block_size") != F.col("default_block_size")
    issue = F.filter(F.array(F.when(under, F.lit("under_replicated")), F.when(over, F.lit("over_replicated")),
                             F.when(odd_block, F.lit("block_size"))), lambda x: x.isNotNull())
    return (files.select("path", "root_id", "length", "replication", "default_replication", "block_size",
                         "default_block_size", issue.alias("issues"),
                         ((F.col("replication") - F.col("default_replication")) * F.col("length"))
                         .cast("long").alias("extra_bytes"))
            .filter(F.size("issues") > 0))


# Names left behind by interrupted work: a job's temporary folder, a copy in
# progress (before or after the name) and the checksum file beside a data file.
TEMPORARY_DIR = "_temporary"
COPYING_MARK = "._COPYING_"
CHECKSUM_PREFIX, CHECKSUM_SUFFIX = ".", ".crc"


def leftover_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries that interrupted jobs and copies leave behind, for cleanup.

    'temporary_dir': a ``_temporary`` folder, with the bytes of all files
    below it; 'partial_copy': a file marked as a copy in progress;
    'orphan_checksum': a ``.NAME.crc`` file whose data file ``NAME`` is gone
    from its folder (an equi-join on the expected path). Columns: path,
    kind, bytes, modification_time, owner.
    """
    name = F.col("name")
    files = files_of(entries)
    temp_dirs = entries.filter(F.col("is_dir") & ~F.col("is_symlink") & (name == TEMPORARY_DIR))
    usage = dir_usage(entries, roots, only=temp_dirs.select("path"))
    temp = (temp_dirs.join(usage, temp_dirs["path"] == usage["dir"], "left")
            .select("path", F.lit("temporary_dir").alias("kind"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("bytes"), "modification_time", "owner"))
    partial = (files.filter(name.startswith(COPYING_MARK) | name.endswith(COPYING_MARK))
               .select("path", F.lit("partial_copy").alias("kind"), F.col("length").alias("bytes"),
                       "modification_time", "owner"))
    is_checksum = name.startswith(CHECKSUM_PREFIX) & name.endswith(CHECKSUM_SUFFIX) & (F.length(name) > 5)
    checksums = files.filter(is_checksum).withColumn(
        "data_path", F.concat(F.col("parent"), F.lit("/"), F.expr("substring(name, 2, length(name) - 5)")))
    present = entries.select(F.col("path").alias("data_path"))
    orphans = (checksums.join(present, "data_path", "left_anti")
               .select("path", F.lit("orphan_checksum").alias("kind"), F.col("length").alias("bytes"),
                       "modification_time", "owner"))
    return temp.unionByName(partial).unionByName(orphans)
