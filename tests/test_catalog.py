"""Listing analytics on built rows: link chains, extensions, months, usage law."""

from pyspark.sql import functions as F

from tallyfs.operators import catalog as C

COLS = ("entry_id long, root_id long, path string, parent string, name string, is_dir boolean, "
        "is_symlink boolean, link_target string, length long, modification_time long, owner string, "
        "group_name string, permission string, replication int, block_size long")


def entry(i, path, kind="file", target=None, length=0, mt=0, perm="rw-r--r--", owner="u"):
    parent, name = path.rsplit("/", 1)
    return (i, 1, path, parent, name, kind == "dir", kind == "link", target, length, mt, owner, "g", perm,
            3 if kind == "file" else 0, 128 if kind == "file" else 0)


def test_link_chains_cycles_and_missing(spark):
    rows = [entry(1, "/r/d", "dir"), entry(2, "/r/f", length=5),
            entry(3, "/r/a", "link", "/r/b"), entry(4, "/r/b", "link", "/r/f"),     # chain to a file
            entry(5, "/r/c", "link", "/r/d"),                                        # straight to a dir
            entry(6, "/r/x", "link", "/r/y"), entry(7, "/r/y", "link", "/r/x"),     # two-link cycle
            entry(8, "/r/s", "link", "/r/s"),                                        # self loop
            entry(9, "/r/m", "link", "/r/gone"),                                     # dangling
            entry(10, "/r/p", "link", "/r/x")]                                       # into a cycle
    df = spark.createDataFrame(rows, COLS)
    got = {r.path: (r.final_target, r.hops, r.status) for r in C.symlink_resolution(df).collect()}
    assert got == {"/r/a": ("/r/f", 2, "file"), "/r/b": ("/r/f", 1, "file"), "/r/c": ("/r/d", 1, "dir"),
                   "/r/x": ("/r/x", 2, "cycle"), "/r/y": ("/r/y", 2, "cycle"), "/r/s": ("/r/s", 1, "cycle"),
                   "/r/m": ("/r/gone", 1, "missing"), "/r/p": ("/r/x", 3, "cycle")}


def test_extensions(spark):
    names = {"x.snappy.parquet": "parquet", "a.TSV": "tsv", ".hidden": "", "_SUCCESS": "", "a.": "",
             "noext": "", "b.tar.gz": "gz", ".bashrc.bak": "bak"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.ext for r in df.select("name", C.extension_of().alias("ext")).collect()}
    assert got == names


def test_month_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_793_491_200_000 - 1,), (1_793_491_200_000,)], "modification_time long")
        got = [str(r.m) for r in df.select(F.trunc(C.utc_date_of_millis(), "month").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-10-01", "2026-11-01"]


def test_usage_law_and_footprint(spark):
    rows = [entry(1, "/r/a", "dir"), entry(2, "/r/a/b", "dir"), entry(3, "/r/a/b/f", length=300),
            entry(4, "/r/a/g", length=20), entry(5, "/r/a/l", "link", "/r/a/g"), entry(6, "/r/e", "dir"),
            entry(7, "/r/h", length=1), entry(8, "/r/z", length=0)]
    df = spark.createDataFrame(rows + rows[:2], COLS)  # repeated rows are copies
    e = C.unique_entries(df)
    roots = spark.createDataFrame([(1, "/r"), (2, "/empty")], "root_id long, root string")
    usage = {r.dir: r.total_bytes for r in C.dir_usage(e, roots).collect()}
    assert usage == {"/r": 321, "/r/a": 320, "/r/a/b": 300, "/r/e": 0, "/empty": 0}
    fp = {r.root_id: tuple(r)[2:] for r in C.storage_footprint(e, roots).collect()}
    assert fp[1] == (4, 3, 1, 321, 963, 3 + 1 + 1 + 0) and fp[2] == (0, 0, 0, 0, 0, 0)
    assert [r.path for r in C.empty_directories(e).collect()] == ["/r/e"]


def test_leftovers(spark):
    rows = [entry(1, "/r/d", "dir"), entry(2, "/r/d/part-0", length=10), entry(3, "/r/d/.part-0.crc", length=1),
            entry(4, "/r/d/.gone.crc", length=2), entry(5, "/r/d/_temporary", "dir"),
            entry(6, "/r/d/_temporary/x", length=7), entry(7, "/r/d/._COPYING_f", length=3),
            entry(8, "/r/d/g._COPYING_", length=4), entry(9, "/r/.crc", length=5)]
    e = spark.createDataFrame(rows, COLS)
    roots = spark.createDataFrame([(1, "/r")], "root_id long, root string")
    got = sorted((r.path, r.kind, r.bytes) for r in C.leftover_entries(e, roots).collect())
    assert got == [("/r/d/._COPYING_f", "partial_copy", 3), ("/r/d/.gone.crc", "orphan_checksum", 2),
                   ("/r/d/_temporary", "temporary_dir", 7), ("/r/d/g._COPYING_", "partial_copy", 4)]
