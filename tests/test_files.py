"""Storage operations on a small tree built by the test."""

import gzip
import os
import tempfile

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfs.operators.catalog import dir_usage

TREE = {".hidden": b"h", "_meta": b"m", "a.txt": b"A\n", "b.txt": b"BB", "empty": b"", "sub/c.txt": b"CCC"}


@pytest.fixture
def tree(scratch):
    root = os.path.join(scratch, "t")
    for rel, data in TREE.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    os.chmod(os.path.join(root, "a.txt"), 0o644)
    os.symlink("../a.txt", os.path.join(root, "sub", "link"))
    os.makedirs(os.path.join(root, "void"))
    return root


def blobs_of(spark, tree):
    rows = [("t/" + rel, data) for rel, data in TREE.items()]
    return spark.createDataFrame(rows, "rel_path string, content binary").withColumn(
        "dir", F.regexp_extract("rel_path", r"^(.*)/", 1))


def test_text_output(spark, scratch):
    from tallyfs.sources.kpi_text import kpi_write_tsv
    schema = "key string, up_pack_num long, down_pack_num long, up_payload long, down_payload long, route int"
    df = spark.createDataFrame([(" k ", 1, 2, 3, -4, 1), ("13800000000", 0, 0, 0, 0, 0)], schema)
    kpi_write_tsv(df, os.path.join(scratch, "keyed"))
    back = spark.read.option("lineSep", "\n").text(os.path.join(scratch, "keyed"))
    assert sorted((r.route, r.value) for r in back.collect()) == [(0, "13800000000\t0\t0\t0\t0"),
                                                                 (1, " k \t1\t2\t3\t-4")]
    kpi_write_tsv(df.drop("route"), os.path.join(scratch, "bare"), with_key=False)
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, "bare")).collect()) == [
        "0\t0\t0\t0", "1\t2\t3\t-4"]
    bad = spark.createDataFrame([("a\tb", 1, 1, 1, 1, 1)], schema)
    with pytest.raises(Exception):
        kpi_write_tsv(bad, os.path.join(scratch, "bad"))


def test_arrow_storage_route_matches_local(tree):
    # the pyarrow route (used for non-local URIs) on the same tree through a file:// URI
    from tallyfs.sources import storage
    local = {n: (d, ln) for _, n, d, _, ln in storage._list_local(tree) if n != "sub"}
    arrow = {n: (d, ln) for _, n, d, _, ln in storage._list_arrow("file://" + tree) if n != "sub"}
    assert local == arrow
    with pytest.raises(FileNotFoundError):
        storage._list_arrow("file://" + tree + "/missing")
    assert storage.read_all("file://" + tree + "/a.txt") == b"A\n"


def test_arrow_route_writes_atomically(scratch, monkeypatch):
    # drive the pyarrow.fs route (used for non-local URIs) through file:// URIs
    from tallyfs.sources import storage
    monkeypatch.setattr(storage, "is_local_uri", lambda uri: False)
    base = "file://" + scratch
    n = storage.write_atomic(base + "/out/a/b.bin", [b"he", b"llo"], tmp_dir=base + "/tmp")
    assert n == 5 and storage.read_all(base + "/out/a/b.bin") == b"hello"
    with pytest.raises(FileExistsError):
        storage.write_atomic(base + "/out/a/b.bin", [b"x"], overwrite=False, tmp_dir=base + "/tmp")
    storage.write_atomic(base + "/out/a/b.bin", [b"new"], tmp_dir=base + "/tmp")
    assert storage.read_all(base + "/out/a/b.bin") == b"new"
    assert os.listdir(os.path.join(scratch, "tmp")) == []
    length, mtime, owner, group, perm, regular = storage.status(base + "/out/a/b.bin")
    assert (length, regular, owner, perm) == (3, True, None, None) and mtime > 0
    assert [(name, is_dir) for _, name, is_dir, _, _ in storage.list_dir(base + "/out")] == [("a", True)]


NAMES = st.text(alphabet="abcXYZ._-", min_size=1, max_size=8).filter(lambda n: n not in (".", ".."))
FILES = st.dictionaries(st.tuples(st.sampled_from(["d1", "d2", "d2/e"]), NAMES).map("/".join),
                        st.binary(max_size=64), min_size=1, max_size=8)


def test_raw_records_in_files_with_hidden_names(spark, scratch):
    from tallyfs.sources.packed import read_raw_records
    for name in ("a.bin", "_b.bin", ".c.bin"):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"".join(i.to_bytes(8, "big") for i in range(4)))
    assert read_raw_records(spark, scratch).count() == 3
