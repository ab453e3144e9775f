"""Record functions: routing by UTF-16 length, text and packed forms, null guards."""

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyfs.functions import kpi as K
from tallyfs.sources.packed import decode_packed, kpi_read_binary, kpi_write_binary, read_raw_records

ROUTES = [
    ("13800000001", 0),            # eleven digits
    ("abcdefghijk", 0),            # content is irrelevant
    ("10.10.10.10", 0),
    ("1380000000 ", 0),            # trailing space counts, no trimming
    (" 3800000000", 0),
    ("中" * 11, 0),                # characters, not bytes
    ("123456789\U0001F600", 0),    # ten code points, eleven UTF-16 units
    ("1234567890\U0001F600", 1),   # eleven code points, twelve units
    ("1380000000", 1),
    ("138000000012", 1),
    ("13800000000 ", 1),
    ("", 1),
]


def test_route_table(spark):
    df = spark.createDataFrame([(k,) for k, _ in ROUTES], "key string")
    got = {r.key: r.route for r in df.select("key", K.route_of().alias("route")).collect()}
    assert got == dict(ROUTES)


def test_route_of_null_key_raises(spark):
    df = spark.createDataFrame([(None,)], "key string")
    with pytest.raises(PySparkException):
        df.select(K.route_of()).collect()


ENCODINGS = [
    ((0, 0, 0, 0), "0" * 64),
    ((1, 2, 3, 4), "0000000000000001000000000000000200000000000000030000000000000004"),
    ((-1, -2 ** 63, 2 ** 63 - 1, 256),
     "FFFFFFFFFFFFFFFF80000000000000007FFFFFFFFFFFFFFF0000000000000100"),
]
SCHEMA = "key string, up_pack_num long, down_pack_num long, up_payload long, down_payload long"


def test_packed_and_text_forms(spark):
    df = spark.createDataFrame([("k", *c) for c, _ in ENCODINGS], SCHEMA)
    rows = df.select(K.record_hex().alias("hex"), K.pack_record().alias("rec"),
                     K.counters_text().alias("text"), K.keyed_text().alias("line")).collect()
    for (counters, hex_), r in zip(ENCODINGS, rows):
        assert r.hex == hex_
        assert bytes(r.rec) == struct.pack(">4q", *counters)
        assert r.text == "\t".join(str(c) for c in counters)
        assert r.line == "k\t" + r.text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-2 ** 63, 2 ** 63 - 1)] * 4), min_size=1, max_size=20))
def test_unpack_inverts_pack(spark, counters):
    df = spark.createDataFrame([("k", *c) for c in counters], SCHEMA)
    back = df.select(K.pack_record().alias("record")).select(*K.unpack_record("record")).collect()
    assert [tuple(r) for r in back] == counters


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=14), min_size=1, max_size=30))
def test_routes_are_disjoint_and_complete(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = df.select("key", K.route_of().alias("route")).collect()
    assert len(got) == len(keys)
    for r in got:
        assert r.route == (0 if len(r.key.encode("utf-16-le")) // 2 == 11 else 1)


def test_decode_sets_aside_bad_records(spark):
    rows = [(1, "a", struct.pack(">4q", 1, 2, 3, 4)), (2, "b", b"\x00" * 31), (3, None, None),
            (4, None, struct.pack(">4q", -1, -2 ** 63, 2 ** 63 - 1, 256))]
    split = decode_packed(spark.createDataFrame(rows, "packed_id long, key string, record binary"))
    assert sorted(tuple(r) for r in split.valid.collect()) == [
        (1, "a", 1, 2, 3, 4), (4, None, -1, -2 ** 63, 2 ** 63 - 1, 256)]
    assert sorted(tuple(r) for r in split.rejected.collect()) == [(2, 31), (3, None)]


def test_binary_container_round_trip(spark, scratch):
    df = spark.createDataFrame([("k", *c) for c, _ in ENCODINGS], SCHEMA)
    kpi_write_binary(df, os.path.join(scratch, "packed"))
    back = kpi_read_binary(spark, os.path.join(scratch, "packed"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(("k", *c) for c, _ in ENCODINGS)


def test_raw_records(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    recs = [struct.pack(">4q", i, -i, i * 2 ** 40, -(2 ** 63)) for i in range(100)]
    with open(os.path.join(folder, "a.bin"), "wb") as f:
        f.write(b"".join(recs[:60]))
    with open(os.path.join(folder, "b.bin"), "wb") as f:
        f.write(b"".join(recs[60:]))
    got = sorted(tuple(r) for r in read_raw_records(spark, folder, range_bytes=32 * 7).collect())
    assert got == sorted(struct.unpack(">4q", r) for r in recs)
    with open(os.path.join(folder, "c.bin"), "wb") as f:
        f.write(b"\x00" * 40)  # not a multiple of 32: the whole read fails
    with pytest.raises(Exception):
        read_raw_records(spark, folder).collect()


def test_line_safe_keys(spark):
    df = spark.createDataFrame([("a b",), ("a\tb",), ("a\rb",), ("a\nb",)], "key string")
    assert [r.key for r in df.filter(K.line_safe_key()).collect()] == ["a b"]
    assert df.filter(F.lit(True)).count() == 4


def test_keyed_container_rejects_wrong_lengths(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("k", b"\x00" * 31)], "key string, record binary").write.parquet(path)
    with pytest.raises(PySparkException):
        kpi_read_binary(spark, path).collect()
