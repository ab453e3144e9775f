import json

from tallyfs.sources.hdfs_status import import_statuses, permission_text, parse_status_answers


def status(**more):
    return {"type": "FILE", "length": 5, "modificationTime": 1_793_000_000_000, "owner": "ann", "group": "staff", "replication": 3,
            "blockSize": 1 << 27, "permission": "644", "pathSuffix": ""} | more


def test_answers_become_rows_or_are_set_aside(spark, scratch):
    # made-up answers
    rows = [("hdfs://n/a", {"FileStatus": status()}),
            ("hdfs://n/tmp", {"FileStatus": {k: v for k, v in status(type="DIRECTORY", permission="1777").items() if k not in ("owner", "group")}}),
            ("hdfs://n/d/", {"FileStatuses": {"FileStatus": [status(pathSuffix="x", length=1 << 40), status(pathSuffix="y z", permission="0")]}}),
            ("hdfs://n/empty", {"FileStatuses": {"FileStatus": []}}),
            ("hdfs://n/gone", {"RemoteException": {"exception": "FileNotFoundException", "message": "File does not exist"}}),
            ("hdfs://n/odd", {"FileStatus": status(permission="rwx")}), ("hdfs://n/none", {})]
    rows = [(p, json.dumps(a)) for p, a in rows] + [("hdfs://n/cut", '{"FileStatus": {"len'), ("hdfs://n/null", None)]
    answers = spark.createDataFrame(rows, "path string, answer string")
    got = {r.path: r for r in import_statuses(answers, scratch + "/job").collect()}
    assert set(got) == {"hdfs://n/a", "hdfs://n/tmp", "hdfs://n/d/x", "hdfs://n/d/y z"}
    assert tuple(got["hdfs://n/a"]) == ("hdfs://n/a", 5, 1_793_000_000_000, "ann", 3, 1 << 27, "staff", "rw-r--r--")
    assert got["hdfs://n/tmp"].owner is None and got["hdfs://n/tmp"].permission == "rwxrwxrwt"
    assert got["hdfs://n/d/x"].length == 1 << 40 and got["hdfs://n/d/y z"].permission == "---------"
    errors = {r.path: r.error for r in spark.read.parquet(scratch + "/job/quarantine").collect()}
    assert set(errors) == {f"hdfs://n/{p}" for p in ("gone", "odd", "none", "cut", "null")}
    assert errors["hdfs://n/gone"] == "FileNotFoundException: File does not exist"


def test_no_answers(spark):
    assert parse_status_answers(spark.createDataFrame([], "path string, answer string")).status.count() == 0


def test_permissions(spark):
    df = spark.createDataFrame([("755",), ("1776",), ("1",), ("8",), ("",), (None,), ("02750",)], "p string")
    assert [r[0] for r in df.select(permission_text(df.p)).collect()] == ["rwxr-xr-x", "rwxrwxrwT"[:8] + "T", "--------x", None, None, None, None]
