"""Sketch-based jobs against exact answers computed with pandas."""

import bisect
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyfs.plans import storage, traffic

COUNTERS = ["up_pack_num", "down_pack_num", "up_payload", "down_payload"]


def utf16_route(key: str) -> int:
    return 0 if len(key.encode("utf-16-le")) // 2 == 11 else 1


def valid_flows(folder):
    df = pq.read_table(os.path.join(folder, "flow_records.parquet")).to_pandas()
    df = df.dropna(subset=["key"] + COUNTERS)
    df["route"] = df["key"].map(utf16_route)
    return df


def rank_ok(values, v, q, tol=0.01):
    """Some position of ``v`` in the sorted values lies within tol*n of q*n."""
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and not (hi < q * n - tol * n or lo > q * n + tol * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_percentiles(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    df = valid_flows(sf001)
    for r in traffic.approx_payload_percentiles(spark, sf001).collect():
        vals = sorted(df[df.route == r.route]["down_payload"].astype("int64").tolist())
        assert r.records == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q), (r.route, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_size_percentiles(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    e = pq.read_table(os.path.join(sf001, "fs_entries.parquet")).to_pandas().drop_duplicates("entry_id")
    files = e[~e.is_dir & ~e.is_symlink]
    for r in storage.approx_file_size_percentiles(spark, sf001).collect():
        vals = sorted(files[files.root_id == r.root_id]["length"].tolist())
        assert r.files == len(vals)
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p99, 0.99)


def test_daily_active_keys_within_five_percent(spark, sf001):
    df = valid_flows(sf001).dropna(subset=["ts"])
    df["day"] = pd.to_datetime(df["ts"]).dt.date
    exact = df.groupby(["day", "route"]).agg(keys=("key", "nunique"), records=("key", "size"))
    got = traffic.approx_daily_active_keys(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        row = exact.loc[(r.day, r.route)]
        assert r.records == row.records
        assert abs(r.keys_estimate - row["keys"]) <= 0.05 * row["keys"]


def test_heavy_hitters_bounds(spark, sf001):
    df = valid_flows(sf001)
    n = len(df)
    counts = df.groupby("key").size()
    got = {r.key: r.records_estimate for r in traffic.heavy_hitter_keys(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.001 * n


def test_empty_and_padded_keys_are_distinct_keys(spark):
    import datetime as dt

    from tallyfs.operators.traffic import approx_daily_active_keys
    from tallyfs.schemas import FLOW_RECORDS
    t = dt.datetime(2026, 11, 2, 1)
    keys = ["", " ", "a", "a ", "A", "\t"]
    rows = [(i, t, t, k, 1, 1, 1, 1) for i, k in enumerate(keys + keys)]
    got = approx_daily_active_keys(spark.createDataFrame(rows, FLOW_RECORDS)).collect()
    assert [(r.route, r.keys_estimate, r.records) for r in got] == [(1, 6.0, 12)]
