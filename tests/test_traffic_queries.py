"""Flow-record jobs against their SQL statement of the same result."""

import pytest

from tallyfs.plans import traffic as P
from tests.sql_check import assert_same

CASES = [
    (P.traffic_route_totals, P.ROUTE_TOTALS_SQL),
    (P.kpi_projection, P.KPI_PROJECTION_SQL),
    (P.kpi_routing, P.KPI_ROUTING_SQL),
    (P.kpi_text_lines, P.KPI_TEXT_LINES_SQL),
    (P.kpi_record_encoding, P.KPI_RECORD_HEX_SQL),
    (P.traffic_text_export, P.TEXT_EXPORT_SQL),
    (P.traffic_binary_export, P.BINARY_EXPORT_SQL),
    (P.kpi_key_totals, P.KEY_TOTALS_SQL),
    (P.route_summary, P.ROUTE_SUMMARY_SQL),
    (P.daily_key_totals, P.DAILY_KEY_TOTALS_SQL),
    (P.hourly_route_traffic, P.HOURLY_ROUTE_TRAFFIC_SQL),
    (P.top_payload_keys, P.TOP_PAYLOAD_KEYS_SQL),
    (P.flow_record_quarantine, P.FLOW_QUARANTINE_SQL),
    (P.late_flow_records, P.LATE_FLOW_RECORDS_SQL),
    (P.daily_active_keys, P.DAILY_ACTIVE_KEYS_SQL),
    (P.heavy_hitter_keys, P.HEAVY_HITTER_KEYS_SQL),
    (P.traffic_sessions, P.TRAFFIC_SESSIONS_SQL),
    (P.daily_total_restatements, P.DAILY_TOTAL_RESTATEMENTS_SQL),
    (P.allowance_crossings, P.ALLOWANCE_CROSSINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_packed_import(spark, sf001):
    from tallyfs.plans import packed
    assert_same(packed.packed_kpi_import(spark, sf001), sf001, packed.PACKED_IMPORT_SQL)
    assert_same(packed.packed_to_text_export(spark, sf001), sf001, packed.PACKED_TEXT_EXPORT_SQL)


def test_flagship_layout_and_quarantine(spark, sf001, scratch):
    import os

    import duckdb
    out = os.path.join(scratch, "totals_job")
    P.traffic_route_totals(spark, sf001, out)
    assert sorted(d for d in os.listdir(os.path.join(out, "totals")) if d.startswith("route=")) == \
        ["route=0", "route=1"]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    expected = duckdb.sql(
        f"SELECT count(*) FROM '{sf001}/flow_records.parquet' WHERE key IS NULL OR up_pack_num IS NULL "
        "OR down_pack_num IS NULL OR up_payload IS NULL OR down_payload IS NULL").fetchall()[0][0]
    assert quarantined == expected > 0


def test_lateness_is_strict_and_rounds_down(spark):
    import datetime as dt

    from tallyfs.operators.traffic import late_flow_records
    from tallyfs.schemas import FLOW_RECORDS
    t = dt.datetime(2026, 11, 1, 12)
    us = dt.timedelta(microseconds=1)
    rows = [(1, t + dt.timedelta(hours=1), t, "a", 1, 1, 1, 1),            # exactly the limit: on time
            (2, t + dt.timedelta(hours=1) + us, t, "a", 1, 1, 1, 1),       # just over: late, 3600 s
            (3, t + dt.timedelta(hours=2, seconds=59, microseconds=999999), t, None, None, 1, 1, 1),
            (4, t, None, "a", 1, 1, 1, 1),                                  # no capture time
            (5, t - dt.timedelta(hours=3), t, "a", 1, 1, 1, 1)]             # captured after arrival
    df = spark.createDataFrame(rows, FLOW_RECORDS)
    got = {r.record_id: r.lag_seconds for r in late_flow_records(df).collect()}
    assert got == {2: 3600, 3: 7259}
    assert {r.record_id for r in late_flow_records(df, 7200).collect()} == {3}


def flow_rows(spark, rows):
    """Flow records from (record_id, arrival, capture, key, payload); times are minutes after a midnight."""
    import datetime as dt

    from tallyfs.schemas import FLOW_RECORDS
    time = lambda m: None if m is None else dt.datetime(2026, 11, 1) + dt.timedelta(minutes=m)
    return spark.createDataFrame([(i, time(a), time(t), k, 1, 1, p, 0) for i, a, t, k, p in rows], FLOW_RECORDS)


def test_sessions_end_after_more_than_the_pause(spark):
    from tallyfs.operators.traffic import traffic_sessions
    minutes = [0, 30, 59.5, 89.5, 119.5 + 1 / 60, 1439, 1460, 2000]  # half an hour exactly goes on; a second more doesn't
    df = flow_rows(spark, [(i, 9000, m, "a", 1) for i, m in enumerate(minutes)] + [(20, 0, 7, "", 5), (21, 0, 7, "", 5), (22, 0, None, "a", 1)])
    got = sorted((r.key, r.records, r.up_payload, (r.session_end - r.session_start).total_seconds()) for r in traffic_sessions(df).collect())
    assert got == [("", 2, 10, 0), ("a", 1, 1, 0), ("a", 1, 1, 0), ("a", 2, 2, 21 * 60), ("a", 4, 4, 89.5 * 60)]


def test_restatements_follow_the_versions_of_a_record(spark):
    from tallyfs.operators.traffic import daily_total_restatements
    rows = [(1, 10, 5, "same", 7), (1, 10, 5, "same", 7),                     # repeated: no change
            (2, 10, 5, "late", 7), (3, 1440, 5, "late", 1),                   # arrives when the day is closed
            (4, 10, 5, "fixed", 7), (4, 20, 5, "fixed", 8), (4, 1500, 5, "fixed", 9),
            (5, 10, 5, "old", 7), (5, 1441, 5, "new", 7),                     # the correction changes the key
            (6, 10, 5, "gone", 7), (6, 1441, 5, None, 7),
            (7, 10, 5, "day", 3), (7, 20, 1445, "day", 3)]                    # moved to the next day in time
    got = {(r.key, r.day.day): (r.closing_records, r.final_records, r.closing_payload, r.final_payload)
           for r in daily_total_restatements(flow_rows(spark, rows)).collect()}
    assert got == {("late", 1): (1, 2, 7, 8), ("fixed", 1): (1, 1, 8, 9), ("old", 1): (1, 0, 7, 0), ("new", 1): (0, 1, 0, 7),
                   ("gone", 1): (1, 0, 7, 0)}


def test_allowance_is_crossed_by_current_versions(spark):
    from tallyfs.operators.traffic import allowance_crossings
    rows = [(1, 10, 1, "a", 60), (2, 10, 2, "a", 30), (3, 10, 2, "a", 10), (4, 10, 3, "a", -50),  # reached by two at once, then falls
            (4, 10, 3, "a", -50), (5, 10, 5, "b", 200), (5, 20, 5, "b", 99),                      # corrected below the allowance
            (6, 10, 7.1, "", 150), (7, 10, 7.2, "", -100), (8, 10, 7.3, "", 60),                   # reached twice within a minute
            (9, 10, None, "c", 500), (10, 10, 1, None, 500), (11, 10, 1, "d", -1), (12, 10, 900, "d", 101)]
    got = {(r.key, round((r.crossed_at.hour * 60 + r.crossed_at.minute + r.crossed_at.second / 60), 1)): (r.used_bytes, r.total_bytes)
           for r in allowance_crossings(flow_rows(spark, rows), 100).collect()}
    assert got == {("a", 2): (100, 50), ("", 7.1): (150, 110), ("d", 900): (100, 100)}
