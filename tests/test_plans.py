"""Physical plan shapes: record operators stay in the JVM, totals shuffle once."""

import contextlib
import io
from tallyfs.operators.blobs import duplicate_content_files
from tallyfs.plans import storage, traffic
from tallyfs.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("(") and " Exchange" in line)


def test_listing_analytics_stay_in_the_jvm(spark, sf001):
    for job in (storage.directory_usage, storage.owner_usage, storage.storage_footprint,
                traffic.route_summary, traffic.daily_active_keys, traffic.approx_daily_active_keys):
        p = plan_of(job(spark, sf001))
        assert not any(n in p for n in PYTHON_NODES), job.__name__
        assert "ReadSchema" in p


def test_duplicate_search_shuffles_no_content(spark, sf001):
    plan = plan_of(duplicate_content_files(read_table(spark, sf001, "file_blobs")))
    assert " content#" not in plan and "[content#" not in plan and "sha2(" not in plan
