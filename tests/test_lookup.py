import os

import pyarrow.parquet as pq

from tallyfs.plans import lookup
from tallyfs.schemas import FLOW_RECORDS
from tallyfs.sources.tables import read_table
from tests.sql_check import assert_same


def test_index_and_files(spark, sf001, scratch):
    assert_same(lookup.keyed_lookup_export(spark, sf001, scratch), sf001, lookup.LOOKUP_INDEX_SQL)
    flows = read_table(spark, sf001, "flow_records").where(
        "key is not null and up_pack_num is not null and down_pack_num is not null and up_payload is not null and down_payload is not null")
    written = spark.read.schema(FLOW_RECORDS).parquet(f"{scratch}/records").drop("file_no")
    assert written.exceptAll(flows).count() == 0 and written.count() == flows.count()
    key = flows.groupBy("key").count().orderBy("count", ascending=False).first()
    assert lookup.records_of_key(spark, scratch, key["key"]).count() == key["count"]
    assert lookup.records_of_key(spark, scratch, "\U0010ffff no such key").count() == 0


def test_records_lie_in_order(spark, sf001, scratch):
    flows = read_table(spark, sf001, "flow_records").where("key is not null")
    index = lookup.write_in_order(flows, scratch, rows_per_file=700)
    sizes, before = [], None
    for n in range(index.count()):
        folder = f"{scratch}/records/file_no={n}"
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) == 1
        table = pq.ParquetFile(f"{folder}/{files[0]}").read(["key", "ts", "record_id"])
        rows = [(r["key"].encode(), r["ts"] is not None, r["ts"], r["record_id"]) for r in table.to_pylist()]
        assert rows == sorted(rows) and (before is None or before <= rows[0])
        sizes.append(len(rows))
        before = rows[-1]
    assert set(sizes[:-1]) == {700} and 0 < sizes[-1] <= 700 and sum(sizes) == flows.count()


def test_no_records(spark, scratch):
    assert lookup.write_in_order(spark.createDataFrame([], FLOW_RECORDS), scratch).count() == 0
    assert lookup.records_of_key(spark, scratch, "a").count() == 0
