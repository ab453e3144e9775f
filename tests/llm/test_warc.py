import gzip
import hashlib
import os

from tallyfs.llm import warc

# made-up pages
BIG, OTHER = "<p>" + "same page " * 30, "é" * 60
PAGES = [(5, "http://a/5", BIG, "x"), (2, "http://a/2", BIG, "x"), (9, None, BIG, "x"), (3, "http://a/\r\n3", "short", "x"),
         (4, "u", "short", "x"), (6, "u", None, "x"), (7, "u", "", "x"), (-8, "u", OTHER, "x"), (None, "u", OTHER, "x"),
         (10, "u", "long \x00 page\r\n\r\n" * 50_000, "x"), (2, "http://a/2", BIG, "x")]


def test_pages_come_back_from_the_archives(spark, scratch):
    folder = scratch + "/tables"
    spark.createDataFrame(PAGES, "page_id long, url string, html string, payload string").repartition(3) \
        .write.parquet(folder + "/pages.parquet")
    got = warc.page_archive(spark, folder, scratch + "/warc").collect()
    expected = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h, _ in PAGES if h == html and p is not None), default=None)
        again = len(data) >= 100 and page_id != first
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(),
                         "revisit" if again else "response", first if again else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))

    # any gzip program can read them
    texts = [gzip.open(os.path.join(scratch, "warc", f)).read() for f in os.listdir(scratch + "/warc") if f.endswith(".gz")]
    assert sum(t.count(b"WARC/1.1\r\n") for t in texts) == len(PAGES)

    # header filters reach the reader, and payloads can be left out
    warc.register(spark)
    df = spark.read.format("warc").option("payload", "false").load(scratch + "/warc")
    revisits = df.where("record_type = 'revisit' and refers_to = 'urn:page:2'")
    assert {r.record_id for r in revisits.collect()} == {"urn:page:5", "urn:page:9"}
    assert df.where("payload is not null").count() == 0
    assert df.where("record_type in ('response')").count() == len(PAGES) - 3


def test_unwanted_payloads_are_not_decoded(scratch, monkeypatch):
    path = scratch + "/one.warc.gz"
    bodies = [os.urandom(300_000), b"wanted"]
    with open(path, "wb") as file:
        for i, body in enumerate(bodies):
            file.write(warc.gzip_record(warc.format_record(f"urn:page:{i}", "response", "u", "d", None, "0", body)))
    inflated = []
    real = warc.zlib.decompressobj

    class Counting:
        def __init__(self, *a):
            self.inner = real(*a)

        def decompress(self, data):
            out = self.inner.decompress(data)
            inflated.append(len(out))
            return out

        def __getattr__(self, name):
            return getattr(self.inner, name)

    monkeypatch.setattr(warc.zlib, "decompressobj", Counting)
    got = list(warc.read_records(path, lambda h: h["warc-record-id"] == "<urn:page:1>"))
    assert [b.partition(b"\r\n\r\n")[2] for _, b in got] == [b"wanted"]
    assert sum(inflated) < 10_000


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(scratch + "/t/pages.parquet")
    assert warc.page_archive(spark, scratch + "/t", scratch + "/warc").count() == 0
