"""Web archives (WARC 1.1) as a Spark data source, and their writer.

``register(spark)`` adds the format ``warc``::

    spark.read.format("warc").load(folder).where("record_type = 'response'")

A partition is one archive file. Comparisons of header columns with constants are
passed to the reader. It parses a record's headers first and doesn't decode the
payload of a record that the filters leave out, nor any with ``payload`` set to
``false``. Each record is a gzip member of its own whose extra field ``sl`` tells
its compressed length, so unwanted records are jumped over. Archives without that
field are read as well; their records are decompressed to find the next one.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfs.session import scratch_path, ship_package
from tallyfs.sources.storage import AtomicWriter, iter_chunks, list_dir
from tallyfs.sources.tables import table_path

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
# The header behind each column that a filter can be checked against before the payload is decoded.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
_GZIP = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"


def gzip_record(record: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and plain length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = len(_GZIP) + 8 + len(body) + 8
    return b"".join([_GZIP, struct.pack("<II", size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF), body,
                     struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)])


def format_record(record_id: str, kind: str, uri: str | None, date: str, refers_to: str | None,
                  digest: str, payload: bytes) -> bytes:
    """A response record, or a revisit record with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c in "\r\n" else c for c in uri))
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}", "", ""]
    return b"".join(["\r\n".join(lines).encode(), block, b"\r\n\r\n"])


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive file for each partition; returns their names and record counts.

    ``records`` has record_id, record_type, target_uri, date, refers_to,
    payload_digest and payload. A null payload is empty.
    """
    spark = records.sparkSession
    ship_package(spark)

    def write(batches):
        file, count = None, 0
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        try:
            for batch in batches:
                for r in zip(*(batch.column(c) for c in columns)):
                    file = file or AtomicWriter(f"{folder}/{name}")
                    values = [v.as_py() for v in r]
                    file.write(gzip_record(format_record(*values[:-1], values[-1] or b"")))
                    count += 1
        except BaseException:
            if file:
                file.abort()
            raise
        if file:
            file.commit()
            yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    columns = ("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest", "payload")
    records.select(*columns).mapInArrow(write, "name string, records long").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


class _Stream:
    """Reads on through an archive file; ``skip`` doesn't look at what it passes."""

    def __init__(self, uri: str):
        self.chunks, self.held = iter_chunks(uri, 1 << 20), b""

    def more(self) -> bool:
        chunk = next(self.chunks, b"")
        self.held += chunk
        return bool(chunk)

    def skip(self, count: int) -> None:
        while count > len(self.held):
            count -= len(self.held)
            self.held = b""
            if not self.more():
                raise EOFError("the archive ends inside a record")
        self.held = self.held[count:]


def _parse(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def read_records(uri: str, wanted=lambda headers: True) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of the records whose headers are ``wanted``."""
    stream = _Stream(uri)
    while stream.held or stream.more():
        while len(stream.held) < 24 and stream.more():
            pass
        size = struct.unpack("<I", stream.held[16:20])[0] if stream.held[:4] == _GZIP[:4] and stream.held[12:16] == b"sl\x08\x00" else 0
        unpack, text, used = zlib.decompressobj(31), [], 0
        head = rest = None
        while not unpack.eof:
            if not stream.held and not stream.more():
                raise EOFError("the archive ends inside a record")
            # the headers fit in the first few kilobytes
            piece = stream.held[:1 << 12] if head is None else stream.held
            text.append(unpack.decompress(piece))
            used += len(piece) - len(unpack.unused_data)
            stream.held = stream.held[len(piece) - len(unpack.unused_data):]
            if head is None and b"\r\n\r\n" in (start := b"".join(text)):
                head, _, rest = start.partition(b"\r\n\r\n")
                headers, text = _parse(head), [rest]
                keep = wanted(headers)
                if not keep and size and not unpack.eof:
                    stream.skip(size - used)
                    break
            if head is not None and not keep:
                text = []
        if head is not None and keep:
            yield headers, b"".join(text)[:int(headers.get("content-length", 0))]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.path = schema, options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.tests: list[tuple[str, tuple]] = []

    def pushFilters(self, filters):
        for f in filters:
            values = (f.value,) if isinstance(f, EqualTo) else f.value if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], tuple(values)))
            else:
                yield f

    def partitions(self):
        files = [(path, size) for path, name, is_dir, _, size in list_dir(self.path)
                 if not is_dir and name.endswith(".warc.gz")]
        return [InputPartition(path) for path, _ in sorted(files, key=lambda f: -f[1])]

    def read(self, partition):
        if partition is None or partition.value is None:
            return
        arrow = to_arrow_schema(self.schema)
        rows, held = [], 0
        for headers, block in read_records(partition.value, self._wanted):
            row = {c: _value(c, headers) for c in HEADERS}
            http, _, payload = block.partition(b"\r\n\r\n") if "http" in headers.get("content-type", "") else (b"", b"", block)
            row["payload_bytes"] = int(_parse(http).get("content-length", len(payload)))
            row["payload"] = payload if self.payload and row["record_type"] != "revisit" else None
            rows.append(row)
            held += len(row["payload"] or b"") + 500
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(_value(column, headers) in values for column, values in self.tests)


def _value(column: str, headers: dict[str, str]) -> str | None:
    """A header's value as the column has it: without angle brackets or the digest's name."""
    value = headers.get(HEADERS[column])
    if value and column in ("record_id", "refers_to"):
        return value.strip("<>")
    return value.partition(":")[2] if value and column == "payload_digest" else value


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(schema, dict(self.options))


def register(spark: SparkSession) -> None:
    """Add the format ``warc`` to the session and let it take filters."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 100, date: str = "2026-11-01T00:00:00Z") -> DataFrame:
    """WARC records of the rows of ``pages`` (page_id, url, html).

    Among rows with equal payloads of at least ``least_bytes`` bytes, those with
    the smallest page_id are responses and the others revisit it. Shorter
    payloads are all responses. A null html is an empty payload; a row without
    page_id has the record id ``urn:page:`` and counts after all others.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    # only digests that occur more than once, counted before the shuffle
    first = (rows.where(F.length("payload") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1 and first_id is not null").drop("copies"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(column.cast("string"), F.lit("")))
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(first, "payload_digest", "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"),
        F.when(again, name(F.col("first_id"))).alias("refers_to"), "payload_digest", "payload")


def page_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every page to WARC files and read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page whose payload a revisit repeats). The digest of a response is taken
    from the payload read, that of a revisit from its headers.
    """
    folder = folder or scratch_path(spark, "warc")
    write_warc(page_records(spark.read.parquet(table_path(tables_dir, "pages"))), folder)
    register(spark)
    page = lambda column: F.try_to_number(F.replace(column, F.lit("urn:page:"), F.lit("")), F.lit("S9999999999999999999")).cast("long")
    response = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"))
