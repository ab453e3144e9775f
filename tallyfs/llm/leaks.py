"""Benchmark text in documents, found by winnowing.

A window is ten consecutive words of a benchmark item, or a whole shorter item. Both
sides are reduced to fingerprints: of all five-word hashes in each span of ten words, the
smallest. So a window that occurs in a document always shares a fingerprint with it.
Fingerprints are joined first; around those that meet, the document's windows are
hashed whole and joined with the items' windows.

Items shorter than a window are kept apart, so that they don't make the fingerprints
of all others shorter. A table of bits, of the same size for any benchmark, tells which
runs of a document's words may be such an item; these go straight into the last join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfs.llm.batches import with_computed
from tallyfs.llm.tables import small_or_shuffled, stored
from tallyfs.llm.words import ALNUM, find_words, gram_hashes, winnow
from tallyfs.session import scratch_path
from tallyfs.sources.tables import table_path

WINDOW = 10
# Bits that mark the hashes of short items, in groups of the size that Spark's bitmaps have.
GROUP_BITS = 1 << 15
SHORT_BITS = GROUP_BITS * 32


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """Lists for ``count`` rows; ``rows`` tells the row of each value, in order."""
    first = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(first), pa.array(values))


def _item_windows(window: int, column: pa.Array) -> list:
    words = find_words(column, ALNUM)
    sizes = np.minimum(np.diff(words.first), window)
    rows, hashes = [], []
    for i, n in enumerate(sizes.tolist()):
        if n:
            hashes.append(gram_hashes(words.hashes[words.first[i]:words.first[i + 1]], n))
            rows.append(np.full(len(hashes[-1]), i))
    flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return [pa.array(sizes), _lists(flat.view(np.int64), np.concatenate(rows) if rows else np.zeros(0, int), len(sizes))]


def _fingerprints(span: int, gram: int, column: pa.Array) -> list:
    """Every text's fingerprints for spans of ``span`` words, and their positions."""
    words = find_words(column, ALNUM)
    text = np.repeat(np.arange(len(words)), np.diff(words.first))
    inside = np.zeros(len(text), bool)
    inside[:max(0, len(text) - span + 1)] = text[span - 1:] == text[:max(0, len(text) - span + 1)]
    grams = gram_hashes(words.hashes, gram)
    at = winnow(grams, inside, span - gram + 1)
    return [_lists(grams[at].view(np.int64), text[at], len(words)),
            _lists((at - words.first[text[at]]).astype(np.int32), text[at], len(words))]


def _short_items(windows: DataFrame, window: int) -> dict[int, bytes]:
    """For each length below ``window``, the bits of the items that have it."""
    bit = F.pmod(F.col("hashes")[0], F.lit(SHORT_BITS))
    groups = (windows.where(F.col("size") < window).groupBy("size", F.floor(bit / GROUP_BITS).alias("part"))
              .agg(F.bitmap_construct_agg(bit % GROUP_BITS).alias("bits")).collect())
    bits = {r["size"]: bytearray(SHORT_BITS // 8) for r in groups}
    for r in groups:
        bits[r["size"]][r["part"] * GROUP_BITS // 8:(r["part"] + 1) * GROUP_BITS // 8] = r["bits"]
    return {n: bytes(b) for n, b in bits.items()}


def _possible_windows(window: int, gram: int, short: dict[int, bytes], texts: pa.Array, hits: pa.Array) -> list:
    """Word counts, and hashes and starts of the windows that may begin at most
    ``window - gram`` words before a fingerprint that was found, and of the runs of
    words that the bits of ``short`` let pass."""
    words = find_words(texts, ALNUM)
    hits = hits.fill_null([])
    row = np.repeat(np.arange(len(words)), hits.value_lengths().to_numpy(zero_copy_only=False))
    at = hits.flatten().to_numpy() + words.first[row]
    near = np.unique((at[:, None] - np.arange(window - gram + 1)).ravel())
    found, starts, rows = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    for n in (window, *short):
        at = near if n == window else np.arange(len(words.hashes))
        row = np.searchsorted(words.first, at, "right") - 1
        fits = (at >= 0) & (at + n <= words.first[np.minimum(row + 1, len(words))])
        at, row = at[fits], row[fits]
        hashes = gram_hashes(words.hashes, n, at)
        if n != window:
            bits = np.unpackbits(np.frombuffer(short[n], np.uint8), bitorder="little")
            passed = bits[hashes.view(np.int64) % SHORT_BITS] > 0
            at, row, hashes = at[passed], row[passed], hashes[passed]
        found.append(hashes)
        starts.append(at - words.first[row])
        rows.append(row)
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return [pa.array(np.diff(words.first)), _lists(np.concatenate(found)[order].view(np.int64), rows[order], len(words)),
            _lists(np.concatenate(starts)[order].astype(np.int32), rows[order], len(words))]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark items that each document repeats.

    Returns, for each row of ``docs``, doc_id, n_words, n_hit (words inside any
    occurrence of an item's window) and items (the ids, as sorted strings, of items
    with occurring windows). Words are runs of ASCII letters and digits and of
    characters beyond ASCII; A-Z equal a-z. Null texts have no words, and items
    without words or ids are never found. Rows of an item with several texts count
    as one item.
    """
    return _found(docs, items, window, doc_id, text, item_id, item_text).drop("text_key")


def _found(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of find_leaks with text_key, a hash of the text."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "leaks")
    windows = stored(with_computed(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")),
                                   "item_text", "size int, hashes array<long>", lambda c: _item_windows(window, c))
                     .where("size > 0 and item_id is not null"), f"{folder}/items")
    short, gram = _short_items(windows, window), (window + 1) // 2
    known = stored(windows.select("size", F.explode("hashes").alias("hash"), F.col("item_id").cast("string").alias("item"))
                   .groupBy("hash", "size").agg(F.collect_set("item").alias("items")), f"{folder}/windows")
    prints = stored(with_computed(windows.where(F.col("size") == window).select("item_text"), "item_text", "prints array<long>, at array<int>",
                                  lambda c: _fingerprints(window, gram, c))
                    .select(F.explode("prints").alias("print")).distinct(), f"{folder}/prints")

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    met = (with_computed(texts.select("text_key", "text"), "text", "prints array<long>, at array<int>",
                         lambda c: _fingerprints(window, gram, c))
           .select("text_key", F.explode(F.arrays_zip("prints", "at")).alias("p"))
           .select("text_key", F.col("p.prints").alias("print"), F.col("p.at").alias("at"))
           .join(small_or_shuffled(prints), "print", "left_semi"))
    hits = stored(met.groupBy("text_key").agg(F.collect_set("at").alias("hits")), f"{folder}/hits")
    rows = stored(with_computed(texts.join(small_or_shuffled(hits), "text_key", "left"), ["text", "hits"],
                                "n_words long, hashes array<long>, starts array<int>",
                                lambda t, h: _possible_windows(window, gram, short, t, h))
                  .drop("text", "hits"), f"{folder}/documents")

    found = (rows.select("text_key", F.explode(F.arrays_zip("hashes", "starts")).alias("w"))
             .select("text_key", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start")).distinct()
             .join(small_or_shuffled(known), "hash")
             .groupBy("text_key").agg(
                 F.size(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(start, start + size - 1)"))))).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return rows.select("doc_id", "text_key", "n_words").join(small_or_shuffled(stored(found, f"{folder}/found")), "text_key", "left") \
        .select("doc_id", "n_words", F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (with a column text) without the rows that repeat a window of an item."""
    found = _found(docs.select(F.lit(None).cast("long").alias("doc_id"), "text"), items).where("n_hit > 0")
    keys = small_or_shuffled(stored(found.select("text_key").distinct(), scratch_path(docs.sparkSession, "leaked")))
    return docs.join(keys, F.xxhash64(docs["text"]) == keys["text_key"], "left_anti")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against all benchmark items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined item
    ids) and contaminated.
    """
    found = find_leaks(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
